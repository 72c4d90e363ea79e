"""Test that sequence packing includes each token exactly once, respects capacity limits and wastes little space."""

import math
import zlib

import numpy as np
import pytest

from farelane.llm import packing, queries
from farelane.llm.packing import SequenceCapacity, PoolPlan
from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from tests.support import assert_same_rows, values


def reference_chunks(tokenizer, rows, max_length):
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(token_ids), max_length)):
            chunk = np.array(token_ids[start : start + max_length], "<u4")
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def assert_sequences_fit(packed_pdf, capacity):
    for _, chunks in packed_pdf.sort_values("offset").groupby("sequence_id"):
        assert list(chunks.offset) == [0, *chunks.length.cumsum()[:-1]]
        usage = chunks.length.sum(), len(chunks), (chunks.length**2).sum()
        assert np.less_equal(usage, capacity.limits).all()


def test_sample_packing_is_near_optimal(
    spark, sample_dir, sample_docs, library_tokenizer
):
    packed_pdf = queries.packed_pieces(spark, sample_dir).toPandas()
    chunks = reference_chunks(
        library_tokenizer(queries.WORD_VOCABULARY), sample_docs.text.items(), 2048
    )
    assert_same_rows(
        packed_pdf.iloc[:, :5].values.tolist(),
        [(*metadata, zlib.crc32(token_bytes)) for *metadata, token_bytes in chunks],
    )
    assert_sequences_fit(packed_pdf, queries.SEQUENCE_CAPACITY)
    assert (
        packed_pdf.sequence_id.nunique()
        <= math.ceil(packed_pdf.length.sum() / 2048) + 1
    )


def test_edge_case_rows_are_fully_packed_under_tight_limits(
    spark, word_tokenizer, library_tokenizer
):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "one")]
    capacity = SequenceCapacity(64, documents=3, attention=1700)
    packed_df = packing.pack_documents(
        documents(spark, rows), word_tokenizer, capacity
    ).cache()
    expected = reference_chunks(library_tokenizer(queries.WORD_VOCABULARY), rows, 41)
    assert_same_rows(values(packed_df.drop("sequence_id", "offset")), expected)
    packed_pdf = packed_df.toPandas().sort_values("offset")
    assert_sequences_fit(packed_pdf, capacity)

    expected_sequences = {
        sequence_id: (b"".join(chunks.ids), list(chunks.length))
        for sequence_id, chunks in packed_pdf.groupby("sequence_id")
    }
    assert {
        row.sequence_id: (row.ids, row.lengths)
        for row in packing.assemble_sequences(packed_df).collect()
    } == expected_sequences
    packed_df.unpersist()


def test_packing_ignores_partitioning_and_preserves_extra_columns(spark):
    chunks_df = spark.range(3000).selectExpr(
        "id AS doc_id", "0 AS piece", "1 + id % 50 AS length", "'mine' AS pool"
    )
    baseline_df, repartitioned_df = (
        packing.place_pieces(df, SequenceCapacity(100), PoolPlan(5))
        for df in (chunks_df, chunks_df.repartition(7))
    )
    assert_same_rows(values(baseline_df), values(repartitioned_df))
    packed_pdf = baseline_df.toPandas()
    assert set(packed_pdf.pool) == {"mine"}
    assert_sequences_fit(packed_pdf, SequenceCapacity(100))


@pytest.mark.parametrize("doc_id", [7, None])
def test_rows_with_same_id_are_balanced_across_pools(
    spark, word_tokenizer, monkeypatch, doc_id
):
    monkeypatch.setattr(packing, "POOL_PIECES", 500)
    docs = documents(spark, [(doc_id, "one")] * 4000)
    capacity = SequenceCapacity(64)
    assert packing.plan_pools(docs, capacity) == PoolPlan(9, ids_differ=False)
    packed_pdf = packing.pack_documents(docs, word_tokenizer, capacity).toPandas()
    assert_sequences_fit(packed_pdf, capacity)
    assert len(packed_pdf) == 4000 and np.bincount(
        packed_pdf.sequence_id % 9
    ) == pytest.approx([4000 / 9] * 9, rel=0.2)


def test_best_fit_picks_sequence_with_least_weighted_remaining_capacity():
    # When the last chunk is placed, sequence 0 has the fewest free tokens and sequence 1 the fewest free document slots.
    lengths = np.array([8, 3, 3, 1])
    assert packing.pack_best_fit(lengths, SequenceCapacity(10, 3, weights=(1, 0, 0)))[
        0
    ].tolist() == [0, 1, 1, 0]
    assert packing.pack_best_fit(lengths, SequenceCapacity(10, 3, weights=(0, 1, 0)))[
        0
    ].tolist() == [0, 1, 1, 1]


def test_exceeding_any_limit_starts_new_sequence():
    lengths = np.array([4, 4])
    assert [
        array.tolist()
        for array in packing.pack_best_fit(lengths, SequenceCapacity(8, 2, 32))
    ] == [[0, 0], [0, 4]]
    for capacity in (
        SequenceCapacity(7, 2, 32),
        SequenceCapacity(8, 1, 32),
        SequenceCapacity(8, 2, 31),
    ):
        assert packing.pack_best_fit(lengths, capacity)[0].tolist() == [0, 1]


def test_rejects_invalid_capacity_and_oversized_chunks():
    with pytest.raises(ValueError, match="at least 1"):
        SequenceCapacity(documents=0)
    with pytest.raises(ValueError, match="fits into no sequence"):
        packing.pack_best_fit(np.array([9]), SequenceCapacity(8))


def test_empty_input_returns_no_rows(no_docs, word_tokenizer):
    assert (
        values(packing.pack_documents(no_docs, word_tokenizer, SequenceCapacity()))
        == []
    )
