"""Test passage deduplication against a brute-force reference that stores every window in a set."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from farelane.llm import passages, queries, windows
from tests.llm.corpora import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    reference_passage_dedup,
    generate_random_text,
    split_words,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_shuffle_partition_sizes,
    values,
)


def assert_matches_brute_force(spark, texts, window):
    result_df = passages.find_repeated_passages(documents(spark, texts.items()), window)
    expected_words = reference_passage_dedup(texts, window)
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    assert rows_by_id.keys() == texts.keys()
    for doc_id, row in rows_by_id.items():
        words, removed_positions = split_words(texts[doc_id]), {
            pos for span in row.removed for pos in range(*span)
        }
        assert (
            split_words(row.kept_text)
            == expected_words[doc_id]
            == [word for pos, word in enumerate(words) if pos not in removed_positions]
        )
        assert (row.n_words, row.n_removed) == (len(words), len(removed_positions))


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.repeated_passages(spark, sample_dir),
        queries.REPEATED_PASSAGES_SQL,
        sample_dir,
    )


def test_handles_edge_case_texts_and_passages_near_window_size(spark):
    source = generate_random_text(100, 5).split()
    variants = [
        source,
        source[:19],
        source[30:50],
        source[:40] + ["changed"] + source[41:],
        ["lead", *source[7:61]],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *map(" ".join, variants),
        "\n\t".join(source),
        " ".join(source).upper(),
        EDGE_CASE_TEXTS[-1],
    ]
    assert_matches_brute_force(spark, dict(enumerate(texts)), 20)


@pytest.mark.parametrize("window", [1, 6])
def test_handles_small_vocabulary_across_many_shards(
    spark, monkeypatch, as_if_large, window
):
    monkeypatch.setattr(passages, "SHARD_BYTES", 500)
    monkeypatch.setattr(windows, "BUCKET_BYTES", 1000)
    rng = random.Random(window)
    doc_ids = rng.sample(range(-(2**61), 2**61), 150)
    texts = {
        doc_id: " ".join(rng.choices(["a", "aa", "é", "b"], k=rng.randrange(40)))
        for doc_id in doc_ids
    }
    assert_matches_brute_force(spark, texts, window)


def test_handles_passage_with_one_megabyte_word(spark):
    long_word = "xy" * 500_000
    assert_matches_brute_force(
        spark,
        {1: f"a {long_word} b c", 2: f"d a {long_word} b e", 3: f"a {long_word}z b c"},
        3,
    )


def test_handles_null_and_duplicate_ids(spark):
    first, second = sorted(
        ["p q r one", "p q r two"], key=lambda text: zlib.crc32(text.encode())
    )
    rows = [
        (None, "a b c d"),
        (9, "a b c"),
        (9, "a b c"),
        (4, first),
        (4, second),
        (None, None),
    ]
    result_df = passages.find_repeated_passages(documents(spark, rows), 3).select(
        "doc_id", "kept_text"
    )
    assert_same_rows(
        values(result_df),
        [
            (None, "d"),
            (9, "a b c"),
            (9, "a b c"),
            (4, first),
            (4, second[6:]),
            (None, ""),
        ],
    )


def test_duplicate_rows_do_not_skew_shuffle(spark, as_if_large):
    docs = spark.range(60_000, numPartitions=64).selectExpr(
        "least(id, 1) doc_id", "concat('a b c ', id > 0) text"
    )
    result_df = passages.find_repeated_passages(docs, 3).select("doc_id", "kept_text")
    largest_shuffle_sizes = max(get_shuffle_partition_sizes(result_df), key=sum)
    assert max(largest_shuffle_sizes) < sum(largest_shuffle_sizes) / 3
    assert sorted(values(result_df.groupBy(*result_df.columns).count())) == [
        (0, "a b c false", 1),
        (1, "true", 59_999),
    ]


def test_removal_preserves_whitespace_and_columns_and_drops_emptied_rows(spark):
    docs = documents(
        spark, [(1, " a b\tc\n"), (2, "x\n\na b c y  z"), (3, "a  b  c"), (4, " ")]
    )
    deduped_df = passages.remove_repeated_passages(docs, 3)
    assert deduped_df.columns == docs.columns
    expected = [(1, " a b\tc\n"), (2, "x\n\ny  z"), (4, " ")]
    assert_same_rows(
        values(deduped_df),
        [(*row, *["extra"] * len(CLASHING_NAMES)) for row in expected],
    )


def test_scan_removes_only_automaton_matches_after_source_occurrence(monkeypatch):
    monkeypatch.setattr(passages, "AUTOMATON_BYTES", 4)
    texts = ["a b x", "y a b c d ab", "e"]
    shard = pa.record_batch({"rank": [1, 2, 3], "text": texts, "row": texts})
    phrases = pa.record_batch(
        {"rank": [1, 0, 0, 5], "place": [0] * 4, "phrase": ["a b", "x y", "b e", "c d"]}
    )
    assert passages._scan_shard(shard, phrases, 2)[-1] == [b"a b x", b"y c d ab", b"e"]


def test_passage_in_every_document_does_not_skew_buckets():
    batches = pa.table({"rank": range(10_000), "text": ["a b"] * 10_000}).to_batches(50)
    bucket_sizes = np.zeros(16)
    for buckets, counts, _ in windows._bucket_windows(batches, 2, 16):
        np.add.at(bucket_sizes, buckets, counts)
    assert bucket_sizes.max() < bucket_sizes.sum() / 6


def test_empty_input_returns_no_rows(no_docs):
    assert values(passages.find_repeated_passages(no_docs)) == []
