"""Test the cuckoo filter against a dict, and exact deduplication against SQL and hand-computed results."""

import hashlib
import random

import pyarrow as pa
from pyspark.sql import functions as F

from farelane.llm import copies, queries
from farelane.llm.cuckoo import CuckooIndex, Entry
from tests.llm.corpora import CLASHING_NAMES, EDGE_CASE_TEXTS, documents
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_shuffle_partition_sizes,
    values,
)


def make_entry(number):
    content = str(number).encode()
    return Entry(hashlib.sha256(content).digest(), content, number)


def test_cuckoo_index_matches_dict_across_inserts_deletes_and_resizes():
    index = CuckooIndex(bucket_bits=1)
    expected = {}
    rng = random.Random(3)
    for _ in range(20_000):
        entry = make_entry(rng.randrange(4000))
        assert index.find(entry.digest, entry.content) is expected.get(entry.content)
        if entry.content in expected:
            index.delete(expected.pop(entry.content))
        else:
            index.insert(expected.setdefault(entry.content, entry))
    assert set(index) == set(expected.values())
    assert len(expected) <= index.capacity <= 4 * len(expected)


def test_digest_collision_is_not_a_match():
    index, first = CuckooIndex(), make_entry(1)
    second = Entry(first.digest, b"same digest, other content")
    index.insert(first)
    assert index.find(second.digest, second.content) is None
    index.insert(second)
    index.delete(first)
    assert (
        index.find(first.digest, first.content),
        index.find(second.digest, second.content),
    ) == (None, second)


def test_entries_are_evicted_as_input_is_consumed(monkeypatch):
    monkeypatch.setattr(copies, "BATCH_BYTES", 40)
    texts = [text for number in range(50) for text in ("hot!", f"{number % 20:04}")]
    batches = list(
        copies._deduplicate_input_batches(
            [pa.record_batch({"doc_id": range(100), "text": texts})]
        )
    )
    entries = sorted(entry for batch in batches for entry in zip(*batch, strict=True))
    assert max(len(batch[0]) for batch in batches) <= 10
    assert [entry[1:3] for entry in entries if entry[3] == b"hot!"] == [(98, 50)]

    shuffled = pa.record_batch(
        list(zip(*entries, strict=True)), names=["digest", "keep_id", "copies", "text"]
    )
    groups = [
        group
        for batch in copies._deduplicate_ranges([shuffled])
        for group in zip(*batch[1:], strict=True)
    ]
    assert sorted(groups) == sorted(
        (99 - texts[::-1].index(text), texts.count(text)) for text in set(texts)
    )


def test_exact_duplicates_match_sql_on_sample_data(spark, sample_dir):
    assert_matches_sql(
        queries.exact_duplicates(spark, sample_dir),
        queries.EXACT_DUPLICATES_SQL,
        sample_dir,
    )


def test_matching_ignores_only_ascii_case(spark):
    long_text = EDGE_CASE_TEXTS[-1]
    texts = [
        None,
        "",
        " ",
        "École A",
        "École a",
        "école a",
        long_text,
        long_text.upper(),
        long_text + ".",
    ]
    result = (
        copies.find_copies(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.keep_id for row in result] == [1, 1, 2, 4, 4, 5, 7, 7, 8]
    assert [row.group_size for row in result] == [2, 2, 1, 2, 2, 1, 2, 2, 1]
    assert all(row.kept == (row.doc_id == row.keep_id) for row in result)


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "a"),
        (-5, "A"),
        (None, "b"),
        (None, "B"),
        (7, "c"),
        (7, "c"),
        (7, "C"),
        (7, "d"),
        (8, "d"),
    ]
    docs = documents(spark, rows)
    expected = [
        (None, -5, 2, False),
        (-5, -5, 2, True),
        (7, 8, 2, False),
        (8, 8, 2, True),
    ]
    expected += [(None, None, 2, True)] * 2 + [(7, 7, 3, True)] * 3
    assert_same_rows([row[:4] for row in copies.find_copies(docs).collect()], expected)

    deduplicated = copies.drop_copies(docs)
    assert deduplicated.columns == docs.columns
    extra_values = ["extra"] * len(CLASHING_NAMES)
    expected = [
        (doc_id, text, *extra_values)
        for doc_id, text in [(-5, "a"), (None, "b"), (7, "c"), (8, "d")]
    ]
    assert_same_rows(values(deduplicated.withColumn("text", F.lower("text"))), expected)


def test_large_duplicate_group_does_not_skew_partitions(spark, as_if_large):
    docs = spark.range(60_000, numPartitions=4).selectExpr(
        "id AS doc_id", "if(id % 3 > 0, 'hot', string(id)) AS text"
    )
    result = copies.find_copies(docs)
    assert result.where("keep_id = 59999 AND group_size = 40000").count() == 40_000
    largest_shuffle_sizes = max(get_shuffle_partition_sizes(result), key=sum)
    assert max(largest_shuffle_sizes) < sum(largest_shuffle_sizes) / 6


def test_empty_input_returns_no_rows(no_docs):
    assert values(copies.find_copies(no_docs)) == []
