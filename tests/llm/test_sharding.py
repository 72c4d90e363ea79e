"""Test that shards are balanced, slots are contiguous, and adding shards moves rows only to the new shards."""

import zlib

import numpy as np
import pandas as pd
import pytest

from farelane.llm import queries, sharding
from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from tests.support import assert_same_rows, get_shuffle_partition_sizes, values


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(assignments):
    assert all(
        sorted(rows.slot) == list(range(len(rows)))
        for _, rows in assignments.groupby("shard")
    )


@pytest.mark.parametrize("shards", [1, 8, 1000, 2**31 - 1])
def test_jump_hash_matches_published_algorithm(shards):
    keys = np.random.default_rng(0).integers(2**64, size=2000, dtype=np.uint64)
    assert sharding.jump_hash(keys, shards).tolist() == [
        reference_jump_hash(key, shards) for key in keys.tolist()
    ]


def test_sample_is_balanced_across_shards(spark, sample_dir, sample_docs):
    assignments = queries.shard_assignments(spark, sample_dir).toPandas()
    texts = sample_docs.text.str.encode("utf-8").items()
    assert_same_rows(
        assignments.iloc[:, :3].values.tolist(),
        [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts],
    )
    assert_contiguous_slots(assignments)
    assert np.bincount(assignments.shard) == pytest.approx(
        [len(assignments) / 8] * 8, rel=0.3
    )
    assert set(
        assignments.grown_shard[assignments.grown_shard != assignments.shard]
    ) == {8}


def test_adding_shards_moves_only_proportional_fraction_of_rows(spark):
    moves = sharding.find_rows_to_move(
        spark.range(50_000).toDF("doc_id"), 8, 10
    ).toPandas()
    assert set(moves.new_shard) == {8, 9} and len(moves) == pytest.approx(
        10_000, rel=0.03
    )


def test_assignment_depends_only_on_key_value(spark):
    bigint_df = spark.range(500).toDF("doc_id")
    int_df = spark.range(500).selectExpr("int(id) AS doc_id").repartition(7)
    assert_same_rows(
        *(values(sharding.assign_shards(docs, 4)) for docs in (bigint_df, int_df))
    )


def test_assigns_slots_to_edge_case_rows_and_preserves_columns(spark):
    docs = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, "a"), (None, "b"), (3, "one")]
    )
    sharded_df = sharding.assign_shards(docs, 3)
    assert_same_rows(*(values(df.drop("shard", "slot")) for df in (sharded_df, docs)))
    assert_contiguous_slots(sharded_df.toPandas())
    assert (
        sharded_df.select("doc_id", "shard").distinct().count()
        == len(EDGE_CASE_TEXTS) + 1
    )


def test_hot_key_does_not_skew_slot_assignment(spark, as_if_large):
    docs = spark.range(200_000).selectExpr("id AS doc_id", "'hot' AS source")
    largest_shuffle_sizes = max(
        get_shuffle_partition_sizes(
            sharding.assign_shards(docs, 8, key="source").where("slot = 5")
        ),
        key=sum,
    )
    assert max(largest_shuffle_sizes) < sum(largest_shuffle_sizes) / 6


def test_shard_files_are_written_in_slot_order(spark, as_if_large, tmp_path):
    sharding.write_shards(
        sharding.assign_shards(spark.range(600).toDF("doc_id"), 2),
        str(tmp_path / "out"),
    )
    for shard in (0, 1):
        slots = pd.concat(
            map(
                pd.read_parquet,
                sorted((tmp_path / f"out/shard={shard}").glob("part-*")),
            )
        ).slot
        assert list(slots) == list(range(len(slots))) and len(slots) > 200


def test_handles_empty_input_and_rejects_zero_shards(no_docs):
    assert values(sharding.assign_shards(no_docs, 8)) == []
    with pytest.raises(ValueError, match="number of shards"):
        sharding.assign_shards(no_docs, 0)
