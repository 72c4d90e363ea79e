"""Test that rows with null or duplicate IDs remain distinguishable and do not cause partition skew."""

import zlib

import pytest

from farelane.llm import (
    copies,
    embeddings,
    language,
    likelihood,
    passages,
    sharding,
    simhash,
)
from tests.llm.corpora import documents, generate_random_text
from tests.support import assert_same_rows, get_shuffle_partition_sizes, values

# Two words with the same CRC-32. They still collide when the same suffix is appended to both.
CRC32_COLLISION_PAIR = "plumless", "buckeroo"
ROWS, REPEATS = 30_000, 10_000


@pytest.fixture(params=["-1", "null"])
def crowded_docs(spark, request, tmp_path):
    """Return a Parquet-backed DataFrame in which a third of the rows are identical."""
    ids_df = spark.range(ROWS, numPartitions=8).selectExpr(
        f"if(id % 3 = 0, {request.param}, id) AS doc_id"
    )
    ids_df.selectExpr(
        "doc_id", "sha2(string(ifnull(doc_id, -1)), 512) AS text"
    ).write.parquet(str(tmp_path / "docs"))
    return spark.read.parquet(str(tmp_path / "docs"))


def spy_on_first_arg(monkeypatch, module, func_name):
    """Patch a function in the module and return a list that records the first argument of each call."""
    captured_args = []
    original_func = getattr(module, func_name)

    def spy(first_arg, *args):
        captured_args.append(first_arg)
        return original_func(first_arg, *args)

    monkeypatch.setattr(module, func_name, spy)
    return captured_args


def count_shuffled_text_rows(df):
    """Run the query and count the records written by shuffles that include the text column."""

    def iter_shuffle_counts(node):
        if (
            node.nodeName() == "Exchange"
            and "text:string" in node.schema().catalogString()
        ):
            yield node.metrics().apply("shuffleRecordsWritten").value()
        children = [node.children().apply(i) for i in range(node.children().size())]
        for child in (
            [node.plan()] if node.nodeName().endswith("QueryStage") else children
        ):
            yield from iter_shuffle_counts(child)

    df.toArrow()
    return sum(
        iter_shuffle_counts(df._jdf.queryExecution().executedPlan().executedPlan())
    )


@pytest.mark.parametrize("drop", [copies.drop_copies, simhash.drop_near_duplicates])
def test_dedup_keeps_distinct_texts_with_colliding_checksums(spark, drop):
    assert len({zlib.crc32(word.encode()) for word in CRC32_COLLISION_PAIR}) == 1
    rows = [(None, word) for word in CRC32_COLLISION_PAIR]
    assert_same_rows(
        values(drop(documents(spark, rows)).select("doc_id", "text")), rows
    )


def test_passage_dedup_distinguishes_texts_with_colliding_checksums(spark):
    texts = [f"{word} {generate_random_text(19, 1)}" for word in CRC32_COLLISION_PAIR]
    result_df = passages.find_repeated_passages(
        documents(spark, [(1, texts[0]), (1, texts[1]), (2, texts[0]), (3, texts[1])])
    )
    assert_same_rows(
        values(result_df.select("doc_id", "n_removed")),
        [(1, 0), (1, 0), (2, 20), (3, 20)],
    )


def test_duplicate_rows_are_dropped_before_text_shuffle(crowded_docs, as_if_large):
    deduped_df = copies.drop_copies(crowded_docs)
    assert deduped_df.count() == ROWS - REPEATS + 1
    assert ROWS - REPEATS < count_shuffled_text_rows(deduped_df) < ROWS - REPEATS + 100


def test_duplicate_rows_get_scattered_slots_within_their_shard(crowded_docs):
    assignments = sharding.assign_shards(crowded_docs, 2).toPandas().fillna(-1)
    assert all(
        sorted(rows.slot) == list(range(len(rows)))
        for _, rows in assignments.groupby("shard")
    )
    duplicates = assignments[assignments.doc_id == -1]
    assert (len(assignments), len(duplicates), duplicates.shard.nunique()) == (
        ROWS,
        REPEATS,
        1,
    )
    assert (duplicates.slot.sort_values().diff() > 1).sum() > REPEATS / 4


def test_language_sample_respects_size_limit_when_all_ids_are_null(spark, monkeypatch):
    sample_dfs = spy_on_first_arg(monkeypatch, language, "map_batches")
    docs = spark.range(ROWS).selectExpr(
        "bigint(null) AS doc_id", "md5(string(id)) AS text", "'aa' AS lang"
    )
    language.fit_languages(docs, sample_bytes=1000 * 32)
    assert 900 <= sample_dfs[0].count() <= 1000


def test_duplicate_rows_are_balanced_across_training_tasks(crowded_docs, monkeypatch):
    round_dfs = spy_on_first_arg(monkeypatch, likelihood, "map_groups")
    config = likelihood.TrainingConfig(
        vocabulary=16, mask_share=1.0, rounds=1, task_examples=ROWS // 10
    )
    likelihood.fit_masked_model(crowded_docs, config)
    task_sizes = [size for _, size in values(round_dfs[0].groupBy("task").count())]
    assert sum(task_sizes) == ROWS and max(task_sizes) < 1.1 * config.task_examples


def group_vectors(rows):
    return embeddings.group_similar(rows, embeddings.SearchConfig())


@pytest.mark.parametrize(
    "group", [copies.find_copies, simhash.group_near_duplicates, group_vectors]
)
def test_duplicate_rows_do_not_skew_group_assignment(spark, as_if_large, group):
    ids_df = spark.range(ROWS, numPartitions=16).selectExpr("least(id, 1) AS doc_id")
    docs = ids_df.selectExpr(
        "doc_id",
        "string(doc_id) AS text",
        "doc_id AS vec_id",
        "array(1D, doc_id) AS embedding",
    )
    largest_shuffle_sizes = max(
        get_shuffle_partition_sizes(group(docs), "_id"), key=sum
    )
    assert max(largest_shuffle_sizes) < sum(largest_shuffle_sizes) / 2
