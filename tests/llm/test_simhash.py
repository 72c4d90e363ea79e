"""Test SimHash fingerprints against a bit-by-bit reference, and groups against brute-force pairwise comparison."""

import random

import numpy as np
import pytest

from farelane.llm import gray_index, queries, simhash
from farelane.sources.literals import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    reference_connected_components,
    reference_fingerprint,
    reference_simhash_groups,
    generate_random_text,
)
from tests.support import assert_same_rows, values


def generate_clustered_fingerprints(count, seed):
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(count // 4))]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    return np.array(sorted(set(fingerprints)), np.uint64)


@pytest.mark.parametrize("sizes", [(1, 1), (1, 700), (512, 513), (900, 3)])
@pytest.mark.parametrize("max_distance", [0, 2, 5])
def test_find_close_pairs_matches_brute_force_hamming_search(sizes, max_distance):
    fingerprints = generate_clustered_fingerprints(1000, 1)
    left = fingerprints[: sizes[0]]
    right = fingerprints[: sizes[1]]
    actual = np.hstack(
        [
            np.stack(pairs)
            for pairs in gray_index.find_close_pairs(left, right, max_distance)
        ]
    )
    assert (
        sorted(actual.T.tolist())
        == np.argwhere(np.bitwise_count(left[:, None] ^ right) <= max_distance).tolist()
    )


def test_links_preserve_connectivity_across_many_blocks(spark, as_if_large):
    fingerprints = np.random.default_rng(0).permutation(
        generate_clustered_fingerprints(1500, 2)
    )
    fingerprints_df = create_literal_df(
        spark,
        enumerate(fingerprints.view(np.int64).tolist()),
        "node bigint, fingerprint bigint",
    )
    edges = values(
        gray_index.link_similar_fingerprints(fingerprints_df, 2, block_size=5)
    )
    assert reference_connected_components(
        range(len(fingerprints)), edges
    ) == reference_simhash_groups(dict(enumerate(fingerprints.tolist())))


def test_sample_groups_match_brute_force(spark, sample_dir, sample_docs):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in sample_docs.text.items()
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in reference_simhash_groups(fingerprints).items()
    ]
    assert_same_rows(values(queries.simhash_groups(spark, sample_dir)), expected)


@pytest.mark.parametrize("shingle", [1, 3])
def test_fingerprints_match_reference_for_edge_case_texts_and_tied_bits(spark, shingle):
    texts = [*EDGE_CASE_TEXTS, "two shingles tie here", "A  B\tC\nD E"]
    actual = (
        simhash.fingerprint_documents(documents(spark, enumerate(texts)), shingle)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.fingerprint % 2**64 for row in actual] == [
        reference_fingerprint(text, shingle) for text in texts
    ]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    long_text = EDGE_CASE_TEXTS[-1]
    rows = [
        (5, long_text),
        (3, long_text + " end"),
        (3, long_text + " end"),
        (7, None),
        (8, " "),
        (9, generate_random_text(50, 1)),
        (None, long_text),
    ]
    docs = documents(spark, rows)
    groups_df = simhash.group_near_duplicates(docs).select("doc_id", "component_id")
    assert_same_rows(
        values(groups_df),
        [(5, 3), (3, 3), (3, 3), (7, 7), (8, 7), (9, 9), (None, None)],
    )
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        values(deduped_df.select("doc_id", "text")), [rows[i] for i in (1, 3, 5, 6)]
    )


def test_empty_input_returns_no_rows(no_docs):
    assert values(simhash.group_near_duplicates(no_docs)) == []
