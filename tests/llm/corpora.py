"""Small test corpora and single-machine reference implementations of the operators.

All texts here are synthetic, including the malformed ones.
"""

import random
import re
from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from farelane.sources.literals import create_literal_df

# Column names that collide with the operators' output or intermediate columns, or that require quoting.
CLASHING_NAMES = [
    *(
        "row",
        "name",
        "place",
        "rank",
        "key",
        "pool",
        "shard",
        "slot",
        "score",
        "ids",
        "digest",
        "fingerprint",
    ),
    *(
        "kept",
        "found",
        "length",
        "order",
        "label",
        "statistics",
        "copies",
        "_salt",
        "_block",
        "a.b",
        "c`d",
    ),
]


def generate_random_text(
    word_count: int, seed: int, alphabet: str = "abcdefghijklm"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(word_count)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "One",
    "two words",
    "12345 ?!",
    "École école ΟΔΟΣ İstanbul e\N{COMBINING ACUTE ACCENT} 中文 😀 no\N{NO-BREAK SPACE}break",
    "it's <|endoftext|> nul\x00byte\x1cunit",
    "x" * 30_000,
    "again " * 3_000,
    generate_random_text(60_000, seed=0),
]


def documents(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to check that operators handle name collisions."""
    df = create_literal_df(spark, rows, schema).repartition(3)
    return df.select("*", *(F.lit("extra").alias(name) for name in CLASHING_NAMES))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def fold_case(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def reference_fingerprint(text: str | None, shingle_size: int = 3) -> int:
    words = split_words(fold_case(text))
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else []
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + shingle_size]), 42)
        for start in starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes), strict=True)
    return int(
        "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns) or "0",
        2,
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_simhash_groups(
    fingerprints: dict[int, int], max_distance: int = 2
) -> dict[int, int]:
    similar_pairs = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return reference_connected_components(fingerprints, similar_pairs)


def reference_passage_dedup(
    texts: dict[int, str | None], window_size: int = 20
) -> dict[int, list[str]]:
    seen_ngrams, retained_words = set(), {}
    for doc_id, text in sorted(texts.items()):
        words, duplicate_positions = split_words(text), set()
        for start in range(len(words) - window_size + 1):
            ngram = tuple(words[start : start + window_size])
            if ngram in seen_ngrams:
                duplicate_positions.update(range(start, start + window_size))
            seen_ngrams.add(ngram)
        retained_words[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in duplicate_positions
        ]
    return retained_words
