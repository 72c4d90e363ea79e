"""Passage-level deduplication using Aho-Corasick automata.

1. Hash word windows to find the repeated ones and their earlier occurrences.
2. Extract enough of those earlier windows from their documents, as phrases, to cover every duplicate.
3. Partition documents into shards. Each shard compiles the phrases its documents need into automata.
4. Scan every document with its shard's automata. Only exact word-for-word matches are removed.

A shard receives each phrase once regardless of how often it occurs, and no task needs all phrases in the corpus.
"""

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelane.llm.arrays import owners, sum_segments
from farelane.llm.frames import pack_columns, store
from farelane.llm.tasks import (
    Columns,
    make_batch_builder,
    compute_corpus_size,
    to_record_batch,
    sanitized_text,
)
from farelane.llm.windows import link_windows
from farelane.llm.words import SPACE, WORD_PATTERN, Words
from farelane.operators.running import add_row_numbers
from farelane.operators.skew import salted_left_join

SHARD_BYTES = 2 * 2**20
# An automaton uses about 80 bytes of memory per byte of phrase text.
AUTOMATON_BYTES = 2**20

_LONG_WORD_BYTES = 128
_REPEATS_SCHEMA = "n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>, kept_text string"


def find_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word spans and ``kept_text`` for every row.

    A word is removed if it is part of a run of ``window`` words that also starts earlier, either in a document with
    a smaller id or in the same document. The remaining text keeps its formatting. Null texts have no words, and
    texts shorter than the window are left unchanged.

    Null ids sort last. Different texts with the same id are ordered by CRC-32, then SHA-256. Duplicate rows are
    scanned once as a single document: they get the same result and are not deduplicated against each other.
    """
    return _scan(
        docs, window, F.struct(F.col("doc_id").cast("long").alias("doc_id"))
    ).select("row.*", "found.*")


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Deduplicate ``text`` as in ``find_repeated_passages``, keeping all columns. Drop rows that lose every word."""
    scanned_df = _scan(docs, window, pack_columns(docs, "text")).where(
        "found.n_removed = 0 OR found.n_removed < found.n_words"
    )
    output_columns = (
        F.col("found.kept_text") if name.lower() == "text" else F.col("row")[name]
        for name in docs.columns
    )
    return scanned_df.select(*output_columns).toDF(*docs.columns)


def _scan(docs: DataFrame, window: int, passthrough: Column) -> DataFrame:
    """Scan for repeated passages, returning the ``passthrough`` struct as ``row`` and the results as ``found``."""
    if window < 1:
        raise ValueError("a window has at least one word")
    corpus_size = compute_corpus_size(docs)
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    texts = docs.select(rank.alias("rank"), sanitized_text(), passthrough.alias("row"))
    if corpus_size.ids_differ:
        return _scan_distinct(texts, window, corpus_size.text_bytes)

    # Re-rank the distinct documents, then use a salted join to propagate their results to duplicate rows.
    doc_key = F.struct(
        "rank", F.crc32("text").alias("checksum"), F.sha2("text", 256).alias("digest")
    )
    keyed_df = texts.withColumn("name", doc_key)
    numbered_df = add_row_numbers(keyed_df.groupBy("name", "text").count(), ["name"])
    distinct_df = numbered_df.select(
        F.col("row_no").alias("rank"), "text", F.struct("name", "count").alias("row")
    )
    results_df = store(
        _scan_distinct(distinct_df, window, corpus_size.text_bytes).select(
            "row.*", "found"
        ),
        "findings",
    )
    return salted_left_join(
        keyed_df.select("name", "row"), results_df, "name", "count"
    ).select("row", "found")


def _scan_distinct(texts: DataFrame, window: int, size: int) -> DataFrame:
    """Like ``_scan``, for texts that each have a unique ``rank`` and total at most ``size`` bytes."""
    shard = F.pmod(F.xxhash64("rank"), F.lit(size // SHARD_BYTES + 1)).alias("shard")

    links = link_windows(texts.drop("row"), window, size)
    shard_sources = store(links.select(shard, "source").distinct(), "phrases-needed")
    phrases = store(
        _extract_phrases(
            texts,
            shard_sources.groupBy("source").agg(F.count("*").alias("shards")),
            window,
        ),
        "phrases",
    )
    phrases_by_shard = salted_left_join(
        shard_sources, phrases, "source", "shards", "shard"
    ).select("shard", "source.*", "phrase")

    result_schema = StructType.fromDDL(_REPEATS_SCHEMA)
    schema = StructType([texts.schema["row"], *result_schema])
    build_batch = make_batch_builder(schema)

    def scan_cogroup(shard_texts, shard_phrases):
        return pa.table(
            build_batch(
                _scan_shard(
                    to_record_batch(shard_texts), to_record_batch(shard_phrases), window
                )
            )
        )

    scanned_df = (
        texts.select("*", shard)
        .groupBy("shard")
        .cogroup(phrases_by_shard.groupBy("shard"))
        .applyInArrow(scan_cogroup, schema)
    )
    return scanned_df.select("row", F.struct(*result_schema.names).alias("found"))


def _extract_phrases(texts: DataFrame, sources: DataFrame, window: int) -> DataFrame:
    """Add the ``phrase`` starting at each ``source`` position. Each document is split into words only once."""
    by_document = sources.groupBy(F.col("source.rank").alias("rank"))
    source_lists = by_document.agg(
        F.collect_list(F.struct(*sources.columns)).alias("wanted")
    )
    start = F.col("source.place").cast("int")
    return (
        texts.join(source_lists, "rank")
        .select(
            F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0).alias("words"),
            "wanted",
        )
        .select("words", F.inline("wanted"))
        .select(
            *sources.columns,
            F.array_join(F.slice("words", start + 1, window), " ").alias("phrase"),
        )
    )


def _scan_shard(texts: pa.RecordBatch, phrases: pa.RecordBatch, window: int) -> Columns:
    words = Words(texts["text"])
    removal_mask = _build_removal_mask(words, texts, phrases, window)
    removed_counts = sum_segments(removal_mask, words.bounds).astype(np.int64)
    spans = [[] for _ in removed_counts]
    kept_texts = texts["text"].cast(pa.large_binary()).to_pylist()
    for row in np.flatnonzero(removed_counts):
        span_bounds = np.flatnonzero(
            np.diff(
                removal_mask[words.bounds[row] : words.bounds[row + 1]],
                prepend=0,
                append=0,
            )
        )
        spans[row] = list(map(tuple, span_bounds.reshape(-1, 2).tolist()))
        offsets = [
            0,
            *np.append(words.byte_offsets(row), len(kept_texts[row]))[span_bounds],
            None,
        ]
        kept_texts[row] = b"".join(
            kept_texts[row][start:end]
            for start, end in zip(offsets[::2], offsets[1::2], strict=True)
        )
    return [texts["row"], words.counts, removed_counts, spans, kept_texts]


def _build_removal_mask(
    words: Words, texts: pa.RecordBatch, phrases: pa.RecordBatch, window: int
) -> np.ndarray:
    """Return a mask of the words covered by a phrase match that starts after the phrase's source position."""
    word_to_row = owners(words.bounds)
    coverage_deltas = np.zeros(len(word_to_row) + 1, np.int64)
    phrases = phrases.sort_by([("rank", "ascending"), ("place", "ascending")])
    haystack, *patterns = _serialize_for_matching(words, phrases["phrase"])
    space_offsets = np.flatnonzero(np.frombuffer(haystack, np.uint8) == SPACE)
    for automaton in _build_automata(patterns):
        end_offsets, phrase_indices = np.fromiter(
            automaton.iter(haystack.decode("latin-1")), np.dtype((np.int64, 2))
        ).T
        window_starts = np.searchsorted(space_offsets, end_offsets) - window
        rows = word_to_row[window_starts]
        rank = texts["rank"].to_numpy()[rows]
        source_rank = phrases["rank"].to_numpy()[phrase_indices]
        position = window_starts - words.bounds[rows]
        after_source = (rank > source_rank) | (
            (rank == source_rank)
            & (position > phrases["place"].to_numpy()[phrase_indices])
        )
        window_starts = window_starts[
            after_source & (window_starts + window <= words.bounds[rows + 1])
        ]
        coverage_deltas[window_starts] += 1
        coverage_deltas[window_starts + window] -= 1
    return np.cumsum(coverage_deltas[:-1]) > 0


def _serialize_for_matching(words: Words, phrases: pa.Array) -> list[bytes]:
    """Return all words as one byte string, followed by each phrase, with a space on both sides of every word.

    Very long words are replaced with numeric ids, because freeing a very deep automaton overflows the stack.
    """
    serialized = [
        b" " + words.spaced.tobytes(),
        *(b" %s " % phrase for phrase in phrases.cast(pa.binary()).to_pylist()),
    ]
    if np.diff(words.starts).max(initial=0) <= _LONG_WORD_BYTES:
        return serialized
    long_word_re = re.compile(b" [^ ]{%d,}" % _LONG_WORD_BYTES)
    word_ids = {}
    return [
        long_word_re.sub(
            lambda match: b" \n%d" % word_ids.setdefault(match[0], len(word_ids)), text
        )
        for text in serialized
    ]


def _build_automata(patterns: list[bytes]) -> Iterator[ahocorasick.Automaton]:
    """Yield size-bounded automata that together match all patterns. Each maps a pattern to its first index."""
    automaton_ids = np.cumsum([len(pattern) for pattern in patterns]) // AUTOMATON_BYTES
    for automaton_id in np.unique(automaton_ids):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for index in np.flatnonzero(automaton_ids == automaton_id).tolist():
            if (pattern := patterns[index].decode("latin-1")) not in automaton:
                automaton.add_word(pattern, index)
        automaton.make_automaton()
        yield automaton
