"""Grouping near-duplicate documents by the Hamming distance of their SimHash fingerprints."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from farelane.llm.arrays import concat_ranges
from farelane.llm.frames import keep_documents, store, text_hashes
from farelane.llm.graph import find_connected_components
from farelane.llm.gray_index import link_similar_fingerprints
from farelane.llm.tasks import map_texts
from farelane.llm.words import Words
from farelane.operators.skew import salted_left_join

SEED = 42

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def fingerprint_documents(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Return ``doc_id``, the 64-bit SimHash ``fingerprint`` as a long, and ``text_hash`` for every row.

    Shingles are n-grams of ``shingle`` words, ASCII-lowercased and joined by spaces, including duplicates. A bit is
    set if it is set in the XXH64 of more than half of the shingles, so a tie gives 0. A text with fewer words is a
    single shingle, and a null text or one without words has fingerprint 0.
    """
    if shingle < 1:
        raise ValueError("a shingle has at least one word")
    schema = "fingerprint bigint, text_hash bigint"
    return map_texts(
        docs,
        lambda texts: [_compute_fingerprints(texts, shingle), text_hashes(texts)],
        schema,
    )


def group_near_duplicates(
    docs: DataFrame, shingle: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the ``fingerprint_documents`` columns plus ``component_id``, the smallest id in the connected component.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``; no such pair is missed.
    Identical fingerprints are indexed once, so a large group of duplicates costs no more than one document. Rows
    with the same id belong to the same component. Rows with a null id are never linked and get a null component.
    """
    fingerprints = store(fingerprint_documents(docs, shingle), "fingerprints")
    non_null_id_df = fingerprints.where("doc_id IS NOT NULL")
    nodes = store(
        non_null_id_df.groupBy("fingerprint").agg(
            F.expr("min(doc_id) node"), F.expr("count(*) copies")
        ),
        "points",
    )
    duplicate_groups = (
        nodes.join(
            find_connected_components(link_similar_fingerprints(nodes, max_distance)),
            "node",
            "left",
        )
        .where("root < node OR copies > 1")
        .selectExpr("fingerprint", "copies", "coalesce(root, node) AS root")
    )
    return (
        salted_left_join(
            non_null_id_df,
            store(duplicate_groups, "fingerprint-groups"),
            "fingerprint",
            "copies",
            "doc_id",
        )
        .unionByName(fingerprints.where("doc_id IS NULL"), allowMissingColumns=True)
        .selectExpr(
            "doc_id",
            "fingerprint",
            "text_hash",
            "coalesce(root, doc_id) AS component_id",
        )
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the rows with the smallest id in each component, with all their columns. Duplicate rows are kept once."""
    return keep_documents(
        docs,
        group_near_duplicates(docs, shingle, max_distance).where(
            "doc_id <=> component_id"
        ),
    )


def _compute_fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    words = Words(pc.ascii_lower(texts))
    shingle_sizes = np.minimum(words.counts, shingle)
    shingle_counts = np.where(shingle_sizes > 0, words.counts - shingle_sizes + 1, 0)
    row_ids = np.repeat(np.arange(len(texts)), shingle_counts)
    first_words = concat_ranges(words.bounds[:-1], shingle_counts)
    text_bytes = words.spaced.tobytes()
    starts = words.starts[first_words]
    ends = words.starts[first_words + shingle_sizes[row_ids]] - 1
    spans = zip(starts.tolist(), ends.tolist(), strict=True)
    hashes = np.array(
        [xxh64_intdigest(text_bytes[start:end], SEED) for start, end in spans], "<u8"
    )

    # Build a histogram per byte: this takes 8 passes, whereas counting each bit separately would take 64.
    bit_counts = [
        np.bincount(row_ids * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(2 * np.hstack(bit_counts) > shingle_counts[:, None], axis=1)
        .view("<i8")
        .ravel()
    )
