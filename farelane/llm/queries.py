"""The corpus operators applied to whole tables: each query takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds ``documents.parquet`` (doc_id, text, lang), ``labels.parquet`` (doc_id, quality) and
``embeddings.parquet`` (vec_id, embedding). Tokenizer files are loaded from the directory set in ``TOKENIZER_DIR``.
Texts and token ids are reported as digests, so that two runs are cheap to compare. Each ``*_SQL`` constant is
the DuckDB SQL equivalent of the query above it.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm import (
    bpe,
    copies,
    embeddings,
    language,
    likelihood,
    packing,
    passages,
    quality,
    sharding,
    simhash,
)

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
SEQUENCE_CAPACITY = packing.SequenceCapacity(tokens=2048)
NUM_SHARDS = 8
QUALITY_THRESHOLD = 0.7


def read_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read an input Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def load_tokenizer(filename: str, tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load a tokenizer from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return bpe.Tokenizer(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
    )


def held_out() -> Column:
    """Flag the holdout set: the quarter of ids whose labels must be excluded from training. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text, returning its token count and digests of the token ids and the decoded text."""
    return bpe.round_trip(
        read_table(spark, data_dir), load_tokenizer(BYTE_VOCABULARY)
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    docs = read_table(spark, data_dir)
    pieces = packing.split_into_pieces(
        docs, load_tokenizer(WORD_VOCABULARY), SEQUENCE_CAPACITY
    )
    pieces_with_checksum = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.place_pieces(
        pieces_with_checksum,
        SEQUENCE_CAPACITY,
        packing.plan_pools(docs, SEQUENCE_CAPACITY),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout set."""
    docs = read_table(spark, data_dir)
    predictions = language.identify_languages(
        docs, language.fit_languages(docs.where(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out(), "lang_pred", "score", "bits_per_byte"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each document, the id retained from its group of exact duplicates and the group size."""
    duplicate_groups = copies.find_copies(read_table(spark, data_dir))
    return duplicate_groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(folded) AS text_sha256
FROM (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM documents
)
WINDOW copies AS (PARTITION BY folded)
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that repeat an earlier 20-word passage, and hash the remaining text."""
    normalized_text = F.trim(F.regexp_replace("kept_text", r"\s{2,}|[\t-\r]", " "))
    deduplicated_df = passages.find_repeated_passages(
        read_table(spark, data_dir), window=20
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), phrases AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead = 20 AS whole
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), repeats AS (
    SELECT *, whole AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS repeated FROM phrases
), judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's group and its number of neighbours with a cosine similarity of at least 0.95."""
    return embeddings.group_similar(
        read_table(spark, data_dir, "embeddings"),
        embeddings.SearchConfig(threshold=0.95),
    )


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a masked model trained on the full corpus."""
    docs = read_table(spark, data_dir)
    return likelihood.score_documents(
        docs, likelihood.fit_masked_model(docs, likelihood.TrainingConfig())
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and the shard it would be assigned if one more shard were added."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = read_table(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return sharding.add_shard(
        sharding.assign_shards(docs, NUM_SHARDS), NUM_SHARDS + 1, name="grown_shard"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality with a model trained without the holdout labels."""
    stats_df = quality.compute_document_statistics(read_table(spark, data_dir))
    model = quality.fit_quality(
        stats_df, read_table(spark, data_dir, "labels").where(~held_out())
    )
    predicted_label = (
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    )
    return quality.score_quality(stats_df, model).select(
        "doc_id", held_out(), "score", predicted_label
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and connected component, linking fingerprints within Hamming distance 2."""
    groups = simhash.group_near_duplicates(
        read_table(spark, data_dir), shingle=3, max_distance=2
    )
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
