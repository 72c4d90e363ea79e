"""Pipeline from raw documents to packed training sequences. Each stage consumes the previous stage's full output.

spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm import copies, language, packing, passages, simhash
from farelane.llm.queries import (
    SEQUENCE_CAPACITY,
    WORD_VOCABULARY,
    load_tokenizer,
    read_table,
)
from farelane.session import get_or_create_session
from farelane.sources.scratch import new_folder, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the ``lang`` labels and drop documents that match no known language.

    Null texts and texts without letters are dropped. Documents with a null ``lang`` are classified like any other.
    If no document is labeled, there is no training data, so every text containing a letter is kept.
    """
    model = language.fit_languages(docs)
    return (
        language.filter_by_language(docs, model)
        if model.trees
        else docs.where(F.col("text").rlike(r"\p{L}"))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the row with the largest id. Null is treated as empty."""
    return copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster linked by SimHash Hamming distance <= 2. Rows with a null id are kept."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 20-word span that duplicates an earlier one, and recompute ``n_chars``.

    Documents that lose all their words are dropped, and null texts become empty strings.
    """
    deduped_df = passages.remove_repeated_passages(docs, window=20)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token ids, their checksum, and its position in a training sequence."""
    packed_df = packing.pack_documents(
        docs, load_tokenizer(WORD_VOCABULARY), SEQUENCE_CAPACITY
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in ``sf_dir``.

    Each result is stored under ``spark.checkpoint.dir``, and the stage's working tables are then removed.
    """
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        stage_dir = new_folder(spark, name)
        with scratch_scope(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(stage_dir)
        docs = spark.read.schema(result.schema).parquet(stage_dir)
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline and write one row per training sequence to a new Parquet folder."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("out_folder")
    args = parser.parse_args(argv)
    spark = get_or_create_session()
    with scratch_scope(spark):
        packing.assemble_sequences(run(spark, args.data_dir)).write.parquet(
            args.out_folder
        )


if __name__ == "__main__":
    main()
