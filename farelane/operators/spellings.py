"""Normalize company and payment type labels so that reports and models group spelling variants together."""

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelane.operators.snapshot import Snapshot
from farelane.sources.month_table import MonthTable, count_rows_per_month

LABEL_COLUMNS = ("company", "payment_type")


def save_label_mapping(trips: DataFrame, mapping_path: str) -> DataFrame:
    """Write the label mapping, with ``trip_count``, ``months`` and ``unified_label``, to a new path and return it.

    Labels in a column are equivalent if they differ only in case, Unicode composition, or leading, trailing or
    repeated spaces. The most frequent one becomes the canonical label, with ties broken by code point order.
    """

    @F.pandas_udf("string")
    def normalize_labels(labels: pd.Series) -> pd.Series:
        """Normalize labels in Python, as Spark lacks Unicode normalization. Only distinct labels leave the JVM."""
        return labels.map(
            lambda label: " ".join(
                filter(None, unicodedata.normalize("NFC", label).lower().split(" "))
            )
        )

    by_label = _unpivot_labels(trips, "month").groupBy("column_name", "label")
    label_counts = by_label.agg(
        F.count("*").alias("trip_count"), F.collect_set("month").alias("months")
    )
    frequency_window = Window.partitionBy("column_name", "name").orderBy(
        F.desc("trip_count"), "label"
    )
    normalized = label_counts.withColumn("name", normalize_labels("label"))
    mapping = normalized.select(
        *label_counts.columns,
        F.first("label").over(frequency_window).alias("unified_label"),
    )
    mapping.write.parquet(mapping_path)
    return trips.sparkSession.read.schema(mapping.schema).parquet(mapping_path)


def apply_label_mapping(trips: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace labels with their canonical form. Nulls and unmapped labels are left unchanged."""
    variants = Snapshot.take(
        _filter_variants(mapping).select("column_name", "label", "unified_label")
    )
    result = trips
    for name in LABEL_COLUMNS:
        lookup = (
            variants.where(F.col("column_name") == name)
            .select("label", "unified_label")
            .named(name, "_unified")
        )
        result = (
            lookup.attach_to(result, name, how="left")
            .withColumn(name, F.coalesce("_unified", name))
            .drop("_unified")
        )
    return result.select(*trips.columns)


def normalize_table_labels(table: MonthTable, mapping_path: str) -> DataFrame:
    """Normalize a stored table's labels and return the mapping. Only month partitions with variants are rewritten."""
    mapping = save_label_mapping(table.recover().read(), mapping_path)
    if affected_months := count_rows_per_month(
        _filter_variants(mapping).select(F.explode("months").alias("month"))
    ):
        table.replace(apply_label_mapping(table.read(affected_months), mapping))
    return mapping


def build_label_report(mapping: DataFrame, normalized_trips: DataFrame) -> DataFrame:
    """Return each label in the mapping with the trip count and total fare of its canonical label."""
    by_label = _unpivot_labels(normalized_trips, "fare").groupBy(
        "column_name", F.col("label").alias("unified_label")
    )
    totals = by_label.agg(
        F.count("*").alias("unified_trips"), F.sum("fare").alias("unified_fare")
    )
    columns = (
        "column_name",
        "label",
        "trip_count",
        "unified_label",
        "unified_trips",
        "unified_fare",
    )
    return mapping.join(totals, ["column_name", "unified_label"]).select(*columns)


def _unpivot_labels(trips: DataFrame, id_col: str) -> DataFrame:
    return trips.unpivot(id_col, list(LABEL_COLUMNS), "column_name", "label").where(
        "label IS NOT NULL"
    )


def _filter_variants(mapping: DataFrame) -> DataFrame:
    return mapping.where("label <> unified_label")
