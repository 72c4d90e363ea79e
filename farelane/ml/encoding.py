"""Feature engineering: categorical encoding, numeric scaling, and the feature table used for training.

Labels and scales are computed with DataFrame aggregations. The results match StringIndexer and StandardScaler,
but those collect all labels to the driver and fail on an empty label, a single label or empty input. Here the
labels stay in a lookup table that is joined to the input, so there is no limit on cardinality.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.numbers import deviation
from farelane.ml.features import (
    CALENDAR_FEATURES,
    CATEGORIES,
    LABEL,
    NUMERIC_FEATURES,
    add_features,
    has_categories,
    filter_usable_trips,
)
from farelane.operators.running import add_row_numbers
from farelane.operators.snapshot import Snapshot
from farelane.session import run_concurrently
from farelane.sources.literals import create_literal_df
from farelane.sources.month_table import MonthTable

logger = logging.getLogger(__name__)

POSITIONS_SCHEMA = "position int, column_name string, label string, scale double"


def index_labels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index each column's distinct non-null values by descending frequency.

    Returns the value as a string ``label``, its ``frequency``, a zero-based ``label_index``, and ``width``, the
    column's highest index. Ranking is distributed across tasks because a column may have as many labels as rows.
    """
    label_structs = F.array(
        *(F.struct(F.lit(name), F.col(name).cast("string")) for name in columns)
    )
    labels_df = df.select(
        F.inline(
            label_structs.cast("array<struct<column_name: string, label: string>>")
        )
    ).dropna()
    counts_df = labels_df.groupBy("column_name", "label").agg(
        F.count("*").alias("frequency")
    )
    ranked_df = add_row_numbers(
        counts_df, [F.desc("frequency"), "label"], ["column_name"]
    )
    return ranked_df.selectExpr(
        *counts_df.columns,
        "int(row_no - 1) AS label_index",
        "int(all_rows - 1) AS width",
    )


def encode_labels(
    df: DataFrame, kind: str = "one-hot", columns: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Run ``index_labels`` on rows with no nulls in ``columns``. For ``one-hot``, also add each label's encoding."""
    if kind not in ("index", "one-hot"):
        raise ValueError(
            f"the kind of encoding must be 'index' or 'one-hot', not {kind!r}"
        )
    indexed_df = index_labels(df.dropna(subset=list(columns)), columns)
    if kind == "one-hot":
        indexed_df = indexed_df.withColumn(
            "one_hot", _one_hot(F.col("label_index"), F.col("width"))
        )
    return indexed_df.drop("width")


def _one_hot(index: Column, width: Column) -> Column:
    """Build a one-hot array of length ``width``. The last label (``index == width``) is encoded as all zeros."""
    zeros = F.array_repeat(F.lit(0.0), width)
    return F.slice(
        F.concat(zeros, F.array(F.lit(1.0)), zeros), width + 1 - index, width
    )


@dataclass(frozen=True)
class FeatureSpace:
    """A fitted vector encoder: scaled numeric columns, then one-hot encoded categories, then the ``plain`` columns.

    Numeric values are divided by their scale but not centred, and zero-variance columns become 0. ``widths`` holds
    the length of each one-hot encoding, which drops the last label. Null and unknown labels are encoded like the
    last label, as all zeros. Adding features triggers no Spark job, so streaming DataFrames are supported.
    """

    labels: Snapshot
    scales: dict[str, float]
    widths: dict[str, int]
    plain: Sequence[str]
    row_count: int

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
        plain: Sequence[str] = (),
        label_source_df: DataFrame | None = None,
    ) -> FeatureSpace:
        """Compute scales and label indexes from ``df``, taking the labels from ``label_source_df`` if given."""
        indexed_df = index_labels(
            df if label_source_df is None else label_source_df, categorical_cols
        ).drop("frequency")
        labels, (row_count, *scales) = run_concurrently(
            df.sparkSession,
            lambda: Snapshot.take(indexed_df),
            df.agg(F.count("*"), *map(deviation, numeric_cols)).first,
        )
        widths_df = labels.rows.where("label_index = 0").select("column_name", "width")
        widths = dict.fromkeys(categorical_cols, 0) | dict(widths_df.collect())
        return cls(
            labels,
            dict(zip(numeric_cols, scales, strict=True)),
            widths,
            plain,
            row_count,
        )

    @classmethod
    def of_trips(cls, trips_df: DataFrame) -> FeatureSpace:
        """Fit the model features, with labels from all cleaned trips with both categories and scales from usable trips."""
        usable_df = add_features(filter_usable_trips(trips_df))
        return cls.fit(
            usable_df,
            NUMERIC_FEATURES,
            CATEGORIES,
            CALENDAR_FEATURES,
            trips_df.where(has_categories()),
        )

    @property
    def spans(self) -> dict[str, range]:
        """The range of vector positions occupied by each column."""
        sizes = (
            dict.fromkeys(self.scales, 1) | self.widths | dict.fromkeys(self.plain, 1)
        )
        offsets = pairwise(accumulate(sizes.values(), initial=0))
        return {
            name: range(*bounds) for name, bounds in zip(sizes, offsets, strict=True)
        }

    @property
    def size(self) -> int:
        """The length of the feature vector."""
        return sum(map(len, self.spans.values()))

    def positions(self) -> DataFrame:
        """Return one ``POSITIONS_SCHEMA`` row per vector position, with its source column and its label or scale."""
        spark = self.labels.rows.sparkSession
        scalars = [
            (self.spans[name].start, name, None, self.scales.get(name))
            for name in (*self.scales, *self.plain)
        ]
        category_offsets = [(name, self.spans[name].start) for name in self.widths]
        one_hot_df = (
            create_literal_df(spark, category_offsets, "column_name string, start int")
            .join(self.labels.rows, "column_name")
            .where("label_index < width")
            .selectExpr("start + label_index AS position", "column_name", "label")
        )
        return create_literal_df(spark, scalars, POSITIONS_SCHEMA).unionByName(
            one_hot_df, allowMissingColumns=True
        )

    def add_vectors(self, df: DataFrame) -> DataFrame:
        """Add ``features`` as a Spark ML vector, and ``known_labels``, true if all the row's labels were seen in ``fit``."""
        encoded_cols = [name for name, width in self.widths.items() if width]
        labels_known = F.forall(
            F.array(*(f"{name}_index" for name in self.widths)),
            lambda index: index.isNotNull(),
        )
        prepared_df = self._add_indexes(df).select(
            "*", *map(self._scaled, self.scales), *map(self._place, encoded_cols)
        )
        one_hot_cols = [f"{name}_code" for name in encoded_cols]
        if encoded_cols:
            encoder = OneHotEncoder(
                inputCols=[f"{name}_place" for name in encoded_cols],
                outputCols=one_hot_cols,
            )
            prepared_df = encoder.fit(prepared_df).transform(prepared_df)
        input_cols = [
            *(f"{name}_scaled" for name in self.scales),
            *one_hot_cols,
            *self.plain,
        ]
        assembled_df = VectorAssembler(
            inputCols=input_cols, outputCol="features"
        ).transform(prepared_df)
        return assembled_df.select(
            *df.columns, "features", labels_known.alias("known_labels")
        )

    def add_arrays(self, df: DataFrame) -> DataFrame:
        """Add ``features`` as an array column, which any tool can read and which builds in half the time of a vector."""
        one_hot_arrays = [
            _one_hot(self._place(name).cast("int"), F.lit(width))
            for name, width in self.widths.items()
        ]
        features = F.concat(
            F.array(*map(self._scaled, self.scales)),
            *one_hot_arrays,
            F.array(*self.plain),
        )
        return self._add_indexes(df).select(*df.columns, features.alias("features"))

    def add_entries(self, df: DataFrame) -> DataFrame:
        """Add the features in sparse form: the non-zero values as ``entries``, and their ascending ``indices``.

        Null numeric values are omitted. Neither row size nor query plan size grows with the number of labels.
        """
        offsets = {name: F.lit(span.start) for name, span in self.spans.items()}
        entries = [(offsets[name], self._scaled(name)) for name in self.scales]
        for name, width in self.widths.items():
            index = F.col(f"{name}_index")
            entries.append((offsets[name] + index, index < width))
        entries += [(offsets[name], F.col(name)) for name in self.plain]
        entry_array = F.array(
            *(
                F.struct(pos.alias("at"), value.cast("double").alias("value"))
                for pos, value in entries
            )
        )
        sparse_df = self._add_indexes(df).withColumn(
            "_cells", F.filter(entry_array, lambda entry: entry["value"] != 0)
        )
        return sparse_df.select(
            *df.columns,
            F.col("_cells.at").alias("indices"),
            F.col("_cells.value").alias("entries"),
        )

    def _add_indexes(self, df: DataFrame) -> DataFrame:
        return join_label_values(df, self.labels, self.widths, "label_index", "index")

    def _scaled(self, name: str) -> Column:
        return (
            F.col(name) / self.scales[name] if self.scales[name] else F.lit(0.0)
        ).alias(f"{name}_scaled")

    def _place(self, name: str) -> Column:
        """Return the label index with cardinality metadata, so that OneHotEncoder doesn't have to scan the data."""
        width = self.widths[name]
        metadata = {"ml_attr": {"type": "nominal", "num_vals": width + 1}}
        return F.coalesce(f"{name}_index", F.lit(float(width))).alias(
            f"{name}_place", metadata=metadata
        )


def join_label_values(
    df: DataFrame,
    lookup: Snapshot,
    categorical_cols: Sequence[str],
    value_col: str,
    suffix: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Look up ``value_col`` for each categorical column and add it as ``{column}_{suffix}``, null if unmatched.

    ``lookup`` has one row per ``column_name``, ``label`` and any additional join ``keys``.
    """
    for name in categorical_cols:
        mapping = lookup.where(F.col("column_name") == name)
        mapping = mapping.select(
            *keys,
            F.col("label").alias("_label"),
            F.col(value_col).alias(f"{name}_{suffix}"),
        )
        keyed_df = df.withColumn("_label", F.col(name).cast("string"))
        df = mapping.attach_to(keyed_df, *keys, "_label", how="left").drop("_label")
    return df


def build_feature_table(
    spark: SparkSession, table_path: str, rejects_path: str
) -> DataFrame:
    """Return ``trip_id``, ``month``, ``features`` and ``trip_total`` for every usable trip in a cleaned table.

    Trips with a missing category are written to ``rejects_path``. The output row count is logged.
    """
    trips_df = MonthTable(spark, table_path).read()
    rejects_df = trips_df.where(~has_categories()).hint("rebalance")
    space, _ = run_concurrently(
        spark,
        lambda: FeatureSpace.of_trips(trips_df),
        lambda: rejects_df.write.parquet(rejects_path),
    )
    logger.info(
        "the feature table has %d rows of %d features", space.row_count, space.size
    )
    return space.add_arrays(add_features(filter_usable_trips(trips_df))).select(
        "trip_id", "month", "features", LABEL
    )
