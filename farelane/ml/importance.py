"""Feature importance for a fitted random forest."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelane.ml.features import (
    CALENDAR_FEATURES,
    CATEGORIES,
    LABEL,
    NUMERIC_FEATURES,
    add_features,
)
from farelane.ml.models import SEED, ForestModel
from farelane.operators.predictions import error_metric_columns
from farelane.sources.literals import create_literal_df
from farelane.sources.scratch import materialize

_ROWS_PER_SHUFFLE_GROUP = 10_000


def compute_feature_importance(model: ForestModel, holdout_df: DataFrame) -> DataFrame:
    """Rank a forest's features by permutation importance (``rmse_increase``) on held-out trips.

    ``split_share`` is the feature's share of the total split gain in training. Each categorical column counts
    as one feature. Importance is shared among redundant features.
    """
    feature_cols = (*NUMERIC_FEATURES, *CATEGORIES, *CALENDAR_FEATURES)
    gains = (
        model.forest.featureImportances.toArray().tolist() if model.train_rows else []
    )
    split_shares = {
        name: sum(gains[span.start : span.stop], 0.0)
        for name, span in model.space.spans.items()
    }

    permuted_df = _permute_features(
        add_features(holdout_df),
        feature_cols,
        model.train_rows // _ROWS_PER_SHUFFLE_GROUP + 1,
    )
    metrics_df = (
        model.predict_from_features(permuted_df)
        .groupBy("feature")
        .agg(*error_metric_columns())
    )
    # Unpartitioned windows are safe here because there is only one row per feature.
    baseline_rmse = F.max(F.when(F.col("feature").isNull(), F.col("rmse"))).over(
        Window.partitionBy()
    )
    rank = F.row_number().over(
        Window.orderBy(F.desc("rmse_increase"), F.desc("split_share"), "feature")
    )
    return (
        create_literal_df(
            holdout_df.sparkSession,
            split_shares.items(),
            "feature string, split_share double",
        )
        .join(
            metrics_df.withColumn("rmse_increase", F.col("rmse") - baseline_rmse),
            "feature",
            "left",
        )
        .select(rank.alias("place"), "feature", "rmse_increase", "split_share")
    )


def _permute_features(
    df: DataFrame, feature_cols: Sequence[str], num_groups: int
) -> DataFrame:
    """Emit each row once unchanged (``feature`` is null), and once per feature with that feature permuted.

    Values are permuted within random groups of bounded size. The random draws are materialized first, so that a
    retried task assigns its rows to the same groups.
    """
    randomized_df = materialize(
        df.select(*feature_cols, LABEL, F.rand(SEED).alias("draw")), "shuffled-features"
    )
    window = Window.partitionBy(F.floor(F.col("draw") * num_groups)).orderBy("draw")
    values = F.struct(*feature_cols)
    paired_df = randomized_df.withColumn(
        "other", F.coalesce(F.lead(values).over(window), F.first(values).over(window))
    )
    return paired_df.withColumn(
        "feature", F.explode(F.lit([*feature_cols, None]))
    ).withColumns(
        {
            name: F.when(F.col("feature") == name, F.col("other")[name]).otherwise(
                F.col(name)
            )
            for name in feature_cols
        }
    )
