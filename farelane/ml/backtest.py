"""Expanding-window backtest: evaluate a linear model on each month after training it on all earlier months.

Refitting for every month would scan the history once per month. Instead, one pass aggregates monthly sufficient
statistics for least squares, and a second pass evaluates all the monthly models at once.
"""

from dataclasses import astuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.ml.features import CATEGORIES, LABEL, add_features, filter_usable_trips
from farelane.ml.least_squares import (
    add_prediction,
    cell_merge_aggregates,
    solve_cells,
    aggregate_cells,
)
from farelane.operators.predictions import prediction_error
from farelane.schema import UNKNOWN_MONTH
from farelane.sources.literals import create_literal_df
from farelane.sources.month_table import count_rows_per_month
from farelane.sources.scratch import materialize

_FORMULA_SCHEMA = "month string, train_rows bigint, mean_total double, intercept double, slopes array<double>, scales array<double>"


def backtest_by_month(trips: DataFrame) -> DataFrame:
    """Return row counts, the model's ``rmse`` and a mean predictor's ``baseline_rmse`` for each month after the first.

    Only trips whose payment type and company occur in an earlier month are evaluated.
    """
    features = add_features(
        filter_usable_trips(trips).where(F.col("month") != UNKNOWN_MONTH)
    )
    cells = materialize(aggregate_cells(features, "month"), "monthly-cells")
    months = F.lit(list(count_rows_per_month(cells))).cast("array<string>")
    # Each cell's statistics contribute to the fit for every later month.
    training_cells = cells.withColumn(
        "month", F.explode(F.filter(months, lambda month: month > F.col("month")))
    )
    formulas, effects = solve_cells(
        training_cells.groupBy("month", *CATEGORIES).agg(*cell_merge_aggregates()),
        "month",
    )

    formula_rows = [(*month, *astuple(formula)) for month, formula in formulas.items()]
    features = features.join(
        F.broadcast(
            create_literal_df(trips.sparkSession, formula_rows, _FORMULA_SCHEMA)
        ),
        "month",
    )
    errors = {
        "rmse": prediction_error(),
        "baseline_rmse": F.col("mean_total") - F.col(LABEL),
    }
    return (
        add_prediction(features, F.col("intercept"), F.col("slopes"), effects, "month")
        .groupBy("month", "train_rows")
        .agg(
            F.count_if("known_labels").alias("test_rows"),
            *(
                F.sqrt(F.avg(F.when(F.col("known_labels"), error**2))).alias(name)
                for name, error in errors.items()
            ),
        )
    )
