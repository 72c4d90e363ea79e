"""Queries for model training, scoring and evaluation, and for analysis of past predictions."""

from pyspark.sql import DataFrame, SparkSession

from farelane.ml import backtest, demand, drift, importance, tariffs, training, tuning
from farelane.ml.features import filter_usable_trips
from farelane.ml.models import FOREST, LINEAR, TotalModel
from farelane.operators import predictions
from farelane.operators.cleaning import clean_trips
from farelane.operators.reports import get_reportable_trips
from farelane.plans.loads import CLEAN_FEED_SQL, CLEAN_TRIPS_SQL, store_history
from farelane.plans.reports import REPORTABLE_TRIPS_SQL
from farelane.sources import tables
from farelane.sources.result_csv import export_result_csv
from farelane.sources.scratch import materialize, new_folder


def ml_linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression model for the trip total and score the test set."""
    split = _train_test_split(spark, data_dir)
    return training.predict_held_out(
        split.fit(LINEAR), split.test, new_folder(spark, "predictions")
    )


def ml_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest for the trip total and score the test set."""
    split = _train_test_split(spark, data_dir)
    return training.predict_held_out(
        split.fit(FOREST), split.test, new_folder(spark, "predictions")
    )


def ml_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full training job: fit both models on the same split of the stored trips and compare their errors."""
    split = training.Split.of(store_history(spark, data_dir).read())
    return training.compare_models(split, new_folder(spark, "predictions"))


def ml_predicted_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit both models and export the test set's actual and predicted monthly revenue to CSV."""
    predictions_dir = new_folder(spark, "predictions")
    training.train_models(_train_test_split(spark, data_dir), predictions_dir)
    scored_trips = training.read_predictions(spark, predictions_dir)
    monthly_revenue = predictions.revenue_by_model_and_month(
        scored_trips
    ).withColumnRenamed("trip_count", "test_rows")
    # The dashboard reads its four columns by position, so the count goes last in the file.
    exported_revenue = export_result_csv(
        monthly_revenue.select(
            "model_name", "month", "trip_total", "prediction", "test_rows"
        ),
        new_folder(spark, "predicted-revenue"),
    )
    return exported_revenue.select(*monthly_revenue.columns)


def ml_error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear model's error and bias by payment type, company, month and time of day."""
    split = _train_test_split(spark, data_dir)
    return training.compute_error_by_segment(split.fit(LINEAR), split.test)


def ml_score_new_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feed with the saved linear model, write the predictions to a table and return it."""
    model = TotalModel.load(spark, save_linear_model(spark, data_dir))
    scores = model.score(
        clean_trips(tables.trip_feed(spark, data_dir)), "feed_id", "trip_id", "month"
    )
    return materialize(scores, "scored-trips")


def ml_backtest_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a linear model on each month, training on the preceding months."""
    return backtest.backtest_by_month(_load_clean_history(spark, data_dir))


def ml_forest_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the random forest's depth and tree count by cross-validation, then save and evaluate the best model."""
    return tuning.tune_forest(
        _train_test_split(spark, data_dir), new_folder(spark, "tuned-forest")
    )


def ml_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by their importance in the fitted random forest."""
    split = _train_test_split(spark, data_dir)
    return importance.compute_feature_importance(split.fit(FOREST), split.test)


def fare_robust_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each company's tariff from its trips, using a fit that is robust to outliers from faulty meters."""
    return tariffs.fit_tariffs(tables.trips_raw(spark, data_dir))


def ml_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly pickups per area for the latest valid month, training on earlier months."""
    return demand.forecast_latest_month(
        get_reportable_trips(_load_clean_history(spark, data_dir)),
        new_folder(spark, "forecasts"),
    )


# Covers every output column except the forecast.
BASELINE_DEMAND_SQL = f"""
WITH counts AS (
    SELECT pickup_community_area, date_trunc('hour', trip_start_timestamp) AS hour_start, count(*) AS trips
    FROM ({REPORTABLE_TRIPS_SQL}) GROUP BY ALL
), span AS (
    SELECT min(hour_start)::DATE::TIMESTAMP AS first_day, date_trunc('month', max(hour_start))::TIMESTAMP AS held_out
    FROM counts
), grid AS (
    SELECT *, unnest(range(first_day, held_out + INTERVAL 1 MONTH, INTERVAL 1 HOUR)) AS hour_start
    FROM (SELECT DISTINCT pickup_community_area, span.* FROM counts JOIN span ON hour_start < held_out)
)
SELECT pickup_community_area, hour_start, coalesce(trips, 0) AS actual_trips,
       coalesce(avg(actual_trips) FILTER (hour_start < held_out) OVER hour_of_week, 0) AS usual_trips
FROM grid LEFT JOIN counts USING (pickup_community_area, hour_start)
WINDOW hour_of_week AS (PARTITION BY pickup_community_area, dayofweek(hour_start), hour(hour_start))
QUALIFY hour_start >= held_out
"""


def ml_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between each feed batch and the trip history used for training."""
    return drift.compute_input_drift(
        _load_clean_history(spark, data_dir),
        clean_trips(tables.trip_feed(spark, data_dir)),
    )


INPUT_DRIFT_SQL = f"""
WITH usable AS (
    FROM (({CLEAN_TRIPS_SQL}) UNION ALL BY NAME ({CLEAN_FEED_SQL}))
    WHERE payment_type IS NOT NULL AND company IS NOT NULL AND trip_seconds > 0
      AND isfinite(trip_miles) AND trip_miles > 0 AND isfinite(trip_total) AND trip_total > 0
), counts AS (
    SELECT batch_no, cell.*, count(*) AS trips
    FROM usable, LATERAL (VALUES
        ('trip_seconds', trip_seconds::DOUBLE, ''), ('trip_miles', trip_miles, ''), ('trip_total', trip_total, ''),
        ('payment_type', 0, payment_type), ('company', 0, company),
        ('hour_of_day', 0, hour(trip_start_timestamp)::TEXT),
        ('is_weekend', 0, (isodow(trip_start_timestamp) IN (5, 6))::TEXT)) cell(feature, number, label)
    GROUP BY ALL
), sides AS (
    SELECT batches.batch_no, feature, number, label,
           sum(if(counts.batch_no IS NULL, trips, 0)) AS known, sum(trips) - known AS delivered
    FROM (SELECT DISTINCT batch_no FROM counts WHERE batch_no IS NOT NULL) batches
    JOIN counts ON coalesce(counts.batch_no = batches.batch_no, true)
    GROUP BY 1, 2, 3, 4
), gaps AS (
    SELECT batch_no, feature, number, (sum(known) OVER whole)::BIGINT AS history_rows,
           (sum(delivered) OVER whole)::BIGINT AS batch_rows,
           delivered / batch_rows - known / nullif(history_rows, 0) AS gap
    FROM sides WINDOW whole AS (PARTITION BY batch_no, feature)
)
SELECT batch_no, feature, history_rows, batch_rows,
       if(max(number) > 0, max(abs(gap_so_far)), sum(abs(gap)) / 2) AS distance
FROM (SELECT *, sum(gap) OVER (PARTITION BY batch_no, feature ORDER BY number) AS gap_so_far FROM gaps)
GROUP BY 1, 2, 3, 4
"""


def ml_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE and R-squared for each past model from its saved predictions."""
    return predictions.compute_regression_metrics(
        tables.past_predictions(spark, data_dir)
    )


_FINITE_PREDICTIONS_SQL = """
SELECT model_name, trip_total::DOUBLE AS actual, prediction
FROM past_predictions WHERE isfinite(trip_total) AND isfinite(prediction)
"""
REGRESSION_METRICS_SQL = f"""
SELECT model_name, count(*) AS row_count, sqrt(avg((actual - prediction) ** 2)) AS rmse,
       if(min(actual) < max(actual), 1 - sum((actual - prediction) ** 2) / sum((actual - mean) ** 2), NULL) AS r2
FROM (SELECT *, avg(actual) OVER (PARTITION BY model_name) AS mean FROM ({_FINITE_PREDICTIONS_SQL}))
GROUP BY model_name
"""


def prediction_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin all predictions into a 2D histogram so that actual vs. predicted can be plotted at any data volume."""
    return predictions.build_density_grid(tables.past_predictions(spark, data_dir))


DENSITY_GRID_SQL = f"""
SELECT model_name, floor(actual / 5) * 5 AS actual_from, floor(prediction / 5) * 5 AS predicted_from,
       count(*) AS trip_count, avg(abs(actual - prediction)) AS mean_abs_error
FROM ({_FINITE_PREDICTIONS_SQL}) GROUP BY ALL
"""


def sample_scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an unbiased, reproducible sample of 500 predictions per model for the scatter plot."""
    return predictions.sample_predictions(tables.past_predictions(spark, data_dir))


def save_linear_model(spark: SparkSession, data_dir: str) -> str:
    """Fit the linear model on all usable historical trips, save it and return its directory."""
    model_dir = new_folder(spark, "linear-model")
    TotalModel.fit(
        LINEAR, filter_usable_trips(_load_clean_history(spark, data_dir))
    ).save(spark, model_dir)
    return model_dir


def _load_clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_trips(tables.trips_raw(spark, data_dir))


def _train_test_split(spark: SparkSession, data_dir: str) -> training.Split:
    return training.Split.of(_load_clean_history(spark, data_dir))
