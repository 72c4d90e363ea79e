"""Queries for feature engineering and feature statistics."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.ml import encoding, features, statistics
from farelane.ml.feature_store import FeatureStore
from farelane.ml.features import CALENDAR_FEATURES, LABEL, NUMERIC_FEATURES
from farelane.operators.cleaning import clean_trips, fill_missing_values
from farelane.plans.loads import CLEAN_TRIPS_SQL, store_history
from farelane.sources import tables
from farelane.sources.scratch import new_folder

SELECTED_NUMERIC_COLUMNS = ("trip_seconds", "trip_miles", "direct_distance")
SELECTED_CATEGORICAL_COLUMNS = (
    "payment_type",
    "pickup_community_area",
    "dropoff_community_area",
    "taxi_id",
)

_WITH_FEATURES_SQL = f"""
SELECT * REPLACE (trip_seconds::DOUBLE AS trip_seconds, trip_miles::DOUBLE AS trip_miles),
       trip_miles::DOUBLE / nullif(trip_seconds, 0) AS distance_per_second,
       trip_seconds / 60 AS minutes, trip_seconds / 3600 AS hours,
       if(trip_seconds = 0, 0, trip_miles::DOUBLE / hours) AS speed_mph,
       hour(trip_start_timestamp)::INT AS hour_of_day,
       (dayname(trip_start_timestamp) IN ('Friday', 'Saturday'))::INT AS is_weekend,
       CASE WHEN payment_type IS NULL OR company IS NULL THEN 'no_category'
            WHEN trip_seconds <= 0 THEN 'bad_seconds'
            WHEN NOT (isfinite(trip_miles) AND trip_miles > 0) THEN 'bad_miles'
            WHEN (isfinite(trip_total) AND trip_total > 0) IS NOT TRUE THEN 'bad_total'
            ELSE 'kept' END AS fate
FROM ({CLEAN_TRIPS_SQL})
"""
USABLE_TRIPS_SQL = f"""
SELECT *, if(('0x' || md5(coalesce(trip_id, ''))[:8])::BIGINT % 10 < 8, 'train', 'test') AS side
FROM ({_WITH_FEATURES_SQL}) WHERE fate = 'kept'
"""

_DERIVED_FEATURES = [
    name
    for name in (*NUMERIC_FEATURES, *CALENDAR_FEATURES)
    if name != "direct_distance"
]


def features_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute speed, duration and calendar features for all trips, including those excluded from the models."""
    return features.add_features(
        fill_missing_values(tables.trips_raw(spark, data_dir))
    ).select("trip_id", *_DERIVED_FEATURES)


TRIP_FEATURES_SQL = (
    f"SELECT trip_id, {', '.join(_DERIVED_FEATURES)} FROM ({_WITH_FEATURES_SQL})"
)


def ml_row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts of trips kept for the feature table and of trips dropped, by reason."""
    return features.compute_row_funnel(
        fill_missing_values(tables.trips_raw(spark, data_dir))
    )


ROW_FUNNEL_SQL = f"""
SELECT month, count(*) AS total_rows,
       count(*) FILTER (WHERE fate = 'no_category') AS no_category,
       count(*) FILTER (WHERE fate = 'bad_seconds') AS bad_seconds,
       count(*) FILTER (WHERE fate = 'bad_miles') AS bad_miles,
       count(*) FILTER (WHERE fate = 'bad_total') AS bad_total,
       count(*) FILTER (WHERE fate = 'kept') AS kept_rows
FROM ({_WITH_FEATURES_SQL}) GROUP BY month
"""


def ml_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign each usable trip to the training or test set."""
    usable_trips = features.filter_usable_trips(
        fill_missing_values(tables.trips_raw(spark, data_dir))
    )
    return features.add_train_test_split(usable_trips).select(
        "trip_id", "month", LABEL, "side"
    )


TRAIN_TEST_SPLIT_SQL = (
    f"SELECT trip_id, month, trip_total, side FROM ({USABLE_TRIPS_SQL})"
)


def ml_encode_categories(
    spark: SparkSession, data_dir: str, encoding_type: str = "one-hot"
) -> DataFrame:
    """Return each payment type and company with its frequency-ordered index and one-hot encoding."""
    return encoding.encode_labels(tables.trips_raw(spark, data_dir), encoding_type)


CATEGORY_CODES_SQL = """
SELECT * EXCLUDE (labels), list_transform(range(labels - 1), lambda place: (place = label_index)::DOUBLE) AS one_hot
FROM (SELECT column_name, label, count(*) AS frequency,
             (row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, label) - 1)::INT AS label_index,
             count(*) OVER (PARTITION BY column_name) AS labels
      FROM (SELECT unnest(['payment_type', 'company']) AS column_name, unnest([payment_type, company]) AS label
            FROM trips_raw WHERE payment_type IS NOT NULL AND company IS NOT NULL)
      GROUP BY column_name, label)
"""


def ml_standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard deviation and the scaled mean, min and max of the seven numeric features."""
    return statistics.summarize_feature_scales(
        clean_trips(tables.trips_raw(spark, data_dir))
    )


FEATURE_SCALES_SQL = f"""
SELECT feature, count(*) AS row_count, coalesce(stddev_samp(value), 0) AS std,
       if(std = 0, 0, avg(value) / std) AS scaled_mean,
       if(std = 0, 0, min(value) / std) AS scaled_min,
       if(std = 0, 0, max(value) / std) AS scaled_max
FROM (UNPIVOT ({USABLE_TRIPS_SQL}) ON {", ".join(NUMERIC_FEATURES)} INTO NAME feature VALUE value)
GROUP BY feature
"""


def ml_feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the numeric features and the trip total."""
    return statistics.compute_feature_correlations(
        clean_trips(tables.trips_raw(spark, data_dir))
    )


FEATURE_CORRELATIONS_SQL = f"WITH usable AS ({USABLE_TRIPS_SQL}) " + " UNION ALL ".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, nullif(corr({a}, {b}), 'nan') AS correlation FROM usable"
    for a, b in combinations((*NUMERIC_FEATURES, *CALENDAR_FEATURES, LABEL), 2)
)


def ml_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned trip table, then build feature vectors and trip total labels from it."""
    table = store_history(spark, data_dir)
    return encoding.build_feature_table(
        spark, table.path, new_folder(spark, "rows-without-category")
    )


_SCALED_SQL = ", ".join(
    f"coalesce({name} / nullif(stddev_samp({name}) OVER (), 0), 0)"
    for name in NUMERIC_FEATURES
)
FEATURE_TABLE_SQL = f"""
WITH codes AS ({CATEGORY_CODES_SQL})
SELECT trip_id, month,
       [{_SCALED_SQL}] || payments.one_hot || companies.one_hot || [hour_of_day, is_weekend] AS features, trip_total
FROM ({USABLE_TRIPS_SQL})
JOIN codes payments ON payments.column_name = 'payment_type' AND payments.label = payment_type
JOIN codes companies ON companies.column_name = 'company' AND companies.label = company
"""


def ml_prepare_chosen_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sparse vectors of the selected columns to the feature store and return their stored components."""
    vector = F.unwrap_udt("features")
    vector_columns = {
        "size": vector["size"],
        "indices": vector["indices"],
        "entries": vector["values"],
    }
    return (
        _store_selected_features(spark, data_dir)
        .vectors()
        .withColumns(vector_columns)
        .drop("features")
    )


_LABELS_SQL = ["''"] * len(SELECTED_NUMERIC_COLUMNS) + [
    f"{name}::TEXT" for name in SELECTED_CATEGORICAL_COLUMNS
]
SPARSE_VECTORS_SQL = f"""
WITH trips AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * FROM ({USABLE_TRIPS_SQL})
), cells AS (
    SELECT row_no, side, unnest(range({len(_LABELS_SQL)})) AS place,
           unnest([{", ".join(f"{name}::DOUBLE" for name in SELECTED_NUMERIC_COLUMNS)}]) AS number,
           unnest([{", ".join(_LABELS_SQL)}]) AS label
    FROM trips
), known AS (
    SELECT place, label, if(min(number) < max(number), stddev_samp(number), NULL) AS scale,
           row_number() OVER (PARTITION BY place ORDER BY count(*) DESC, label) AS rank
    FROM cells WHERE side = 'train' AND label IS NOT NULL GROUP BY place, label
    QUALIFY place < {len(SELECTED_NUMERIC_COLUMNS)} OR rank < count(*) OVER (PARTITION BY place)
), filled AS (
    SELECT row_no, position, if(place < {len(SELECTED_NUMERIC_COLUMNS)}, number / scale, 1) AS entry
    FROM cells JOIN (SELECT *, (row_number() OVER (ORDER BY place, rank) - 1)::INT AS position FROM known)
    USING (place, label) WHERE entry <> 0
)
SELECT trip_id, month, side, trip_total, (SELECT greatest(count(*), {len(SELECTED_NUMERIC_COLUMNS)}) FROM known)::INT AS size,
       coalesce(indices, []) AS indices, coalesce(entries, []) AS entries
FROM trips LEFT JOIN (
    SELECT row_no, list(position ORDER BY position) AS indices, list(entry ORDER BY position) AS entries
    FROM filled GROUP BY row_no
) USING (row_no)
"""


def ml_weights_from_stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the trip total on the stored feature vectors and return each feature's weight."""
    return _store_selected_features(spark, data_dir).fit_weights(
        new_folder(spark, "weights")
    )


def _store_selected_features(spark: SparkSession, data_dir: str) -> FeatureStore:
    store = FeatureStore(spark, new_folder(spark, "feature-store"))
    store.write(
        clean_trips(tables.trips_raw(spark, data_dir)),
        SELECTED_NUMERIC_COLUMNS,
        SELECTED_CATEGORICAL_COLUMNS,
    )
    return store
