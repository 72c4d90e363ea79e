"""Approximate aggregates from fixed-size, mergeable sketches. Both take the output of ``get_reportable_trips``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_active_taxis(trips: DataFrame, precision_bits: int = 13) -> DataFrame:
    """Count trips and estimate distinct taxis per month and pickup area. A null area marks the citywide total.

    The standard error is about ``1.04 / sqrt(2 ** precision_bits)``, 1.1% by default. The citywide
    HyperLogLog sketch is the union of the area sketches, so the trips are read once.
    """
    area_col = "pickup_community_area"
    # Hashing the long ids beforehand keeps rows narrow in case Spark falls back to sort-based aggregation.
    taxi_hash = F.when(F.col("taxi_id").isNotNull(), F.xxhash64("taxi_id"))
    return (
        trips.select("month", area_col, taxi_hash.alias("taxi"))
        .groupBy("month", area_col)
        .agg(
            F.count("*").alias("trips"),
            F.hll_sketch_agg("taxi", precision_bits).alias("taxis"),
        )
        .withColumn(area_col, F.explode(F.array(area_col, F.lit(None))))
        .groupBy("month", area_col)
        .agg(
            F.sum("trips").alias("trip_count"),
            F.hll_sketch_estimate(F.hll_union_agg("taxis")).alias("taxi_estimate"),
        )
    )


def estimate_fare_quantiles(trips: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate the median, 90th and 99th percentile fare per month and time of day.

    Each estimate is an actual fare from its group, with a relative rank error of at most ``1 / accuracy``.
    """
    quantiles = F.percentile_approx(
        F.col("fare").cast("double"), list(_QUANTILES.values()), accuracy
    )
    return (
        trips.groupBy("month", "day_period")
        .agg(F.count("fare").alias("fare_count"), quantiles.alias("fares"))
        .withColumns(
            {name: F.col("fares")[index] for index, name in enumerate(_QUANTILES)}
        )
        .drop("fares")
    )
