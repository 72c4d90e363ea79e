"""Forecast a month of hourly pickups per area from the preceding months.

An area's mean for one hour of the week is based on few trips. The model preserves the area's total for each hour
of the day and distributes it across weekdays, shrinking the area's weekday shares towards the citywide shares. The
shrinkage weight is estimated from the historical variation between areas (a Dirichlet-multinomial model, fitted by
the method of moments). High-volume areas keep their own pattern, while low-volume areas follow the citywide one.

The trips are scanned once and aggregated to counts per area and hour. All later steps use those counts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelane.functions.times import (
    SECONDS_PER_HOUR,
    timestamp_ntz_literal,
    seconds_to_interval,
)
from farelane.schema import START
from farelane.sources.scratch import materialize

AREA_COLUMN = "pickup_community_area"


def forecast_latest_month(trips: DataFrame, table_path: str) -> DataFrame:
    """Hold out the latest month of cleaned trips, and write its forecast and ``actual_trips`` to a new directory.

    The output has one row per ``hour_start`` in that month for each area with earlier trips. The training period runs
    from the day of the earliest trip to the start of that month, including hours with no trips.
    """
    counts = materialize(hourly_pickups(trips), "hourly-pickups")
    latest_month = F.trunc(F.date_from_unix_date(F.max("day")), "month")
    bounds = (
        F.min("day"),
        F.unix_date(latest_month),
        F.unix_date(F.add_months(latest_month, 1)),
    )
    train_start, test_start, test_end = counts.agg(*map(F.zeroifnull, bounds)).first()

    forecasts = predict_demand(
        fit_demand(counts, range(train_start, test_start)), range(test_start, test_end)
    )
    with_actuals = forecasts.join(
        counts.where(F.col("day") >= test_start), [AREA_COLUMN, "day", "hour"], "left"
    )
    result = with_actuals.select(
        AREA_COLUMN,
        "hour_start",
        F.zeroifnull("trips").alias("actual_trips"),
        "usual_trips",
        "forecast",
    )
    result.write.parquet(table_path)
    return trips.sparkSession.read.schema(result.schema).parquet(table_path)


def hourly_pickups(trips: DataFrame) -> DataFrame:
    """Count ``trips`` by area, ``day`` (days since the Unix epoch) and ``hour``."""
    day = F.unix_date(F.to_date(START)).alias("day")
    hour = F.hour(START).alias("hour")
    return trips.groupBy(AREA_COLUMN, day, hour).agg(F.count("*").alias("trips"))


def fit_demand(counts: DataFrame, days: range) -> DataFrame:
    """Fit each area's mean (``usual_trips``) and ``forecast`` per hour of the week, using only the counts for ``days``.

    ``weekday`` is the epoch day modulo 7. Both estimates are 0 for weekdays that don't occur in ``days``.
    """
    history = counts.where(F.col("day").between(days.start, days.stop - 1))
    weekday_sums = (
        F.sum(F.when(F.pmod("day", 7) == weekday, F.col("trips")).otherwise(0))
        for weekday in range(7)
    )
    hourly_totals = history.groupBy(AREA_COLUMN, "hour").agg(
        F.sum("trips").alias("total"), F.array(*weekday_sums).alias("week")
    )
    cells = hourly_totals.select(
        AREA_COLUMN,
        "hour",
        F.col("total").cast("double"),
        F.posexplode("week").alias("weekday", "trips"),
    )

    city_share = F.sum("trips") / F.sum(F.sum("trips")).over(Window.partitionBy("hour"))
    city_profile = cells.groupBy("weekday", "hour").agg(city_share.alias("share"))
    # The citywide profile has at most 168 rows, so it is safe to broadcast.
    cells = materialize(
        cells.join(F.broadcast(city_profile), ["weekday", "hour"]), "demand-cells"
    )

    trips = F.col("trips")
    total = F.col("total")
    expected_trips = F.col("total") * F.col("share")
    weight = _estimate_shrinkage_weight(cells)
    smoothed = (weight * total * trips + (1 - weight) * expected_trips) / (
        weight * total + 1 - weight
    )
    occurrences = F.lit(
        [len(days[(weekday - days.start) % 7 :: 7]) for weekday in range(7)]
    )[F.col("weekday")]
    mean_trips, forecast = (
        F.zeroifnull(F.try_divide(count, occurrences)) for count in (trips, smoothed)
    )
    return cells.select(
        AREA_COLUMN,
        "weekday",
        "hour",
        mean_trips.alias("usual_trips"),
        forecast.alias("forecast"),
    )


def predict_demand(model: DataFrame, days: range) -> DataFrame:
    """Return the ``fit_demand`` estimates for each fitted area and hour in ``days``, or 0 where no trips were seen."""
    hours = F.explode(
        F.sequence(F.lit(days.start * 24), F.lit(days.stop * 24 - 1))
    ).alias("hours")
    day = F.floor(F.col("hours") / 24).cast("int")
    calendar_columns = {
        "hour_start": timestamp_ntz_literal("1970-01-01 00:00:00")
        + seconds_to_interval(SECONDS_PER_HOUR) * F.col("hours"),
        "day": day,
        "weekday": F.pmod(day, 7),
        "hour": F.pmod("hours", 24),
    }
    grid = (
        model.select(AREA_COLUMN)
        .distinct()
        .select(AREA_COLUMN, hours)
        .withColumns(calendar_columns)
        .drop("hours")
    )
    return grid.join(model, [AREA_COLUMN, "weekday", "hour"], "left").fillna(
        0.0, ["usual_trips", "forecast"]
    )


def _estimate_shrinkage_weight(cells: DataFrame) -> float:
    """Estimate the overdispersion of the areas' weekday shares around the citywide shares, clamped to [0, 1]."""
    trips = F.col("trips")
    total = F.col("total")
    share = F.col("share")
    variance = total * share * (1 - share)
    overdispersion = F.try_divide(
        F.sum((trips - total * share) ** 2 - variance), F.sum((total - 1) * variance)
    )
    return min(max(cells.agg(F.zeroifnull(overdispersion)).first()[0], 0.0), 1.0)
