"""Fare revenue breakdowns and trends. Both reports take the output of ``get_reportable_trips``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelane.functions.times import parse_month_start
from farelane.operators.reports import has_known_payment

_ROLLUP_COLUMNS = ("month", "company", "payment_type")


def subtotals(base: DataFrame) -> DataFrame:
    """Roll up trip counts, fares and tips by month, company and known payment type, with subtotals at each level."""
    level = (
        F.when(F.grouping("month") == 1, "all")
        .when(F.grouping("company") == 1, "month")
        .when(F.grouping("payment_type") == 1, "company")
        .otherwise("payment")
    )
    metrics = {
        "trip_count": F.count("*"),
        "total_revenue": F.sum("fare"),
        "total_tips": F.sum("tips"),
    }
    # A rollup replicates its input once per level, so pre-aggregate to the finest grain first.
    totals = (
        base.where(has_known_payment())
        .groupBy(*_ROLLUP_COLUMNS)
        .agg(*(expr.alias(n) for n, expr in metrics.items()))
    )
    return (
        totals.rollup(*_ROLLUP_COLUMNS)
        .agg(level.alias("level"), *(F.sum(name).alias(name) for name in metrics))
        .select("level", *_ROLLUP_COLUMNS, *metrics)
    )


def compute_month_over_month(base: DataFrame) -> DataFrame:
    """Compute each company's monthly revenue, previous-month revenue, market share and running total."""
    monthly = (
        base.where(has_known_payment())
        .groupBy("company", "month")
        .agg(F.sum("fare").alias("revenue"))
    )
    market_totals = monthly.groupBy("month").agg(F.sum("revenue").alias("market"))
    window = Window.partitionBy("company").orderBy("month")
    is_consecutive = F.add_months(
        parse_month_start(F.lag("month").over(window)), 1
    ) == parse_month_start("month")
    previous_revenue = F.when(is_consecutive, F.lag("revenue").over(window))
    return monthly.join(market_totals, "month").select(
        "company",
        "month",
        "revenue",
        previous_revenue.alias("previous_revenue"),
        F.try_divide("revenue", previous_revenue).alias("ratio_to_previous"),
        F.try_divide("revenue", "market").alias("market_share"),
        F.sum("revenue").over(window).alias("revenue_to_date"),
    )
