"""Estimate each company's tariff with Huber regression, which is robust to outliers from faulty meters.

All companies are fitted together. Each iteration is a single aggregation that computes the loss and next
update step for a few candidate tariffs per company. One candidate is always the iteratively reweighted least
squares (IRLS) step, which never increases the loss. The more aggressive ones roughly halve the iteration count.
"""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelane.functions.numbers import is_positive
from farelane.operators.snapshot import Snapshot

TARIFF_COLUMNS = ("base_fare", "per_mile", "per_minute")

_MAX_ITERATIONS = 200
# Residuals with |r| > 1 are weighted by 1 / |r| ** exponent: 1 is standard IRLS, 4 approximates Newton's method.
_WEIGHT_EXPONENTS = {"safe": 1, "bold": 4}
_TRIAL_STEPS = (("safe", 1), ("safe", 2), ("bold", 1))


def fit_tariffs(
    trips_df: DataFrame, min_trips: int = 30, tolerance: float = 1e-6
) -> DataFrame:
    """Return the base fare, per-mile and per-minute rates and ``mean_loss`` of companies with at least ``min_trips``.

    The loss for a residual ``r`` is ``r * r / 2`` if ``|r| <= 1`` and ``|r| - 0.5`` otherwise. A company's fit has
    converged when the next step's expected relative loss reduction is below ``tolerance``.
    """
    readings_df = (
        trips_df.where(
            F.col("company").isNotNull()
            & is_positive("trip_seconds", "trip_miles", "fare")
        )
        .groupBy("company", "trip_seconds", "trip_miles", "fare")
        .count()
        .persist()
    )
    try:
        companies_df = (
            readings_df.groupBy("company")
            .agg(F.sum("count").alias("trips"))
            .where(F.col("trips") >= min_trips)
        )
        initial_tariff = F.struct(*(F.lit(0.0).alias(name) for name in TARIFF_COLUMNS))
        state = Snapshot.take(
            companies_df.select("company", F.array(initial_tariff).alias("trials"))
        )
        is_active = F.col("trials").isNotNull()
        aggs = _trial_aggregates()
        steps = {name: _solve_update_step(name) for name in _WEIGHT_EXPONENTS}
        state_cols = _next_state_columns(tolerance)
        loss_rank = F.row_number().over(
            Window.partitionBy("company").orderBy("loss", "trial_no")
        )
        for _ in range(_MAX_ITERATIONS):
            updated_df = (
                state.where(is_active)
                .attach_to(readings_df, "company")
                .select("*", F.posexplode("trials").alias("trial_no", "trial"))
                .groupBy("company", "trial_no")
                .agg(*aggs)
                .withColumn("place", loss_rank)
                .where("place = 1")
                .withColumns(steps)
                .select(*state_cols)
            )
            state = Snapshot.take(
                updated_df.unionByName(
                    state.rows.where(~is_active), allowMissingColumns=True
                )
            )
            if state.rows.where(is_active).isEmpty():
                return state.rows.drop("trials")
    finally:
        readings_df.unpersist()
    raise RuntimeError(f"some tariffs still moved after {_MAX_ITERATIONS} passes")


def _trial_aggregates() -> list[Column]:
    """Return aggregates for a candidate tariff's loss, negative gradient (``pull_*``) and weighted cross products."""
    terms = (F.lit(1.0), F.col("trip_miles").cast("double"), F.col("trip_seconds") / 60)
    residual = F.col("fare") - sum(
        F.col("trial")[name] * term
        for name, term in zip(TARIFF_COLUMNS, terms, strict=True)
    )
    huber_weight = 1 / F.greatest(F.abs(residual), F.lit(1.0))
    frequency = F.col("count")
    clipped_residual = residual * huber_weight
    return [
        *(F.first(F.col("trial")[name]).alias(name) for name in TARIFF_COLUMNS),
        F.sum(frequency).alias("trip_count"),
        F.sum(frequency * clipped_residual * (residual - clipped_residual / 2)).alias(
            "loss"
        ),
        *(
            F.sum(frequency * clipped_residual * term).alias(f"pull_{i}")
            for i, term in enumerate(terms)
        ),
        *(
            F.sum(frequency * huber_weight**exponent * terms[i] * terms[j]).alias(
                f"{weighting}_{i}{j}"
            )
            for weighting, exponent in _WEIGHT_EXPONENTS.items()
            for i, j in combinations_with_replacement(range(len(terms)), 2)
        ),
    ]


def _solve_update_step(weighting: str) -> Column:
    """Solve the weighted normal equations for the update to the three tariff coefficients.

    Centring reduces the system to two unknowns. A small ridge term on the diagonal keeps it non-singular when a
    company's miles or minutes are constant or collinear.
    """
    weight, miles, minutes = (F.col(f"{weighting}_0{j}") for j in range(3))
    sum_sq_miles = F.col(f"{weighting}_11") * (1 + 1e-11) - miles**2 / weight
    sum_sq_minutes = F.col(f"{weighting}_22") * (1 + 1e-11) - minutes**2 / weight
    cross_product = F.col(f"{weighting}_12") - miles * minutes / weight
    rhs_base = F.col("pull_0")
    rhs_miles = F.col("pull_1") - rhs_base * miles / weight
    rhs_minutes = F.col("pull_2") - rhs_base * minutes / weight
    determinant = sum_sq_miles * sum_sq_minutes - cross_product**2
    per_mile = F.zeroifnull(
        F.try_divide(
            rhs_miles * sum_sq_minutes - rhs_minutes * cross_product, determinant
        )
    )
    per_minute = F.zeroifnull(
        F.try_divide(
            rhs_minutes * sum_sq_miles - rhs_miles * cross_product, determinant
        )
    )
    return F.array(
        (rhs_base - per_mile * miles - per_minute * minutes) / weight,
        per_mile,
        per_minute,
    )


def _next_state_columns(tolerance: float) -> list[Column | str]:
    """Return columns for a company's best tariff so far and its next candidates (``trials``, null once converged)."""
    expected_reduction = sum(
        F.col("safe")[i] * F.col(f"pull_{i}") for i in range(len(TARIFF_COLUMNS))
    )
    # The absolute tolerance term lets an exact fit converge, since its loss is only rounding error.
    should_continue = expected_reduction > tolerance * F.col("loss") + 1e-20 * F.col(
        "trip_count"
    )
    trials = [
        F.struct(
            *(
                (F.col(name) + step_size * F.col(step_col)[i]).alias(name)
                for i, name in enumerate(TARIFF_COLUMNS)
            )
        )
        for step_col, step_size in _TRIAL_STEPS
    ]
    mean_loss = (F.col("loss") / F.col("trip_count")).alias("mean_loss")
    return [
        "company",
        "trip_count",
        *TARIFF_COLUMNS,
        mean_loss,
        F.when(should_continue, F.array(*trials)).alias("trials"),
    ]
