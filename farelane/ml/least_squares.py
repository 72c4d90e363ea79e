"""Exact ordinary least squares regression of the trip total in a single scan.

The fit needs only the sums of feature cross products. Within a cell (one payment type and one company)
the one-hot encodings are constant, so 36 sums per cell are sufficient statistics. No feature vectors
are built, and the sums are additive across any set of cells, such as those of earlier months.

Company fixed effects are absorbed in Spark by demeaning within each company before slopes and payment effects
are fitted. The normal equations therefore have a row per payment type but none per company. Each company's
effect is then recovered as its mean residual and kept in a table.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from farelane.ml.encoding import join_label_values
from farelane.ml.features import (
    CALENDAR_FEATURES,
    CATEGORIES,
    INDEPENDENT_FEATURES,
    LABEL,
)
from farelane.operators.snapshot import Snapshot
from farelane.sources.literals import create_literal_df
from farelane.sources.scratch import materialize

# Redundant features are excluded because they are collinear and add nothing to a linear fit.
REGRESSORS = (*INDEPENDENT_FEATURES, *CALENDAR_FEATURES)

_TERMS = ("1", *REGRESSORS, LABEL)
_ONE, _TOTAL = 0, len(_TERMS) - 1
_TERM_PAIRS = list(combinations_with_replacement(range(len(_TERMS)), 2))


@dataclass(frozen=True)
class Coefficients:
    """The coefficients shared by all category labels: an intercept and one slope for each of ``REGRESSORS``.

    ``scales`` holds the regressors' training standard deviations, for comparing slopes in different units.
    """

    train_rows: int
    mean_total: float
    intercept: float
    slopes: list[float]
    scales: list[float]


def aggregate_cells(features_df: DataFrame, *keys: str) -> DataFrame:
    """Compute each cell's cross-product sums (``products``) and regressor ranges (``lowest``, ``highest``).

    Expects the output of ``add_features``. ``keys`` are additional grouping columns.
    """
    return features_df.groupBy(*keys, *CATEGORIES).agg(
        _array_column(
            "products",
            (f"sum(double({_TERMS[i]}) * {_TERMS[j]})" for i, j in _TERM_PAIRS),
        ),
        _array_column("lowest", (f"double(min({name}))" for name in REGRESSORS)),
        _array_column("highest", (f"double(max({name}))" for name in REGRESSORS)),
    )


def cell_merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge rows produced by ``aggregate_cells``."""
    return [
        _array_column(
            "products", (f"sum(products[{i}])" for i in range(len(_TERM_PAIRS)))
        ),
        _array_column("lowest", (f"min(lowest[{i}])" for i in range(len(REGRESSORS)))),
        _array_column(
            "highest", (f"max(highest[{i}])" for i in range(len(REGRESSORS)))
        ),
    ]


def solve_cells(
    cells_df: DataFrame, *keys: str
) -> tuple[dict[tuple, Coefficients], Snapshot]:
    """Fit one model per group of the string columns ``keys``. Return the coefficients by key and an effects table.

    The table has ``column_name``, ``label`` and ``effect``. Each category's effects have a trip-weighted mean of zero.
    """
    cells_df = materialize(cells_df, "least-squares-cells")
    rows_by_key = defaultdict(list)
    for row in _absorb_company_effects(cells_df, keys).collect():
        rows_by_key[row[: len(keys)]].append(row)

    coefficients, payments = {}, []
    for key, rows in rows_by_key.items():
        coefficients[key], effects = _solve_coefficients(rows)
        payments += [
            (*key, *effect, coefficients[key].intercept, coefficients[key].slopes)
            for effect in effects.items()
        ]
    key_fields = "".join(f"{name} string, " for name in (*keys, "payment_type"))
    schema = f"{key_fields}effect double, intercept double, slopes array<double>"
    payments = create_literal_df(cells_df.sparkSession, payments, schema)

    trip_count, *feature_sums, target_sum = (
        F.col("products")[term] for term in range(len(_TERMS))
    )
    residual = (
        target_sum
        - trip_count * (F.col("intercept") + F.col("effect"))
        - _weighted_sum(F.col("slopes"), feature_sums)
    )
    by_company = cells_df.join(F.broadcast(payments), [*keys, "payment_type"]).groupBy(
        *keys, "company"
    )
    effect_dfs = payments, by_company.agg(
        (F.sum(residual) / F.sum(trip_count)).alias("effect")
    )
    payment_effects_df, company_effects_df = (
        df.select(
            *keys,
            F.lit(name).alias("column_name"),
            F.col(name).alias("label"),
            "effect",
        )
        for name, df in zip(CATEGORIES, effect_dfs, strict=True)
    )
    return coefficients, Snapshot.take(payment_effects_df.union(company_effects_df))


def add_prediction(
    features_df: DataFrame,
    intercept: Column,
    slopes: Column,
    effects: Snapshot,
    *keys: str,
) -> DataFrame:
    """Add ``prediction`` and ``known_labels`` to the output of ``add_features``. Unknown labels get the mean effect, 0."""
    payment, company = (F.col(f"{name}_effect") for name in CATEGORIES)
    prediction = (
        intercept
        + _weighted_sum(slopes, map(F.col, REGRESSORS))
        + F.zeroifnull(payment)
        + F.zeroifnull(company)
    )
    return join_label_values(
        features_df, effects, CATEGORIES, "effect", "effect", keys
    ).select(
        *features_df.columns,
        prediction.alias("prediction"),
        (payment + company).isNotNull().alias("known_labels"),
    )


def _array_column(name: str, expressions: Iterable[str]) -> Column:
    return F.expr(f"array({', '.join(expressions)})").alias(name)


def _weighted_sum(weights: Column, values: Iterable[Column]) -> Column:
    return sum(weights[i] * value for i, value in enumerate(values))


def _absorb_company_effects(cells_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the normal equation inputs for each pair of payment types that co-occur within a company.

    ``explained`` is the part of each cross-product sum explained by company means, and ``shared`` is the same for
    the two payment type indicators. ``sums`` is only set on diagonal rows, which pair a payment type with itself.
    """
    window = Window.partitionBy(*keys, "company")
    trip_count = F.sum(F.col("products")[_ONE]).over(window)
    with_means_df = cells_df.withColumns(
        {
            "means": F.array(
                *(
                    F.sum(F.col("products")[term]).over(window) / trip_count
                    for term in range(len(_TERMS))
                )
            ),
            "share": F.col("products")[_ONE] / trip_count,
            "others": F.collect_list(
                F.expr(f"struct(payment_type AS other, products[{_ONE}] AS trips)")
            ).over(window),
        }
    )
    explained = _array_column(
        "explained", (f"sum(products[{i}] * means[{j}])" for i, j in _TERM_PAIRS)
    )
    sums = F.when(
        F.col("payment_type") == F.col("other"),
        F.struct(*cell_merge_aggregates(), explained),
    )
    by_pair = with_means_df.select("*", F.inline("others")).groupBy(
        *keys, "payment_type", "other"
    )
    return by_pair.agg(F.expr("sum(share * trips) AS shared"), sums.alias("sums"))


def _solve_coefficients(rows: list[Row]) -> tuple[Coefficients, dict[str, float]]:
    """Solve for one model's coefficients and payment effects, given its rows from ``_absorb_company_effects``."""
    sums = dict(sorted((row.payment_type, row.sums) for row in rows if row.sums))
    products, minimums, maximums, explained = map(
        np.array, zip(*sums.values(), strict=True)
    )
    terms = range(len(_TERMS))
    pair_index = np.array(
        [[_TERM_PAIRS.index((min(i, j), max(i, j))) for j in terms] for i in terms]
    )
    raw_gram = products.sum(axis=0)[pair_index]
    within = (products - explained)[:, pair_index]
    counts = products[:, _ONE]

    # The Gram matrix columns are the terms, followed by one indicator per payment type.
    payment_index = {name: i for i, name in enumerate(sums)}
    indicator_gram = np.diag(counts)
    for row in rows:
        indicator_gram[
            payment_index[row.payment_type], payment_index[row.other]
        ] -= row.shared
    gram = np.block(
        [[within.sum(axis=0), within[:, _ONE].T], [within[:, _ONE], indicator_gram]]
    )
    weights = _solve_normal_equations(gram, np.sqrt([*raw_gram.diagonal(), *counts]))

    regressors = slice(_ONE + 1, _TOTAL)
    means = raw_gram[_ONE] / counts.sum()
    variances = (raw_gram.diagonal() - raw_gram[_ONE] * means).clip(0)[
        regressors
    ] / max(counts.sum() - 1, 1)
    scales = np.where(
        minimums.min(axis=0) < maximums.max(axis=0), np.sqrt(variances), 0
    )
    mean_total = float(means[_TOTAL])
    slopes = weights[regressors].tolist()
    intercept = mean_total - float(means[regressors] @ slopes)
    coefficients = Coefficients(
        int(counts.sum()), mean_total, intercept, slopes, scales.tolist()
    )
    effects = weights[len(_TERMS) :]
    return coefficients, dict(
        zip(sums, (effects - np.average(effects, weights=counts)).tolist(), strict=True)
    )


def _solve_normal_equations(gram: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Return each column's least-squares weight for the trip total. Zero-variance columns get a weight of 0.

    Columns are divided by their norms so that small-scale features aren't mistaken for rounding error.
    """
    active = np.setdiff1d(np.flatnonzero(norms), [_ONE, _TOTAL])
    eigenvalues, eigenvectors = np.linalg.eigh(
        gram[np.ix_(active, active)] / np.outer(norms[active], norms[active])
    )
    is_nonzero = eigenvalues > 1e-12
    eigenvectors = eigenvectors[:, is_nonzero] / norms[active, None]
    weights = np.zeros(len(gram))
    weights[active] = eigenvectors @ (
        gram[_TOTAL, active] @ eigenvectors / eigenvalues[is_nonzero]
    )
    return weights
