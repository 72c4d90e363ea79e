"""Document quality scoring: kernel ridge regression on text statistics, calibrated to probabilities."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm.arrays import list_array_to_matrix, matrix_to_list_array
from farelane.llm.frames import store
from farelane.llm.tasks import (
    PARTIAL_SUMS_SCHEMA,
    reduce_partial_sums,
    map_batches,
    map_texts,
    encode_partial_sums,
)
from farelane.llm.text_statistics import STATISTICS, compute_text_statistics

# Candidate (bandwidth, ridge penalty) pairs. Bandwidths are in standard deviations of each statistic.
KERNELS = ((2.0, 1.0), (4.0, 0.1), (8.0, 0.01))

# For calibration, ridge scores are clipped to [-1, 2] and binned in steps of 0.001 to bound what the driver collects.
_STEPS_PER_UNIT = 1000


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features whose dot products approximate a Gaussian kernel (Rahimi and Recht, 2007)."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, num_features: int, seed: int
    ) -> "FourierFeatures":
        """Sample random features for the kernel ``exp(-|(x - y) / bandwidths|^2 / 2)``."""
        rng = np.random.default_rng(seed)
        return cls(
            rng.normal(size=(len(bandwidths), num_features)) / bandwidths[:, None],
            rng.uniform(0, 2 * np.pi, num_features),
        )

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self.phases)) * np.cos(
            statistics @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights over the features, and an isotonic calibration curve from ridge scores to probabilities.

    ``error`` is the leave-one-out mean squared error of the ridge scores on the training documents.
    """

    features: FourierFeatures
    weights: np.ndarray
    base_rate: float
    curve: tuple[np.ndarray, np.ndarray]
    error: float

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of statistics."""
        return np.interp(
            self.base_rate + self.features(statistics) @ self.weights, *self.curve
        )


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a ``statistics`` array per row, materialized so that fitting and scoring share one scan."""
    stats_df = map_texts(
        docs,
        lambda texts: [matrix_to_list_array(compute_text_statistics(texts))],
        "statistics array<double>",
    )
    return store(stats_df, "text-statistics")


def fit_quality(
    stats_df: DataFrame,
    labels: DataFrame,
    kernels: Sequence[tuple[float, float]] = KERNELS,
    features: int = 256,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on all documents in ``stats_df`` with a ``quality`` of 0 or 1 in ``labels``, without sampling.

    Kernel selection and calibration use exact leave-one-out scores, so no validation set is needed.

    Constant statistics are ignored. Duplicate rows or labels count once per occurrence, and rows with a null id or
    quality are skipped. With no labels every score is 0.5; with a single class every score equals that class.
    """
    valid_labels = labels.select(
        "doc_id", F.col("quality").cast("double").alias("label")
    ).where("label IN (0, 1)")
    train_df = store(
        stats_df.select("doc_id", "statistics")
        .join(valid_labels, "doc_id")
        .drop("doc_id"),
        "labelled",
    )
    stat_cols = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    stddevs = (
        F.when(F.min(col) < F.max(col), F.stddev_pop(col)).otherwise(np.inf)
        for col in stat_cols
    )
    base_rate, stddevs = train_df.agg(F.avg("label"), F.array(*stddevs)).first()
    candidates = [
        (FourierFeatures.draw(bandwidth * np.array(stddevs), features, seed), penalty)
        for bandwidth, penalty in kernels
    ]
    if base_rate is None:
        return QualityModel(
            candidates[0][0],
            np.zeros(features),
            0.5,
            (np.array([0.5]), np.array([0.5])),
            0.25,
        )
    return min(
        (_fit_kernel(train_df, base_rate, *candidate) for candidate in candidates),
        key=lambda model: model.error,
    )


def score_quality(stats_df: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` in [0, 1] for every row of ``stats_df``, regardless of its id.

    Identical texts get the same score. A null or empty text is scored normally, from all-zero statistics.
    """

    def score_batches(batches):
        return (
            [batch["doc_id"], model.score(list_array_to_matrix(batch["statistics"]))]
            for batch in batches
        )

    return map_batches(
        stats_df.select("doc_id", "statistics"),
        score_batches,
        "doc_id bigint, score double",
    )


def _fit_kernel(
    train_df: DataFrame, base_rate: float, feature_map: FourierFeatures, penalty: float
) -> QualityModel:
    """Fit and calibrate a ridge model for one kernel.

    The first pass sums each partition's normal equations; the second aggregates labels by leave-one-out score.
    """
    num_features = len(feature_map.phases)

    def sum_normal_equations(batches):
        sums = np.zeros((num_features, num_features + 1))
        for batch in batches:
            design_matrix = feature_map(list_array_to_matrix(batch["statistics"]))
            sums += design_matrix.T @ np.column_stack(
                [design_matrix, batch["label"].to_numpy() - base_rate]
            )
        yield encode_partial_sums(sums.ravel())

    equations = reduce_partial_sums(
        map_batches(train_df, sum_normal_equations, PARTIAL_SUMS_SCHEMA)
    ).reshape(num_features, -1)
    inverse = np.linalg.inv(equations[:, :-1] + penalty * np.eye(num_features))
    weights = inverse @ equations[:, -1]

    def score_leave_one_out(batches):
        for batch in batches:
            design_matrix = feature_map(list_array_to_matrix(batch["statistics"]))
            labels = batch["label"].to_numpy()
            leverage = (design_matrix @ inverse * design_matrix).sum(axis=1)
            scores = labels - (labels - base_rate - design_matrix @ weights) / (
                1 - leverage
            )
            yield [
                np.round(scores.clip(-1, 2) * _STEPS_PER_UNIT) / _STEPS_PER_UNIT,
                labels,
            ]

    score_bins = map_batches(
        train_df, score_leave_one_out, "score double, label double"
    ).groupBy("score")
    scores, rates, counts = np.array(
        sorted(score_bins.agg(F.avg("label"), F.count("*")).collect())
    ).T
    mse = np.average((scores - rates) ** 2 + rates * (1 - rates), weights=counts)
    return QualityModel(
        feature_map,
        weights,
        base_rate,
        fit_isotonic_curve(scores, rates, counts),
        float(mse),
    )


def fit_isotonic_curve(
    scores: np.ndarray, rates: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a weighted isotonic regression of ``rates`` on ``scores`` and return its breakpoints.

    Uses the pool adjacent violators algorithm. ``scores`` must be in ascending order.
    """
    blocks: list[tuple[float, float, float, float]] = []
    for score, rate, count in zip(scores, rates, counts, strict=True):
        min_score = score
        while blocks and blocks[-1][2] >= rate:
            min_score, _, prev_rate, prev_count = blocks.pop()
            rate, count = np.average(
                [rate, prev_rate], weights=[count, prev_count], returned=True
            )
        blocks.append((min_score, score, rate, count))
    breakpoints = dict(
        (bound, rate)
        for min_score, max_score, rate, _ in blocks
        for bound in (min_score, max_score)
    )
    return np.array(list(breakpoints)), np.array(list(breakpoints.values()))
