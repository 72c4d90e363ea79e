"""Test each quality scoring step against its definition, and classifier accuracy on held-out documents."""

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from farelane.llm import quality, queries
from farelane.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_random_text
from tests.support import assert_same_rows, values

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_text_statistics_match_hand_computed_values():
    _, actual, empty_stats = compute_text_statistics(
        pa.array(["a b a", "a b a b a a\nX9#!", ""])
    )
    per_byte = dict.fromkeys(
        ["capitals", "digits", "exclamations", "symbols", "line_breaks"], 1 / 16
    )
    per_word = {
        "short_words": 6 / 7,
        "doubled_words": 1 / 7,
        "repeated_words": 4 / 7,
        "repeated_triples": 1 / 7,
    }
    expected = {name: np.sqrt(ratio) for name, ratio in (per_byte | per_word).items()}
    expected |= {
        "length": np.log(8),
        "word_length": np.log(17 / 7),
        "stops": 0,
        "long_words": 0,
    }
    assert (
        dict(zip(STATISTICS, actual, strict=True)) == pytest.approx(expected)
        and not empty_stats.any()
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, np.inf])
    features = quality.FourierFeatures.draw(bandwidths, 20_000, seed=1)(points)
    kernel = np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_isotonic_regression_pools_adjacent_violators_by_weight():
    curve = quality.fit_isotonic_curve(
        np.arange(5.0), np.array([0.1, 0.6, 0.8, 0.0, 0.9]), np.array([1, 1, 1, 2, 1])
    )
    assert np.interp(np.arange(5), *curve) == pytest.approx(
        [0.1, 0.35, 0.35, 0.35, 0.9]
    )


def test_distributed_fit_matches_ridge_solution_and_is_calibrated(spark):
    rng = np.random.default_rng(3)
    points = np.pad(rng.normal(size=(6000, 2)), ((0, 0), (0, len(STATISTICS) - 2)))
    true_probs = np.where(np.linalg.norm(points, axis=1) < 1.2, 0.9, 0.2)
    labels = (rng.random(6000) < true_probs).astype(int)
    stats_df = documents(
        spark, enumerate(points.tolist()), "doc_id bigint, measures array<double>"
    )
    stats_df = stats_df.selectExpr("doc_id", "measures AS statistics")
    overfit_params = (0.01, 0.5)
    best_params = (1.0, 0.1)
    underfit_params = (100.0, 50.0)
    labels_df = documents(spark, enumerate(labels.tolist()), LABEL_SCHEMA)
    model = quality.fit_quality(
        stats_df, labels_df, [overfit_params, best_params, underfit_params], features=64
    )

    features = model.features(points)
    expected_weights = np.linalg.solve(
        features.T @ features + 0.1 * np.eye(64), features.T @ (labels - labels.mean())
    )
    assert model.weights == pytest.approx(expected_weights, abs=1e-6)
    assert np.abs(model.score(points) - true_probs).mean() < 0.05


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, sample_docs, tmp_path
):
    labels = pd.read_parquet(f"{sample_dir}/labels.parquet")
    scores_df = queries.quality_scores(spark, sample_dir)
    scores_pdf = scores_df.toPandas()
    assert (
        len(scores_pdf) == len(sample_docs)
        and (scores_pdf.predicted == (scores_pdf.score >= 0.7)).all()
    )
    assert (
        scores_pdf.merge(labels).query("held_out").groupby("quality").predicted.mean()
        - [0, 1]
    ).abs().max() <= 0.1

    labels.loc[
        [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels.doc_id],
        "quality",
    ] = 0
    labels.to_parquet(tmp_path / "labels.parquet")
    sample_docs.reset_index().to_parquet(tmp_path / "documents.parquet")
    assert_same_rows(
        values(queries.quality_scores(spark, str(tmp_path))),
        values(scores_df),
        tolerance=1e-6,
    )


def test_scoring_handles_edge_case_rows_and_labels(spark):
    clean_rows = [(100 + seed, generate_random_text(60, seed)) for seed in range(20)]
    noisy_rows = [
        (200 + seed, generate_random_text(60, seed).replace(" ", "### "))
        for seed in range(20)
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *clean_rows,
        *noisy_rows,
        (None, clean_rows[0][1]),
        noisy_rows[0],
    ]
    labels = [
        (doc_id, int(doc_id < 200)) for doc_id, _ in clean_rows[1:] + noisy_rows[1:]
    ] + [(None, 1), (100, None), (101, 1)]
    stats_df = quality.compute_document_statistics(documents(spark, rows))
    scored_rows = quality.score_quality(
        stats_df, quality.fit_quality(stats_df, documents(spark, labels, LABEL_SCHEMA))
    ).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[None] == scores[100] > 0.7 > scores[200] and scores[0] == scores[1]


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(3, 1)], 1.0), ([(3, 0), (11, 0)], 0.0)]
)
def test_insufficient_labels_produce_constant_score(
    spark, odd_docs, no_docs, labels, score
):
    stats_df = quality.compute_document_statistics(odd_docs)
    model = quality.fit_quality(stats_df, documents(spark, labels, LABEL_SCHEMA))
    assert {row.score for row in quality.score_quality(stats_df, model).collect()} == {
        score
    }
    assert (
        values(
            quality.score_quality(quality.compute_document_statistics(no_docs), model)
        )
        == []
    )
