"""Test the models against exact NumPy least squares and check their accuracy on held-out trips."""

from dataclasses import astuple

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from farelane.ml import backtest, encoding, importance, statistics, training, tuning
from farelane.ml.features import (
    CALENDAR_FEATURES,
    CATEGORIES,
    NUMERIC_FEATURES,
    add_features,
    is_in_training_split,
    filter_usable_trips,
)
from farelane.ml.models import (
    FOREST,
    LINEAR,
    TotalModel,
    create_forest,
    build_forest_feature_space,
    build_forest_vectors,
)
from farelane.operators import predictions, snapshot
from farelane.operators.cleaning import clean_trips
from farelane.operators.loading import load_trips
from farelane.plans import models
from farelane.plans.features import USABLE_TRIPS_SQL
from farelane.plans.loads import CLEAN_FEED_SQL
from farelane.sources import tables
from tests.support import assert_same_rows, connect_duckdb, raw_trips, make_trip, values


@pytest.fixture(params=["sample", "odd"])
def filled_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def history(spark, sample_dir):
    return clean_trips(tables.trips_raw(spark, sample_dir))


@pytest.fixture(scope="module")
def split(history):
    return training.Split.of(history)


def load_train_test_split(data_dir):
    trips_pdf = connect_duckdb(data_dir).sql(USABLE_TRIPS_SQL).df()
    return trips_pdf[trips_pdf.side == "train"], trips_pdf[trips_pdf.side == "test"]


def has_known_categories(train_pdf, trips_pdf):
    return trips_pdf.payment_type.isin(train_pdf.payment_type) & trips_pdf.company.isin(
        train_pdf.company
    )


def reference_predictions(train_pdf, trips_pdf):
    def build_design_matrix(pdf):
        start = pdf.trip_start_timestamp.dt
        seconds = pdf.trip_seconds
        miles = pdf.trip_miles.astype(float)
        numeric_features = [
            seconds,
            miles,
            pdf.direct_distance,
            miles / seconds,
            start.hour,
            start.weekday.isin([4, 5]),
        ]
        one_hot_features = [
            pdf[name] == label
            for name in CATEGORIES
            for label in train_pdf[name].unique()
        ]
        return np.column_stack([*numeric_features, *one_hot_features]).astype(float)

    scale = np.abs(build_design_matrix(train_pdf)).max(axis=0).clip(1e-12)
    return (
        build_design_matrix(trips_pdf)
        / scale
        @ np.linalg.lstsq(
            build_design_matrix(train_pdf) / scale, train_pdf.trip_total.astype(float)
        )[0]
    )


def rmse(predicted, trips_pdf):
    return (
        float(np.sqrt(np.mean((predicted - trips_pdf.trip_total.astype(float)) ** 2)))
        if len(trips_pdf)
        else None
    )


def test_feature_vectors_match_spark_ml_pipeline(history):
    trips_df = filter_usable_trips(history)
    index_cols = ["payment_index", "company_index"]
    one_hot_cols = ["payment_code", "company_code"]
    stages = [
        StringIndexer(inputCols=list(CATEGORIES), outputCols=index_cols),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(inputCols=list(NUMERIC_FEATURES), outputCol="numbers"),
        StandardScaler(inputCol="numbers", outputCol="scaled"),
        VectorAssembler(
            inputCols=["scaled", *one_hot_cols, *CALENDAR_FEATURES], outputCol="staged"
        ),
    ]
    pipeline_df = (
        Pipeline(stages=stages)
        .fit(add_features(trips_df))
        .transform(add_features(trips_df))
    )
    combined_df = encoding.FeatureSpace.of_trips(trips_df).add_vectors(
        pipeline_df.drop(*index_cols, *one_hot_cols)
    )
    pairs = np.array(
        values(
            combined_df.select(vector_to_array("staged"), vector_to_array("features"))
        )
    )
    np.testing.assert_allclose(pairs[:, 0], pairs[:, 1])


def test_feature_arrays_match_feature_vectors(spark, odd_dir):
    trips_df = filter_usable_trips(clean_trips(tables.trips_raw(spark, odd_dir)))
    feature_space = encoding.FeatureSpace.of_trips(
        trips_df.where("payment_type = 'Cash' AND company <> 'Blue Cab'")
    )
    vectors_df = feature_space.add_vectors(add_features(trips_df)).select(
        vector_to_array("features")
    )
    assert values(
        feature_space.add_arrays(add_features(trips_df)).select("features")
    ) == values(vectors_df)


def test_single_trip_has_no_one_hot_features_and_zero_variance(spark):
    trips_df = clean_trips(raw_trips(spark, [make_trip(start="2024-01-05 22:00")]))
    vectors_df = encoding.FeatureSpace.of_trips(trips_df).add_vectors(
        add_features(trips_df)
    )
    assert values(vectors_df.select(vector_to_array("features"))) == [
        ([0] * 7 + [22, 1],)
    ]


def test_constant_feature_has_zero_variance_across_unevenly_sized_files(
    spark, tmp_path
):
    rows = [
        make_trip(
            start=f"2024-0{month}-04 08:00",
            trip_seconds=700,
            trip_miles=3.3,
            trip_total=10.0 + month,
        )
        for month, count in enumerate([49, 7, 13, 29], start=1)
        for _ in range(count)
    ]
    table = load_trips(raw_trips(spark, rows), str(tmp_path / "trips"))
    assert {
        row[1:] for row in statistics.summarize_feature_scales(table.read()).collect()
    } == {(98, 0, 0, 0, 0)}
    assert {
        row.correlation
        for row in statistics.compute_feature_correlations(table.read()).collect()
    } == {None}
    feature_rows = encoding.build_feature_table(
        spark, table.path, str(tmp_path / "rejects")
    ).collect()
    assert {value for row in feature_rows for value in row.features[:7]} == {0}
    assert TotalModel.fit(LINEAR, table.read()).formula.scales[:5] == [0] * 5


def test_category_lookup_requires_exact_string_match(spark):
    edge_case_names = [
        "",
        " ",
        "cab",
        "Cab",
        '"\\\n',
        "a\0b",
        "\u00e9",
        "e\u0301",
        "\U0001f695",
        "x" * 60_000,
    ]
    rows = [
        make_trip(company=name, trip_total=1.0 + i)
        for i, name in enumerate(edge_case_names)
    ]
    model = TotalModel.fit(LINEAR, clean_trips(raw_trips(spark, rows)))
    rows += [make_trip(company=name) for name in ("cab ", "a", None)]
    scored_df = model.score(clean_trips(raw_trips(spark, rows)), "company")
    assert [row.prediction for row in scored_df.collect()] == pytest.approx(
        [*range(1, 11), None, None, None]
    )


def test_unknown_encoding_or_model_type_raises(history):
    with pytest.raises(ValueError, match="kind of encoding"):
        encoding.encode_labels(history, "hashing")
    with pytest.raises(ValueError, match="the model must be"):
        TotalModel.fit("Guesswork", history)


@pytest.mark.parametrize("max_rows", [0, 1000], ids=["salted", "broadcast"])
def test_linear_model_matches_exact_least_squares(
    spark, filled_dir, monkeypatch, max_rows
):
    monkeypatch.setattr(snapshot, "MAX_BROADCAST_ROWS", max_rows)
    train_pdf, test_pdf = load_train_test_split(filled_dir)
    actual_pdf = models.ml_linear_regression(spark, filled_dir).toPandas()
    assert has_known_categories(train_pdf, test_pdf).all()
    assert sorted(actual_pdf.prediction) == pytest.approx(
        sorted(reference_predictions(train_pdf, test_pdf)), abs=1e-3
    )


def test_linear_fit_computes_same_labels_and_scales_as_feature_space(split):
    model = split.fit(LINEAR)
    feature_space = encoding.FeatureSpace.of_trips(split.train)
    assert_same_rows(
        *(
            values(table.rows.select("column_name", "label"))
            for table in (model.effects, feature_space.labels)
        )
    )
    assert model.train_rows == feature_space.row_count
    assert model.formula.scales[:4] == pytest.approx(
        list(feature_space.scales.values())[:4]
    )


def test_unseen_company_falls_back_to_weighted_mean_effect(spark):
    rows = [make_trip(trip_total=10.0)] * 3 + [
        make_trip(company="Gold Cab", trip_total=30.0)
    ]
    model = TotalModel.fit(LINEAR, clean_trips(raw_trips(spark, rows)))
    new_trips_df = clean_trips(
        raw_trips(
            spark,
            [make_trip(company=name) for name in ("Blue Cab", "Gold Cab", "New Cab")],
        )
    )
    assert [
        row.prediction for row in model.predict(new_trips_df).collect()
    ] == pytest.approx([10, 30, 15])


def test_linear_model_fits_one_effect_per_company_at_high_cardinality(spark, tmp_path):
    rows = [
        make_trip(
            company=f"firm {company_id}",
            trip_miles=miles,
            trip_total=company_id % 17 + 2 * miles,
        )
        for company_id in range(25_000)
        for miles in (1 + company_id % 5, 9)
    ]
    trips_df = load_trips(raw_trips(spark, rows), str(tmp_path / "trips")).read()
    features_df = encoding.build_feature_table(
        spark, str(tmp_path / "trips"), str(tmp_path / "rejects")
    )
    assert len(features_df.first().features) == 7 + 24_999 + 2
    totals, predicted = np.transpose(
        values(
            TotalModel.fit(LINEAR, trips_df)
            .score(trips_df, "trip_total")
            .drop("status")
        )
    )
    np.testing.assert_allclose(predicted, totals, atol=1e-6)


def test_forest_halves_mae_of_mean_baseline(spark, sample_dir):
    train_pdf, test_pdf = load_train_test_split(sample_dir)
    actual_pdf = models.ml_random_forest(spark, sample_dir).toPandas()
    assert sorted(actual_pdf.trip_total) == sorted(test_pdf.trip_total)
    assert actual_pdf.prediction.between(
        train_pdf.trip_total.min(), train_pdf.trip_total.max()
    ).all()
    baseline_mae = (train_pdf.trip_total.mean() - test_pdf.trip_total).abs().mean()
    assert (
        actual_pdf.prediction - actual_pdf.trip_total
    ).abs().mean() <= baseline_mae / 2


def test_held_out_targets_do_not_leak_into_training(history, split):
    altered_df = history.withColumn(
        "trip_total",
        F.col("trip_total") * F.when(is_in_training_split(), 1).otherwise(100),
    )
    original_model, altered_model = (
        data_split.fit(LINEAR) for data_split in (split, training.Split.of(altered_df))
    )
    assert_same_rows(
        [astuple(original_model.formula)],
        [astuple(altered_model.formula)],
        tolerance=1e-6,
    )
    assert_same_rows(
        values(original_model.effects.rows),
        values(altered_model.effects.rows),
        tolerance=1e-6,
    )


def test_model_comparison_metrics_match_saved_predictions(split, sample_dir, tmp_path):
    train_pdf, test_pdf = load_train_test_split(sample_dir)
    expected = []
    actual = values(training.compare_models(split, str(tmp_path)))
    for name, subdir in (
        (LINEAR, "linear_regression"),
        (FOREST, "random_forest_regressor"),
    ):
        saved_pdf = pd.concat(
            pd.read_csv(path) for path in (tmp_path / subdir).glob("part-*")
        )
        assert list(saved_pdf.columns) == ["month", "trip_total", "prediction"]
        test_rmse = rmse(saved_pdf.prediction, saved_pdf)
        expected.append(
            (
                name,
                len(train_pdf),
                len(test_pdf),
                test_rmse,
                float(1 - test_rmse**2 / saved_pdf.trip_total.var(ddof=0)),
            )
        )
    assert_same_rows(actual, expected, tolerance=1e-6)


def test_predicted_revenue_covers_exactly_the_held_out_trips(spark, sample_dir):
    _, test_pdf = load_train_test_split(sample_dir)
    actual = models.ml_predicted_revenue_by_month(spark, sample_dir).collect()
    monthly_totals = [
        (month, len(group), float(group.trip_total.astype(float).sum()))
        for month, group in test_pdf.groupby("month")
    ]
    assert_same_rows(
        [row[:4] for row in actual],
        [(name, *totals) for name in (LINEAR, FOREST) for totals in monthly_totals],
    )
    assert all(
        row.prediction == pytest.approx(row.trip_total, rel=0.15)
        for row in actual
        if row.test_rows >= 100
    )


def test_errors_by_segment_match_exact_least_squares(spark, filled_dir):
    train_pdf, test_pdf = load_train_test_split(filled_dir)
    periods = pd.cut(
        test_pdf.hour_of_day,
        [-1, 6, 12, 18, 23],
        labels=["Night", "Morning", "Afternoon", "Evening"],
    )
    test_pdf = test_pdf.assign(
        day_period=periods.astype(str),
        prediction=reference_predictions(train_pdf, test_pdf),
    )
    expected = [
        (
            segment,
            label,
            len(group),
            float((group.prediction - group.trip_total).mean()),
            rmse(group.prediction, group),
        )
        for segment in (*CATEGORIES, "month", "day_period")
        for label, group in test_pdf.groupby(segment)
    ]
    assert_same_rows(
        values(models.ml_error_by_segment(spark, filled_dir)), expected, tolerance=1e-3
    )


def expected_scores(data_dir):
    train_pdf = pd.concat(load_train_test_split(data_dir))
    feed_pdf = (
        connect_duckdb(data_dir)
        .sql(CLEAN_FEED_SQL)
        .df()
        .set_index("feed_id")
        .sort_index()
    )
    has_valid_measures = (
        (feed_pdf.trip_seconds > 0)
        & (feed_pdf.trip_miles > 0)
        & np.isfinite(feed_pdf.trip_miles)
    )
    feed_pdf["status"] = np.select(
        [~has_valid_measures, ~has_known_categories(train_pdf, feed_pdf)],
        ["bad_measures", "unknown_category"],
        "scored",
    )
    feed_pdf.loc[feed_pdf.status == "scored", "prediction"] = reference_predictions(
        train_pdf, feed_pdf[feed_pdf.status == "scored"]
    )
    return feed_pdf


def test_saved_model_scores_new_trips(spark, filled_dir):
    expected_pdf = expected_scores(filled_dir)
    actual_pdf = (
        models.ml_score_new_trips(spark, filled_dir)
        .toPandas()
        .set_index("feed_id")
        .sort_index()
    )
    assert actual_pdf.status.to_dict() == expected_pdf.status.to_dict()
    np.testing.assert_allclose(
        actual_pdf.prediction, expected_pdf.prediction, atol=1e-3
    )


def expected_backtest(data_dir, before="9999"):
    trips_pdf = pd.concat(load_train_test_split(data_dir)).query(
        f"month != '1990-01' and month < '{before}'"
    )
    for month in sorted(trips_pdf.month.unique())[1:]:
        train_pdf = trips_pdf[trips_pdf.month < month]
        test_pdf = trips_pdf[trips_pdf.month == month]
        test_pdf = test_pdf[has_known_categories(train_pdf, test_pdf)]
        rmse_values = rmse(reference_predictions(train_pdf, test_pdf), test_pdf), rmse(
            train_pdf.trip_total.astype(float).mean(), test_pdf
        )
        yield month, len(train_pdf), len(test_pdf), *rmse_values


def test_backtest_matches_monthly_refit(spark, sample_dir):
    assert_same_rows(
        values(models.ml_backtest_by_month(spark, sample_dir)),
        expected_backtest(sample_dir),
        1e-6,
    )


def test_backtest_is_unchanged_when_effects_exceed_broadcast_threshold(
    history, sample_dir, monkeypatch
):
    monkeypatch.setattr(snapshot, "MAX_BROADCAST_ROWS", 5)
    actual_df = backtest.backtest_by_month(history.where("month < '2024-04'"))
    assert_same_rows(
        values(actual_df), expected_backtest(sample_dir, before="2024-04"), 1e-6
    )


def test_backtest_rmse_is_null_for_month_with_only_unseen_companies(spark):
    rows = [
        make_trip(),
        make_trip(start=None),
        make_trip(start="2024-02-01", company="New Cab"),
    ]
    assert values(backtest.backtest_by_month(clean_trips(raw_trips(spark, rows)))) == [
        ("2024-02", 1, 0, None, None)
    ]


def test_tuning_saves_and_evaluates_forest_with_lowest_cv_rmse(spark, split, tmp_path):
    stump, deep = tuning.tune_forest(
        split, str(tmp_path), depths=(1, 6), tree_counts=(5,), folds=2
    ).collect()
    assert (
        deep.chosen
        and not stump.chosen
        and deep.cv_rmse < stump.cv_rmse
        and stump.test_rmse is None
    )
    saved_model = TotalModel.load(spark, str(tmp_path))
    assert (saved_model.forest.getMaxDepth(), saved_model.forest.getNumTrees) == (6, 5)
    predictions_pdf = saved_model.predict(split.test).toPandas()
    assert deep.test_rmse == pytest.approx(
        rmse(predictions_pdf.prediction, predictions_pdf)
    )


def test_tuning_query_saves_best_model(spark, sample_dir, split, tmp_path, monkeypatch):
    monkeypatch.setattr(models, "new_folder", lambda *_: str(tmp_path))
    candidates = models.ml_forest_tuning(spark, sample_dir).collect()
    (best_candidate,) = (row for row in candidates if row.chosen)
    assert len(
        {row.cv_rmse for row in candidates}
    ) == 12 and best_candidate.cv_rmse == min(row.cv_rmse for row in candidates)
    saved_model = TotalModel.load(spark, str(tmp_path))
    assert (
        saved_model.forest.getMaxDepth(),
        saved_model.forest.getNumTrees,
    ) == best_candidate[:2]
    predictions_pdf = saved_model.predict(split.test).toPandas()
    assert best_candidate.test_rmse == pytest.approx(
        rmse(predictions_pdf.prediction, predictions_pdf)
    )


def test_first_n_trees_match_predictions_of_n_tree_forest(split):
    feature_space = encoding.FeatureSpace.of_trips(split.train)
    train_df, test_df = (
        feature_space.add_vectors(add_features(df)) for df in (split.train, split.test)
    )
    forest = create_forest().setNumTrees(3).fit(train_df)
    expected = [
        values(model.transform(test_df).select("prediction"))
        for model in (forest, forest.trees[0])
    ]
    actual = values(
        tuning.predict_by_first_trees(forest, test_df, [3, 1]).select("predictions")
    )
    np.testing.assert_allclose(np.vstack(actual), np.hstack(expected))


def make_varied_trips(spark, count):
    rng = np.random.default_rng(5)
    rows = [
        make_trip(
            trip_id=str(i),
            company=f"firm {i % 4}",
            trip_miles=miles,
            trip_total=3 * miles + rng.uniform(1, 9),
        )
        for i, miles in enumerate(rng.uniform(1, 20, count).tolist())
    ]
    return clean_trips(raw_trips(spark, rows))


def test_truncated_trees_match_predictions_of_shallower_forest(spark):
    trips_df = make_varied_trips(spark, 300)
    vectors_df = encoding.FeatureSpace.of_trips(trips_df).add_vectors(
        add_features(trips_df)
    )
    shallow_forest, deep_forest = (
        create_forest().setNumTrees(4).setMaxDepth(depth).fit(vectors_df)
        for depth in (3, 7)
    )
    expected = [
        values(model.transform(vectors_df).select("prediction"))
        for model in (shallow_forest, deep_forest)
    ]
    actual = values(
        tuning.predict_by_first_trees(deep_forest, vectors_df, [4], [3, 7]).select(
            "predictions"
        )
    )
    np.testing.assert_allclose(np.vstack(actual), np.hstack(expected))


def test_tuning_fits_one_forest_per_fold_and_refits_best_candidate(
    spark, tmp_path, monkeypatch
):
    fit_calls, original_fit = [], tuning._grow
    monkeypatch.setattr(
        tuning,
        "_grow",
        lambda vectors_df, *params: fit_calls.append(params)
        or original_fit(vectors_df, *params),
    )
    synthetic_split = training.Split.of(make_varied_trips(spark, 300))
    candidates = tuning.tune_forest(
        synthetic_split, str(tmp_path), depths=(1, 2, 3), tree_counts=(2, 4), folds=2
    ).collect()
    assert len({row.cv_rmse for row in candidates}) == 6
    assert fit_calls == [(3, 4), (3, 4), *(row[:2] for row in candidates if row.chosen)]


def test_oversized_partition_is_split_without_row_loss_and_clusters_similar_trips(
    spark, monkeypatch
):
    monkeypatch.setattr("farelane.ml.models.FOREST_TASK_ROWS", 20)
    trips_df = make_varied_trips(spark, 300).coalesce(1)
    vectors_df = build_forest_vectors(trips_df, build_forest_feature_space(trips_df))
    partitioned_pdf = vectors_df.select(
        "trip_id", "trip_miles", F.spark_partition_id().alias("task")
    ).toPandas()
    assert (
        sorted(map(int, partitioned_pdf.trip_id)) == list(range(300))
        and partitioned_pdf.task.value_counts().max() <= 20
    )
    assert partitioned_pdf.groupby("task").trip_miles.pct_change().min() > -0.25


@pytest.mark.parametrize(
    "query",
    [
        models.ml_predicted_revenue_by_month,
        models.ml_random_forest,
        models.ml_feature_importance,
        models.ml_model_comparison,
    ],
)
def test_forest_fits_on_all_training_rows_with_bounded_partition_size(
    spark, tmp_path, monkeypatch, query
):
    rows = [
        make_trip(trip_id=str(i), trip_miles=1.0 + i % 9, trip_total=5.0 + i % 9)
        for i in range(2000)
    ]
    raw_trips(spark, rows).write.parquet(str(tmp_path / "trips_raw.parquet"))
    partition_sizes = []
    original_fit = RandomForestRegressor.fit

    def count_and_fit(forest, vectors_df):
        partition_sizes.extend(
            count
            for _, count in vectors_df.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_fit(forest, vectors_df)

    monkeypatch.setattr(RandomForestRegressor, "fit", count_and_fit)
    monkeypatch.setattr("farelane.ml.models.FOREST_TASK_ROWS", 120)
    assert query(spark, str(tmp_path)).collect()
    assert (
        sum(partition_sizes)
        == raw_trips(spark, rows).where(is_in_training_split()).count()
        and max(partition_sizes) <= 120
    )


def test_tuning_raises_on_too_few_trips(spark, tmp_path):
    with pytest.raises(ValueError, match="a training trip in each"):
        trips_df = clean_trips(raw_trips(spark, [make_trip()]))
        tuning.tune_forest(training.Split(trips_df, trips_df), str(tmp_path))


def test_feature_importance_ranks_predictive_feature_first(spark):
    rng = np.random.default_rng(4)
    rows = [
        make_trip(
            trip_id=str(i),
            company=f"firm {i % 3}",
            trip_total=10.0 + 20 * (i % 3),
            trip_miles=rng.uniform(1, 9),
        )
        for i in range(600)
    ]
    synthetic_split = training.Split.of(clean_trips(raw_trips(spark, rows)))
    top_feature, *other_features = sorted(
        importance.compute_feature_importance(
            synthetic_split.fit(FOREST), synthetic_split.test
        ).collect()
    )
    assert (
        (top_feature.place, top_feature.feature) == (1, "company")
        and top_feature.rmse_increase > 5
        and top_feature.split_share > 0.9
    )
    assert len(other_features) == 10 and all(
        abs(row.rmse_increase) < 1 for row in other_features
    )
    assert sum(
        row.split_share for row in (top_feature, *other_features)
    ) == pytest.approx(1)


@pytest.mark.parametrize(
    "query",
    [
        models.ml_random_forest,
        models.ml_score_new_trips,
        models.ml_backtest_by_month,
        models.ml_forest_tuning,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert values(query(spark, empty_dir)) == []


def test_model_comparison_returns_null_metrics_for_empty_input(spark, empty_dir):
    expected = [(name, 0, 0, None, None) for name in (LINEAR, FOREST)]
    assert_same_rows(values(models.ml_model_comparison(spark, empty_dir)), expected)


def test_scatter_sample_is_representative_and_independent_of_partitioning(
    spark, data_dir
):
    sample = models.sample_scatter_points(spark, data_dir)
    repartitioned_df = tables.past_predictions(spark, data_dir).repartition(
        5, "prediction"
    )
    assert_same_rows(
        values(sample), values(predictions.sample_predictions(repartitioned_df))
    )

    eligible_pdf = (
        connect_duckdb(data_dir)
        .sql(
            "FROM past_predictions WHERE isfinite(trip_total) AND isfinite(prediction)"
        )
        .df()
    )
    sample = sample.toPandas().sort_values("prediction_id")
    for name, population in eligible_pdf.groupby("model_name"):
        model_sample = sample[sample.model_name == name]
        assert list(model_sample.sample_no) == list(
            range(1, min(500, len(population)) + 1)
        )
        assert (
            set(model_sample.eligible_rows) == {len(population)}
            and model_sample.prediction_id.is_unique
        )
        for column in ("prediction_id", "trip_total", "prediction"):
            ecdfs = [
                np.searchsorted(np.sort(pdf[column]), population[column], "right")
                / len(pdf)
                for pdf in (model_sample, population)
            ]
            assert np.abs(ecdfs[0] - ecdfs[1]).max() <= 0.12
