"""Test fitted models against exact solutions and holdout baselines."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stridewatch import schemas
from stridewatch.functions.times import moment
from stridewatch.operators.regression import LinearModel, fit_huber
from stridewatch.plans import (
    assessments,
    forecasts,
    gait,
    risk_by_age,
    risk_over_time,
    scoring,
)
from stridewatch.records.risks import (
    READING_COLUMNS,
    READING_DDL,
    readings,
    readings_with_birth_year,
)
from stridewatch.records.steps import ASSESSMENT_KEY, build_timed_assessments
from stridewatch.sources.dataset import Dataset
from stridewatch.sources.scratch import stage
from stridewatch.sources.topics import FolderTopic
from tests import brute_force
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.made_up import DAY, SECOND, START, make_df

MAY = datetime(2024, 5, 1)
JUNE = datetime(2024, 6, 1)
FEATURES_DDL = (
    f"customer string, assessment_no long, {' double, '.join(gait.FEATURES)} double"
)


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_sorted_readings(spark, data_dir) -> pd.DataFrame:
    return (
        readings(Dataset(spark, data_dir).risk_records())
        .toPandas()
        .sort_values("risk_time")
    )


def with_features(spark, data_dir, result) -> tuple[pd.DataFrame, np.ndarray]:
    features = gait.assessment_gait_features(spark, data_dir).toPandas()
    merged = result.toPandas().merge(features, how="outer", validate="1:1")
    return merged, merged[list(gait.FEATURES)].to_numpy()


def baseline_error(
    examples: pd.DataFrame, feature_cols: list[str], label_col: str, is_train
) -> float:
    train = examples[is_train]
    holdout = examples[~is_train]
    coefficients = brute_force.fit_least_squares(train[feature_cols], train[label_col])
    return (
        (
            brute_force.with_intercept(holdout[feature_cols]) @ coefficients
            - holdout[label_col]
        )
        .abs()
        .mean()
    )


def test_age_trend_minimizes_huber_loss(spark, data_dir):
    dataset = Dataset(spark, data_dir)
    points = readings_with_birth_year(
        dataset.risk_records(), dataset.change_records()
    ).toPandas()
    centred_ages = (points.risk_time.dt.year - points.birth_year - 75).to_numpy()
    scores = points.score.to_numpy()
    trend = risk_by_age.robust_age_trend(spark, data_dir).first()
    residuals = scores - trend.score_at_75 - trend.change_per_year * centred_ages
    assert trend.readings == len(points)
    assert trend.mean_loss == pytest.approx(
        brute_force.huber_loss(residuals, 5), rel=1e-10
    )
    assert trend.mean_loss == pytest.approx(
        brute_force.minimize_huber_loss(centred_ages, scores, 5), rel=1e-10
    )


def test_age_trend_is_null_for_single_age(spark):
    points = make_df(
        spark, [("a", START, 1.0, 1950)] * 2, f"{READING_DDL}, birth_year int"
    )
    assert collect_sorted_rows(risk_by_age.fit_age_trend(points)) == [
        (2, None, None, None)
    ]


@pytest.mark.parametrize(
    "labels",
    [[3, 5, 7, 9, 11], [9e3, -7e3, 4e4, 1e3, 2e4]],
    ids=["exact line", "all far out"],
)
def test_huber_fit_handles_edge_cases(spark, labels):
    xs, ys = np.arange(5.0), np.array(labels, float)
    model = fit_huber(make_df(spark, zip(xs, ys), "x double, y double"), ["x"], "y", 5)
    assert (
        model.mean_loss
        <= brute_force.minimize_huber_loss(xs, ys, 5) * (1 + 1e-9) + 1e-12
    )


def test_adjusted_weekly_risk_matches_penalized_least_squares(spark, data_dir):
    scores = load_sorted_readings(spark, data_dir)
    week = scores.risk_time.dt.to_period("W").dt.start_time.dt.date
    week_dummies = pd.get_dummies(week)
    customer_dummies = pd.get_dummies(scores.customer)
    design = np.hstack([week_dummies, customer_dummies]).astype(float)
    penalty = np.diag([0] * week_dummies.shape[1] + [1] * customer_dummies.shape[1])
    expected = np.linalg.solve(design.T @ design + penalty, design.T @ scores.score)
    result = (
        risk_over_time.adjusted_weekly_risk(spark, data_dir)
        .toPandas()
        .sort_values("risk_week")
    )
    assert list(result.risk_week) == list(week_dummies.columns)
    assert list(result.readings) == list(week_dummies.sum())
    assert list(result.mean_score) == pytest.approx(
        list(scores.groupby(week).score.mean())
    )
    assert list(result.adjusted_score) == pytest.approx(
        expected[: len(result)], abs=0.001
    )


def test_band_outlook_matches_transition_matrix_powers(spark, odd_dir, tiny_slices):
    scores = load_sorted_readings(spark, odd_dir)
    bands = pd.Series(np.digitize(scores.score, [-5, 0, 5, 10]), scores.index)
    transition_matrix = pd.crosstab(
        bands.groupby(scores.customer).shift(), bands, normalize="index"
    )
    expected = [
        (horizon, *cell, float(probability))
        for horizon in range(1, 13)
        for cell, probability in np.ndenumerate(
            np.linalg.matrix_power(transition_matrix.to_numpy(), horizon)
        )
    ]
    assert_same_rows(risk_over_time.risk_band_outlook(spark, odd_dir), expected)


def test_band_without_outgoing_transitions_is_absorbing(spark):
    scores = make_df(spark, [("a", START, -5.0), ("a", START + DAY, 10.0)], READING_DDL)
    transitions = risk_over_time.forecast_band_transitions(scores).where(
        "tests_ahead = 12 AND chance = 1"
    )
    assert collect_sorted_rows(transitions, "from_band", "to_band") == [
        (0, 0),
        (1, 4),
        (2, 2),
        (3, 3),
        (4, 4),
    ]


def test_gait_distances_are_mahalanobis(spark, data_dir):
    result, features = with_features(
        spark, data_dir, gait.gait_anomalies(spark, data_dir)
    )
    centred = features - features.mean(axis=0)
    expected = (centred @ np.linalg.inv(np.cov(features.T)) * centred).sum(axis=1)
    assert list(result.distance) == pytest.approx(expected, rel=1e-9)
    assert list(result.unusual) == list(expected > 18.47)


@pytest.mark.parametrize("flaw", ["few rows", "constant", "dependent"])
def test_singular_covariance_yields_null_distances(spark, flaw):
    features = np.random.default_rng(0).random((4 if flaw == "few rows" else 40, 4))
    if flaw != "few rows":
        features[:, 3] = (
            0.1 if flaw == "constant" else features[:, 0] - 3 * features[:, 1]
        )
    df = make_df(
        spark, [("a", n, *row) for n, row in enumerate(features)], FEATURES_DDL
    )
    assert set(collect_sorted_rows(gait.flag_outliers(df), "distance", "unusual")) == {
        (None, False)
    }


def test_gait_clusters_converge_with_lower_inertia_than_quartiles(
    spark, sample_dir, tiny_slices
):
    result, features = with_features(
        spark, sample_dir, gait.gait_clusters(spark, sample_dir)
    )
    points = pd.DataFrame((features - features.mean(axis=0)) / features.std(axis=0))

    def compute_inertia(labels):
        return ((points - points.groupby(labels).transform("mean")) ** 2).sum().sum()

    centroids = points.groupby(result.cluster_no).mean()
    nearest = (
        ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert (
        list(centroids.index) == [0, 1, 2, 3] and centroids[0].is_monotonic_increasing
    )
    assert (nearest == result.cluster_no).mean() >= 0.99
    assert compute_inertia(result.cluster_no) < compute_inertia(
        pd.qcut(result.duration_s, 4, labels=False)
    )


def test_empty_cluster_reseeding_is_independent_of_row_order(spark):
    rows = [("a", n, 20.0 + 10 * (n >= 50), 0.1, 0.1, 0.0) for n in range(100)]
    rows += [("a", 100, 30.0, 0.1, 0.1, 1.0), ("a", 101, 30.0, 0.1, 0.1, -1.0)]
    first, second = (
        gait.cluster_gaits(make_df(spark, r, FEATURES_DDL)) for r in (rows, rows[::-1])
    )
    assert sorted(
        size for _, size in first.groupBy("cluster_no").count().collect()
    ) == [1, 1, 50, 50]
    assert_same_rows(first, second)


def test_forecasts_beat_least_squares_on_holdout_readings(spark, sample_dir):
    scores = load_sorted_readings(spark, sample_dir)
    lag_features = {
        f"back{n}": scores.groupby("customer").score.shift(n) for n in (1, 2, 3)
    }
    examples = scores.assign(**lag_features).dropna()
    is_train = examples.risk_time < JUNE
    result = forecasts.next_score_forecast(spark, sample_dir).toPandas()
    assert_same_rows(
        result.iloc[:, :4].to_numpy(), examples[~is_train].iloc[:, :4].to_numpy()
    )
    mae = (result.predicted_score - result.actual_score).abs().mean()
    assert mae <= baseline_error(examples, list(lag_features), "score", is_train)


def test_forecast_has_no_target_leakage(spark, odd_dir):
    scores = readings(Dataset(spark, odd_dir).risk_records())
    is_last = F.col("risk_time") == moment(scores.agg(F.max("risk_time")).first()[0])
    altered = scores.withColumn("score", F.when(is_last, 500).otherwise(F.col("score")))
    first, second = (
        forecasts.forecast_scores(s, JUNE).drop("actual_score")
        for s in (scores, altered)
    )
    assert_same_rows(first, second)


def test_learned_score_matches_least_squares_on_holdout_assessments(spark, sample_dir):
    assessments_pdf = build_timed_assessments(
        Dataset(spark, sample_dir).step_events()
    ).toPandas()
    assessments_pdf = assessments_pdf.sort_values(["finished_at", "assessment_no"])
    durations = assessments_pdf.duration_s.where(assessments_pdf.unbroken).groupby(
        assessments_pdf.customer
    )
    lag_features = {f"back{n}": durations.shift(n) for n in range(4)}
    examples = pd.merge_asof(
        assessments_pdf.assign(**lag_features).dropna(),
        load_sorted_readings(spark, sample_dir),
        by="customer",
        left_on="finished_at",
        right_on="risk_time",
        direction="forward",
        tolerance=60 * SECOND,
    )
    result = scoring.learn_score_from_assessments(spark, sample_dir).toPandas()
    expected = examples.loc[examples.finished_at >= JUNE, [*ASSESSMENT_KEY, "score"]]
    assert_same_rows(
        result.iloc[:, :3].fillna(np.inf).to_numpy(), expected.fillna(np.inf).to_numpy()
    )
    labelled = examples.dropna()
    mae = (result.predicted_score - result.actual_score).abs().mean()
    assert mae <= 1.02 * baseline_error(
        labelled, list(lag_features), "score", labelled.finished_at < JUNE
    )


@pytest.mark.parametrize(
    "folder, allowed_ratio", [("sample_dir", 1.001), ("large_sample_dir", 0.95)]
)
def test_lapse_model_matches_or_beats_recency_baseline_on_holdout(
    spark, request, folder, allowed_ratio
):
    data_dir = request.getfixturevalue(folder)
    scores = load_sorted_readings(spark, data_dir)

    def build_examples(cutoff):
        month = timedelta(days=30)
        before = scores[scores.risk_time.between(cutoff - month, cutoff, "left")]
        after = scores[scores.risk_time.between(cutoff, cutoff + month, "left")]
        recency_days = (cutoff - before.groupby("customer").risk_time.max()) / DAY
        return recency_days, ~recency_days.index.isin(after.customer)

    recency_days, lapsed = build_examples(JUNE)
    result = forecasts.customer_lapse_prediction(spark, data_dir).toPandas()
    assert_same_rows(
        result.iloc[:, :3].to_numpy(),
        zip(recency_days.index, recency_days, lapsed.tolist()),
    )
    baseline = (
        (
            brute_force.predict_logistic_probabilities(
                *build_examples(MAY), recency_days
            )
            - lapsed
        )
        ** 2
    ).mean()
    assert result.lapse_chance.between(0, 1).all()
    assert (
        (result.lapse_chance - result.lapsed) ** 2
    ).mean() <= allowed_ratio * baseline


def test_estimates_cover_all_scorable_assessments_and_approximate_published_scores(
    spark, sample_dir, tmp_path
):
    published = assessments.assessment_score_reconciliation(
        spark, sample_dir
    ).toPandas()
    published = published[published.assessment_no >= 4]
    dataset = Dataset(spark, sample_dir)
    assessments_df = stage(build_timed_assessments(dataset.step_events()))
    examples = stage(
        scoring.build_score_examples(assessments_df, readings(dataset.risk_records()))
    )
    scoring.train_score_model(
        examples.where(F.col("finished_at") < moment(MAY)), f"{tmp_path}/model"
    )
    estimated = scoring.estimate_scores(assessments_df, f"{tmp_path}/model").toPandas()
    merged = estimated.merge(published, on=list(ASSESSMENT_KEY))
    assert len(merged) == len(estimated) == len(published)
    assert (merged.score_x - merged.score_y).abs().median() <= 1


def test_estimates_skip_pauses_and_are_published_as_valid_events(spark, tmp_path):
    times = [START + n * SECOND + (n >= 100) * DAY for n in range(149)]
    steps = make_df(
        spark, [(n, "a", time) for n, time in enumerate(times)], schemas.STEP
    )
    topic = FolderTopic(f"{tmp_path}/topic")
    model_path = f"{tmp_path}/model"
    LinearModel(list(scoring.DURATION_FEATURES), -24.4, [0.25] * 4, 0.0).save(
        spark, model_path
    )
    scoring.publish_scores(
        scoring.estimate_scores(build_timed_assessments(steps), model_path), topic
    )
    assert collect_sorted_rows(readings(topic.read(spark)), *READING_COLUMNS) == [
        ("a", times[119], 4.5)
    ]
