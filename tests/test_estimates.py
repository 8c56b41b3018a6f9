"""Tests that compare sketches and samples with exact results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stridewatch.functions.times import moment
from stridewatch.plans import risk_by_age, sketches
from stridewatch.records.risks import get_valid_events
from stridewatch.sources.dataset import Dataset
from tests.compare import assert_same_rows
from tests.made_up import DAY, SECOND, START


@pytest.fixture(scope="module")
def points(spark):
    """Build skewed data: one birth year with most readings, one with a few and one with a single reading."""
    row_id = F.col("id")
    return spark.range(30_000).select(
        F.when(row_id < 20_000, "busy")
        .otherwise(row_id.cast("string"))
        .alias("customer"),
        (moment(START) + F.lit(SECOND) * row_id * 150).alias("risk_time"),
        F.when(row_id == 0, 1930)
        .when(row_id < 50, 1940)
        .otherwise(1950)
        .alias("birth_year"),
        (F.pmod(F.hash(row_id), 4_000) / 2).alias("score"),
    )


def assert_close_to_exact_activity(estimates, events):
    events = events.toPandas()
    event_dates = events.risk_time.dt.date
    rows = estimates.collect()
    assert {
        row.risk_date: row.events for row in rows
    } == event_dates.value_counts().to_dict()
    for row in rows:
        for days in (1, 7, 30):
            in_window = event_dates.between(
                row.risk_date - days * DAY, row.risk_date, "right"
            )
            exact_count = events.customer[in_window].nunique()
            assert row[f"customers_{days}d"] == pytest.approx(
                exact_count, rel=0.05, abs=2
            )


def test_approx_active_customers_on_edge_case_data(spark, odd_dir):
    events = get_valid_events(Dataset(spark, odd_dir).risk_records())
    assert_close_to_exact_activity(
        sketches.approx_active_customers(spark, odd_dir), events
    )


def test_active_customers_above_sketch_exact_mode_threshold(spark, points, tmp_path):
    sketches.DailyActivity(spark, str(tmp_path)).store(points)
    activity_table = sketches.DailyActivity(spark, str(tmp_path))
    assert_close_to_exact_activity(activity_table.read(), points)


def test_finds_heavy_hitters_in_high_cardinality_data(spark):
    permuted_id = F.pmod(F.col("id") * 7919, 200_000)
    counts = {"third": 66_000, "": 2_000, "almost half a percent": 999}
    customer = F.when(F.col("id") >= 200_000, None)
    for name, end in zip(counts, np.cumsum(list(counts.values())).tolist()):
        customer = customer.when(permuted_id < end, name)
    df = spark.range(210_000).select(
        customer.otherwise(permuted_id.cast("string")).alias("customer")
    )
    assert sorted(sketches.find_heavy_hitters(df).collect()) == [
        (name, pytest.approx(counts[name], abs=200), 200_000) for name in ("", "third")
    ]


def test_percentile_band_rank_error_is_within_one_percent(points):
    scores_by_year = points.toPandas().groupby("birth_year").score
    bands = risk_by_age.compute_percentile_bands(points).collect()
    assert len(bands) == 15
    for year, percentile, count, score in bands:
        scores = scores_by_year.get_group(year)
        assert count == len(scores) and score in set(scores)
        assert (scores < score).sum() <= (percentile + 1) / 100 * count + 1
        assert (scores <= score).sum() >= (percentile - 1) / 100 * count - 1


def test_stratified_sample_is_unbiased_and_independent_of_row_order(points):
    sample = risk_by_age.sample_points(points)
    assert_same_rows(
        sample, risk_by_age.sample_points(points.repartition(3).sort(F.desc("score")))
    )
    sample_pdf = sample.toPandas()
    population_pdf = points.toPandas()
    assert len(sample_pdf.merge(population_pdf)) == len(sample_pdf)
    assert sample_pdf.groupby("birth_year").size().to_dict() == {
        1930: 1,
        1940: 49,
        1950: 200,
    }
    assert list(sample_pdf.groupby("birth_year").weight.sum()) == pytest.approx(
        [1, 49, 29_950]
    )
    for column in ("score", "risk_time"):
        in_lower_half = pd.Series(
            sample_pdf[sample_pdf.birth_year == 1950][column]
            <= population_pdf[column].median()
        )
        assert in_lower_half.mean() == pytest.approx(0.5, abs=0.15)
