"""Test the query plan properties that job performance depends on."""

from unittest import mock

import pytest
from pyspark.sql import DataFrame

from stridewatch.plans import feed, risk_by_age, sorted_sets, topic_health
from stridewatch.records.customers import profile_writes
from stridewatch.records.risks import get_valid_events
from stridewatch.records.steps import number_steps
from stridewatch.sources.dataset import Dataset


def plan_of(rows: DataFrame) -> str:
    spark = rows.sparkSession
    return spark._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )


def get_operator_tree(rows: DataFrame) -> str:
    return plan_of(rows).partition("\n\n")[0]


@pytest.fixture
def data(spark, odd_dir):
    return Dataset(spark, odd_dir)


def test_filters_do_not_repeat_parsing(data):
    customers_plan = plan_of(profile_writes(data.change_records()))
    assert customers_plan.count("array(from_json(") == 2
    events_plan = plan_of(get_valid_events(data.risk_records()))
    assert (events_plan.count("array(from_json("), events_plan.count("RLIKE(")) == (
        1,
        2,
    )


def test_feed_reads_only_payloads_and_uses_no_python_udfs(spark, odd_dir):
    plan = plan_of(feed.risk_feed(spark, odd_dir))
    assert plan.count("ReadSchema: struct<record_value:binary>") == 2
    assert "Python" not in plan


def test_time_filter_is_pushed_down(spark, odd_dir):
    assert "LessThan(record_time" in plan_of(
        sorted_sets.sorted_set_changes_between(spark, odd_dir)
    )


def test_offset_gaps_prune_payload_column(spark, odd_dir):
    with mock.patch.object(
        topic_health, "stage", wraps=topic_health.stage
    ) as stage_spy:
        gaps = topic_health.topic_offset_gaps(spark, odd_dir)
    plans = "".join(
        map(plan_of, [gaps, *(call.args[0] for call in stage_spy.call_args_list)])
    )
    assert "risk_topic.parquet" in plans and "record_value" not in plans


def test_steps_are_deduplicated_and_numbered_in_one_shuffle(data):
    assert get_operator_tree(number_steps(data.step_events())).count("Exchange") == 1


def test_top_n_limit_applies_before_and_after_each_shuffle(spark, odd_dir):
    operators = get_operator_tree(
        risk_by_age.risk_extremes_by_birth_year(spark, odd_dir)
    )
    assert operators.count("WindowGroupLimit") == 4
