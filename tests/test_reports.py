"""Test reports on small synthetic inputs against hand-computed results."""

import json
from datetime import date, datetime

import pytest

from stridewatch import schemas
from stridewatch.plans import (
    delivery,
    engagement,
    erasure,
    feed_audit,
    score_changes,
    sorted_sets,
    topic_health,
)
from stridewatch.records.changes import extract_set_adds
from stridewatch.records.risks import READING_DDL, get_valid_events
from stridewatch.sources.dataset import Dataset
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.made_up import (
    DAY,
    HOUR,
    SECOND,
    b64,
    customer,
    envelope,
    make_df,
    records,
    risk,
    table,
    make_topic_table,
    write_tables,
)

MONDAY = datetime(2024, 1, 1)


def message(email: str, score: object, birth_year: str = "1950") -> str:
    return json.dumps(
        {"birthYear": birth_year, "email": email, "score": score, "customer": email}
    )


@pytest.mark.parametrize("slices", ["spark", "tiny_slices"])
def test_level_shift_requires_sustained_step_change(spark, request, slices):
    request.getfixturevalue(slices)
    series = {
        "step": [1, -1, 1, -1, 11, 9, 11, 9],
        "ramp": range(20),
        "return": [0] * 10 + [10] * 8 + [0] * 2,
        "just returned": [0] * 10 + [10] * 9 + [0],
        "outlier": [0] * 9 + [100, 0],
        "too recent": [0] * 9 + [10],
        "flat": [3] * 10,
    }
    rows = [
        (name, MONDAY + n * DAY, float(score))
        for name, scores in series.items()
        for n, score in enumerate(scores)
    ]
    shifts = score_changes.detect_level_shifts(make_df(spark, rows, READING_DDL))
    assert_same_rows(shifts, [("step", MONDAY + 4 * DAY, 4, 4, 0.0, 10.0, 200 / 208)])


def test_retests_are_consecutive_readings_within_one_week(spark):
    scores = [
        ("a", 0, 1.0, 1951),
        ("a", 7, 4.0, 1951),
        ("a", 15, 50.0, 1951),
        ("a", 16, 49.0, 1951),
    ]
    scores += [("b", 0, 0.0, 1959), ("b", 1, 2.0, 1959), ("alone", 0, 9.0, 1960)]
    df = make_df(
        spark,
        [(c, MONDAY + d * DAY, *rest) for c, d, *rest in scores],
        f"{READING_DDL}, birth_year int",
    )
    assert_same_rows(
        score_changes.compute_retest_differences(df), [(1950, 3, 2, 2.0, 2.9)]
    )


def test_resend_delay_is_measured_from_first_send(spark):
    sends = [
        (0, "a", 1),
        (1, "a", 1),
        (49, "a", 2),
        (50, "a", 2),
        (0, "b", 5),
        (23, "b", 5),
        (0, "c", 1),
    ]
    events = get_valid_events(
        records(spark, *((MONDAY + hours * HOUR, risk(c, s)) for hours, c, s in sends))
    )
    assert collect_sorted_rows(topic_health.profile_resends(events)) == [
        ("repeated", 0, 2, 2),
        ("rescored", 2, 2, 1),
    ]


def test_wait_times_use_first_profile_write_only(spark):
    risks = records(
        spark,
        *(
            (MONDAY + h * HOUR, risk(c))
            for h, c in [(0, "a"), (1, "a"), (3, "a"), (0, "b")]
        ),
    )
    changes = records(
        spark, *((MONDAY + hours * HOUR, envelope(customer("a"))) for hours in (2, 9))
    )
    waits = [("day", 7200.0), ("hour", 3600.0), ("none", 0.0), ("never", None)]
    expected = [
        (MONDAY.date(), bucket, 1, 1, seconds, seconds) for bucket, seconds in waits
    ]
    assert_same_rows(feed_audit.compute_wait_times(risks, changes), expected)


def test_funnel_counts_customers_at_each_stage(spark):
    step_counts = {
        "gave up": 29,
        "once": 30,
        "scored early": 120,
        "no profile": 120,
        "graphed": 121,
    }
    step_times = [
        (name, MONDAY + n * SECOND)
        for name, count in step_counts.items()
        for n in range(count)
    ]
    steps = make_df(
        spark, [(n, *step) for n, step in enumerate(step_times)], schemas.STEP
    )
    risks = records(
        spark,
        risk("scored early", 1, MONDAY),
        risk("no profile"),
        risk("graphed"),
        risk("once"),
    )
    stages = engagement.compute_funnel(
        steps, risks, records(spark, envelope(customer("graphed")))
    )
    assert_same_rows(stages, [(MONDAY.date(), 5, 4, 3, 2, 1, 119 / 86_400)])


def test_retention_includes_inactive_weeks(spark):
    visits = [("a", 0), ("a", 6), ("b", 3), ("a", 14), ("c", 7)]
    events = make_df(
        spark, [(name, MONDAY + day * DAY, 0.0) for name, day in visits], READING_DDL
    )
    week1, week2 = date(2024, 1, 1), date(2024, 1, 8)
    expected = [(week1, 0, 2, 2, 1.0), (week1, 1, 2, 0, 0.0), (week1, 2, 2, 1, 0.5)]
    assert_same_rows(
        engagement.compute_retention(events),
        [*expected, (week2, 0, 1, 1, 1.0), (week2, 1, 1, 0, 0.0)],
    )


def test_customers_never_in_first_entry_are_reported_as_missed(spark):
    changes = records(
        spark,
        (MONDAY, envelope("text", customer("later", "1940"), customer("seen"))),
        (MONDAY + DAY, envelope(customer("seen"), customer("later", "1941"))),
        (
            MONDAY + DAY,
            envelope(zsetEntries=[{"element": b64(customer("copy", "1942"))}]),
        ),
    )
    expected = [
        ("later", "zSetEntries", "1941", 2, MONDAY),
        ("copy", "zsetEntries", "1942", 1, MONDAY + DAY),
    ]
    assert_same_rows(feed_audit.find_missed_customers(changes), expected)


def test_unmatched_scores_are_recovered_from_highest_priority_source(spark):
    risks = records(
        spark, *map(risk, ["known", "later", "dumped", " Known", "stranger"])
    )
    changes = records(
        spark, envelope(customer("known", "1940"), customer("later", "1941"))
    )
    dump = make_df(
        spark,
        [("Customer", customer(c, "1942"), 0.0) for c in ("later", "dumped")],
        schemas.SET_MEMBER,
    )
    assert collect_sorted_rows(
        feed_audit.recover_scores(risks, changes, dump),
        "customer",
        "found_by",
        "birthYear",
    ) == [
        (" Known", "folded_email", "1940"),
        ("dumped", "dump", "1942"),
        ("later", "later_entry", "1941"),
        ("stranger", "none", None),
    ]


def test_offset_gaps_are_detected_per_partition(spark):
    positions = [(5, 0), (6, 0), (9, 0), (2**33, 0), (7, 1)]
    rows = [
        (*position, MONDAY + n * DAY, None, None)
        for n, position in enumerate(positions)
    ]
    expected = [
        ("t", 0, 7, 8, 2, MONDAY + DAY, MONDAY + 2 * DAY),
        ("t", 0, 10, 2**33 - 1, 2**33 - 10, MONDAY + 2 * DAY, MONDAY + 3 * DAY),
    ]
    assert_same_rows(
        topic_health.find_offset_gaps(
            {"t": make_df(spark, rows, schemas.TOPIC_RECORD)}
        ),
        expected,
    )


def test_full_range_query_includes_dump_only_members(spark):
    dump = make_df(
        spark, [("Customer", "old", 2.0), ("Customer", "both", 1.0)], schemas.SET_MEMBER
    )
    adds = extract_set_adds(records(spark, (MONDAY, envelope("both", "new", score=3))))
    request = make_df(spark, [(1, "Customer", 0, -1)], schemas.RANGE_REQUEST)
    result = sorted_sets.query_rank_ranges(
        sorted_sets.build_replica(dump, adds), request, "written_at"
    )
    expected = [
        (0, "old", 2.0, None),
        (1, "both", 3.0, MONDAY),
        (2, "new", 3.0, MONDAY),
    ]
    assert (
        collect_sorted_rows(result, "member_rank", "member", "score", "written_at")
        == expected
    )


def test_lag_is_measured_from_later_input_record_to_next_matching_message(spark):
    risks = records(
        spark,
        (MONDAY, risk("a", 1)),
        *((MONDAY + HOUR, risk("a", score)) for score in (2, 3)),
    )
    changes = records(spark, (MONDAY + HOUR, envelope(customer("a"))))
    sends = [(-1, "1"), (10, "1"), (99, "1"), (0, "2"), (5, "3.0")]
    feed = records(
        spark,
        *(
            (MONDAY + HOUR + seconds * SECOND, message("a", score))
            for seconds, score in sends
        ),
    )
    assert collect_sorted_rows(delivery.compute_hourly_lag(feed, risks, changes)) == [
        (MONDAY + HOUR, 3, 1, 0.0, 10.0, 10.0)
    ]
    mismatches = collect_sorted_rows(
        delivery.find_delivery_mismatches(feed, risks, changes), "score", "status"
    )
    assert mismatches == [("1", "repeated"), ("3", "missing"), ("3.0", "unexpected")]


def test_erasure_preserves_unrelated_bytes(spark, tmp_path):
    def make_envelope(first_entry: str, third_entry: str) -> bytes:
        retained_entry = json.dumps({"element": b64(customer("stays@x")), "score": 1})
        entry_lists = f'"zSetEntries" : [ {first_entry},{retained_entry} , {third_entry}], "zsetEntries":[{first_entry}]'
        return (
            b'{"note":"\xff ]\\"", "ch": 1.50, "old":[{}], '
            + entry_lists.encode()
            + b"}"
        )

    lapsed_entries = [
        json.dumps({"element": b64(m), "score": [1]})
        for m in (customer("Gone@x"), " gone@x")
    ]
    recent_time = datetime(2024, 4, 1)
    cutoff = datetime(2024, 4, 1)
    dump = [
        ("Queue", '{"customer":"gone@x"}', 0.0),
        ("Queue", '{"other":"gone@x"}', 0.0),
    ]
    tables = {
        "risk_topic": make_topic_table(
            [(MONDAY, risk("gone@x")), (recent_time, risk("stays@x")), (MONDAY, None)]
        ),
        "feed_topic": make_topic_table(
            [(recent_time, message("gone@x", "1")), (recent_time, "{cut")]
        ),
        "change_topic": make_topic_table(
            [(MONDAY + DAY, make_envelope(*lapsed_entries)), (MONDAY, b"\xff")]
        ),
        "step_events": table(
            [(1, "GONE@x", None)] * 2 + [(2, None, MONDAY)], schemas.STEP
        ),
        "set_dump": table(dump, schemas.SET_MEMBER),
    }
    dataset = Dataset(spark, write_tables(tmp_path / "data", tables))
    report = erasure.erase_lapsed(spark, dataset, f"{tmp_path}/clean", cutoff)
    assert collect_sorted_rows(report) == [("gone@x", MONDAY + DAY, 1, 1, 2, 1, 1)]
    cleaned = Dataset(spark, f"{tmp_path}/clean")
    assert_same_rows(
        cleaned.change_records().select("record_value"),
        [(make_envelope("null", "null"),), (b"\xff",)],
    )
    assert_same_rows(
        cleaned.risk_records(), dataset.risk_records().where("record_offset > 0")
    )
    assert_same_rows(
        cleaned.feed_records(), dataset.feed_records().where("record_offset > 0")
    )
    assert (
        collect_sorted_rows(cleaned.step_events()),
        collect_sorted_rows(cleaned.set_dump()),
    ) == ([(2, None, MONDAY)], dump[1:])
