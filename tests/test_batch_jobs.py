"""Tests for batch jobs: reruns, incremental loads and comparisons with reference implementations."""

import itertools
import json
import random
from datetime import date

import pytest

from stridewatch.catalog import load_reference_sql
from stridewatch.plans import (
    engagement,
    feed,
    identity,
    ingest,
    sorted_sets,
    topic_health,
)
from stridewatch.plans.profile_history import ProfileHistory, customer_profile_history
from stridewatch.plans.store_replica import reconstruct_store
from stridewatch.records.changes import extract_set_adds
from stridewatch.records.customers import get_current_profiles
from stridewatch.schemas import LOG_ORDER
from stridewatch.sources.dataset import Dataset
from stridewatch.sources.topics import FolderTopic
from tests.brute_force import edit_distance
from tests.compare import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.made_up import (
    DAY,
    SECOND,
    START,
    b64,
    customer,
    write_stream_file,
    envelope,
    odd_tables,
    records,
    risk,
    make_topic_table,
)


@pytest.fixture
def data(spark, odd_dir):
    return Dataset(spark, odd_dir)


def test_backfill_overwrites_only_requested_dates(spark, tmp_path):
    def make_change_topic(birth_year):
        write_stream_file(
            make_topic_table([envelope(customer("a", birth_year))]),
            tmp_path / birth_year,
        )
        return FolderTopic(str(tmp_path / birth_year))

    days = [START + n * DAY for n in range(3)]
    write_stream_file(
        make_topic_table((day, risk("a")) for day in days), tmp_path / "risks"
    )
    risk_topic = FolderTopic(str(tmp_path / "risks"))
    corrected_topic = make_change_topic("1951")
    feed_table = feed.StoredFeed(spark, str(tmp_path / "feed"))
    feed_table.backfill(risk_topic, make_change_topic("1950"))
    for _ in range(2):
        feed_table.backfill(risk_topic, corrected_topic, days[1].date(), days[1].date())
    expected = [(day.date(), year) for day, year in zip(days, ["1950", "1951", "1950"])]
    assert collect_sorted_rows(feed_table.read(), "feed_date", "birthYear") == expected


@pytest.mark.parametrize(
    "load", [ingest.load_envelopes, ingest.load_customers, ingest.load_rejects]
)
def test_overlapping_loads_match_single_load(data, tmp_path, load):
    changes = data.change_records()
    load(changes.where("partition_no = 0"), f"{tmp_path}/twice")
    assert_same_rows(
        load(changes, f"{tmp_path}/twice"), load(changes, f"{tmp_path}/once")
    )


def test_quarantine_preserves_raw_bytes(spark, tmp_path):
    # These payloads are deliberately invalid.
    malformed = b"\xff{"
    missing_email = envelope(customer(None))
    changes = records(spark, malformed, missing_email, envelope("tablet", key="Device"))
    for load, expected in (
        (ingest.load_envelopes, malformed),
        (ingest.load_rejects, missing_email.encode()),
    ):
        load(changes, f"{tmp_path}/{load.__name__}")
        quarantine = spark.read.parquet(f"{tmp_path}/{load.__name__}/shelf=quarantine")
        assert collect_sorted_rows(quarantine, "record_value") == [(expected,)]


def test_history_from_overlapping_and_late_batches_matches_full_load(
    spark, odd_dir, tmp_path
):
    changes = odd_tables()["change_topic"].sort_by(
        [(name, "ascending") for name in LOG_ORDER]
    )
    history = ProfileHistory(spark, str(tmp_path))
    for batch in (changes[20:50], changes[50:110], changes[80:], changes[:20]):
        history.load(
            spark.createDataFrame(
                batch, Dataset(spark, odd_dir).change_records().schema
            )
        )
    assert_matches_sql(
        history.read(), load_reference_sql(customer_profile_history), odd_dir
    )


def test_compaction_preserves_sorted_sets_and_is_idempotent(spark, data, tmp_path):
    def build_set_snapshot(change_records):
        return sorted_sets.build_snapshot(extract_set_adds(change_records)).drop("adds")

    first_result = topic_health.compact(data.change_records(), f"{tmp_path}/once")
    compacted = FolderTopic(f"{tmp_path}/once").read(spark)
    assert set(collect_sorted_rows(compacted)) < set(
        collect_sorted_rows(data.change_records())
    )
    assert_same_rows(
        build_set_snapshot(compacted), build_set_snapshot(data.change_records())
    )
    assert_same_rows(topic_health.compact(compacted, f"{tmp_path}/twice"), first_result)


def test_publish_overwrites_entire_overview_table(spark, data, tmp_path):
    empty_steps = data.step_events().limit(0)
    empty_risks = records(spark)
    table = engagement.Overview(spark, str(tmp_path))
    for email in ("old@x", "new@x"):
        table.publish(
            empty_steps, empty_risks, records(spark, envelope(customer(email)))
        )
    assert collect_sorted_rows(table.read(), "customer") == [("new@x",)]


def test_likely_duplicates_are_all_pairs_within_edit_distance_two(spark):
    rng = random.Random(6)
    names = [
        "Ann Lee",
        " ANN LEE ",
        "Anne Lee",
        "Ånn Lée",
        "An Le",
        "Ann Leigh",
        "A",
        "B",
        " ",
        None,
    ]
    phones = {
        "5550000001": 1,
        "(555) 000-0001": 1,
        "5550000002": 2,
        "0000000000": 0,
        None: 0,
    }
    birthdays = ["1950-01-01"] * 3 + ["1951-01-01", "1900-01-01", "1950"]
    customers = [
        (
            f"p{n:02}@x",
            rng.choice(birthdays),
            rng.choice(names),
            rng.choice(list(phones)),
        )
        for n in range(50)
    ]
    changes = [
        envelope(customer(e, day, customerName=name, phone=p))
        for e, day, name, p in customers
    ]
    valid_customers = [
        (email, date.fromisoformat(day), name.strip().lower(), phones[phone])
        for email, day, name, phone in customers
        if day in ("1950-01-01", "1951-01-01") and name and name.strip()
    ]
    expected = [
        (a[0], b[0], a[1], edit_distance(a[2], b[2]), a[3] == b[3] != 0)
        for a, b in itertools.combinations(valid_customers, 2)
        if a[1] == b[1] and edit_distance(a[2], b[2]) <= 2
    ]
    profiles = get_current_profiles(records(spark, *changes), "customerName", "phone")
    assert_same_rows(identity.find_likely_duplicates(profiles), expected)


class FakeStore:
    """In-memory key-value store that applies commands sequentially and logs their change envelopes."""

    def __init__(self):
        self.now = START
        self.members = {}
        self.values = {}
        self.log = []

    def add(self, key, member, score, condition, is_increment):
        existing = self.members.get((key, member))
        if condition != ("NX" if existing else "XX"):
            self.members[key, member] = (
                score + (existing[0] if existing and is_increment else 0),
                self.now,
            )
        self._log(
            envelope(
                member, key=key, score=score, existType=condition, incr=is_increment
            )
        )

    def put(self, key, value, condition, ttl_seconds):
        if condition != ("NX" if self._is_live(key) else "XX"):
            self.values[key] = (
                value,
                self.now,
                ttl_seconds and self.now + ttl_seconds * SECOND,
            )
        expiry = (
            {"expiredType": "MS", "expiredValue": 1000 * ttl_seconds}
            if ttl_seconds
            else {}
        )
        self._log(
            json.dumps(
                {"key": b64(key), "value": b64(value), "existType": condition, **expiry}
            )
        )

    def remove_member(self, key, member):
        self.members.pop((key, member), None)
        self._log(json.dumps({"key": b64(key), "members": [b64(member)]}))

    def remove_key(self, key):
        self.values.pop(key, None)
        self.members = {
            pair: entry for pair, entry in self.members.items() if pair[0] != key
        }
        self._log(json.dumps({"keys": [b64(key)]}))

    def rows(self):
        for (key, member), (score, written_at) in self.members.items():
            yield key, "sorted_set", member, score, None, written_at, None
        for key in filter(self._is_live, self.values):
            yield key, "plain", None, None, *self.values[key]

    def _is_live(self, key):
        return key in self.values and (
            self.values[key][2] is None or self.values[key][2] > self.now
        )

    def _log(self, payload):
        self.log.append((self.now, payload))


def test_reconstruct_store_matches_sequential_execution(spark):
    rng, store = random.Random(8), FakeStore()
    for step in range(900):
        store.now += rng.choice([0, 1]) * SECOND
        key = f"k{rng.randrange(25)}"
        member = f"m{rng.randrange(3)}"
        condition = rng.choice(["NX"] * 5 + ["XX"] * 4 + ["NONE"])
        draw = rng.random()
        if draw < 0.45:
            store.add(
                key, member, float(rng.randrange(9)), condition, rng.random() < 0.6
            )
        elif draw < 0.93:
            store.put(
                key, f"v{step}", condition, rng.choice([5, 20, 60, 120] * 4 + [None])
            )
        elif draw < 0.99:
            store.remove_member(key, member)
        else:
            store.remove_key(key)
    assert_same_rows(reconstruct_store(records(spark, *store.log)), store.rows())


def test_reconstruct_store_applies_all_commands_in_mixed_envelope(spark):
    changes = records(
        spark,
        envelope("a", "b", key="both", value=b64("plain")),
        envelope(key="both", members=[b64("a")]),
        envelope("c", key="other"),
        envelope("d", "e", key="both", members=[b64("e")], keys=[b64("other")]),
    )
    expected = [("both", "b", None), ("both", "d", None), ("both", None, "plain")]
    assert (
        collect_sorted_rows(reconstruct_store(changes), "store_key", "member", "value")
        == expected
    )


def test_reconstruct_store_supports_point_in_time_queries(spark):
    session = json.dumps(
        {"key": b64("s"), "value": b64("v"), "expiredType": "SECOND", "expiredValue": 2}
    )
    changes = records(spark, session, "{}", envelope("late", key="set"))
    assert collect_sorted_rows(
        reconstruct_store(changes, as_of=START + SECOND), "store_key"
    ) == [("s",)]
    assert collect_sorted_rows(reconstruct_store(changes), "store_key") == [("set",)]
