"""Test data builders. All people, phone numbers and corrupted payloads are synthetic."""

import base64
import functools
import json
import math
import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stridewatch import schemas

# This local time falls in the DST gap in New York, the test session's time zone.
START = datetime(2024, 3, 10, 2, 30)
TICK = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

HOT_KEY_EMAIL = "busy@example.com"
EMAILS = [
    "",
    " ann@example.com",
    "ann@example.com",
    "Ann@Example.com",
    '"q\\"@example.com',
]
EMAILS += [
    "zoë@example.com",
    "\U0001f9d3@example.com",
    "～@example.com",
    "bo@example.com",
]

Payload = str | bytes | None


def b64(text: str) -> str:
    return base64.b64encode(text.encode()).decode()


def customer(
    email: str | None, birthday: object = "1950-02-03", **fields: object
) -> str:
    return json.dumps({"email": email, "birthDay": birthday, **fields})


def envelope(
    *members: str, key: str | None = "Customer", score: object = 0.0, **fields: object
) -> str:
    entries = [{"element": b64(member), "score": score} for member in members]
    return json.dumps({"key": key and b64(key), "zSetEntries": entries, **fields})


def risk(email: str | None, score: object = 1.0, time: datetime | str = START) -> str:
    risk_date = (
        time if isinstance(time, str) else f"{time.isoformat(timespec='milliseconds')}Z"
    )
    return json.dumps({"customer": email, "score": score, "riskDate": risk_date})


def table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    row_dicts = [dict(zip(schema.names, row)) for row in rows]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(table(rows, schema), schema)


def make_topic_table(
    payloads: Iterable[Payload | tuple[datetime, Payload]], first_offset: int = 0
) -> pa.Table:
    """Build single-partition topic records, one second apart unless given as (timestamp, payload) pairs."""
    rows = []
    for offset, item in enumerate(payloads, first_offset):
        time, value = (
            item if isinstance(item, tuple) else (START + offset * SECOND, item)
        )
        rows.append((offset, 0, time, None, value))
    return table(rows, schemas.TOPIC_RECORD)


def records(
    spark: SparkSession, *payloads: Payload | tuple[datetime, Payload]
) -> DataFrame:
    return spark.createDataFrame(make_topic_table(payloads), schemas.TOPIC_RECORD)


def write_stream_file(rows: pa.Table, directory: Path) -> None:
    """Add one Parquet file to a streaming source directory."""
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, directory / f"part-{len(list(directory.iterdir()))}.parquet")


def write_tables(directory: Path, tables: dict[str, pa.Table]) -> str:
    for name, rows in tables.items():
        write_stream_file(rows, directory / f"{name}.parquet")
    return str(directory)


@functools.cache
def odd_tables() -> dict[str, pa.Table]:
    """Build all input tables from unordered edge-case rows, skewed so one account has about half of them."""
    rng = random.Random(7)
    requests = [
        ("Device", 0, -1),
        ("Device", 0, -1),
        ("Device", -3, -2),
        ("Device", 4, 2),
    ]
    requests += [
        ("Customer", -(2**63), 2**63 - 1),
        ("Customer", 5, 9),
        ("Customer", 0, -(2**63)),
    ]
    requests += [
        ("", 0, 0),
        ("Nowhere", 0, -1),
        (None, 0, 1),
        ("Device", None, 1),
        ("Device", 0, None),
    ]
    dump = [("Device", "d0", 1.0), ("Device", "d1", -0.0), ("Device", "old", 2.0)]
    dump += [
        ("Customer", customer("dumped@example.com", f"194{n}-01-01"), 0.0)
        for n in (1, 2)
    ]
    dump += [
        ("Customer", '{"email":', 0.0),
        ("Staff", customer("stranger@example.com"), 0.0),
    ]
    valid = [
        {"member": member, "score": 2.25} for member in ("", "é" * 200, "same", "same")
    ]
    invalid = [None, {"member": None, "score": 1.0}]
    invalid += [
        {"member": "m", "score": score} for score in (None, math.nan, -math.inf)
    ]
    writes = [
        ("Zoë:1", valid + invalid),
        ("", invalid),
        (None, valid),
        ("a", None),
        ("a", []),
    ]
    tables = {
        "change_topic": _make_edge_case_topic(rng, _make_edge_case_changes(rng)),
        "risk_topic": _make_edge_case_topic(rng, _make_edge_case_risks(rng)),
        "step_events": table(_make_edge_case_steps(rng), schemas.STEP),
        "set_dump": table(dump, schemas.SET_MEMBER),
        "set_writes": table(
            [(n, *write) for n, write in enumerate(writes)], schemas.SET_WRITE
        ),
        "range_requests": table(
            [(n, *r) for n, r in enumerate(requests)], schemas.RANGE_REQUEST
        ),
    }
    return tables | {
        "feed_topic": _make_edge_case_topic(rng, _make_edge_case_messages(rng))
    }


def _random_timestamp(rng: random.Random) -> datetime:
    """Return START shifted by a random number of whole days, to produce ties and hit period boundaries exactly."""
    return START + rng.randrange(-30, 110) * DAY


def _random_email(rng: random.Random) -> str:
    return rng.choice([HOT_KEY_EMAIL, rng.choice(EMAILS)])


def _make_edge_case_topic(
    rng: random.Random, messages: list[tuple[datetime, Payload]]
) -> pa.Table:
    malformed = [
        None,
        "",
        " ",
        "null",
        "[{}]",
        "7",
        "{}",
        '{"key":"YQ==","customer":"a',
        b"\xff\x00{",
    ]
    messages = messages + [(_random_timestamp(rng), value) for value in malformed]
    offsets, rows = [0, 2**33, 5], []
    for time, value in sorted(messages, key=lambda item: item[0]):
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] += rng.choice([1] * 20 + [2, 1000])
        rows.append(
            (offsets[partition], partition, time, rng.choice([None, b"k"]), value)
        )
    rng.shuffle(rows)
    return table(rows, schemas.TOPIC_RECORD)


def _make_edge_case_changes(rng: random.Random) -> list[tuple[datetime, Payload]]:
    birthdays = ["1950-02-03", "1950-02-03", "1961-12-31", "1939-01-01"] * 3
    birthdays += [
        "",
        "09-04-1951",
        "1900-01-01",
        "1950-02-30",
        "2030-01-01",
        1950,
        None,
    ]
    phones = ["5550000001", "(555) 000-0002", "0000000000", "555", 5550000003] + [
        None
    ] * 8
    payloads = [
        envelope(
            customer(
                _random_email(rng),
                rng.choice(birthdays),
                customerName=rng.choice(["Ann", "Ann", "Ann", " ", None]),
                phone=rng.choice(phones),
            ),
            key=rng.choice(["Customer"] * 5 + ["Staff", None]),
        )
        for _ in range(50)
    ]
    payloads += [
        envelope(
            *rng.choices([f"d{n}" for n in range(12)] + EMAILS, k=rng.randrange(4)),
            key=rng.choice(["Device"] * 4 + ["Queue:1", "Queue:2", ""]),
            score=rng.choice([1.0, 1.0, 0.0, -0.0, 2, "2.5", "Infinity", None]),
        )
        for _ in range(90)
    ]
    late_profile = customer("later@example.com")
    duplicate_entry = {"element": b64(customer("copy@example.com"))}
    multiline_entry = {
        "element": "\r\n".join(b64(customer("bo@example.com"))) + "\n",
        "score": 1,
    }
    payloads += [
        envelope(
            "text",
            late_profile,
            customer("later@example.com", "1944"),
            customer(HOT_KEY_EMAIL),
        ),
        envelope(
            zsetEntries=[
                duplicate_entry,
                duplicate_entry,
                {"element": b64(late_profile)},
            ]
        ),
        envelope(
            zSetEntries=[None, {"element": b64(late_profile).rstrip("="), "Score": 1}],
            Ch=True,
        ),
        envelope(
            zSetEntries=[multiline_entry],
            zsetEntries=[multiline_entry],
            incr="no",
            ch={"a": [1, 2]},
        ),
        envelope(zSetEntries=[{"element": "a"}, {"element": "????"}, {}], incr=True),
        envelope(zSetEntries="none", existType="NONE"),
        envelope('{"email":"escaped@example.com","birth\\u0044ay":"1955-05-05"}'),
        envelope(customer(None)),
        envelope("[{}]"),
        *(
            json.dumps({"key": b64("Session:1"), "value": v, "expiredValue": 900})
            for v in ("YQ", "?")
        ),
    ]
    return [
        (_random_timestamp(rng) + rng.choice([0, 0, 1, -1]) * TICK, value)
        for value in payloads
    ]


def _make_edge_case_risks(rng: random.Random) -> list[tuple[datetime, Payload]]:
    scores = [n / 2 for n in range(-20, 30)] + [
        4,
        "4.0",
        -0.0,
        999.5,
        "NaN",
        "1,5",
        "1e999",
        None,
    ]
    extra_emails = [
        f"{name}@example.com" for name in ("later", "copy", "dumped", "stranger", "BO")
    ]
    delays = [0 * DAY] * 6 + [TICK, -HOUR, DAY, DAY + TICK, 14 * DAY]
    messages = []
    for _ in range(330):
        email = rng.choice(
            [_random_email(rng)] * 6 + [rng.choice([*extra_emails, None])]
        )
        time = _random_timestamp(rng)
        event = risk(email, rng.choice(scores), time)
        messages += [
            (time + rng.choice(delays), event) for _ in range(rng.choice([1, 1, 1, 2]))
        ]
    for day, score in enumerate(
        [0.0, 1.0, -0.5, 0.5, 1.0, 12.0, 11.5, 13.0, 12.0, 12.5]
    ):
        messages.append(
            (START + day * DAY, risk("fallen@example.com", score, START + day * DAY))
        )
    invalid_dates = [
        "2024-02-30T00:00:00.000Z",
        "2024-03-01T24:00:00.000Z",
        "2024-03-01 10:00:00",
    ]
    return messages + [
        (START, risk(HOT_KEY_EMAIL, 1.0, text)) for text in invalid_dates
    ]


def _make_edge_case_messages(rng: random.Random) -> list[tuple[datetime, Payload]]:
    messages = []
    for _ in range(600):
        email = _random_email(rng)
        fields = {
            "birthYear": rng.choice(["1950", 1950, "1961", ""]),
            "email": email,
            "customer": email,
        }
        score = rng.choice(
            [
                {},
                {"score": None},
                {"score": 4},
                *({"score": str(n / 2)} for n in range(9)),
            ]
        )
        messages.append((_random_timestamp(rng), json.dumps(fields | score)))
    return messages


def _make_edge_case_steps(rng: random.Random) -> list[tuple]:
    rows = []
    for email, count in zip(
        [HOT_KEY_EMAIL, *EMAILS], [700, 150, 29, 120, 119, 30, 200, 1]
    ):
        time = _random_timestamp(rng)
        for step in range(count, 0, -1):
            rows.append((email, time))
            gaps = [rng.randrange(1, 2_000_000) * TICK] * 60 + [0 * TICK] * 4
            time -= rng.choice([*gaps, 60 * SECOND, 60 * SECOND + TICK])
            if step % 30 == 1 and rng.random() < 0.7:
                # End the previous step test at a reading's timestamp, or exactly or just over a minute before it.
                lead_time = rng.choice([0 * TICK, 60 * SECOND, 60 * SECOND + TICK])
                time = START + ((time - START).days - 1) * DAY - lead_time
    rows += [
        (None, START),
        (HOT_KEY_EMAIL, None),
        ("unset clock", datetime.min),
        ("unset clock", datetime.max),
    ]
    rng.shuffle(rows)
    steps = [(step_id, *row) for step_id, row in enumerate(rows)]
    return rng.sample(steps + steps[:100], k=len(steps) + 100)
