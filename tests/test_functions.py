"""Tests for parsing text, numbers, timestamps and JSON. All corrupted inputs are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from stridewatch import schemas
from stridewatch.functions import payloads, text, times
from stridewatch.plans import decoding
from stridewatch.records.changes import parse_envelopes
from stridewatch.records.customers import birth_date, birth_year_text, profile_writes
from stridewatch.records.risks import risk_events
from tests.compare import collect_sorted_rows
from tests.made_up import START, b64, customer, envelope, make_df, records

CASES = {
    text.decode_base64: {
        "dGVzdDI=": "test2",
        "dGVzdDI": "test2",
        " dGVz\r\ndDI=\n": "test2",
        "": "",
        "/w==": "�",
        "a": None,
        "!!!!": None,
        "YQ==YQ==": None,
    },
    text.encode_base64: {"": "", "é" * 100: b64("é" * 100)},
    text.as_number: {"4": 4.0, "-2.5": -2.5, "1E+2": 100.0, "-0": 0.0}
    | dict.fromkeys(
        ["", " 1", "1\n", "+1", "1.", ".5", "1d", "1,5", "NaN", "1e999", "١"]
    ),
    text.folded: {"  ZoË ": "zoë", "\tA": "\ta"},
    text.phone_number: {
        "(555) 000-0001": "5550000001",
        "0000000000": None,
        "555": None,
    },
    text.is_email: {
        "a@b": True,
        "a@b@c": False,
        "@b": False,
        "a@b\n": False,
        "a @b": False,
    },
    times.parse_date: {"1950-02-03": date(1950, 2, 3)}
    | dict.fromkeys(["1950-02-30", "1950-2-3", "1950", "1950-02-03T00:00:00Z"]),
    times.parse_instant: {"2024-03-10T02:30:00.000Z": START}
    | dict.fromkeys(
        [
            "2023-02-29T00:00:00.000Z",
            "2024-03-10T24:00:00.000Z",
            "2024-03-10T02:30:60.000Z",
            "2024-03-10T02:30:00Z",
            "2024-03-10T02:30:00.000+00:00",
        ]
    ),
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_string_functions_return_expected_values(spark, function):
    cases = CASES[function] | {None: None}
    inputs = make_df(spark, [(value,) for value in cases], "given string")
    results = dict(inputs.select("given", function(F.col("given"))).collect())
    assert repr(results) == repr(cases)


def test_timestamp_functions_ignore_session_time_zone(spark):
    dst_overlap = datetime(2024, 11, 3, 6, 30)
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 5)
    timestamps = [START, dst_overlap, pre_epoch]
    time_col = F.col("time")
    results = make_df(spark, zip(timestamps), "time timestamp_ntz").select(
        times.epoch_micros(time_col),
        times.from_zoned(times.to_zoned(time_col)),
        times.format_iso_timestamp(time_col),
    )
    assert results.collect() == [
        (
            (t - datetime(1970, 1, 1)) // times.MICROSECOND,
            t,
            f"{t.isoformat('T', 'milliseconds')}Z",
        )
        for t in timestamps
    ]


def test_scores_use_shortest_string_representation(spark):
    cases = {"7.0": "7.0", "7": "7", '"7.0"': "7.0", "28.50": "28.5", "1e2": "100.0"}
    cases |= {"true": "true", '{"a": [1, 2]}': '{"a":[1,2]}', "null": None}
    events = risk_events(
        records(spark, *(f'{{"score":{raw_score}}}' for raw_score in cases))
    )
    assert [row.score for row in events.collect()] == list(cases.values())


def test_only_well_formed_json_objects_are_parsed(spark):
    malformed = [
        None,
        "",
        '[{"customer":"a"}]',
        '{"customer":"a",',
        '"customer"',
        b"\xff",
    ]
    malformed.append('{"customer":"raw\nline feed"}')
    events = risk_events(
        records(spark, b'{"customer":"a\xff"}', '{"Customer":"a"}', *malformed)
    )
    is_object = payloads.is_json_object(
        text.decode_utf8(F.col("record_value")), "customer"
    )
    assert events.select("customer", is_object).collect() == [
        ("a�", True),
        (None, True),
        *[(None, False)] * len(malformed),
    ]


def test_truncated_envelope_parses_to_all_nulls(spark):
    payload = envelope(customer("a"), "b", ch=False, zsetEntries=[{"element": "YQ=="}])
    truncated = [payload[:length] for length in range(len(payload))] + [
        payload.replace("}]", "]", 1)
    ]
    parsed = parse_envelopes(records(spark, *truncated))
    assert parsed.dropna(how="all", subset=schemas.ENVELOPE.names).isEmpty()


def test_envelope_field_type_mismatch_does_not_affect_other_fields(spark):
    payload = (
        '{"incr":"no","zSetEntries":{},"Ch":true,"zsetEntries":[{}],"expiredValue":900}'
    )
    parsed = (
        parse_envelopes(records(spark, payload))
        .select(*schemas.ENVELOPE.names)
        .first()
        .asDict()
    )
    assert parsed == dict.fromkeys(schemas.ENVELOPE.names) | {"expiredValue": "900"}


def test_birth_date_is_validated_but_birth_year_text_is_not(spark):
    cases = {
        "2001-01-03": ("2001", date(2001, 1, 3)),
        "03-01-2001": ("03", None),
        "01/03/2001": ("01/03/2001", None),
        "": ("", None),
        "1900-01-01": ("1900", None),
        "2024-03-10": ("2024", START.date()),
        "2024-03-11": ("2024", None),
    }
    writes = profile_writes(
        records(spark, *(envelope(customer("a", birthday)) for birthday in cases))
    )
    assert writes.select(birth_year_text(), birth_date()).collect() == list(
        cases.values()
    )


def test_keyed_json_omits_nulls_and_uses_minimal_escaping(spark):
    df = make_df(spark, [('é"\\/\n', None, "e", "1950")], schemas.FEED_ROW)
    assert collect_sorted_rows(payloads.to_keyed_json(df, "customer")) == [
        ('é"\\/\n', '{"customer":"é\\"\\\\/\\n","email":"e","birthYear":"1950"}')
    ]


def test_parse_envelope_serializes_entries_as_json(spark, odd_dir):
    serialized_entries = {
        row.zSetEntries for row in decoding.parse_envelope(spark, odd_dir).collect()
    }
    assert {None, "[]", '[{"element":"a"},{"element":"????"},{}]'} < serialized_entries
