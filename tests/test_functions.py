"""Tests for column expressions. The malformed timestamps and JSON are synthetic."""

import hashlib
import json
import math
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, parse_json

from lanewright import Policy
from lanewright.functions import documents, stops, times
from lanewright.functions.geo import haversine_km
from lanewright.functions.numbers import ceil_div, floor_div, truncated_percent
from lanewright.functions.text import escape_html, fill_template
from lanewright.sources.schemas import STOP_SCHEMA
from tests.builders import CUTOFF, DAY, MICROSECOND, NOON, stop


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column expression for each input value."""

    def evaluate(column_fn, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]

    return evaluate


def test_parse_compact_time_accepts_all_offset_formats(apply):
    timestamps = [
        "20240131060000-0600",
        "20240131173000+05:30",
        "20240131120000Z",
        "20240201060000+1800",
    ]
    assert apply(times.parse_compact_time, timestamps) == [NOON] * 4


def test_parse_compact_time_returns_null_for_invalid_input(apply):
    out_of_range = [
        "20240230120000Z",
        "20240131240000Z",
        "20240131120060Z",
        "00000131120000Z",
    ]
    invalid_offsets = [
        f"20240131120000{suffix}"
        for suffix in ("", "+1801", "+0560", "-06", "z", "Z\n", "ZZ")
    ]
    values = [
        *out_of_range,
        *invalid_offsets,
        " 20240131120000Z",
        "２0240131120000Z",
        "",
        None,
    ]
    assert set(apply(times.parse_compact_time, values)) == {None}


def test_compact_time_round_trip(apply):
    # The first two map to the same local time in the session time zone, where DST ends then.
    timestamps = ["20240406133000-0000", "20240406143000-0000", "19691231235959-0000"]

    def round_trip(col):
        return times.format_compact_time(times.parse_compact_time(col))

    assert apply(round_trip, timestamps) == timestamps


def test_iso_time_round_trip(apply):
    cases = {
        "2024-01-30T10:00:00": "2024-01-30T10:00:00",
        "2024-01-30T10:00:00.000": "2024-01-30T10:00:00",
        "2024-01-30T10:00:00.5": "2024-01-30T10:00:00.500000",
        "2024-01-30T10:00:00.000001": "2024-01-30T10:00:00.000001",
        **dict.fromkeys(
            ["", "2024-01-30", "2024-02-30T10:00:00", "2024-01-30T10:00:00Z"]
        ),
        **dict.fromkeys(["2024-01-30T10:00:00.1234567", "2024-01-30T24:00:00"]),
    }

    def round_trip(col):
        return times.format_iso_time(times.parse_iso_time(col))

    assert apply(round_trip, cases) == list(cases.values())


def test_timestamp_maps_to_first_run_at_or_after_it(apply):
    grid = times.build_daily_run_grid(NOON)
    timestamps = [
        (NOON + offset * MICROSECOND).replace(tzinfo=UTC) for offset in (-1, 0, 1)
    ]
    assert apply(lambda ts: grid.time(grid.ceil(ts)), timestamps, "timestamp") == [
        NOON,
        NOON,
        NOON + DAY,
    ]


def test_weeks_start_on_monday_in_utc(apply):
    monday = datetime(2024, 1, 29, tzinfo=UTC)
    weeks = apply(times.week_start, [monday - MICROSECOND, monday], "timestamp")
    assert weeks == [date(2024, 1, 22), date(2024, 1, 29)]


def test_floor_and_ceil_div_handle_negative_values(apply):
    values = [-7, -6, -1, 0, 1, 6, 7, 2**62 + 1]
    assert apply(lambda v: floor_div(v, 3), values, "bigint") == [
        v // 3 for v in values
    ]
    assert apply(lambda v: ceil_div(v, 3), values, "bigint") == [
        -(-v // 3) for v in values
    ]


def test_truncated_percent_is_exact(spark):
    cases = {
        (29, 100): 29,
        (2, 3): 66,
        (-2, 3): -66,
        (5, 4): 125,
        (0, 0): None,
        (2**62, 2**62): 100,
    }
    df = spark.createDataFrame(list(cases), "part bigint, total bigint")
    percentages = df.select(truncated_percent("part", "total")).collect()
    assert [row[0] for row in percentages] == list(cases.values())


def test_final_stop_is_last_with_sequence_equal_to_stop_count(apply):
    cases = {
        (2, 1): "0",
        (2, 2): "1",
        (1, 3): None,
        (): None,
        (None, 2): "1",
        (3, 9, 1): "0",
    }
    stop_lists = [
        [stop(seq, location=str(index)) for index, seq in enumerate(case)]
        for case in cases
    ]
    actual = apply(
        lambda s: stops.final_stop(s).location_id,
        [*stop_lists, None],
        f"array<struct<{STOP_SCHEMA}>>",
    )
    assert actual == [*cases.values(), None]


def test_appointment_falls_back_to_early_time_only_when_late_time_is_null(apply):
    cases = [
        stop(1, "20240131120000Z", late)
        for late in (None, "20240201120000Z", "junk", "")
    ]
    assert apply(stops.appointment_of, cases, f"struct<{STOP_SCHEMA}>") == [
        NOON,
        NOON + DAY,
        None,
        None,
    ]


def test_arrival_prefilter_allows_for_max_utc_offset(apply):
    cases = [
        [stop(1, arrival=ts)] for ts in ("20240116180001-1800", "20240116175959-1800")
    ]
    actual = apply(
        lambda s: stops.may_arrive_after(s, CUTOFF),
        cases,
        f"array<struct<{STOP_SCHEMA}>>",
    )
    assert actual == [True, False]


def test_fill_template_substitutes_literally(apply):
    def render(value):
        return fill_template("{{ x }}|{{x}}|{{ x }}", "{{ x }}", escape_html(value))

    assert apply(render, [r"<&$1\>"]) == [r"&lt;&amp;$1\&gt;|{{x}}|&lt;&amp;$1\&gt;"]


def test_haversine_handles_antipodal_and_identical_points(apply):
    points_type = "array<struct<latitude double, longitude double>>"
    legs = [[(32.0, -96.0), (-32.0, 84.0)], [(32.0, -96.0), (32.0, -96.0)]]
    distances = apply(lambda leg: haversine_km(leg[0], leg[1]), legs, points_type)
    assert distances == pytest.approx([math.pi * 6371, 0])


def test_valid_body_has_zero_one_or_many_items(apply):
    cases = {
        " null\n": [],
        "[]": [],
        "\n{}": [None],
        '{"id":"a","stops":"of the wrong type"}': ["a"],
        '[{"id":"a"}, {"ID":"b"}, {"id":null}, {"inner":{"id":"c"}}]': [
            "a",
            None,
            None,
            None,
        ],
    }
    assert apply(documents.item_ids, cases) == list(cases.values())


def test_malformed_body_is_rejected_even_with_valid_prefix(apply):
    trailing_content = [
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "[{}]]",
        "[{}],[{}]",
        "null,null",
        "{}],[{}",
    ]
    non_objects = ["1", '"a"', '""', "[1]", "[{},null]", "[[{}]]", '["{}"]', "true"]
    nonstandard_json = [
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        "[{},]",
        '{"a":"\t"}',
        "{a:1}",
    ]
    bodies = [
        *trailing_content,
        *non_objects,
        *nonstandard_json,
        '[{"id":"a"}',
        "nul",
        "",
        " ",
        None,
    ]
    assert apply(documents.item_ids, bodies) == [None] * len(bodies)


def test_variant_to_number_accepts_numbers_and_decimal_strings(apply):
    valid = {"32.5": 32.5, "1e-7": 1e-7, '"0"': 0, '"-96.25"': -96.25}
    invalid = ['"1e2"', '"NaN"', '" 1"', '"1d"', '""', "true", "null", "[1]", "1e999"]
    actual = apply(
        lambda col: documents.variant_to_number(parse_json(col)), [*valid, *invalid]
    )
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_set_json_field_preserves_other_values(apply):
    originals = [
        '{"who": "old", "big": 9007199254740993, "inner": {"who": "old", "none": null},\n'
        ' "list": [3, null, 1.25, "\\u00e9\\ud83d\\ude9a\\n"], "none": null, "a.b": {}, "WHO": 1}',
        '{"id": "without the field"}',
        '{"long": 1234567890123456789012345678901234567890123, "fine": 0.1000000000000000000001}',
        '{"text": "\\\\", "tricky": "\\"}, \\"who\\": [", "\\u0077ho": [1, {"a": 2}]}',
        " { } ",
    ]

    def patch(document):
        return documents.set_json_field(document, "who", lit('n"ew'))

    patched = apply(patch, originals)
    for before, after in zip(originals, patched, strict=True):
        expected = {**json.loads(before, parse_float=Decimal), "who": 'n"ew'}
        assert json.loads(after, parse_float=Decimal) == expected
        assert "\n" not in after
    assert apply(patch, patched) == patched


def test_set_json_field_handles_duplicate_keys(apply):
    originals = ['{"a": 1,\n"a": 2, "who": "old"}\n', '{"inner": {"a": 1, "a": 2}}']

    def patch(document):
        return documents.set_json_field(document, "who", lit("new"))

    patched = apply(patch, originals)
    assert apply(patch, patched) == patched
    assert [document.count('"who"') for document in patched] == [1, 1]
    assert list(map(json.loads, "\n".join(patched).splitlines())) == [
        {**json.loads(original), "who": "new"} for original in originals
    ]


def test_spoofed_sentinel_does_not_bypass_body_validation(apply):
    sentinels = ["end of the checked text", hashlib.sha256(b'[{"id":"1"}]').hexdigest()]
    bodies = [f'[{{"id":"1"}}],[{{"id":"{sentinel}"}}]] junk' for sentinel in sentinels]
    assert apply(documents.item_ids, bodies) == [None, None]


def test_central_time_cutoff_accounts_for_dst():
    central_policy = Policy(cutoff_zone="America/Chicago")
    assert Policy().cutoff(NOON) == datetime(2024, 1, 17, 12, tzinfo=UTC)
    assert central_policy.cutoff(NOON) == datetime(2024, 1, 17, 18, tzinfo=UTC)
    assert central_policy.cutoff(datetime(2024, 7, 31, 12)) == datetime(
        2024, 7, 17, 17, tzinfo=UTC
    )


@pytest.mark.parametrize(
    "rule", [{"max_loads": 0}, {"grace_minutes": -1}, {"min_ontime_pct": 101}]
)
def test_invalid_policy_raises_value_error(rule):
    with pytest.raises(ValueError):
        Policy(**rule)
