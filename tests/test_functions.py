"""Tests for column functions using hand-written cases."""

import math
import random
import uuid
from datetime import datetime, timedelta
from fractions import Fraction

import pytest
from pyspark.sql.functions import array, col, sort_array

from tests.support import assert_same_rows, make_df, great_circle_metres
from waylake.functions import clock, geo, json_text, measures, paths
from waylake.functions.ids import name_based_uuid, sibling_uuid


@pytest.fixture
def check(spark):
    """Return a helper that checks an expression on column ``x`` against (input, expected) cases."""

    def assert_expression(data_type, expression, cases):
        cases = list(cases.items() if isinstance(cases, dict) else cases)
        df = make_df(
            spark,
            f"n int, x {data_type}",
            [{"n": n, "x": x} for n, (x, _) in enumerate(cases)],
        )
        assert_same_rows(
            df.select("n", expression), [(n, y) for n, (_, y) in enumerate(cases)]
        )

    return assert_expression


def test_parse_utc_requires_valid_timestamp_in_exact_format(check):
    invalid_inputs = [
        None,
        "unknown",
        "2024-10-28T13:05:11",
        "2024-10-28 13:05:11Z",
        "2024-10-28T13:05:11Z\n",
        "2024-10-28T13:05:11.Z",
        "2024-10-28T24:00:00Z",
        "2024-10-28T23:59:60Z",
        "2023-02-29T00:00:00Z",
        "0000-01-01T00:00:00Z",
    ]
    valid_cases = {
        "2024-02-29T13:05:11Z": datetime(2024, 2, 29, 13, 5, 11),
        "2024-03-10T02:30:00.4Z": datetime(2024, 3, 10, 2, 30, 0, 400_000),
        "2024-10-28T13:05:11.123456789Z": datetime(2024, 10, 28, 13, 5, 11, 123_456),
    }
    check("string", clock.parse_utc("x"), valid_cases | dict.fromkeys(invalid_inputs))


def test_format_with_offset_uses_utc_offset_in_effect(check):
    check(
        "timestamp_ntz",
        clock.format_with_offset(clock.to_local("x"), "x"),
        {
            datetime(2024, 11, 3, 5, 30): "2024-11-03 01:30:00-04:00",
            datetime(2024, 11, 3, 6, 30): "2024-11-03 01:30:00-05:00",
            datetime(2024, 3, 10, 2, 30): "2024-03-09 21:30:00-05:00",
        },
    )


def test_offset_seconds_preserves_sign_and_minutes(check):
    offsets = {"-04:00": -14_400, "+05:30": 19_800, "-00:30": -1800}
    cases = {
        f"2024-10-28 09:05:11{offset}": seconds for offset, seconds in offsets.items()
    }
    check("string", clock.offset_seconds("x"), cases)


def test_local_to_utc_conversion_handles_dst_transitions(check):
    check(
        "timestamp_ntz",
        array(clock.to_utc("x"), clock.later_ambiguous_instant("x")),
        {
            datetime(2024, 3, 10, 2, 30): [datetime(2024, 3, 10, 7, 30), None],
            datetime(2024, 11, 3, 0, 59): [datetime(2024, 11, 3, 4, 59), None],
            datetime(2024, 11, 3, 1): [
                datetime(2024, 11, 3, 5),
                datetime(2024, 11, 3, 6),
            ],
            datetime(2024, 11, 3, 2): [datetime(2024, 11, 3, 7), None],
        },
    )


def test_hour_start_truncates_without_timezone_conversion(check):
    times = [datetime(2024, 3, 10, 2, 30), datetime(1969, 12, 31, 23, 59, 59, 999_999)]
    expected = {time: time.replace(minute=0, second=0, microsecond=0) for time in times}
    check("timestamp_ntz", clock.hour_start("x"), expected)


def test_with_time_of_day_sets_time_and_rejects_invalid_input(check):
    cases = {
        datetime(2024, 10, 28, 1, 2, 3, 400): datetime(2024, 10, 28, 9, 30, 0, 400)
    }
    check("timestamp_ntz", clock.with_time_of_day("x", "9:30:00"), cases)
    with pytest.raises(ValueError):
        clock.with_time_of_day("x", "2")


def test_split_boundaries_match_exact_fractions_rounded_half_even(check):
    rng, cases = random.Random(1), []
    for _ in range(600):
        start_us = rng.choice([-7, 0, 1_730_000_001]) * 10**6 + rng.choice(
            [0, 499_999, 500_000]
        )
        duration_us = rng.choice(
            [0, 1, 2, 10**6, 7 * 10**6, -3 * 10**6, -1, 2 * 10**17]
        )
        n_parts = rng.choice([1, 2, 3, 14, 2500, 10**6])
        index = rng.choice([0, 1, n_parts // 2, n_parts])
        seconds = round((start_us + Fraction(duration_us * index, n_parts)) / 10**6)
        cases.append(
            (
                [start_us, duration_us, index, n_parts],
                datetime(1970, 1, 1) + timedelta(seconds=seconds),
            )
        )
    check(
        "array<bigint>",
        clock.equal_split_boundary(*[col("x")[n] for n in range(4)]),
        cases,
    )


def test_parse_position_requires_json_array_of_two_numbers(check):
    invalid_inputs = [
        None,
        "no fix",
        "[]",
        "[1]",
        "[1,2,3]",
        '["1","2"]',
        "[NaN,1]",
        "[01,2]",
        "[1,2]x",
    ]
    valid_cases = {"[36.55,-81.8]": (36.55, -81.8), " [ 1e1 ,\n-2 ] ": (10.0, -2.0)}
    check(
        "string", geo.parse_position("x"), valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_distance_handles_antimeridian_pole_and_antipodes(check):
    pairs = [
        [1, 179.9, 1, -179.9],
        [90, 0, 89, 77],
        [36.6, -81.8, 36.6, -81.8],
        [0, 0, 0, 180],
    ]
    x = col("x")
    cases = [(pair, great_circle_metres(pair[:2], pair[2:]) / 1000) for pair in pairs]
    distance = geo.distance_km(geo.position(x[0], x[1]), geo.position(x[2], x[3]))
    check("array<double>", distance, [*cases, ([None, 0, 0, 0], None)])


def test_parse_points_returns_null_if_any_point_is_malformed(check):
    long_path = " ".join(["-81.5,36.5,0"] * 20_000)
    invalid_inputs = [
        None,
        "1,2",
        "1,2,0 3,4",
        "?,2,0",
        "1,2,0,3,4,0",
        "NaN,2,0",
        f"{long_path} 1,2",
    ]
    valid_cases = {
        " \n": [],
        "\t1.5,-2,0\r\n  3,4,100 ": [(-2.0, 1.5), (4.0, 3.0)],
        long_path: [(36.5, -81.5)] * 20_000,
    }
    check(
        "string", paths.parse_points("x"), valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_object_requires_single_well_formed_json_object(check):
    # Synthetic inputs, deliberately malformed for this test.
    invalid_inputs = [
        None,
        "",
        "null",
        '[{"id":"a"}]',
        '{"id":"a"',
        '{"id":"a"} x',
        '{"id":"a"},{}',
    ]
    invalid_inputs += ['{"id":"a"}]', "{'id':'a'}", '{"id":[1 x],"n":1}']
    valid_cases = {
        ' {"n":1,"id":"a","other":{"id":"b"}}\n': ("a", 1),
        '{"n":1.5,"id":[1, 2.50]}': ("[1,2.5]", None),
        '{"ID":"a"}': (None, None),
    }
    parsed = json_text.parse_object(col("x"), {"id": "string", "n": "int"})
    check("string", parsed, valid_cases | dict.fromkeys(invalid_inputs))


def test_field_types_distinguishes_quoted_from_unquoted_values(check):
    text = r'{"a":1,"a":"1","b":NaN,"c":"[1]","d":[{"x":1}],"e":null,"f\"":true,"g":{},"h":"\\"}'
    names = ["a", "b", "c", "d", "e", 'f"', "g", "h"]
    types = [
        "string",
        "number",
        "string",
        "array",
        "null",
        "boolean",
        "object",
        "string",
    ]
    cases = {text: list(zip(names, types)), "{}": [], "[1]": None, '{"a":1}}': None}
    check("string", sort_array(json_text.field_types(col("x"))), cases)


def test_array_statistics_ignore_null_and_nan(check):
    cases = [
        ([3.0, 1.0, None, 1.0, 3.0, math.nan], [2.0, 1.0]),
        ([None], [None, None]),
        ([], [None, None]),
    ]
    check(
        "array<double>",
        array(measures.array_mean("x"), measures.array_most_frequent("x")),
        cases,
    )


def test_name_based_uuids_are_valid_deterministic_and_unique(spark):
    ids_df = spark.range(200).select(
        name_based_uuid("a", "id"), name_based_uuid("b", "id")
    )
    uuids = [value for row in ids_df.collect() for value in row]
    assert len(set(uuids)) == 400
    assert all(
        str(uuid.UUID(value)) == value and uuid.UUID(value).version == 3
        for value in uuids
    )
    assert ids_df.collect() == ids_df.collect()


def test_sibling_uuids_are_valid_and_unique(spark):
    sibling_cols = [
        sibling_uuid(name_based_uuid("a", "id"), index) for index in range(16)
    ]
    uuids = [
        value
        for row in spark.range(10).select(*sibling_cols).collect()
        for value in row
    ]
    assert {str(uuid.UUID(value)) for value in uuids} == set(uuids) and len(
        set(uuids)
    ) == 160


def test_non_finite_numbers_are_serialized_unquoted(check):
    x = col("x")
    cases = [
        ([1.5, None], '{"a":1.5}'),
        ([None, math.nan], '{"b":NaN}'),
        ([-math.inf, 2.0], '{"a":-Infinity,"b":2.0}'),
    ]
    check(
        "array<double>",
        json_text.write_object({"a": x[0], "b": x[1]}, ["a", "b"]),
        cases,
    )
