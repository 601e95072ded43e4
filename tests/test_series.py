"""Tests that sliced series operators match a plain Python reference for any slice size."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from tests.support import assert_same_rows, make_df, settings
from waylake.operators.series import (
    Series,
    collapse_runs,
    with_neighbours,
    with_row_number,
    with_preceding_aggregate,
)

_rng = random.Random(3)
ROWS = [
    {"key": key, "t": t, "value": _rng.choice([1, 1, 1, 1, 2, None])}
    for key, count in {"hot": 300, "few": 12, "one": 1, None: 9}.items()
    for t in sorted(_rng.sample(range(-200, 400), count))
]
SERIES = [list(rows) for _, rows in groupby(ROWS, lambda row: row["key"])]


@pytest.fixture
def rows(spark):
    return make_df(spark, "key string, t int, value int", ROWS).repartition(5)


@pytest.fixture(params=[1, 17, 10_000, None])
def series(request, spark):
    """Yield a Series with fixed-width slices, or sampled ranges when the parameter is None."""
    with settings(
        spark, {"adaptive.coalescePartitions.enabled": str(bool(request.param))}
    ):
        yield Series(["key"], ["t"], request.param and floor(col("t") / request.param))


def test_with_row_number(rows, series):
    expected = [
        (*row.values(), n) for group in SERIES for n, row in enumerate(group, start=5)
    ]
    assert_same_rows(with_row_number(rows, series, "n", start=5), expected)


@pytest.mark.parametrize("aggregate, plain", [(F.sum, sum), (F.max, max)])
def test_with_preceding_aggregate(rows, series, aggregate, plain):
    def aggregate_rows(preceding_rows):
        values = [row["value"] for row in preceding_rows if row["value"] is not None]
        return plain(values) if values else None

    expected = [
        (*row.values(), aggregate_rows(group[:n]))
        for group in SERIES
        for n, row in enumerate(group)
    ]
    assert_same_rows(
        with_preceding_aggregate(rows, series, "total", (aggregate, "value")), expected
    )


def test_with_neighbours(rows, series):
    expected = []
    for group in SERIES:
        times = [None, *[row["t"] for row in group], None]
        expected += [
            (group[0]["key"], *window) for window in zip(times, times[1:], times[2:])
        ]
    neighbours_df = with_neighbours(rows, series, "t")
    assert_same_rows(neighbours_df.select("key", "previous.t", "t", "next.t"), expected)


@pytest.mark.parametrize("max_gap, least_rows", [(3, 1), (1000, 1), (1000, 4)])
def test_collapse_runs(rows, series, max_gap, least_rows):
    runs = []
    for group in SERIES:
        for previous, row in zip([None, *group], group):
            same_value = (
                previous
                and row["value"] is not None
                and row["value"] == previous["value"]
            )
            if not (same_value and row["t"] - previous["t"] <= max_gap):
                runs.append((row["key"], []))
            runs[-1][1].append(row["t"])
    expected = [
        (
            key,
            t[0],
            t[-1],
            len(t),
            sum(t),
            float(sum((b - a) ** 2 for a, b in zip(t, t[1:]))),
        )
        for key, t in runs
        if len(t) >= least_rows
    ]
    collapsed_df = collapse_runs(
        rows,
        series,
        lambda a, b: (a["value"] == b["value"]) & (b["t"] - a["t"] <= max_gap),
        {"total": (F.sum, "t")},
        step=lambda a, b: (b["t"] - a["t"]) ** 2,
        keep=col("rows") >= least_rows,
    )
    assert_same_rows(
        collapsed_df.select("key", "first.t", "last.t", "rows", "total", "steps"),
        expected,
    )
