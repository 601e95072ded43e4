"""Tests for building the track from CSV exports and incrementally loading the track table."""

import csv
import os
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_same_rows,
    make_df,
    physical_plan,
    query_with_shared_ctes,
)
from waylake.plans import history_import, jobs, track, track_table
from waylake.records.track import get_valid_points
from waylake.sources.csv_files import write_csv
from waylake.sources.tables import read_table


def history_row(history_id, begin, end, path=None, **overrides):
    """Build a stop row, or a path row if `path` is given, dated on the autumn DST transition."""
    stop = {"longitude": -81.12345678, "latitude": 36.5}
    location = stop if path is None else {"path_coordinates": path}
    span = {"span_begin": f"2024-11-03T{begin}Z", "span_end": f"2024-11-03T{end}Z"}
    return {
        "history_id": history_id,
        "file_id": 1,
        "device_id": "d",
        **span,
        **location,
        **overrides,
    }


def make_path_text(num_points):
    return " ".join(f"-81.{n}000004,36.{n}000006,0" for n in range(num_points))


def format_clock_times(rows, *columns):
    return [tuple(f"{row[name]:%H:%M:%S}" for name in columns) for row in rows]


def test_build_track_produces_contiguous_time_spans(spark):
    rows = [
        history_row(1, "01:02:03.6", "15:00:00"),
        history_row(2, "15:00:00", "15:00:10", make_path_text(4)),
    ]
    points = (
        track.build_track(make_df(spark, "location_history", rows))
        .orderBy("seq")
        .collect()
    )
    assert format_clock_times(points, "begin_utc", "end_utc") == [
        ("14:30:01", "15:00:00"),
        ("15:00:00", "15:00:02"),
        ("15:00:02", "15:00:05"),
        ("15:00:05", "15:00:08"),
        ("15:00:08", "15:00:10"),
    ]
    assert [row.longitude for row in points] == [
        -81.12345678,
        -81.0,
        -81.1,
        -81.2,
        -81.3,
    ]
    assert points[2].latitude == 36.100001


def test_path_across_dst_transition_is_split_by_elapsed_time(spark):
    exports_df = make_df(
        spark,
        "location_history",
        [history_row(1, "05:30:00", "06:30:00", make_path_text(2))],
    )
    points = track.build_track(exports_df, opening_time=None).orderBy("seq").collect()
    local_times = format_clock_times(points, "begin_local", "end_local")
    assert local_times == [("01:30:00", "01:00:00"), ("01:00:00", "01:30:00")]


def test_rejected_rows_have_reasons_and_opening_time_does_not_carry_over(spark):
    rows = [
        history_row(1, "25:00:00", "10:00:00"),
        history_row(2, "10:00:00", "11:00:00", make_path_text(1)),
        history_row(3, "11:00:00", "12:00:00", "1,2,0 3,4"),
        history_row(4, "12:00:00", "13:00:00", longitude=None),
        history_row(5, "13:00:00", "14:00:00", " "),
    ]
    exports_df = make_df(spark, "location_history", rows)
    rejected_df = track.get_rejected_rows(exports_df).select("history_id", "reason")
    assert_same_rows(rejected_df, [(1, "bad_time"), (3, "bad_path"), (4, "no_path")])
    track_df = track.build_track(exports_df).select("history_id", "begin_utc")
    assert_same_rows(track_df, [(2, datetime(2024, 11, 3, 10))])


@pytest.mark.parametrize("listed", [0, 1000])
def test_slicing_oversized_exports_does_not_change_track(
    spark, awkward_dir, monkeypatch, listed
):
    exports_df = read_table(spark, awkward_dir, "location_history")
    baseline_df = track.build_track(exports_df)
    monkeypatch.setattr(track, "MAX_EXPORT_BYTES", 3000)
    monkeypatch.setattr(track, "MAX_LISTED_EXPORTS", listed)
    sliced_df = track.build_track(exports_df)
    plan = physical_plan(sliced_df)
    assert "_slice" in plan and ("row_number" in plan) == bool(listed)
    assert_same_rows(sliced_df, baseline_df, tolerance=0)


def test_track_build_writes_sorted_csv_and_overwrites_previous_output(
    spark, awkward_dir, sample_dir, tmp_path
):
    jobs.track_build(spark, sample_dir, str(tmp_path))
    track_df = jobs.track_build(spark, awkward_dir, str(tmp_path))
    csv_rows = []
    for path in sorted((tmp_path / "track_csv").glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            csv_rows += csv.DictReader(file)

    sort_keys = [
        (int(row["file_id"]), datetime.fromisoformat(row["span_begin"]))
        for row in csv_rows
    ]
    assert (
        sort_keys == sorted(sort_keys)
        and len(sort_keys) == spark.table("waylake_tracks.track").count()
    )
    assert spark.table("waylake_tracks.track_quarantine").count() > 0
    round_trip_df = track.read_exported_csv(spark, f"{tmp_path}/track_csv")
    assert_same_rows(round_trip_df.select(*track_df.columns), track_df, tolerance=0)
    assert_same_rows(jobs.track_csv_handover(spark, awkward_dir), track_df, tolerance=0)


def test_csv_import_preserves_special_characters(spark, tmp_path):
    texts = [
        'say "hi", \\"twice\\"',
        "ends in \\",
        " two\nlines\r\nor\rthree\t",
        '"',
        "#é🚧",
        "null",
    ]
    rows = [
        history_row(
            n,
            "10:00:00.25",
            "x",
            text,
            activity=text,
            device_id=text,
            description=text,
            distance=1e-7,
        )
        for n, text in enumerate(texts)
    ]
    exports_df = make_df(
        spark, "location_history", [*rows, {"history_id": 9, "file_id": 1}]
    )
    write_csv(exports_df, f"{tmp_path}/csv")
    imported_df = history_import.import_exports(spark, f"{tmp_path}/csv", str(tmp_path))
    assert_same_rows(imported_df, history_import.typed_history(exports_df), tolerance=0)


def test_csv_import_rejects_header_mismatch_even_in_unused_column(spark, tmp_path):
    exports_df = make_df(
        spark, "location_history", [history_row(1, "10:00:00", "11:00:00")]
    )
    write_csv(exports_df.withColumnRenamed("address", "street"), f"{tmp_path}/csv")
    with pytest.raises(Exception, match="header does not conform"):
        history_import.import_exports(spark, f"{tmp_path}/csv", str(tmp_path))


def test_raw_device_exports_are_assigned_ids_in_file_order(spark, tmp_path):
    header = "name,Category,Distance,Span/begin,Span/end,lon.,lat.,altitude,Line\n"
    stop = "Home,Residence,0,2024-11-03T01:00:00Z,2024-11-03T15:00:00Z,-81.5,36.5,0,\n"
    drive = ',Driving,900,2024-11-03T15:00:00Z,2024-11-03T15:10:00Z,,,,"1,2,0 3,4,0"\n'
    for age, device in enumerate(["van 1+", "zebra"]):
        (tmp_path / device).mkdir()
        (tmp_path / device / "day.csv").write_text(header + stop + drive)
        os.utime(tmp_path / device / "day.csv", (0, 1_000_000 - age))

    exports_df = history_import.read_device_exports(
        spark, str(tmp_path), first_file_id=7
    )
    sorted_rows = (
        exports_df.orderBy("history_id")
        .select("file_id", "device_id", "activity")
        .collect()
    )
    assert [tuple(row) for row in sorted_rows] == [
        (7, "zebra", "Residence"),
        (7, "zebra", "Driving"),
        (8, "van 1+", "Residence"),
        (8, "van 1+", "Driving"),
    ]
    assert track.build_track(exports_df).count() == 6


def test_device_tracks_preserve_duplicates_and_have_stable_ids(spark, tmp_path):
    header = "Activity,TimeSpan/begin,TimeSpan/end,longitude,latitude\n"
    point = "Walking,2024-11-03 01:50:00-04:00,2024-11-03 01:10:00-05:00,-81.5,36.5\n"
    (tmp_path / "van").mkdir()
    (tmp_path / "van" / "b.csv").write_text(header + point * 2)
    initial_rows = history_import.read_device_tracks(spark, str(tmp_path)).collect()
    (tmp_path / "van" / "a.csv").write_text(header + ",,,,\n" + point)
    updated_df = history_import.read_device_tracks(spark, str(tmp_path))

    assert (
        set(initial_rows) < set(updated_df.collect())
        and updated_df.select("point_id").distinct().count() == 4
    )
    spans_df = get_valid_points(updated_df).select("device_id", "begin_utc", "end_utc")
    expected_span = ("van", datetime(2024, 11, 3, 5, 50), datetime(2024, 11, 3, 6, 10))
    assert_same_rows(spans_df, [expected_span] * 3)


def test_corrected_export_removes_stale_points(spark, tmp_path):
    original = history_row(1, "10:00:00.5", "11:00:00", make_path_text(5))
    corrected = history_row(2, "10:00:00.500", "10:30:00", make_path_text(2), file_id=2)
    blank = history_row(3, "10:00:00.5", "10:30:00", " ", file_id=3)
    table = track_table.open_table(spark, str(tmp_path))
    for row in (original, corrected, original, blank):
        track_table.load_exports(table, make_df(spark, "location_history", [row]))
    assert_same_rows(table.read().select("history_id", "point_no"), [(2, 0), (2, 1)])


def test_track_table_is_independent_of_load_order(spark, awkward_dir, tmp_path):
    exports_df = read_table(spark, awkward_dir, "location_history")
    table = track_table.open_table(spark, str(tmp_path))
    for min_file_id, max_file_id in ((12, 99), (0, 5), (4, 13)):
        track_table.load_exports(
            table, exports_df.filter(col("file_id").between(min_file_id, max_file_id))
        )
    latest_entries_sql = """
        SELECT device_id, begin_utc, max((file_id, history_id))[2],
            arg_max(if(longitude IS NULL, len(points), 1), (file_id, history_id))
        FROM history WHERE device_id IS NOT NULL AND seconds IS NOT NULL
            AND (longitude IS NOT NULL OR is_triples AND len(points) > 0)
        GROUP BY ALL"""
    stored_df = track_table.summarise_stored_entries(table).select(
        "device_id", "begin_utc", "history_id", "points"
    )
    assert_same_rows(stored_df, query_with_shared_ctes(awkward_dir, latest_entries_sql))
