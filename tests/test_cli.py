"""CLI tests covering the pipeline from raw exports to compacted events."""

from dataclasses import replace
from pathlib import Path

import pytest

from tests.support import append_parquet_file, assert_same_rows, at, write_tables
from waylake.cli import all_jobs, main
from waylake.feeds import VEHICLE
from waylake.plans import events, lake, track, track_table
from waylake.sources.csv_files import write_csv
from waylake.sources.tables import read_table
from waylake.streaming import delivery, fleet, landing


def test_list_prints_jobs_with_descriptions(capsys):
    main(["list"])
    stdout = capsys.readouterr().out
    assert "track_build" in stdout and "Turn the timeline exports" in stdout
    assert "open_database" not in stdout


def test_readme_documents_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in all_jobs() if f"`{name}`" not in readme] == []


def test_report_is_written_to_output_dir(spark, awkward_dir, tmp_path):
    main(["run", "snapshot_audit", "--input", awkward_dir, "--output", str(tmp_path)])
    assert "max_repeats" in spark.read.parquet(f"{tmp_path}/snapshot_audit").columns


def test_options_are_passed_to_job(spark, awkward_dir, tmp_path):
    io_args = ["--input", awkward_dir, "--output", str(tmp_path)]
    main(["run", "traffic_volume_forecast", "--cutoff", "2024-10-28", *io_args])
    hours = [
        row.hour_start for row in spark.read.parquet(f"{tmp_path}/forecast").collect()
    ]
    assert min(hours) == at(0)
    main(["run", "track_build", "--opening-time", "", *io_args])
    expected_df = track.build_track(
        read_table(spark, awkward_dir, "location_history"), None
    )
    assert_same_rows(spark.table("waylake_tracks.track"), expected_df)


@pytest.mark.parametrize(
    "arguments",
    [
        "run no_such_job --input x",
        "run snapshot_audit --input x --every 1s",
        "run snapshot_audit --input x --source y",
        "land --source x --output y --topic bicycle=b",
    ],
)
def test_rejects_invalid_arguments(spark, arguments):
    with pytest.raises(SystemExit):
        main(arguments.split())


def test_pipeline_from_raw_export_to_compacted_topic(spark, tmp_path):
    (tmp_path / "raw" / "van").mkdir(parents=True)
    (tmp_path / "raw" / "van" / "day.csv").write_bytes(
        b"kind,metres,begin,end,lon,lat,line\r\n"
        b'Driving,900,2024-11-03T14:00:00Z,2024-11-03T15:10:00Z,,,"1,2,0 3,4,0"\r\n'
    )
    root = tmp_path
    lookups_dir = write_tables(tmp_path / "lookups")
    for command in (
        f"collect-exports --csv {root}/raw --crlf --output {root}/in",
        f"merge-track --input {root}/in --output {root}",
        f"run track_build --input {root}/in --output {root}",
        f"publish --input {lookups_dir} --track-csv {root}/track_csv --destination {root}/bus "
        f"--topic vehicle=cars --output {root}",
        f"land --source {root}/bus --topic vehicle=cars --record --output {root}/lake",
        f"compact vehicle --landed {root}/lake/data/cars --output {root}",
    ):
        main(command.split())

    assert track_table.open_table(spark, f"{root}/track_table").read().count() == 2
    assert (
        landing.read_landed(
            spark, f"{root}/lake", replace(VEHICLE, topic="cars")
        ).count()
        == 2
    )
    compacted = (
        lake.open_compacted(spark, f"{root}/vehicle_events", VEHICLE).read().collect()
    )
    assert sorted(
        (row.device_id, f"{row.event_time:%H:%M}", row.lat_lon) for row in compacted
    ) == [
        ("van", "09:50", "[2.0,1.0]"),
        ("van", "10:10", "[4.0,3.0]"),
    ]


def test_pipeline_from_plain_track_through_lake_to_warehouse_and_marts(spark, tmp_path):
    (tmp_path / "raw" / "van").mkdir(parents=True)
    (tmp_path / "raw" / "van" / "track.csv").write_bytes(
        b"Activity,TimeSpan/begin,TimeSpan/end,longitude,latitude\r\n"
        b"Driving,2024-10-27 20:00:00-04:00,2024-10-27 20:05:00-04:00,1.05,2.05\r\n"
    )
    weather_row = {
        "cell_lat": 20,
        "cell_lon": 10,
        "hour_utc": at(0),
        "temperature_2m": 7.5,
    }
    root, input_dir = tmp_path, tmp_path / "in"
    for name in events.LOOKUPS:
        append_parquet_file(
            input_dir, name, [weather_row] if name == "weather_hourly" else []
        )
    for command in (
        f"collect-tracks --csv {root}/raw --crlf --output {input_dir}",
        f"publish --input {input_dir} --destination {root}/bus --output {root}",
        f"land --source {root}/bus --output {root}/lake",
        f"run stream_dedup_events --input {input_dir} --source {root}/bus --output {root}/once",
        f"run stream_last_position --input {root}/lake --output {root}/live",
        f"run lake_catalog --input {root}/lake --output {root}",
        f"run warehouse_load --input {root}/lake --output {root}",
        f"run journey_mart --input {root}/lake --output {root}",
    ):
        main(command.split())

    assert delivery.read_first_copies(spark, f"{root}/once").count() == 5
    assert fleet.open_last_positions(spark, f"{root}/live").read().count() == 1
    for table in ("waylake_lake.gps_events", "waylake_warehouse.gps_events"):
        assert_same_rows(spark.table(table).select("vehicle_type"), [("private",)])
    journey_df = spark.table("waylake_marts.journey_mart").select(
        "device_id", "latitude", "temperature"
    )
    assert_same_rows(journey_df, [("van", 2.05, 7.5)])


def test_imports_history_and_weather_codes(spark, awkward_dir, tmp_path):
    history_df = read_table(spark, awkward_dir, "location_history")
    write_csv(history_df, f"{tmp_path}/csv")
    main(["import-history", "--csv", f"{tmp_path}/csv", "--output", str(tmp_path)])
    main(
        [
            "load-weather-codes",
            f"{awkward_dir}/weather_codes.parquet",
            "--output",
            str(tmp_path),
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/history").count() == history_df.count()
    assert spark.read.parquet(f"{tmp_path}/weather_codes").count() == 4
