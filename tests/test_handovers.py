"""Tests for outputs consumed downstream: plain tracks, imported exports and the star schema."""

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from tests.examples import DST_END_OFFSET_SECONDS, HOUR, history_row, event, stop
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    query_with_shared_ctes,
    write_tables,
)
from waylake.definitions import load_sql_definition
from waylake.feeds import LOCATED_FEEDS
from waylake.plans import history_import, jobs, star
from waylake.sources import keyed_csv


def test_plain_track_writes_one_file_per_export_and_overwrites_on_rerun(
    spark, tmp_path
):
    def run_export(dir_name, rows):
        data_dir = write_tables(tmp_path / dir_name, location_history=rows)
        jobs.track_plain_export(spark, data_dir, f"{tmp_path}/out", opening_time=None)
        return {
            path.parent.name: path.read_bytes().decode()
            for path in tmp_path.rglob("*.csv")
        }

    assert len(run_export("first", [stop(1, 0, 1), stop(2, 0, 1, file_id=2)])) == 2
    dst_overlap = DST_END_OFFSET_SECONDS + 5 * HOUR, DST_END_OFFSET_SECONDS + 6 * HOUR
    rows = [
        stop(1, *dst_overlap, activity=' é "a",\nb'),
        stop(2, 0, 1, latitude=None),
        history_row(3, file_id=3),
    ]
    assert run_export("second", rows) == {
        "file_id=1": "Activity,TimeSpan/begin,TimeSpan/end,longitude,latitude\n"
        ",2024-10-27 20:00:00-04:00,2024-10-27 20:00:01-04:00,1.0,\n"
        '" é ""a"",\nb",2024-11-03 01:00:00-04:00,2024-11-03 01:00:00-05:00,1.0,0.0\n'
    }


def test_more_exports_add_no_partitions_or_sidecar_files(spark, tmp_path):
    def export_and_count_partitions(n_exports):
        rows = [stop(file_id, 0, 1, file_id=file_id) for file_id in range(n_exports)]
        data_dir = write_tables(tmp_path / str(n_exports), location_history=rows)
        records_df = jobs.track_plain_export(spark, data_dir, f"{tmp_path}/out")
        assert_same_rows(
            records_df.select("file_id", "record_no"),
            [(n, 0) for n in range(n_exports)],
        )
        assert not records_df.inputFiles()
        return records_df.rdd.getNumPartitions()

    assert export_and_count_partitions(3) == export_and_count_partitions(600)
    assert len(list(tmp_path.glob("out/plain_tracks/*/*"))) == 600
    assert (tmp_path / "out" / "plain_tracks" / "_SUCCESS").exists()


def test_keyed_csv_is_identical_on_local_and_hadoop_file_systems(spark, tmp_path):
    (tmp_path / "store").mkdir()
    mount_key = "fs.viewfs.mounttable.keyed.link./store"
    spark._jsc.hadoopConfiguration().set(mount_key, (tmp_path / "store").as_uri())
    # Synthetic strings and numbers covering CSV quoting and parsing edge cases.
    texts = [
        None,
        "",
        " ",
        '"',
        '""',
        "a,b",
        "\r",
        "a\r\nb\n",
        "#a",
        "\\",
        '\\"',
        "\0",
        "\ufeffé",
    ]
    texts += ["\u2028😀\x85\t", "x" * 200_000]
    numbers = [None, -0.0, 1e-7, 1e300, float("nan"), float("inf"), -float("inf")]
    rows = [(-1, n, text, numbers[n % len(numbers)]) for n, text in enumerate(texts)]
    rows += [(2**62 + 1, n, str(n), 0.5) for n in range(5 * keyed_csv.ROWS_PER_BATCH)]
    rows += [(0, 0, None, None)]
    input_df = spark.createDataFrame(
        rows[::-1], "k long, seq long, text string, number double"
    )

    for path in (f"{tmp_path}/a disk%20", "viewfs://keyed/store/out"):
        keyed_csv.write_keyed_csv(input_df, path, "k", "seq")
        records_df = keyed_csv.read_keyed_csv(
            spark, path, "text string, number double", "k"
        )
        assert_same_rows(
            records_df, [(k, n, text or None, number) for k, n, text, number in rows]
        )
    local_files, viewfs_files = (
        sorted(
            (path.parent.name, path.read_bytes())
            for path in (tmp_path / name).rglob("*.csv")
        )
        for name in ("a disk%20", "store")
    )
    assert len(local_files) == 3 and local_files == viewfs_files


@pytest.mark.parametrize("text", ["b,a\n1,2\n", "a,b\n1\n", 'a,b\n1,"2'])
def test_read_keyed_csv_fails_on_corrupt_file_and_ignores_temp_file(
    spark, tmp_path, text
):
    # The file contents are deliberately corrupted for this test.
    (tmp_path / "k=1").mkdir()
    (tmp_path / "k=1" / ".draft").write_text(text)
    assert not keyed_csv.read_keyed_csv(
        spark, str(tmp_path), "a int, b int", "k"
    ).collect()
    (tmp_path / "k=1" / "part-00000.csv").write_text(text)
    with pytest.raises(PythonException, match="header a,b|has 1 fields|end of data"):
        keyed_csv.read_keyed_csv(spark, str(tmp_path), "a int, b int", "k").collect()


def test_imported_rows_are_numbered_per_file_regardless_of_partitioning(
    spark, tmp_path
):
    (tmp_path / "device").mkdir()
    for file_index in range(40):
        (tmp_path / "device" / f"{file_index}.csv").write_text(
            "a,b,c,d,e,f,g\n" + "1,,,,,,\n" * 2
        )
    imported = history_import.read_device_exports(spark, str(tmp_path)).collect()
    expected = [
        (file_id, row_index) for file_id in range(1, 41) for row_index in (0, 1)
    ]
    assert sorted(divmod(row.history_id, 2**28) for row in imported) == expected


def test_star_schema_enforces_referential_integrity(spark, any_dir, tmp_path):
    facts_df = jobs.warehouse_star_load(spark, any_dir, str(tmp_path))
    dimension_query = load_sql_definition("waylake.plans", "vehicle_dimension_history")
    expected_query = f"""
        SELECT event_id, v.device_id, event_time, speed, version_no, d.make, d.model,
            floor(latitude * 10)::INT, floor(longitude * 10)::INT, date_trunc('hour', event_time)
        FROM vehicle v LEFT JOIN places USING (lat_lon)
            ASOF LEFT JOIN ({dimension_query}) d ON d.device_id = v.device_id AND event_time >= valid_from
        WHERE v.device_id IS NOT NULL AND event_time IS NOT NULL"""
    assert_same_rows(
        facts_df.drop(*star.DIMENSION_KEYS.values()),
        query_with_shared_ctes(any_dir, expected_query),
    )

    database = jobs.open_database(spark, "star", str(tmp_path))
    database.save("dim_hour", spark.range(1).select(col("id").alias("hour_key")))
    with pytest.raises(RuntimeError, match="hour_key .* finds 0 members"):
        star.check_referential_integrity(database)


def test_device_hour_mart_does_not_require_gps_table(spark, tmp_path):
    for feed in LOCATED_FEEDS:
        append_parquet_file(tmp_path, feed.table, [event(0)])
    assert jobs.device_hour_mart(spark, str(tmp_path)).count() == 1
