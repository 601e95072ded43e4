"""Tests for versioned tables, the catalog, CSV files, the message bus and shared storage."""

import os
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from tests.support import assert_same_rows, parquet_file_mtimes, make_df
from waylake import session
from waylake.sources import bus, files, versioned
from waylake.sources.catalog import Database
from waylake.sources.csv_files import write_csv
from waylake.sources.tables import append_missing, read_folder, write_folder

SCHEMA = "day int, n int"


def make_daily_df(spark, *pairs):
    return make_df(spark, SCHEMA, [{"day": day, "n": n} for day, n in pairs])


def add_up(rows):
    return rows.groupBy("day").agg(F.sum("n").alias("n"))


@pytest.fixture
def table(spark, tmp_path):
    table = versioned.VersionedTable(spark, str(tmp_path), SCHEMA, col("day"))
    table.replace(make_daily_df(spark, (1, 10), (2, 20), (None, 30)))
    return table


def test_upsert_rewrites_only_affected_partitions(spark, table):
    unaffected_files = table.read(["1"]).inputFiles()
    table.upsert(make_daily_df(spark, (2, 1), (3, 1), (None, 1)), add_up, batch_id=4)
    assert_same_rows(table.read(), [(1, 10), (2, 21), (3, 1), (None, 31)])
    assert table.read(["1"]).inputFiles() == unaffected_files
    assert table.has_batch(4) and not table.has_batch(5)


def test_replace_drops_target_partition_with_no_new_rows(spark, table):
    table.replace(make_daily_df(spark, (2, 5)), ["1", "2"])
    assert_same_rows(table.read(), [(2, 5), (None, 30)])


def test_failed_replace_leaves_table_unchanged(spark, table):
    original_rows = table.read().collect()
    failing_column = when(col("day") == 2, raise_error("stopped")).otherwise(0)
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(table.read().withColumn("n", failing_column))
    with pytest.raises(ValueError, match="not to be replaced"):
        table.replace(make_daily_df(spark, (1, 0)), ["2"])
    assert_same_rows(table.read(), original_rows)
    assert table.unused_folders()


def test_writer_deletes_only_its_own_old_versions(spark, table, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "KEPT_VERSIONS", 1)
    existing_files = parquet_file_mtimes(tmp_path)
    reopened_table = versioned.VersionedTable(spark, str(tmp_path), SCHEMA, col("day"))
    for n in range(4):
        reopened_table.replace(make_daily_df(spark, (1, n)))
    assert_same_rows(reopened_table.read(), [(1, 3)])
    assert existing_files.keys() <= parquet_file_mtimes(tmp_path).keys()
    assert len(parquet_file_mtimes(tmp_path)) == len(existing_files) + 2


def test_create_text_never_overwrites_existing_file(spark, tmp_path):
    files.create_text(spark, f"{tmp_path}/note", "först")
    with pytest.raises(FileExistsError):
        files.create_text(spark, f"{tmp_path}/note", "second")
    assert files.read_text(spark, f"{tmp_path}/note") == "först"
    assert files.list_names(spark, str(tmp_path)) == ["note"]


def test_writers_never_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "report").mkdir()
    (tmp_path / "report" / "draft.txt").write_text("mine")
    database = Database(spark, "careful", str(tmp_path))
    df = make_daily_df(spark, (1, 10))
    for write in (
        lambda: write_folder(df, f"{tmp_path}/report"),
        lambda: write_folder(df, f"{tmp_path}/report/draft.txt"),
        lambda: write_csv(df, f"{tmp_path}/report"),
        lambda: database.save("report", df),
    ):
        with pytest.raises(FileExistsError, match="draft.txt"):
            write()
    assert (tmp_path / "report" / "draft.txt").read_text() == "mine"


def test_append_missing_inserts_only_new_keys(spark, tmp_path):
    path = f"{tmp_path}/days"
    append_missing(make_daily_df(spark, (1, 10)), path, ["day"])
    append_missing(make_daily_df(spark, (1, 99), (2, 20)), path, ["day"])
    assert_same_rows(read_folder(spark, path, SCHEMA), [(1, 10), (2, 20)])


def test_save_overwrites_all_existing_partitions(spark, tmp_path):
    database = Database(spark, "saved", f"{tmp_path}/it's here")
    database.save("days", make_daily_df(spark, (1, 10), (2, 20)), ["day"])
    database.save("days", make_daily_df(spark, (3, 30)), ["day"])
    assert_same_rows(spark.sql("SELECT day, n FROM saved.days"), [(3, 30)])


def test_relative_paths_resolve_against_working_directory(spark, tmp_path):
    relative_path = os.path.relpath(tmp_path)
    database = Database(spark, "nearby", relative_path)
    database.save("days", make_daily_df(spark, (1, 10)))
    assert parquet_file_mtimes(tmp_path / "days")
    assert_same_rows(database.attach("again", f"{relative_path}/days"), [(1, 10)])


def test_attach_discovers_existing_and_new_partitions(spark, tmp_path):
    database = Database(spark, "attached", f"{tmp_path}/db")
    path = f"{tmp_path}/days"
    for day in (1, 2):
        make_daily_df(spark, (day, 0)).write.mode("append").partitionBy("day").parquet(
            path
        )
        assert database.attach("days", path).count() == day


def test_managed_table_is_never_dropped(spark, tmp_path):
    database = Database(spark, "guarded", f"{tmp_path}/db")
    make_daily_df(spark, (1, 10)).write.saveAsTable("guarded.days")
    with pytest.raises(ValueError, match="not an external table"):
        database.attach("days", str(tmp_path))
    with pytest.raises(ValueError, match="not an external table"):
        database.save("days", make_daily_df(spark))
    assert database.table("days").count() == 1


def test_kafka_records_round_trip_through_messages(spark):
    records_df = spark.sql(
        "SELECT 'gps_data' AS topic, 2 AS partition, 5L AS offset, binary('k') AS key, "
        "binary('{}') AS value, TIMESTAMP '2024-11-03 06:30:00Z' AS timestamp"
    )
    message = bus.from_kafka(records_df).first()
    assert message[1:] == ("gps_data", 2, 5, datetime(2024, 11, 3, 6, 30), "k", b"{}")
    assert bus.to_kafka(bus.from_kafka(records_df)).first().asDict() == {
        "topic": "gps_data",
        "key": "k",
        "value": b"{}",
    }
    other_topic_message = bus.from_kafka(
        records_df.replace("gps_data", "vehicle_data")
    ).first()
    assert other_topic_message.message_id != message.message_id
    assert bus.KafkaBus(spark, "broker:9092").read_options("a", "b") == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "a,b",
        "startingOffsets": "earliest",
    }


def test_scratch_space_uses_shared_folder(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    first_dir, second_dir = (
        session.resolve_output_folder(spark, "job") for _ in range(2)
    )
    assert first_dir != second_dir and first_dir.startswith(shared_dir)
    assert session.checkpoint(spark.range(3)).count() == 3
    assert list(Path(shared_dir).glob("*/rdd-*"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_folder_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
