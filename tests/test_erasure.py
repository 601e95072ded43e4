import pytest
from pyspark.sql.functions import lit

from tests.examples import event
from tests.support import assert_same_rows, parquet_file_mtimes, make_df
from waylake.plans import erasure

ROWS = [
    event(second, device, speed=1.0) for second in (0, 1) for device in ("a", "b", None)
] * 2


def open_gps_table(spark, root):
    return {"gps_events": erasure.open_tables(spark, str(root))["gps_events"]}


@pytest.fixture
def tables(spark, tmp_path):
    tables_by_name = open_gps_table(spark, tmp_path)
    tables_by_name["gps_events"].replace(make_df(spark, "gps_events", ROWS))
    return tables_by_name


@pytest.fixture
def devices(spark):
    return spark.createDataFrame([("a",), ("a",), (None,)], "device_id string")


def test_erase_removes_rows_from_all_files_and_is_idempotent(
    spark, tmp_path, tables, devices
):
    erasure.erase(tables, devices)
    remaining_files = parquet_file_mtimes(tmp_path)
    expected_df = make_df(
        spark, "gps_events", [row for row in ROWS if row["device_id"] != "a"]
    )
    assert_same_rows(spark.read.parquet(*map(str, remaining_files)), expected_df)
    erasure.erase(tables, devices)
    assert (
        parquet_file_mtimes(tmp_path) == remaining_files
        and erasure.list_folders_to_purge(tables) == []
    )


def test_row_count_mismatch_leaves_table_unchanged_and_retry_succeeds(
    spark, tmp_path, tables, devices, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="would have 0 rows"
    ):
        patch.setattr(
            erasure, "lookup_join", lambda df, *_: df.withColumn("erased", lit(1))
        )
        erasure.erase(tables, devices)
    reopened_tables = open_gps_table(spark, tmp_path)
    assert reopened_tables["gps_events"].read().count() == 12
    erasure.erase(reopened_tables, devices)
    assert reopened_tables["gps_events"].read().count() == 8
    assert len(erasure.list_folders_to_purge(reopened_tables)) == 2
