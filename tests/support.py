"""Helpers for building small test tables and comparing results."""

import json
import math
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waylake.definitions import with_shared_ctes
from waylake.sources.tables import SCHEMAS

MONDAY = datetime(2024, 10, 28)

# Disable automatic broadcast joins and AQE coalescing so small tables shuffle like large ones.
CLUSTER_LIKE_CONF = {
    "autoBroadcastJoinThreshold": "-1",
    "adaptive.coalescePartitions.enabled": "false",
}

_MAX_CONCURRENT_JOBS = 6

_SQL_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "timestamp_ntz": "TIMESTAMP",
    "array<double>": "DOUBLE[]",
}


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after midnight on ``MONDAY``."""
    return MONDAY + timedelta(seconds=seconds)


def _to_arrow_table(table_or_ddl: str, rows: Iterable[Mapping]) -> pa.Table:
    schema = to_arrow_schema(
        StructType.fromDDL(SCHEMAS.get(table_or_ddl, table_or_ddl))
    )
    rows = list(rows)
    unknown_columns = {name for row in rows for name in row} - set(schema.names)
    assert not unknown_columns, f"no such columns: {unknown_columns}"
    return pa.Table.from_pylist(rows, schema)


def make_df(
    spark: SparkSession, table_or_ddl: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame with an input table's schema or a DDL schema; missing columns are null."""
    return spark.createDataFrame(
        _to_arrow_table(table_or_ddl, rows), SCHEMAS.get(table_or_ddl, table_or_ddl)
    )


def append_parquet_file(data_dir: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Append rows to an input table as a single Parquet file."""
    path = data_dir / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    pq.write_table(_to_arrow_table(table, rows), path / ".draft")
    (path / ".draft").rename(path / f"{len(list(path.iterdir())):04d}.parquet")


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``data_dir`` and return its path; omitted tables are empty."""
    for table in SCHEMAS:
        append_parquet_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def query_with_shared_ctes(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query that may reference shared CTEs such as ``fixes`` and ``paths``."""
    return connect_duckdb(data_dir).sql(with_shared_ctes(query)).fetchall()


def parquet_file_mtimes(root: Path) -> dict[Path, int]:
    """Return the modification time of each Parquet part file under ``root``, recursively."""
    return {path: path.stat().st_mtime_ns for path in root.rglob("part-*.parquet")}


def make_message(message_id: int, topic: str, **fields) -> dict:
    """Build a ``topic_messages`` row with ``fields`` as its JSON payload."""
    metadata = {
        "message_id": message_id,
        "topic": topic,
        "shard": 0,
        "shard_offset": message_id,
    }
    return metadata | {
        "msg_key": fields.get("id"),
        "msg_value": json.dumps(fields).encode(),
    }


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    """Temporarily override ``spark.sql.*`` settings."""
    original_values = {name: spark.conf.get(f"spark.sql.{name}") for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(f"spark.sql.{name}", value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(f"spark.sql.{name}", value)


def run_checks_concurrently(request, check: Callable[[str], None]) -> dict[str, Future]:
    """Run ``check`` for the ``name`` of every selected test that uses the requesting fixture.

    Jobs on small tables spend most of their time waiting, so they run concurrently. Return one
    future per name so that each test reports its own result.
    """
    test_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    names = dict.fromkeys(item.callspec.params["name"] for item in test_items)
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        return {name: pool.submit(check, name) for name in names}


def _values_equal(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance)
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(
            _values_equal(*pair, tolerance) for pair in zip(left, right)
        )
    return left == right


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: Sequence) -> tuple:
        exact_values = [
            repr(value) for value in row if not isinstance(value, float | list | None)
        ]
        return exact_values, [
            f"{value:.4f}" if isinstance(value, float) else repr(value) for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-8,
) -> None:
    """Assert that the rows match, ignoring order and allowing for floating-point error."""
    actual_rows = _sort_rows(
        actual.collect() if isinstance(actual, DataFrame) else actual
    )
    expected_rows = _sort_rows(
        expected.collect() if isinstance(expected, DataFrame) else expected
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_equal(
            actual_row, expected_row, tolerance
        ), f"\nfound  {actual_row}\nwanted {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(
    df: DataFrame, data_dir: str, query: str, tolerance: float = 1e-8
) -> None:
    """Assert that ``df`` has the same columns, types and rows as the DuckDB query result."""
    relation = connect_duckdb(data_dir).sql(query)
    assert [
        (name, _SQL_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
    ] == list(zip(relation.columns, map(str, relation.types)))
    assert_same_rows(df, relation.fetchall(), tolerance)


def great_circle_metres(start: Sequence[float], end: Sequence[float]) -> float:
    """Compute the great-circle distance between (latitude, longitude) pairs from chord length."""

    def to_unit_vector(latitude: float, longitude: float) -> tuple[float, float, float]:
        lat_rad = math.radians(latitude)
        lon_rad = math.radians(longitude)
        return (
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        )

    return 12_742_000 * math.asin(
        min(1, math.dist(to_unit_vector(*start), to_unit_vector(*end)) / 2)
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def with_read_counter(df: DataFrame, read_counter: Accumulator) -> DataFrame:
    """Pass rows through unchanged, incrementing ``read_counter`` each time a row is read."""

    def count_rows(batches):
        for batch in batches:
            read_counter.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def largest_task_share(df: DataFrame) -> float:
    """Measure skew as the fraction of rows in the largest partition under ``CLUSTER_LIKE_CONF``."""
    with settings(df.sparkSession, CLUSTER_LIKE_CONF):
        partition_ids = (
            df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
        )
    return max(Counter(partition_ids).values()) / len(partition_ids)
