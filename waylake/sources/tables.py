"""Input table schemas and helpers for reading and writing plain Parquet directories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from waylake.feeds import FEEDS, Feed
from waylake.sources import files

SCHEMAS = {
    "location_history": """
        history_id bigint, file_id bigint, device_id string, place_name string, address string,
        data0_name string, data0_value string, data1_name string, activity string,
        data2_name string, distance double, description string, span_begin string,
        span_end string, longitude double, latitude double, altitude double,
        altitude_mode string, extrude int, tesselate int, path_coordinates string""",
    "track_points": """
        point_id bigint, device_id string, activity string, span_begin string, span_end string,
        longitude double, latitude double, vehicle_speed double, gps_speed double,
        direction string, camera_id string, snapshot string, air_quality_index double,
        incident_type string, incident_status string, incident_description string""",
    "vehicles": """
        device_id string, make string, model string, model_year int, fuel_type string,
        vehicle_type string""",
    "weather_codes": "weather_code bigint, list_no int, description string, remark string",
    "weather_hourly": """
        cell_lat int, cell_lon int, hour_utc timestamp_ntz, temperature_2m double,
        relative_humidity_2m double, precipitation double, weather_code bigint,
        wind_speed_10m double, wind_direction_10m double""",
    "weather_responses": """
        request_id bigint, fetched_at timestamp_ntz, latitude double, longitude double,
        body string""",
    "topic_messages": """
        message_id bigint, topic string, shard int, shard_offset bigint,
        broker_time timestamp_ntz, msg_key string, msg_value binary""",
    **{feed.table: feed.schema for feed in FEEDS},
}

# Streams process a backlog in micro-batches of this size, to limit reprocessing after a failure.
BYTES_PER_BATCH = 64 * 2**30

# Event data is mostly hex IDs. Snappy cannot compress them, while Zstandard halves their size
# even at the fast level 1.
COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def landed_path(lake_root: str, feed: Feed) -> str:
    return f"{lake_root.rstrip('/')}/data/{feed.topic}"


def find_table(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Resolve a table's path: ``<table_name>.parquet``, either a file or a directory.

    ``data_dir`` may also be a landing root, with each feed under ``data/<topic>``.
    """
    default_path = table_path(data_dir, table_name)
    landed_paths = [
        landed_path(data_dir, feed) for feed in FEEDS if feed.table == table_name
    ]
    return next(
        (path for path in (default_path, *landed_paths) if files.exists(spark, path)),
        default_path,
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        find_table(spark, data_dir, table_name)
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in table_names]


def read_feeds(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed] = FEEDS
) -> dict[str, DataFrame]:
    """Read the landed tables into a dict keyed by feed name."""
    return {feed.name: read_table(spark, data_dir, feed.table) for feed in feeds}


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    bytes_per_batch: int | None,
) -> DataFrame:
    """Read a Parquet directory or single file as a stream, oldest files first."""
    if files.is_file(spark, path):
        # The file source accepts a directory or a glob pattern, but not a plain file path.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(schema)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(path)


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return stream_parquet(
        spark,
        find_table(spark, data_dir, table_name),
        SCHEMAS[table_name],
        BYTES_PER_BATCH,
    )


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so it can prune joins and unions."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in struct_type
    ]
    return spark.range(1).filter(lit(False)).select(*null_columns)


def with_missing_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Add a null column for each field of the table's schema that is missing from ``df``."""
    schema = StructType.fromDDL(SCHEMAS[table_name])
    missing_fields = [field for field in schema if field.name not in df.columns]
    return df.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing_fields}
    )


def read_folder(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet directory in schema column order, returning no rows if it does not exist."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not files.exists(spark, path):
        return empty_dataframe(spark, struct_type)
    return spark.read.schema(struct_type).parquet(path).select(*struct_type.names)


def write_folder(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a job's Parquet output and return it read back from storage."""
    files.check_replaceable(df.sparkSession, path)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return read_folder(df.sparkSession, path, df.schema)


def append_missing(
    df: DataFrame, path: str, keys: Sequence[str], partition_by: Sequence[str] = ()
) -> None:
    """Append only the rows whose keys are not already stored, so retries are idempotent.

    ``keys`` must be unique and non-null. Existing files are not modified; only their keys are read.
    """
    existing_keys_df = read_folder(df.sparkSession, path, df.schema).select(*keys)
    new_df = df.join(existing_keys_df, list(keys), "left_anti").select(*df.columns)
    new_df.write.mode("append").options(**COMPRESSION).partitionBy(
        *partition_by
    ).parquet(path)
