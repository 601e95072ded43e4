"""One CSV file per integer key, in ``<path>/<key>=<value>``, scaling to millions of keys.

Spark's CSV source has high per-file overhead: the driver commits and lists every file, and on a
mounted disk Hadoop may spawn three ``chmod`` processes for each. On mounted disks, tasks therefore
read and write the files directly. Other file systems use Spark's CSV source.
"""

import csv
import os
import sys
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    row_number,
    substring_index,
)
from pyspark.sql.types import StructType

from waylake.sources import files
from waylake.sources.csv_files import csv_line, folder_name, read_csv, write_csv

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_BATCH = 5_000
_READERS_PER_CORE = 2
_NULL_KEY = "__HIVE_DEFAULT_PARTITION__"

Batches = Iterator[pa.RecordBatch]


def write_keyed_csv(df: DataFrame, path: str, key: str, order_by: str) -> None:
    """Overwrite ``path`` with one sorted file per key, omitting the key and sort columns."""
    names = [name for name in df.columns if name not in (key, order_by)]
    pending_df = (
        df.repartition(key).sortWithinPartitions(key, order_by).select(*names, key)
    )
    if root := files.get_mounted_path(df.sparkSession, path):
        partition_value = coalesce(col(key).cast("long").cast("string"), lit(_NULL_KEY))
        lines = pending_df.select(
            concat(lit(f"{key}="), partition_value), csv_line(names)
        )
        pending_df = lines.mapInArrow(
            partial(_write_files, root, names), pending_df.schema
        )
    # Even with no rows to write, Spark's writer clears the folder first and writes _SUCCESS last.
    write_csv(pending_df, path, [key])


def read_keyed_csv(spark: SparkSession, path: str, schema: str, key: str) -> DataFrame:
    """Read every record with its ``key`` and its zero-based ``record_no`` within the file.

    Empty fields are null. The job fails on a header mismatch or a wrong field count.
    """
    fields = StructType.fromDDL(schema)
    if root := files.get_mounted_path(spark, path):
        string_schema = ", ".join(f"`{name}` string" for name in fields.names)
        records = (
            spark.range(1, numPartitions=1)
            .mapInArrow(partial(_list_folders, root), "_folder string")
            .repartition(
                spark.sparkContext.defaultParallelism * _READERS_PER_CORE, "_folder"
            )
            .mapInArrow(
                partial(_read_files, root, fields.names),
                f"_folder string, record_no long, {string_schema}",
            )
        )
    else:
        # Each file is read sequentially by a single task, so the IDs increase in file order.
        source_columns = {
            "_folder": folder_name(),
            "_read_no": monotonically_increasing_id(),
        }
        record_no = (
            row_number().over(Window.partitionBy("_folder").orderBy("_read_no")) - 1
        )
        indexed_df = read_csv(spark, path, schema).withColumns(source_columns)
        records = indexed_df.withColumn("record_no", record_no.cast("long"))
    return records.select(
        substring_index("_folder", "=", -1).cast("long").alias(key),
        "record_no",
        *[col(field.name).cast(field.dataType) for field in fields],
    )


def _iter_rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(
            *[column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )


def _columns(rows: Iterable[tuple]) -> Iterator[list[pa.Array]]:
    rows = iter(rows)
    while chunk := list(islice(rows, ROWS_PER_BATCH)):
        yield [pa.array(column) for column in zip(*chunk)]


def _iter_visible_names(folder: str) -> Iterator[str]:
    with os.scandir(folder) as entries:
        yield from (
            entry.name for entry in entries if not entry.name.startswith((".", "_"))
        )


def _write_files(root: str, names: list[str], batches: Batches) -> Batches:
    """Write each file atomically under a fixed name, so task retries are idempotent."""
    attempt_id = uuid.uuid4().hex
    for folder, lines in groupby(_iter_rows(batches), itemgetter(0)):
        os.makedirs(f"{root}/{folder}", exist_ok=True)
        temp_path = f"{root}/{folder}/.{attempt_id}"
        with open(temp_path, "x", encoding="utf-8", newline="") as file:
            csv.writer(file, lineterminator="\n").writerow(names)
            file.writelines(map(itemgetter(1), lines))
        os.replace(temp_path, f"{root}/{folder}/part-00000.csv")
    return iter(())


def _list_folders(root: str, _: Batches) -> Batches:
    for columns in _columns((name,) for name in _iter_visible_names(root)):
        yield pa.record_batch(columns, ["_folder"])


def _iter_records(root: str, folder: str, names: list[str]) -> Iterator[tuple]:
    for name in _iter_visible_names(f"{root}/{folder}"):
        with open(f"{root}/{folder}/{name}", encoding="utf-8-sig", newline="") as file:
            reader = csv.reader(file, strict=True)
            if next(reader, names) != names:
                raise ValueError(
                    f"{file.name} does not have the header {','.join(names)}."
                )
            for record_no, record in enumerate(filter(None, reader)):
                if len(record) != len(names):
                    raise ValueError(
                        f"Record {record_no} of {file.name} has {len(record)} fields."
                    )
                yield folder, record_no, *record


def _read_files(root: str, names: list[str], batches: Batches) -> Batches:
    csv.field_size_limit(2**31 - 1)
    records = (
        row
        for (folder,) in _iter_rows(batches)
        for row in _iter_records(root, folder, names)
    )
    for folders, record_nos, *string_columns in _columns(records):
        values = [
            pc.if_else(pc.equal(column, ""), None, column) for column in string_columns
        ]
        yield pa.record_batch(
            [folders, record_nos, *values], ["_folder", "record_no", *names]
        )
