"""Replay a message broker dump in the broker's delivery order.

Spark's file source reads files by modification time, but a dump may be split by topic or in any
other way. A job that detects late events could then treat entire files as late. To avoid this, each
set of new files is first sorted into another directory, which the job reads in bounded batches.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, raise_error
from pyspark.sql.streaming import DataStreamWriter

from waylake.sources import files
from waylake.sources.bus import Bus, ParquetBus
from waylake.streaming.runtime import run_queries

MESSAGES_PER_FILE = 1_000_000
# Spark output file names contain the task number and a file counter within that task.
_FILE_NUMBERS_PATTERN = re.compile(r"part-(\d+)-.*[.-]c(\d+)\.")


def run_in_order(
    bus: Bus,
    order_by: str,
    root: str,
    build_writers: Callable[[Bus], Sequence[DataStreamWriter]],
    every: str | None = None,
) -> None:
    """Run streaming writers over the messages of ``bus`` in ascending ``order_by`` order.

    Broker shards are already ordered. A dump raises an error if any message has a null ``order_by``.
    """
    if not isinstance(bus, ParquetBus):
        run_queries(*build_writers(bus), every=every)
        return
    ordered_bus = replace(bus, path=f"{root}/ordered")
    files.make_folder(bus.spark, ordered_bus.path)
    unthrottled_stream = replace(bus, bytes_per_batch=None).subscribe()
    sort_writer = _sorting_writer(
        unthrottled_stream, order_by, f"{root}/sorting", ordered_bus.path
    )
    if every:
        run_queries(sort_writer, *build_writers(ordered_bus), every=every)
    else:
        run_queries(sort_writer)
        run_queries(*build_writers(ordered_bus))


def _sorting_writer(
    messages: DataFrame, order_by: str, work_dir: str, target: str
) -> DataStreamWriter:
    spark = messages.sparkSession
    null_key_error = raise_error(
        f"This job needs the {order_by} that a broker gives each message."
    )

    def sort_batch(batch_df: DataFrame, batch_id: int) -> None:
        staging_dir = f"{work_dir}/batch-{batch_id}"
        # After a restart, a fully written staging directory holds only the files not yet moved.
        if not files.exists(spark, f"{staging_dir}/_SUCCESS"):
            writer = batch_df.orderBy(order_by, "message_id").write.mode("overwrite")
            writer.option("maxRecordsPerFile", MESSAGES_PER_FILE).parquet(staging_dir)
        last_mtime = 0
        for name in sorted(
            files.list_names(spark, staging_dir), key=_parse_file_numbers
        ):
            last_mtime = files.move_as_newest(
                spark, f"{staging_dir}/{name}", target, last_mtime
            )

    validated = messages.withColumn(order_by, coalesce(order_by, null_key_error))
    return validated.writeStream.foreachBatch(sort_batch).option(
        "checkpointLocation", f"{work_dir}/checkpoint"
    )


def _parse_file_numbers(name: str) -> list[int]:
    return [int(number) for number in _FILE_NUMBERS_PATTERN.match(name).groups()]
