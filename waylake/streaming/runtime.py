"""Start and monitor streaming queries, and process their micro-batches exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from waylake.functions import clock
from waylake.operators.ranges import union_by_name
from waylake.sources.tables import COMPRESSION

_POLL_SECONDS = 0.1
_MAX_GAPS = 32


def run_queries(*writers: DataStreamWriter, every: str | None = None) -> None:
    """Run streaming queries concurrently. If one fails, stop the others and raise its error.

    By default they process the available data and stop. Pass a trigger interval such as
    ``every="30 seconds"`` to keep them running.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    started = []
    try:
        for writer in writers:
            started.append(writer.trigger(**trigger).start())
        running = started
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in started:
            query.stop()


def parquet_appender(
    stream: DataFrame, path: str, checkpoint_path: str
) -> DataStreamWriter:
    """Return a Parquet append writer. A batch's files become visible only after it commits."""
    writer = stream.writeStream.format("parquet").outputMode("append")
    return writer.options(path=path, checkpointLocation=checkpoint_path, **COMPRESSION)


def union_streams(**streams: DataFrame) -> DataFrame:
    """Union named streams so they share a checkpoint. Use ``MicroBatch.side`` to extract each one."""
    return union_by_name(
        stream.select("event_time", struct("*").alias(name))
        for name, stream in streams.items()
    )


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch and the event-time ranges (``spans``) it can affect, in epoch seconds.

    Each span covers consecutive whole hours that contain events, so an outlier adds only one hour.
    """

    id: int
    rows: DataFrame
    spans: list[range]

    @property
    def dates(self) -> list[str]:
        day_ranges = (
            range(span[0] // clock.DAY, span[-1] // clock.DAY + 1)
            for span in self.spans
        )
        return [
            str(np.datetime64(day, "D")) for day in sorted(set().union(*day_ranges))
        ]

    def reaches(self, time_col: str) -> Column:
        """Return a predicate matching the spans. To limit its size, it may also match some gaps."""
        gaps = sorted(
            (range(a.stop, b.start) for a, b in pairwise(self.spans)), key=len
        )

        def is_within(span: range) -> Column:
            start, stop = (
                clock.slot_start(lit(bound), 1) for bound in (span.start, span.stop)
            )
            return (col(time_col) >= start) & (col(time_col) < stop)

        in_bounds = is_within(range(self.spans[0].start, self.spans[-1].stop))
        return reduce(and_, (~is_within(gap) for gap in gaps[-_MAX_GAPS:]), in_bounds)

    def side(self, name: str) -> DataFrame:
        return self.rows.filter(col(name).isNotNull()).select(f"{name}.*")


def batch_writer(
    events: DataFrame,
    checkpoint_path: str,
    process_batch: Callable[[MicroBatch], None],
    reach_seconds: int = 0,
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` on every non-empty micro-batch.

    Each event affects results up to ``reach_seconds`` before and after its required ``event_time``.
    ``process_batch`` must be idempotent: after a failure, Spark replays the last batch with its ID.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            hours = (
                batch_df.select(clock.slot_number("event_time", clock.HOUR))
                .distinct()
                .collect()
            )
            spans = []
            for (hour,) in sorted(hours):
                start = hour * clock.HOUR - reach_seconds
                if spans and start <= spans[-1].stop:
                    start = spans.pop().start
                spans.append(range(start, (hour + 1) * clock.HOUR + reach_seconds))
            if spans:
                process_batch(MicroBatch(batch_id, batch_df, spans))
        finally:
            batch_df.unpersist()

    return events.writeStream.foreachBatch(handle_batch).option(
        "checkpointLocation", checkpoint_path
    )


def append_batch(
    df: DataFrame, path: str, batch: MicroBatch, partition_by: Sequence[str] = ()
) -> None:
    """Append rows partitioned by ``batch_id``, so a replayed batch overwrites its own output."""
    writer = df.withColumn("batch_id", lit(batch.id)).write.mode("overwrite")
    writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by, "batch_id").parquet(path)
