"""Streaming deduplication state, stored in Parquet instead of the executor state store.

Duplicates and late events can arrive hours or days later and must still be handled, which would
require a state store that never evicts. The ledger is on shared storage, partitioned by event
date, and each batch reads only the hours it affects, so its cost does not grow with stream history.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from waylake.records.events import event_date
from waylake.sources import files
from waylake.sources.tables import empty_dataframe
from waylake.streaming.runtime import MicroBatch, append_batch

_PARTITION_SCHEMA = "event_date date, batch_id bigint"


class DeduplicationLedger:
    """A store of the first occurrence of each event, with the schema of ``template_df``.

    Rows with the same ``identity`` key must be exact duplicates.
    """

    def __init__(
        self, template_df: DataFrame, path: str, identity: Sequence[str] = ("event_id",)
    ):
        self._spark = template_df.sparkSession
        self._path = path
        self._identity = list(identity)
        self._columns = template_df.columns
        self._schema = StructType(
            [*template_df.schema, *StructType.fromDDL(_PARTITION_SCHEMA)]
        )

    def admit(self, batch: MicroBatch, df: DataFrame | None = None) -> DataFrame:
        """Record and return the new events in a batch, or in its subset ``df`` if given.

        This is idempotent: replaying a batch returns the same result.
        """
        self.record(batch, self.unseen(batch, batch.rows if df is None else df))
        partition_dirs = [
            f"event_date={date}/batch_id={batch.id}" for date in batch.dates
        ]
        return self._read(partition_dirs).select(*self._columns)

    def unseen(self, batch: MicroBatch, df: DataFrame) -> DataFrame:
        """Return the distinct rows of ``df`` that no earlier batch has recorded."""
        seen_keys_df = self.before(batch).select(*self._identity)
        return df.distinct().join(seen_keys_df, self._identity, "left_anti")

    def record(self, batch: MicroBatch, new_events_df: DataFrame) -> None:
        """Write a batch's new events, overwriting any previous attempt of the same batch."""
        append_batch(
            new_events_df.select(*self._columns, event_date()),
            self._path,
            batch,
            ["event_date"],
        )

    def has_dates_of(self, batch: MicroBatch) -> bool:
        """Return whether a partition exists for any of the batch's dates, without reading rows."""
        partition_paths = (f"{self._path}/event_date={date}" for date in batch.dates)
        return any(files.exists(self._spark, path) for path in partition_paths)

    def before(self, batch: MicroBatch) -> DataFrame:
        """Return events from earlier batches that fall within this batch's time range."""
        stored_df = self._read([f"event_date={date}" for date in batch.dates])
        earlier_df = stored_df.filter(
            (col("batch_id") < batch.id) & batch.reaches("event_time")
        )
        return earlier_df.select(*self._columns)

    def _read(self, partition_dirs: list[str]) -> DataFrame:
        paths = [f"{self._path}/{partition_dir}" for partition_dir in partition_dirs]
        existing_paths = [path for path in paths if files.exists(self._spark, path)]
        if not existing_paths:
            return empty_dataframe(self._spark, self._schema)
        reader = self._spark.read.schema(self._schema).option("basePath", self._path)
        return reader.parquet(*existing_paths)
