"""Write-ahead journal of published IDs, partitioned by date so a run reads only its own dates.

An attempt records its IDs before publishing and writes a commit marker afterwards. IDs from an
uncommitted attempt may or may not have been sent; only those must be checked against the topics.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_except, array_size, bool_or, col, count, lit

from waylake.session import checkpoint
from waylake.sources import files
from waylake.sources.tables import COMPRESSION

_SCHEMA = "id string, topics array<string>, date date, attempt string"


class PublishAttempt:
    """An attempt to publish ``rows`` to topics. ``key`` identifies a row and determines ``date``.

    ``pending`` holds the rows not yet confirmed on all topics, or None if no such rows remain.
    ``may_repeat`` indicates whether any of them may already have been published to a topic.
    """

    def __init__(
        self,
        path: str,
        rows: DataFrame,
        key: Column,
        date: Column,
        topics: Sequence[str],
    ):
        self._spark = rows.sparkSession
        self._path = path
        self._name = f"a{uuid.uuid4().hex}"
        self._entry = [
            key.alias("id"),
            lit(list(topics)).alias("topics"),
            date.alias("date"),
        ]
        # Without a journal, the topic contents are unknown, so assume duplicates are possible.
        self.pending, self.may_repeat = rows, not files.exists(
            self._spark, f"{path}/ids"
        )
        dates = rows.select(date.cast("string"))
        if (
            not self.may_repeat
            and (journal_df := self._earlier(dates, topics)) is not None
        ):
            joined_df = rows.join(journal_df, key == journal_df["id"], "left")
            pending_df = checkpoint(joined_df.filter(~col("sent").eqNullSafe(True)))
            pending_count, attempted_count = pending_df.agg(
                count("*"), count("id")
            ).first()
            self.pending = pending_df.select(*rows.columns) if pending_count else None
            self.may_repeat = attempted_count > 0

    def begin(self) -> None:
        entries = self.pending.select(*self._entry, lit(self._name).alias("attempt"))
        writer = (
            entries.hint("rebalance", "date")
            .write.mode("append")
            .options(**COMPRESSION)
        )
        writer.partitionBy("date", "attempt").parquet(f"{self._path}/ids")

    def finish(self) -> None:
        files.create_text(self._spark, f"{self._path}/done/{self._name}", "")

    def _earlier(self, dates: DataFrame, topics: Sequence[str]) -> DataFrame | None:
        """Return each ``id`` recorded for ``dates``, with ``sent`` if confirmed on all topics."""
        spark, path = self._spark, self._path
        date_paths = [
            f"{path}/ids/date={date}" for (date,) in dates.distinct().collect()
        ]
        attempts = [
            (date_path, name)
            for date_path in date_paths
            for name in files.list_names(spark, date_path)
        ]
        if not attempts:
            return None
        attempt_names = {folder.removeprefix("attempt=") for _, folder in attempts}
        committed_attempts = [
            name for name in attempt_names if files.exists(spark, f"{path}/done/{name}")
        ]
        reader = spark.read.schema(_SCHEMA).option("basePath", f"{path}/ids")
        entries = reader.parquet(
            *[f"{date_path}/{name}" for date_path, name in attempts]
        )
        covers_all_topics = array_size(array_except(lit(list(topics)), "topics")) == 0
        is_sent = bool_or(col("attempt").isin(committed_attempts) & covers_all_topics)
        return entries.groupBy("id").agg(is_sent.alias("sent"))
