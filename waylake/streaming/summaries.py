"""Incremental tables that store each batch as a partial aggregate and merge them on read."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from waylake.sources.versioned import VersionedTable

# Number of partitions in a generation that are compacted into one partition of the next.
PARTS_PER_GENERATION = 8


class IncrementalAggregate:
    """A persisted aggregate that ``combine`` merges from partial results with the same schema.

    Each batch appends one partition, so its write cost depends only on its size. Partitions are
    periodically compacted, which keeps both write and read amplification logarithmic.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
    ):
        self._table = VersionedTable(
            spark, path, f"{schema}, part_name string", col("part_name")
        )
        self._combine = combine

    def has_batch(self, batch_id: int) -> bool:
        return self._table.has_batch(batch_id)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Add a batch's rows, unless that batch is already committed."""
        if self.has_batch(batch_id):
            return
        partitions, generation, to_compact = self._table.partitions(), 0, []
        while True:
            generation_partitions = [
                name for name in partitions if name.startswith(f"{generation}-")
            ]
            if len(generation_partitions) < PARTS_PER_GENERATION - 1:
                break
            to_compact += generation_partitions
            generation += 1
        combined = self._combine(
            rows.unionByName(self._table.read(to_compact).drop("part_name"))
        )
        new_partition = combined.withColumn(
            "part_name", lit(f"{generation}-{batch_id}")
        )
        self._table.replace(new_partition, to_compact, batch_id)

    def read(self) -> DataFrame:
        return self._combine(self._table.read().drop("part_name"))
