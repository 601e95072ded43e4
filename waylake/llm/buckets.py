"""Group large numbers of small records by hashed key, packed into compressed blocks.

One Spark row per shingle or suffix would take several times the size of the source text. Tasks
therefore emit one row per bucket of keys, and Spark groups those rows.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from waylake.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    run_bounds,
)
from waylake.llm.frames import most_frequent, shuffle_partitions
from waylake.session import checkpoint

BLOCK_SCHEMA = "bucket int, n_records long, numbers binary, strings binary"
BUCKET_BYTES = 16 * 2**20
# Cap the fan-out of one shuffle at 2**12. Beyond that, blocks are too small to be efficient.
BITS_PER_PASS = 12
_BUCKETS_PER_TASK = 4
_MAX_AUTO_TASKS = 2**15

HOT_COUNT = 5_000
MAX_HOT_KEYS = 1_000_000
_MIN_SLICE_FREQUENCY = 4
_COUNT_STEP = 500


class Records(NamedTuple):
    """A batch of records, each a row of 64-bit ``numbers`` (key first) and optional byte string."""

    numbers: np.ndarray
    strings: pa.Array | None = None


@dataclass(frozen=True)
class Buckets:
    """Partitioning of uniformly distributed keys by leading bits, refined in each of ``passes``."""

    passes: tuple[int, ...]

    @classmethod
    def for_volume(cls, spark: SparkSession, n_bytes: float) -> "Buckets":
        """Choose enough buckets that each fits in task memory and no task is idle."""
        bits = math.ceil(
            math.log2(max(n_bytes / BUCKET_BYTES, 2 * shuffle_partitions(spark)))
        )
        n_passes = math.ceil(bits / BITS_PER_PASS)
        return cls(tuple(bits * (n + 1) // n_passes for n in range(n_passes)))

    def pack(self, records: Records) -> pa.RecordBatch:
        """Pack records into ``BLOCK_SCHEMA`` blocks for a task to emit."""
        return _pack(records, self.passes[0])

    def apply(
        self, blocks: DataFrame, function: Callable[[Records], pa.Table], schema: str
    ) -> DataFrame:
        """Call ``function`` with all records of each bucket, in no particular order."""
        for bits in self.passes[1:]:
            blocks = _refine_buckets(blocks, bits)
        # Buckets are equal in size, so round-robin assignment balances better than hashing.
        n_tasks = min(2 ** self.passes[-1] // _BUCKETS_PER_TASK, _MAX_AUTO_TASKS)
        n_tasks = max(n_tasks, shuffle_partitions(blocks.sparkSession))
        partitioned = blocks.repartitionById(n_tasks, "bucket")
        return partitioned.groupBy("bucket").applyInArrow(
            lambda group: function(_unpack(group)), schema
        )


def estimate_slice_key_counts(keys: np.ndarray) -> pa.StructArray:
    """Return a sparse estimate of the ``count`` of each ``key`` in one slice.

    Small counts get unbiased, hash-based rounding to 0 or ``_COUNT_STEP``, so a hot key is detected
    even if it is spread thinly across a large corpus. The estimates only affect performance.
    """
    unique_keys, counts = np.unique(keys, return_counts=True)
    rounded = (mix64(unique_keys + keys.sum()) % _COUNT_STEP < counts) * _COUNT_STEP
    counts = np.where(counts >= _MIN_SLICE_FREQUENCY, counts, rounded)
    return pa.StructArray.from_arrays(
        [unique_keys[counts > 0], counts[counts > 0]], ["key", "count"]
    )


def collect_hot_keys(frequent: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect up to ``MAX_HOT_KEYS`` keys that would skew a bucket, sorted, with their counts."""
    totals = frequent.groupBy("key").agg(F.sum("count").alias("count"))
    hot_keys = checkpoint(totals.filter(col("count") > HOT_COUNT))
    table = most_frequent(hot_keys, MAX_HOT_KEYS).toArrow().sort_by("key")
    return table["key"].to_numpy(), table["count"].to_numpy()


def _pack(records: Records, bits: int) -> pa.RecordBatch:
    order = np.argsort(records.numbers[:, 0])
    numbers = records.numbers.take(order, axis=0)
    buckets = numbers[:, 0] >> (64 - bits)
    bounds = run_bounds(buckets)
    compress = zstandard.ZstdCompressor(level=1).compress
    strings = [None] * (len(bounds) - 1)
    if records.strings is not None:
        data, offsets = flatten_bytes(records.strings.take(order))
        numbers = np.column_stack([numbers, np.diff(offsets)])
        strings = [
            compress(data[start:stop]) for start, stop in pairwise(offsets[bounds])
        ]
    # Transpose into byte planes so that unused high-order bytes compress to almost nothing.
    planes = [
        compress(numbers[a:b].view(np.uint8).T.tobytes()) for a, b in pairwise(bounds)
    ]
    return pa.record_batch(
        {
            "bucket": pa.array(buckets[bounds[:-1]], pa.int32()),
            "n_records": np.diff(bounds),
            "numbers": pa.array(planes, pa.binary()),
            "strings": pa.array(strings, pa.binary()),
        }
    )


def _unpack(blocks: pa.Table | pa.RecordBatch) -> Records:
    decompress = zstandard.ZstdDecompressor().decompress
    packed = zip(blocks["numbers"].to_pylist(), blocks["n_records"].to_pylist())
    planes = [
        np.frombuffer(decompress(block), np.uint8).reshape(-1, n) for block, n in packed
    ]
    numbers = np.concatenate([part.T.copy() for part in planes]).view(np.int64)
    if blocks["strings"].null_count:
        return Records(numbers)
    data = np.frombuffer(
        b"".join(map(decompress, blocks["strings"].to_pylist())), np.uint8
    )
    return Records(
        numbers[:, :-1], to_binary_array(data, lengths_to_offsets(numbers[:, -1]))
    )


def _refine_buckets(blocks: DataFrame, bits: int) -> DataFrame:
    """Shuffle blocks by coarse bucket and repack them into finer buckets, in bounded chunks."""

    def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_size = max(1, len(batch) * (BUCKET_BYTES // 4) // batch.nbytes)
            for start in range(0, len(batch), chunk_size):
                yield _pack(_unpack(batch[start : start + chunk_size]), bits)

    # There may be more tasks than coarse buckets, so salt each bucket across several tasks. Using
    # the source partition ID as the salt keeps the partitioning deterministic on task retries.
    salted = blocks.withColumn("share", spark_partition_id() % 64)
    sorted_blocks = salted.repartition("bucket", "share").sortWithinPartitions("bucket")
    return sorted_blocks.mapInArrow(repack, BLOCK_SCHEMA)
