"""Storage for a tokenized corpus as independently decodable Huffman-coded blocks.

Parquet is used only as a container, so that files are committed whole on any file system:

``code``
    The ``id`` and code length ``n_bits`` of each token id in use. The Huffman code is canonical, so
    readers can rebuild it from the lengths alone.
``blocks``
    Whole documents in ascending id order: their ``doc_ids`` and ``n_tokens``, the block's global
    token offset (``start``), the encoded ``bits``, and the bit offset of every 256th token
    (``checkpoints``).
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from waylake.llm import arrays
from waylake.llm.frames import (
    select_unique_docs,
    checkpoint_and_release_shuffle,
    broadcast_with_code,
)
from waylake.llm.huffman import CanonicalCode, code_lengths
from waylake.llm.token_ids import WordCachingTokenizer

CODE_SCHEMA = "id long, n_bits long"
BLOCK_SCHEMA = """start long, doc_ids array<long>, n_tokens array<long>, checkpoints array<long>,
    bits binary"""

_STAGING_SCHEMA = """part int, before long, n_ids long, doc_ids array<long>, n_tokens array<long>,
    planes binary"""
# Keep row groups small: readers load one row group at a time, and these rows are large.
_FILE_OPTIONS = {"parquet.block.size": 2**25, "parquet.page.size.row.check.min": 4}


def write_token_files(
    docs: DataFrame, path: str, tokenizer: bytes, end_id: int, max_code_bits: int = 20
) -> None:
    """Tokenize each full ``text``, append ``end_id``, and write the token ids in ``doc_id`` order.

    ``tokenizer`` is the content of a Hugging Face tokenizer file. The Huffman code is built from
    corpus-wide token counts. Fails rather than overwriting existing token files at ``path``.

    A null or empty text produces only ``end_id``. Rows with a null id are dropped, and the rest are
    deduplicated by id, keeping the greatest text. Other columns are ignored, and empty input
    produces no blocks.
    """
    spark = docs.sparkSession
    staged = checkpoint_and_release_shuffle(
        _tokenize_to_blocks(select_unique_docs(docs), tokenizer, end_id)
    )
    counts = staged.select("planes").mapInArrow(_count_ids, "id long, count long")
    counts = (
        counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow().sort_by("id")
    )
    ids = counts["id"].to_numpy()
    lengths = code_lengths(counts["count"].to_numpy(), max_code_bits)

    partition_sizes = dict(sorted(staged.groupBy("part").agg(F.sum("n_ids")).collect()))
    partition_offsets = dict(
        zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))
    )
    metadata_bc = spark.sparkContext.broadcast((ids, lengths, partition_offsets))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *code_table, partition_offsets = metadata_bc.value
        code = CanonicalCode(*code_table)
        for row in _iter_rows(batches):
            bits, checkpoints = code.encode(_from_planes(row["planes"][0].as_py()))
            yield pa.record_batch(
                {
                    "start": [
                        partition_offsets[row["part"][0].as_py()]
                        + row["before"][0].as_py()
                    ],
                    "doc_ids": row["doc_ids"],
                    "n_tokens": row["n_tokens"],
                    "checkpoints": [checkpoints],
                    "bits": [bits],
                }
            )

    staged.mapInArrow(encode, BLOCK_SCHEMA).write.options(**_FILE_OPTIONS).parquet(
        f"{path}/blocks"
    )
    # Write the code table last, so its presence marks the output as complete.
    code = spark.createDataFrame(pa.table({"id": ids, "n_bits": lengths}), CODE_SCHEMA)
    code.coalesce(1).write.parquet(f"{path}/code")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each stored ``doc_id`` with its global token offset ``start``, ``n_tokens`` and ``ids``.

    The ids are little-endian unsigned 32-bit integers, the layout a training loop memory-maps.
    """
    code_table = spark.read.schema(CODE_SCHEMA).parquet(f"{path}/code").toArrow()
    code_table_bc = spark.sparkContext.broadcast(
        [column.to_numpy() for column in code_table.columns]
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = CanonicalCode(*code_table_bc.value)
        for row in _iter_rows(batches):
            n_tokens = row["n_tokens"].flatten()
            offsets = arrays.lengths_to_offsets(n_tokens.to_numpy())
            checkpoints = row["checkpoints"].flatten().to_numpy()
            ids = code.decode(row["bits"][0].as_py(), checkpoints, offsets[-1])
            yield pa.record_batch(
                {
                    "doc_id": row["doc_ids"].flatten(),
                    "start": row["start"][0].as_py() + offsets[:-1],
                    "n_tokens": n_tokens,
                    "ids": arrays.to_binary_array(ids.astype("<u4"), 4 * offsets).cast(
                        pa.binary()
                    ),
                }
            )

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    return blocks.mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def _tokenize_to_blocks(docs: DataFrame, tokenizer: bytes, end_id: int) -> DataFrame:
    """Tokenize into ordered staging blocks, lightly compressed until the Huffman code is built."""
    get_tokenizer = broadcast_with_code(
        docs.sparkSession, WordCachingTokenizer(tokenizer)
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, token_offset = get_tokenizer(), 0
        for batch in arrays.slice_batches(batches):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            yield pa.record_batch(
                {
                    "part": batch["part"][:1],
                    "before": [token_offset],
                    "n_ids": [len(ids)],
                    "doc_ids": [batch["doc_id"].to_numpy()],
                    "n_tokens": [np.diff(offsets) + 1],
                    "planes": [_to_planes(ids)],
                }
            )
            token_offset += len(ids)

    sorted_docs = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return sorted_docs.withColumn("part", spark_partition_id()).mapInArrow(
        tokenize, _STAGING_SCHEMA
    )


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        counts = np.bincount(_from_planes(row["planes"][0].as_py()))
        ids = np.flatnonzero(counts)
        yield pa.record_batch({"id": ids, "count": counts[ids]})


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[row : row + 1] for batch in batches for row in range(len(batch)))


def _to_planes(ids: np.ndarray) -> bytes:
    """Compress the low 16 bits of all ids, followed by the high 16 bits, which are mostly zero."""
    return zstandard.compress(ids.view(np.uint16).reshape(-1, 2).T.tobytes(), 1)


def _from_planes(planes: bytes) -> np.ndarray:
    low, high = np.frombuffer(zstandard.decompress(planes), np.uint16).reshape(2, -1)
    return high.astype(np.int64) << 16 | low
