"""Word shingling and a corpus-wide inverted index of shingles."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, struct

from waylake.llm import arrays
from waylake.llm.buckets import (
    BLOCK_SCHEMA,
    Buckets,
    Records,
    collect_hot_keys,
    estimate_slice_key_counts,
)
from waylake.session import checkpoint

_SLICE_BYTES = 2 * 2**20
_POSTING_BYTES = 16


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of each text's distinct shingles as a flat array, with offsets.

    Texts are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``width``
    words produces one shingle, and a text with no words produces none.
    """
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), "", " "
    )
    data, offsets = arrays.flatten_bytes(padded)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    word_bounds = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, ends = word_bounds[::2], word_bounds[1::2]
    n_words = np.diff(np.searchsorted(starts, offsets))

    # Zero-pad each text's words so that a short text still fills one shingle.
    word_offsets = arrays.lengths_to_offsets(n_words + width)
    words = np.zeros(word_offsets[-1] + width, np.uint64)
    words[arrays.concat_ranges(word_offsets[:-1], n_words)] = arrays.hash_slices(
        data, starts, ends - starts
    )
    factors = arrays.mix64(np.arange(1, width + 1)) | 1
    windows = sum(
        words[n : n + word_offsets[-1]] * factor for n, factor in enumerate(factors)
    )

    n_windows = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    hashes = arrays.mix64(
        windows[arrays.concat_ranges(word_offsets[:-1], n_windows)]
    ).view(np.int64)
    bounds = arrays.lengths_to_offsets(n_windows)
    for text_hashes in np.split(hashes, bounds[1:-1]):
        text_hashes.sort()
    distinct = arrays.run_start_mask(hashes, arrays.parent_indices(n_windows))
    return hashes[distinct], arrays.lengths_to_offsets(
        arrays.segment_sums(distinct, bounds)
    )


def index_shingles(docs: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Build an inverted shingle index over documents with unique ids. Returns two DataFrames.

    The first has each ``doc_id`` with its ``n_shingles`` and a ``fingerprint`` of its shingle set.
    The second has a ``doc_id``, ``key`` and ``weight`` for each posting list the document shares
    with another. Shingles that occur in exactly the same documents are merged into one list,
    weighted by the number of shingles. Keys increase with posting list length.

    Posting lists too long for one task are salted across all buckets and never materialized.
    """

    def summarize_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, _SLICE_BYTES):
            hashes, offsets = shingle_sets(batch["text"], width)
            sums = [
                arrays.segment_sums(h, offsets).view(np.int64)
                for h in (hashes, arrays.mix64(hashes))
            ]
            doc_stats = pa.StructArray.from_arrays(
                [batch["doc_id"], np.diff(offsets), *sums],
                ["doc_id", "n_shingles", "a", "b"],
            )
            columns = {"sets": doc_stats, "frequent": estimate_slice_key_counts(hashes)}
            yield pa.record_batch(
                {k: arrays.lists(v, [0, len(v)]) for k, v in columns.items()}
            )

    summaries = checkpoint(
        docs.mapInArrow(
            summarize_shingles,
            """sets array<struct<doc_id long, n_shingles long, a long, b long>>,
            frequent array<struct<key long, count long>>""",
        )
    )
    doc_stats = summaries.select(inline("sets"))
    n_postings = doc_stats.agg(F.sum("n_shingles")).first()[0] or 0
    spark = docs.sparkSession
    buckets = Buckets.for_volume(spark, n_postings * _POSTING_BYTES)
    hot_keys_bc = spark.sparkContext.broadcast(
        collect_hot_keys(summaries.select(inline("frequent")))
    )

    def partition_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, _SLICE_BYTES):
            yield buckets.pack(_build_postings(batch, width, *hot_keys_bc.value))

    shared_postings = buckets.apply(
        docs.mapInArrow(partition_postings, BLOCK_SCHEMA),
        _find_shared_posting_lists,
        "doc_id long, key long, weight long",
    )
    return (
        doc_stats.select("doc_id", "n_shingles", struct("a", "b").alias("fingerprint")),
        shared_postings,
    )


def _posting_list_keys(lengths: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Build positive keys: seven bits for the log of the list's length, then its fingerprint."""
    log_lengths = (np.log2(lengths) * 3).astype(np.int64).clip(1, 127)
    return log_lengths << 56 | fingerprints.view(np.int64) & (2**56 - 1)


def _build_postings(
    batch: pa.RecordBatch, width: int, hot_shingles: np.ndarray, hot_counts: np.ndarray
) -> Records:
    """Build ``(shingle hash, doc_id, 0)`` postings, or ``(salt, doc_id, list key)`` for hot shingles."""
    hashes, offsets = shingle_sets(batch["text"], width)
    doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))
    keys = np.zeros_like(hashes)
    lookup_indices = (
        pc.index_in(hashes, pa.array(hot_shingles)).fill_null(-1).to_numpy()
    )
    hot_rows = np.flatnonzero(lookup_indices >= 0)
    keys[hot_rows] = _posting_list_keys(
        hot_counts[lookup_indices[hot_rows]], hashes[hot_rows]
    )
    hashes[hot_rows] = arrays.mix64(hashes[hot_rows] + doc_ids[hot_rows]).view(np.int64)
    return Records(np.column_stack([hashes, doc_ids, keys]))


def _find_shared_posting_lists(postings: Records) -> pa.Table:
    hashes, doc_ids, hot_keys = postings.numbers.T
    hot_rows = np.flatnonzero(hot_keys)
    unsalted_rows = np.flatnonzero(hot_keys == 0)
    unsalted_rows = unsalted_rows[np.argsort(hashes[unsalted_rows])]
    lengths = np.diff(arrays.run_bounds(hashes[unsalted_rows]))
    member_ids = doc_ids[unsalted_rows[np.repeat(lengths > 1, lengths)]]
    lengths = lengths[lengths > 1]
    member_hashes = arrays.mix64(
        arrays.mix64(member_ids) + arrays.mix64(np.repeat(lengths, lengths) << 40)
    )
    keys = _posting_list_keys(
        lengths, arrays.segment_sums(member_hashes, arrays.lengths_to_offsets(lengths))
    )
    entries = pa.table(
        {
            "doc_id": np.concatenate([member_ids, doc_ids[hot_rows]]),
            "key": np.concatenate([np.repeat(keys, lengths), hot_keys[hot_rows]]),
        }
    )
    counts = entries.group_by(["doc_id", "key"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    return counts.rename_columns({"count_all": "weight"})
