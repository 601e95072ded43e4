"""Exact substring deduplication using a depth-limited radix sort of all suffixes.

A window is the first ``length`` bytes of a suffix. Its leading radix digit is its anchor, or
minimizer: the minimum hash of its short substrings. Equal windows have equal anchors, as do most
adjacent windows, so suffixes are shuffled in segments that share their bytes. Each task then
refines its groups by eight bytes per pass, most significant first, stopping at the window length.
The remaining groups are exactly the repeated windows: hashes are only used for partitioning, and
equality is checked on the bytes.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, octet_length, struct

from waylake.llm import arrays
from waylake.llm.buckets import (
    BLOCK_SCHEMA,
    Buckets,
    Records,
    collect_hot_keys,
    estimate_slice_key_counts,
)
from waylake.llm.frames import select_unique_docs, checkpoint_and_release_shuffle

# Cap the windows per segment, because periodic text keeps the same anchor indefinitely.
_MAX_WINDOWS = 96
_SUFFIXES_PER_SORT = 2**18
_RECORDS_PER_PACK = 2**16
# Size of segments relative to their text: they overlap by a window and include position metadata.
_SEGMENT_EXPANSION_FACTOR = 5


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that also occurs earlier.

    An earlier occurrence has a smaller ``doc_id`` or starts earlier in the same text, overlaps
    included. Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start`` and exclusive
    ``end`` as UTF-8 byte offsets) and the ``kept`` bytes, which may be cut mid-character.

    Texts are never truncated, and null texts are treated as empty. Rows with a null id are dropped,
    and the rest are deduplicated by id, keeping the greatest text. Other columns are ignored, and
    empty input returns no rows.
    """
    if length < 8:
        raise ValueError("A repeated string must be at least 8 bytes long.")
    docs = select_unique_docs(docs)
    spans = _find_repeated_spans(docs, length).groupBy("doc_id")
    spans = checkpoint_and_release_shuffle(
        spans.agg(collect_list(struct("start", "end")).alias("spans"))
    )

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_remove_spans, arrays.slice_batches(batches))

    return docs.join(spans, "doc_id", "left").mapInArrow(
        deduplicate_batches,
        "doc_id long, n_bytes long, spans array<struct<start long, end long>>, kept binary",
    )


def find_duplicate_suffixes(
    digits: np.ndarray,
    starts: np.ndarray,
    depths: np.ndarray,
    leading_digits: np.ndarray,
) -> np.ndarray:
    """Return the indices of suffixes that match an earlier entry in their first ``depths`` bytes.

    ``digits`` holds the next eight bytes at every position. Suffixes with equal ``leading_digits``
    must have the same depth. Every pass is stable, so each group's earliest suffix stays first.
    """
    order = np.argsort(leading_digits, kind="stable")
    order, is_start = _drop_singleton_groups(
        order, arrays.run_start_mask(leading_digits[order])
    )
    for depth in range(0, depths.max(initial=0), 8):
        if not len(order):
            break
        limits = depths[order]
        digit = digits[starts[order] + np.minimum(depth, limits)]
        digit = digit & arrays.PREFIX_MASKS[(limits - depth).clip(0, 8)]
        splits = arrays.run_start_mask(digit) & ~is_start
        if splits.any():
            group_ids = np.cumsum(is_start)
            needs_sort = np.zeros(group_ids[-1] + 1, bool)
            needs_sort[group_ids[splits]] = True
            indices = np.flatnonzero(needs_sort[group_ids])
            sorted_indices = indices[np.lexsort((digit[indices], group_ids[indices]))]
            order[indices], digit[indices] = (
                order[sorted_indices],
                digit[sorted_indices],
            )
            order, is_start = _drop_singleton_groups(
                order, is_start | arrays.run_start_mask(digit)
            )
    return order[~is_start]


def _drop_singleton_groups(
    order: np.ndarray, is_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    non_singleton = ~(is_start & np.roll(is_start, -1))
    return order[non_singleton], is_start[non_singleton]


def _find_repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """Return possibly overlapping spans (``doc_id``, ``start``, ``end``) that cover all repeats."""

    def estimate_anchor_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches):
            anchors = _find_anchor_segments(
                *arrays.flatten_bytes(batch["text"]), length
            ).anchors
            yield pa.RecordBatch.from_struct_array(estimate_slice_key_counts(anchors))

    spark = docs.sparkSession
    n_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    anchor_counts = docs.select("text").mapInArrow(
        estimate_anchor_counts, "key long, count long"
    )
    hot_anchors_bc = spark.sparkContext.broadcast(collect_hot_keys(anchor_counts)[0])
    buckets = Buckets.for_volume(spark, n_bytes * _SEGMENT_EXPANSION_FACTOR)

    def partition_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, 2 * arrays.SLICE_BYTES):
            yield from map(
                buckets.pack, _emit_segment_records(batch, length, hot_anchors_bc.value)
            )

    # Sort for determinism, so a retried task deduplicates and emits exactly the same segments.
    return buckets.apply(
        docs.sortWithinPartitions("doc_id").mapInArrow(
            partition_segments, BLOCK_SCHEMA
        ),
        lambda segments: _find_repeats_in_bucket(segments, length),
        "doc_id long, start long, end long",
    )


class _AnchorSegments(NamedTuple):
    """Runs of a text's windows that share an anchor. A run can only repeat itself if its anchor recurs."""

    anchors: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray
    recurs: np.ndarray


def _find_anchor_segments(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> _AnchorSegments:
    n_windows = max(0, len(data) - length + 1)
    min_hashes = np.empty(n_windows, np.uint64)
    last_is_min = np.empty(n_windows, bool)
    digits = arrays.sliding_uint64(data)
    chunk_size = 2**15  # Small enough to fit in the CPU cache.
    for i in range(0, n_windows, chunk_size):
        stop = min(i + chunk_size, n_windows)
        min_hashes[i:stop], last_is_min[i:stop] = _window_min_hashes(
            digits[i : stop + length - 8], length
        )

    is_start = np.append(arrays.run_start_mask(min_hashes), True)
    is_start[offsets.clip(0, n_windows)] = is_start[
        (offsets - length + 1).clip(0, n_windows)
    ] = True
    bounds = np.flatnonzero(is_start)
    starts, stops = bounds[:-1], bounds[1:]
    within_doc = starts + length <= offsets[np.searchsorted(offsets, starts, "right")]
    starts = starts[within_doc]
    stops = stops[within_doc]
    n_parts = -((starts - stops) // _MAX_WINDOWS)
    starts = (
        np.repeat(starts, n_parts) + arrays.concat_ranges(0, n_parts) * _MAX_WINDOWS
    )
    stops = np.minimum(np.repeat(stops, n_parts), starts + _MAX_WINDOWS)
    recurrences = np.flatnonzero(last_is_min & ~is_start[:-1])
    recurs = np.searchsorted(recurrences, stops) > np.searchsorted(recurrences, starts)
    return _AnchorSegments(
        _partition_keys(min_hashes[starts]), starts, stops - starts, recurs
    )


def _window_min_hashes(
    digits: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's minimum hash over substrings of about a quarter of its length.

    Also returns a mask of the windows whose last substring has that hash.
    """
    digits, n_digits = digits.astype(np.uint64), max(1, length // 32)
    n_hashes = len(digits) - 8 * (n_digits - 1)
    factors = arrays.mix64(np.arange(1, n_digits + 1)) | 1
    hashes = sum(
        digits[8 * n : 8 * n + n_hashes] * factor for n, factor in enumerate(factors)
    )
    min_hashes = hashes
    covered = 1
    hashes_per_window = length - 8 * n_digits + 1
    while covered < hashes_per_window:
        shift = min(covered, hashes_per_window - covered)
        min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
        covered += shift
    return min_hashes, min_hashes == hashes[hashes_per_window - 1 :]


def _partition_keys(hashes: np.ndarray) -> np.ndarray:
    """Return uniformly distributed keys. Only 48 bits are shuffled, as collisions only cost time."""
    return (arrays.mix64(hashes) & arrays.PREFIX_MASKS[6]).view(np.int64)


def _emit_segment_records(
    batch: pa.RecordBatch, length: int, hot_anchors: np.ndarray
) -> Iterator[Records]:
    """Yield records with the position and bytes of each segment in a sorted batch of documents.

    Duplicate segments within the batch are resolved map-side and shuffled without their bytes. A
    segment with a hot anchor is split into single windows, each keyed by a hash of all its bytes.
    """
    data, offsets = arrays.flatten_bytes(batch["text"])
    doc_ids = batch["doc_id"].to_numpy()
    anchors, starts, counts, recurs = _find_anchor_segments(data, offsets, length)
    is_dup = np.zeros(len(starts), bool)
    sizes = counts + length - 1
    is_dup[
        find_duplicate_suffixes(
            arrays.sliding_uint64(data), starts, sizes, anchors + counts
        )
    ] = True
    is_hot = np.isin(anchors, hot_anchors) & ~is_dup

    n_records = np.where(is_hot, counts, 1)
    starts = arrays.concat_ranges(starts, n_records)
    columns = (anchors, np.where(is_hot, 1, counts), recurs, is_dup, is_hot)
    columns = [starts, *(np.repeat(column, n_records) for column in columns)]
    max_size = _MAX_WINDOWS + length - 1
    sliding_bytes = sliding_window_view(
        np.append(data, np.zeros(max_size, np.uint8)), max_size
    )
    for i in range(0, len(starts), _RECORDS_PER_PACK):
        chunk = slice(i, i + _RECORDS_PER_PACK)
        starts, keys, counts, recurs, is_dup, is_hot = (
            column[chunk] for column in columns
        )
        rows = np.searchsorted(offsets, starts, "right") - 1
        positions = starts - offsets[rows]
        sizes = np.where(is_dup, 0, counts + length - 1)
        keys[is_hot] = _partition_keys(
            arrays.hash_slices(data, starts[is_hot], sizes[is_hot])
        )
        keys[is_dup] = _partition_keys(
            doc_ids[rows[is_dup]] + (positions[is_dup] << 32)
        )
        byte_mask = (
            np.arange(max_size, dtype=np.int32) < sizes.astype(np.int32)[:, None]
        )
        yield Records(
            np.column_stack([keys, doc_ids[rows], positions, counts, recurs]),
            arrays.to_binary_array(
                sliding_bytes[starts][byte_mask], arrays.lengths_to_offsets(sizes)
            ),
        )


def _find_repeats_in_bucket(segments: Records, length: int) -> pa.Table:
    """Return the spans of the windows in a bucket that duplicate an earlier window."""
    anchors, doc_ids, positions, counts, recurs = segments.numbers.T
    data, offsets = arrays.flatten_bytes(segments.strings)
    digits = arrays.sliding_uint64(data)
    sizes = np.diff(offsets)

    def filter_candidates(order: np.ndarray) -> np.ndarray:
        is_start = arrays.run_start_mask(anchors[order])
        return order[~(is_start & np.roll(is_start, -1)) | (recurs[order] > 0)]

    order = np.flatnonzero(sizes)
    order = filter_candidates(order[np.argsort(anchors[order])])
    order = order[np.lexsort((positions[order], doc_ids[order], anchors[order]))]
    # Deduplicate whole segments first to avoid sorting each suffix of a duplicate segment.
    dups = find_duplicate_suffixes(
        digits, offsets[order], sizes[order], anchors[order] + counts[order]
    )
    dup_segments = np.concatenate([np.flatnonzero(sizes == 0), order[dups]])
    repeats = [(dup_segments, np.zeros_like(dup_segments), counts[dup_segments])]
    order = filter_candidates(np.delete(order, dups))

    is_start = arrays.run_start_mask(anchors[order])
    group_offsets = np.maximum.accumulate(
        arrays.lengths_to_offsets(counts[order])[:-1] * is_start
    )
    for chunk in np.split(
        order, arrays.run_bounds(group_offsets // _SUFFIXES_PER_SORT)[1:-1]
    ):
        segment = np.repeat(chunk, counts[chunk])
        shift = arrays.concat_ranges(0, counts[chunk])
        depths = np.full(len(segment), length)
        matches = np.sort(
            find_duplicate_suffixes(
                digits, offsets[segment] + shift, depths, anchors[segment]
            )
        )
        runs = arrays.run_bounds(segment[matches], matches - np.arange(len(matches)))
        repeats.append(
            (segment[matches[runs[:-1]]], shift[matches[runs[:-1]]], np.diff(runs))
        )

    segment, shift, n_windows = map(np.concatenate, zip(*repeats))
    starts = positions[segment] + shift
    ends = starts + n_windows + length - 1
    return pa.table({"doc_id": doc_ids[segment], "start": starts, "end": ends})


def _remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = arrays.flatten_bytes(batch["text"])
    rows = arrays.parent_indices(
        pc.list_value_length(batch["spans"]).fill_null(0).to_numpy()
    )
    starts, ends = (
        field.to_numpy() + offsets[rows] for field in batch["spans"].flatten().flatten()
    )
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_start = arrays.run_start_mask(rows) | (starts > np.roll(max_ends, 1))
    rows, starts, ends = (
        rows[is_start],
        starts[is_start],
        max_ends[np.roll(is_start, -1)],
    )

    bounds = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]])
    kept_bytes = data[np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))]
    span_offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
    kept_offsets = offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets]
    span_fields = [starts - offsets[rows], ends - offsets[rows]]
    spans = pa.StructArray.from_arrays(span_fields, ["start", "end"])
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "spans": arrays.lists(spans, span_offsets),
            "kept": arrays.to_binary_array(kept_bytes, kept_offsets).cast(pa.binary()),
        }
    )
