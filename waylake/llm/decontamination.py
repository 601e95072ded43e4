"""Detect benchmark contamination in documents using approximate matching with a pigeonhole filter.

An item that allows k edits is split into k + 1 pieces, so any match contains at least one exact
piece. An Aho-Corasick automaton finds the exact piece hits, and Myers' algorithm verifies the text
around each one. Most hits are false positives, so a small group of adjacent pieces is verified
first: for any grouping, a true match has a group of g pieces with an exact piece and under g edits.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, islice, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit

from waylake.llm import arrays, myers, words
from waylake.llm.frames import exclude_doc_ids
from waylake.operators.ranges import union_by_name
from waylake.operators.series import Series, with_preceding_aggregate
from waylake.session import checkpoint
from waylake.sources.tables import empty_dataframe

LEAK_SCHEMA = "doc_id long, item_id long, distance long"

_PIECES_PER_GROUP = 3
# Groups are verified on character classes. Collisions can only lower the edit distance.
_N_CLASSES = 61
_HITS_PER_BATCH = 2**14


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.1,
    min_chars: int = 30,
    block_chars: int = 1_000_000,
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and the minimum edit ``distance`` for each leaked item.

    Texts are normalised to lowercase letters and digits, with other character runs collapsed to one
    space. A match allows ``error_rate`` edits per item character. Null items and items shorter than
    ``min_chars`` are skipped, as they are not evidence of contamination. The benchmark is processed
    in blocks of ``block_chars`` to bound executor memory; each block scans the documents once.

    Texts are never truncated, and null or empty texts never match. Documents with a null id are
    dropped, and rows sharing an id are aggregated by minimum distance. Items with a null id are
    reported with a null ``item_id``. Other columns are ignored, and the result is empty if either
    input is empty.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("The error rate must be at least 0 and below 1.")
    spark = docs.sparkSession
    docs = docs.select(col("doc_id").cast("long"), col("text").cast("string")).dropna()
    items = benchmark.select(col("item_id").cast("long"), col("text").cast("string"))
    leak_dfs = [empty_dataframe(spark, LEAK_SCHEMA)]
    for block in _split_into_blocks(
        items.filter(F.length("text") >= max(min_chars, 1)), block_chars
    ):
        broadcast_items = spark.sparkContext.broadcast(
            [tuple(item) for item in block.collect()]
        )

        def scan_partition(
            batches: Iterator[pa.RecordBatch], block=broadcast_items
        ) -> Iterator[pa.RecordBatch]:
            matcher = PieceMatcher(block.value, error_rate, min_chars)
            return map(matcher.find, arrays.slice_batches(batches))

        leak_dfs.append(checkpoint(docs.mapInArrow(scan_partition, LEAK_SCHEMA)))
        broadcast_items.unpersist()
    return (
        union_by_name(leak_dfs)
        .groupBy("doc_id", "item_id")
        .agg(F.min("distance").alias("distance"))
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.1
) -> DataFrame:
    """Drop rows whose ``doc_id`` has a leak, and rows with a null id, which cannot be checked."""
    docs = docs.filter(col("doc_id").isNotNull())
    return exclude_doc_ids(docs, find_leaks(docs, benchmark, error_rate))


def _split_into_blocks(items: DataFrame, block_chars: int) -> list[DataFrame]:
    """Split ``items`` into blocks of at most ``block_chars`` characters plus one item."""
    n_blocks = math.ceil(
        (items.agg(F.sum(F.length("text"))).first()[0] or 0) / block_chars
    )
    if n_blocks <= 1:
        return [items] * n_blocks
    item_order = Series([], ["item_id", "text"])
    with_offsets = checkpoint(
        with_preceding_aggregate(items, item_order, "before", (F.sum, F.length("text")))
    )
    block_idx = floor(coalesce("before", lit(0)) / block_chars)
    return [with_offsets.filter(block_idx == n).drop("before") for n in range(n_blocks)]


class PieceMatcher:
    """Approximate matcher that indexes the pieces of one block of benchmark items."""

    def __init__(
        self, items: Sequence[tuple[int | None, str]], error_rate: float, min_chars: int
    ):
        self._table = words.folding_table(words.LETTERS_AND_DIGITS)
        codes, offsets = self._normalised(
            pa.array([text for _, text in items], pa.string())
        )
        joined_text = words.from_code_points(codes)
        texts = (joined_text[start:stop].strip() for start, stop in pairwise(offsets))
        self._items = [
            (item_id, text, int(error_rate * len(text)))
            for (item_id, _), text in zip(items, texts)
            if len(text) >= max(min_chars, 1)
        ]

        groups = []
        masks = []
        postings = defaultdict(list)
        for idx, (_, text, max_edits) in enumerate(self._items):
            bounds = _even_split_offsets(len(text), max_edits + 1)
            group_size = np.clip(
                myers.WORD_BITS // (bounds[1] + 1), 1, _PIECES_PER_GROUP
            )
            for first, last in pairwise(
                _even_split_offsets(max_edits + 1, -(-(max_edits + 1) // group_size))
            ):
                for start, stop in pairwise(bounds[first : last + 1]):
                    postings[text[start:stop]].append((len(groups), stop))
                group = text[bounds[first] : bounds[last]][: myers.WORD_BITS]
                groups.append((idx, bounds[first], len(group), last - first - 1))
                class_masks = myers.position_masks(
                    ord(char) % _N_CLASSES for char in group
                )
                masks.append(
                    np.array([class_masks[n] for n in range(_N_CLASSES)], np.uint64)
                )
        self._groups = np.array(groups)
        self._masks = np.ravel(masks)
        self._uses = np.array(list(chain.from_iterable(postings.values())))
        self._use_offsets = arrays.lengths_to_offsets(
            np.array(list(map(len, postings.values())), np.int64)
        )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for idx, piece in enumerate(postings):
            self._automaton.add_word(piece, idx)
        self._automaton.make_automaton()

    def find(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Return one row for each document span that matches a benchmark item."""
        codes, offsets = self._normalised(docs["text"])
        joined_text = words.from_code_points(codes)
        char_classes = (codes % _N_CLASSES).astype(np.uint8)
        hits = chain.from_iterable(
            self._automaton.iter(joined_text) if self._items else ()
        )
        starts_by_pair = defaultdict(set)
        while len(
            hit_batch := np.fromiter(islice(hits, 2 * _HITS_PER_BATCH), np.int64)
        ):
            ends, item_indices, starts = self._promising(
                char_classes, hit_batch[::2] + 1, hit_batch[1::2]
            )
            rows = np.searchsorted(offsets, ends) - 1
            for row, item_idx, start in zip(
                rows.tolist(), item_indices.tolist(), starts.tolist()
            ):
                starts_by_pair[row, item_idx].add(start)

        leaks = []
        for (row, item_idx), starts in starts_by_pair.items():
            item_id, text, max_edits = self._items[item_idx]
            for start, stop in _merge_overlapping_windows(
                (pos - max_edits, pos + len(text) + max_edits) for pos in starts
            ):
                window = joined_text[
                    max(start, offsets[row]) : min(stop, offsets[row + 1])
                ]
                if (distance := myers.min_edit_distance(text, window)) <= max_edits:
                    leaks.append((docs["doc_id"][row].as_py(), item_id, distance))
        fields = [(name, pa.int64()) for name in ("doc_id", "item_id", "distance")]
        return pa.RecordBatch.from_struct_array(pa.array(leaks, pa.struct(fields)))

    def _normalised(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        codes, offsets = words.fold_texts(texts, self._table)
        is_space = codes == words.SPACE
        repeated_spaces = np.flatnonzero(is_space[1:] & is_space[:-1]) + 1
        return np.delete(codes, repeated_spaces), offsets - np.searchsorted(
            repeated_spaces, offsets
        )

    def _promising(
        self, char_classes: np.ndarray, ends: np.ndarray, piece_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the end offset, item index and item start of each hit whose group also matches."""
        posting_starts = self._use_offsets[piece_ids]
        n_postings = self._use_offsets[piece_ids + 1] - posting_starts
        group_ids, piece_stops = self._uses[
            arrays.concat_ranges(posting_starts, n_postings)
        ].T
        item_indices, group_offsets, lengths, max_edits = self._groups[group_ids].T
        ends = np.repeat(ends, n_postings)
        window_starts = ends - piece_stops + group_offsets - max_edits
        mask_offsets = group_ids * _N_CLASSES
        columns = (
            self._masks[
                mask_offsets + char_classes.take(window_starts + step, mode="clip")
            ]
            for step in range((lengths + 2 * max_edits).max())
        )
        is_match = myers.batch_min_edit_distance(columns, lengths) <= max_edits
        return ends[is_match], item_indices[is_match], (ends - piece_stops)[is_match]


def _even_split_offsets(length: int, n_parts: int) -> list[int]:
    return [length * n // n_parts for n in range(n_parts + 1)]


def _merge_overlapping_windows(windows: Iterator[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping windows. All input windows must have the same length."""
    merged = []
    for start, stop in sorted(windows):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = stop
        else:
            merged.append([start, stop])
    return merged
