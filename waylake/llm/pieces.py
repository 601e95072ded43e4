"""SentencePiece encoding and decoding of documents.

Texts are split into words at boundaries that no piece can span, and each distinct word in the
corpus is segmented once, in a relational lattice. Documents then look up their words' token ids:
frequent words in a size-limited broadcast table, and all others through a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    when,
    xxhash64,
)

from waylake.functions.columns import ColumnOrName, column
from waylake.llm import arrays
from waylake.llm.frames import map_texts, most_frequent, checkpoint_and_release_shuffle
from waylake.llm.piece_lattice import segment_words
from waylake.llm.piece_model import SPACE_MARK, PieceModel
from waylake.operators.salting import salted_join

# A word's lattice is aggregated as one group, so longer words are split into chunks of this size.
MAX_WORD_BYTES = 512
_MAX_FREQUENT_WORD_BYTES = 32
# Every lookup first hashes all frequent words, so large slices of text amortise that cost. Each
# slice is split into chunks that fit in the CPU cache.
_SLICE_BYTES = 8 * 2**20
_CACHE_BYTES = 2**17


def encode(
    docs: DataFrame,
    model: PieceModel,
    n_frequent_words: int = 500_000,
    verify: bool = False,
) -> DataFrame:
    """Replace ``text`` with token ``ids``, keeping other columns unless the output overwrites them.

    The ids match the SentencePiece library, except around the split points in a word longer than
    ``MAX_WORD_BYTES``, which still round-trips. Ties between equal-cost paths go to the longer last
    piece. ``n_frequent_words`` limits the size of the broadcast table and affects only speed. With
    ``verify``, a ``round_trip`` column reports whether the ids decode to exactly the input text.

    Texts are never truncated. A null or empty text has no ids. Each input row produces one output
    row, regardless of its ``doc_id`` or other columns, and empty input returns no rows.
    """
    output_cols = ["ids", "round_trip"] if verify else ["ids"]
    passthrough_cols = [
        docs[f"`{name}`"]
        for name in docs.columns
        if name.lower() not in ("text", *output_cols)
    ]
    keyed_docs = docs.select(
        xxhash64("doc_id", "text").alias("key"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
        struct(*passthrough_cols).alias("others"),
    )
    tokenizer = _TokenizerTables(model)
    lexicon = checkpoint_and_release_shuffle(
        segment_words(_count_words(keyed_docs, tokenizer), model)
    )
    short_words = lexicon.filter(octet_length("word") <= _MAX_FREQUENT_WORD_BYTES)
    table = most_frequent(short_words, n_frequent_words).select("word", "ids").toArrow()
    frequent_lookup = docs.sparkSession.sparkContext.broadcast(
        [c.combine_chunks() for c in table.columns]
    )

    @arrow_udf("ids array<int>, round_trip boolean")
    def lookup_ids(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for compressed, rare_ids_per_doc in arrays.iter_with_memory_release(batches):
            sizes = np.array(
                [zstandard.frame_content_size(text.as_buffer()) for text in compressed]
            )
            for start, stop in arrays.chunk_bounds_by_size(sizes, _SLICE_BYTES):
                texts = _decompress(compressed[start:stop])
                rare_ids = rare_ids_per_doc[start:stop].flatten()
                for text_chunk, ids in _with_ids(
                    texts, rare_ids, tokenizer, *frequent_lookup.value
                ):
                    round_trip = pc.equal(
                        tokenizer.decode(ids) if verify else None, text_chunk
                    )
                    yield pa.StructArray.from_arrays(
                        [ids, round_trip], ["ids", "round_trip"]
                    )

    # Compress texts before the rare-word join, which makes the shuffle a third cheaper.
    return (
        keyed_docs.withColumn("text", map_texts("text", lambda: _compress, "binary"))
        .join(
            _lookup_rare_word_ids(keyed_docs, lexicon, tokenizer, frequent_lookup),
            "key",
            "left",
        )
        .select("others", lookup_ids("text", "rare").alias("found"))
        .select("others.*", *[col("found")[name].alias(name) for name in output_cols])
    )


def decode(ids: ColumnOrName, model: PieceModel) -> Column:
    """Decode an array of token ids to text.

    Control ids, nulls and out-of-vocabulary ids are skipped, invalid UTF-8 bytes become U+FFFD,
    and a null array returns null. As in the SentencePiece library, U+2581 decodes to a space.
    """
    tokenizer = _TokenizerTables(model)

    @arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return tokenizer.decode(id_lists)

    decoded = decode_ids(array_compact(ids)).cast("string")
    return when(column(ids).isNotNull(), make_valid_utf8(decoded))


class _TokenizerTables:
    """The model lookup tables that tasks need: word boundaries and the bytes of each token id."""

    def __init__(self, model: PieceModel):
        self._breaks = model.word_breaks()
        self._prefix = b" " if model.leading_space else b""
        self._surfaces = pa.array([*model.surfaces, b""], pa.binary())

    def split(self, texts: pa.Array) -> tuple[pa.ChunkedArray, np.ndarray]:
        """Return the flattened words of all texts and the offsets of each text's words."""
        chunks = [
            self._split(texts[a:b]) for a, b in arrays.slice_bounds(texts, _CACHE_BYTES)
        ]
        words, n_words = zip(*chunks)
        return pa.chunked_array(words), arrays.lengths_to_offsets(
            np.concatenate(n_words)
        )

    def spell(self, ids: pa.Array) -> pa.Array:
        """Concatenate the token bytes for each list of ids."""
        flat_ids = ids.flatten().to_numpy()
        vocab_size = len(self._surfaces) - 1
        if len(flat_ids) and not 0 <= flat_ids.min() <= flat_ids.max() < vocab_size:
            flat_ids = np.where(
                (flat_ids < 0) | (flat_ids > vocab_size), vocab_size, flat_ids
            )
        offsets = arrays.lengths_to_offsets(
            pc.list_value_length(ids).fill_null(0).to_numpy()
        )
        return pc.binary_join(arrays.lists(self._surfaces.take(flat_ids), offsets), b"")

    def decode(self, ids: pa.Array) -> pa.Array:
        decoded = self.spell(ids).to_pylist()
        return pa.array(
            [text.removeprefix(self._prefix) for text in decoded], pa.binary()
        )

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        space_mark = SPACE_MARK.encode()
        raw_texts = texts.cast(pa.binary()).to_pylist()
        normalised = [
            text and self._prefix + text.replace(space_mark, b" ") for text in raw_texts
        ]
        data, offsets = arrays.flatten_bytes(pa.array(normalised, pa.binary()))
        is_boundary = arrays.lookup_byte_pairs(data, self._breaks)
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        oversized = np.flatnonzero(np.diff(bounds) > MAX_WORD_BYTES)
        for pos, stop in zip(bounds[oversized], bounds[oversized + 1]):
            while (pos := pos + MAX_WORD_BYTES) < stop:
                while data[pos] & 0xC0 == 0x80:
                    pos -= 1
                is_boundary[pos] = True
        bounds = np.flatnonzero(is_boundary) if len(oversized) else bounds
        words = arrays.to_binary_array(data, bounds).cast(pa.binary()).view(pa.string())
        return words, np.diff(np.searchsorted(bounds, offsets))


def _count_words(docs: DataFrame, tokenizer: _TokenizerTables) -> DataFrame:
    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, 2 * _SLICE_BYTES):
            counts = tokenizer.split(batch["text"])[0].value_counts()
            yield pa.record_batch(counts.flatten(), ["word", "count"])

    partial_counts = docs.select("text").mapInArrow(
        count_per_batch, "word string, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _lookup_rare_word_ids(
    docs: DataFrame,
    lexicon: DataFrame,
    tokenizer: _TokenizerTables,
    frequent_lookup: Broadcast,
) -> DataFrame:
    """Collect the token ids of each distinct non-broadcast word into ``rare``, per ``key``."""

    def find_rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, 2 * _SLICE_BYTES):
            words, offsets = tokenizer.split(batch["text"])
            is_rare = pc.invert(pc.is_in(words, frequent_lookup.value[0]))
            doc_indices = (
                np.searchsorted(offsets, np.flatnonzero(is_rare.to_numpy()), "right")
                - 1
            )
            occurrences = pa.table(
                {"key": batch["key"].take(doc_indices), "word": words.filter(is_rare)}
            )
            yield from occurrences.group_by(["key", "word"], False).aggregate(
                []
            ).to_batches()

    rare_words = docs.select("key", "text").mapInArrow(
        find_rare_words, "key long, word string"
    )
    with_ids = salted_join(
        rare_words, lexicon.drop("count"), ["word"], "key", "inner", lexicon
    )
    return checkpoint_and_release_shuffle(
        with_ids.groupBy("key").agg(collect_set("ids").alias("rare"))
    )


def _with_ids(
    texts: pa.Array,
    rare_ids: pa.Array,
    tokenizer: _TokenizerTables,
    frequent_words: pa.Array,
    frequent_ids: pa.Array,
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield (texts, ids) chunks, looking up words in ``frequent_words`` or decoded ``rare_ids``."""
    words, offsets = tokenizer.split(texts)
    indices = pc.index_in(
        words,
        pa.chunked_array(
            [frequent_words, tokenizer.spell(rare_ids).cast(frequent_words.type)]
        ),
    )
    id_lookup = pa.concat_arrays([frequent_ids, rare_ids.cast(frequent_ids.type)])
    for start, stop in arrays.slice_bounds(texts, 4 * _CACHE_BYTES):
        bounds = offsets[start : stop + 1]
        ids = id_lookup.take(indices[bounds[0] : bounds[-1]].combine_chunks())
        id_offsets = ids.offsets.to_numpy()[bounds - bounds[0]]
        yield texts[start:stop], arrays.lists(ids.values, id_offsets)


def _compress(texts: pa.Array) -> pa.Array:
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array(map(compress, texts.cast(pa.binary()).to_pylist()), pa.binary())


def _decompress(compressed: pa.Array) -> pa.Array:
    return pa.array(
        map(zstandard.ZstdDecompressor().decompress, compressed.to_pylist()),
        pa.binary(),
    )
