"""Segment words into pieces using only relational operators.

Each word is exploded into substrings up to the maximum piece length. Its lattice edges are the
substrings that join to a piece, plus every single character. Edges are grouped by word, sorted by
end position, and aggregated into the best path to each position.

The best paths within a prefix do not depend on what follows it. Words are therefore processed in
short sorted runs: each word reuses the Viterbi state for the prefix it shares with the previous
word, and only generates edges that end beyond that prefix.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    element_at,
    explode,
    floor,
    get,
    greatest,
    inline,
    lag,
    least,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    shiftleft,
    sort_array,
    struct,
    transform,
    zip_with,
)

from waylake.llm.frames import checkpoint_and_release_shuffle, shuffle_partitions
from waylake.llm.piece_model import (
    ID_BITS,
    PIECE_SCHEMA,
    POSITION_SHIFT,
    TOKEN_MARK,
    Piece,
    PieceModel,
)

_WORDS_PER_RUN = 32
# Each character yields a few edges of a few hundred bytes each, and a task sorts all its edges.
_CHARS_PER_TASK = 500_000

_PATHS_SCHEMA = "array<struct<cost double, tie int, marks array<long>>>"
_ACCUMULATOR_SCHEMA = f"struct<best {_PATHS_SCHEMA}, paths array<array<long>>>"


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add the best path's token ``ids`` to a table of each distinct ``word`` and its ``count``."""
    sorted_words = words.repartitionByRange("word").sortWithinPartitions("word")
    row_id = monotonically_increasing_id()
    runs = checkpoint_and_release_shuffle(
        sorted_words.withColumn("run", floor(row_id / _WORDS_PER_RUN))
    )
    n_chars = runs.agg(F.sum(length("word"))).first()[0] or 0
    n_partitions = max(
        shuffle_partitions(words.sparkSession), math.ceil(n_chars / _CHARS_PER_TASK)
    )

    def with_ids(entry: Column, marks: Column) -> Column:
        tokens = F.filter(marks, lambda mark: mark >= TOKEN_MARK)
        ids = transform(tokens, lambda mark: (mark % 2**ID_BITS).cast("int"))
        return entry.dropFields("edges").withField("ids", ids)

    edge = struct("stop", "start", "cost", "marks")
    return (
        _build_lattice_edges(runs.repartition(n_partitions, "run"), model)
        .groupBy("run", "word", "count")
        .agg(sort_array(collect_list(edge)).alias("edges"))
        .groupBy("run")
        .agg(sort_array(collect_list(struct("word", "count", "edges"))).alias("words"))
        .select(inline(zip_with("words", _viterbi(col("words"), model), with_ids)))
    )


def _build_lattice_edges(runs: DataFrame, model: PieceModel) -> DataFrame:
    table = pa.table(dict(zip(Piece._fields, map(list, zip(*model.pieces)))))
    pieces = runs.sparkSession.createDataFrame(table, PIECE_SCHEMA)
    max_len = max(len(piece.piece) for piece in model.pieces)
    word = col("word")
    start = col("start")
    stop = col("stop")
    # The piece table is only as large as the vocabulary. Broadcasting it preserves the edges'
    # partitioning, so grouping them needs no shuffle.
    return (
        runs.withColumn(
            "before", lag(word, 1, "").over(Window.partitionBy("run").orderBy(word))
        )
        .withColumn("stop", explode(sequence(lit(1), length(word))))
        .filter(~col("before").startswith(left(word, stop)))
        .withColumn(
            "start", explode(sequence(greatest(stop - max_len, lit(0)), stop - 1))
        )
        .withColumn("piece", word.substr(start + 1, stop - start))
        .join(broadcast(pieces), "piece", "left")
        .filter(col("cost").isNotNull() | (stop - start == 1))
        .withColumn("cost", coalesce("cost", lit(model.unknown_cost)))
    )


def _viterbi(words: Column, model: PieceModel) -> Column:
    """Return the marks of the best path for each word in a run."""

    def segment_word(acc: Column, entry: Column) -> Column:
        def relax_edge(best_paths: Column, edge: Column) -> Column:
            prefix_path = best_paths[edge.start]
            offset = shiftleft(edge.start.cast("long"), POSITION_SHIFT)
            edge_marks = coalesce(
                edge.marks,
                _byte_fallback_marks(entry.word.substr(edge.stop, lit(1)), model),
            )
            marks = concat(
                prefix_path.marks, transform(edge_marks, lambda mark: mark + offset)
            )
            candidate_path = struct(
                (prefix_path.cost + edge.cost).alias("cost"),
                (lit(0) if model.is_bpe else edge.start).alias("tie"),
                sort_array(marks).alias("marks"),
            )
            best_path = least(get(best_paths, edge.stop), candidate_path)
            return concat(F.slice(best_paths, 1, edge.stop), array(best_path))

        def finish(best_paths: Column) -> Column:
            paths = concat(acc.paths, array(element_at(best_paths, -1).marks))
            return struct(best_paths.alias("best"), paths.alias("paths"))

        shared_prefix_paths = F.slice(acc.best, 1, entry.edges[0].stop)
        return aggregate(entry.edges, shared_prefix_paths, relax_edge, finish)

    initial = struct(array(struct(lit(0.0), lit(0), array())), array()).cast(
        _ACCUMULATOR_SCHEMA
    )
    return aggregate(words, initial, segment_word, lambda acc: acc.paths)


def _byte_fallback_marks(character: Column, model: PieceModel) -> Column:
    """Return one token mark per byte of an out-of-vocabulary character."""

    def encode_byte(hex_byte: Column, byte_index: Column) -> Column:
        token_id = conv(hex_byte, 16, 10).cast("long") + model.first_byte_id
        return shiftleft(byte_index, ID_BITS) + token_id + TOKEN_MARK

    return transform(regexp_extract_all(F.hex(character), lit(".."), 0), encode_byte)
