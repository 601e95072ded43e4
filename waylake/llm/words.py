"""Unicode-aware case folding and word counting."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from waylake.llm import arrays

SPACE = 0x20
LETTERS = r"[\p{L}\p{M}]"
LETTERS_AND_DIGITS = r"[\p{L}\p{M}\p{N}]"


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def from_code_points(code_points: np.ndarray) -> str:
    return str(code_points.data, "utf-32-le")


def folding_table(char_class: str) -> np.ndarray:
    """Build a table mapping code points in ``char_class`` to lowercase, and others to a space."""
    code_points = np.arange(0x110000, dtype=np.uint32)
    code_points[0xD800:0xE000] = SPACE  # Surrogates are not valid characters.
    all_chars = from_code_points(code_points)
    lowercase = to_code_points(pc.utf8_lower(pc.utf8_upper(all_chars)).as_py())
    table = np.full_like(code_points, SPACE)
    for run in regex.finditer(f"{char_class}+", all_chars):
        table[run.start() : run.end()] = lowercase[run.start() : run.end()]
    return table


def fold_texts(texts: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Apply a folding table and return the concatenated code points and per-text offsets."""
    data, _ = arrays.flatten_bytes(texts)
    lengths = pc.utf8_length(texts).fill_null(0).to_numpy()
    return table.take(
        to_code_points(str(data.data, "utf-8"))
    ), arrays.lengths_to_offsets(lengths)


def split_words(texts: pa.Array, table: np.ndarray) -> pa.ListArray:
    """Apply a folding table and split each text into words. Texts with no words become null."""
    code_points, offsets = fold_texts(texts, table)
    folded = from_code_points(code_points)
    stripped = [
        folded[start:stop].strip() or None for start, stop in pairwise(offsets.tolist())
    ]
    return pc.ascii_split_whitespace(pa.array(stripped, pa.string()))


def count_words(texts: DataFrame) -> DataFrame:
    """Return the ``count`` of each lowercased alphabetic ``word`` in ``text``, per ``label``."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = folding_table(LETTERS)
        for batch in arrays.slice_batches(batches, 8 * arrays.SLICE_BYTES):
            for label in batch["label"].unique().drop_null():
                group = batch["text"].filter(pc.equal(batch["label"], label))
                chunks = (
                    group[start:stop]
                    for start, stop in arrays.slice_bounds(group, 2**18)
                )
                tokens = pa.chunked_array(
                    [split_words(chunk, table).flatten() for chunk in chunks]
                )
                words, counts = tokens.value_counts().flatten()
                labels = pa.repeat(label, len(words))
                yield pa.record_batch({"label": labels, "word": words, "count": counts})

    input_df = texts.select(col("label").cast("string"), col("text").cast("string"))
    partial_counts = input_df.mapInArrow(
        count_batches, "label string, word string, count long"
    )
    return partial_counts.groupBy("label", "word").agg(F.sum("count").alias("count"))
