"""Tokenization with Hugging Face tokenizers, caching the token ids of each distinct word."""

import codecs
import os
import re
import string
from array import array
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.models import Model
from tokenizers.pre_tokenizers import ByteLevel

from waylake.llm import arrays

_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_IDS = 8_000_000

# An optional space followed by UTF-8 encoded letters from A to U+017F.
_LATIN_WORD = re.compile(rb" ?(?:[A-Za-z]++|\xc3[^\x97\xb7]|[\xc4\xc5].)++")
# Byte-level vocabularies map bytes that are invisible in Latin-1 to code points from U+0100 up.
_INVISIBLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SYMBOLS = "".join(
    chr(0x100 + _INVISIBLE.index(byte) if byte in _INVISIBLE else byte)
    for byte in range(0x100)
)


def read_tokenizer_file(spark: SparkSession, name: str) -> bytes:
    """Read a vocabulary file from a Spark-readable path, or by file name from ``TOKENIZER_DIR``."""
    if "/" not in name:
        tokenizer_dir = os.environ.get("TOKENIZER_DIR")
        if not tokenizer_dir:
            raise ValueError(f"Give the whole path of {name}, or set TOKENIZER_DIR.")
        with open(os.path.join(tokenizer_dir, name), "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(name).first()["content"])


class WordCachingTokenizer:
    """Caching tokenizer that matches the library's ids for full texts, without adding special tokens.

    A byte-level tokenizer pre-tokenizes text with a fixed regex. Texts are split at positions where
    that regex always splits, and the ids of each piece are cached. With any other tokenizer, or if
    a text contains an added token, the text is passed to the library unsplit.
    """

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added = "|".join(rf"\Q{token.content}\E" for token in added_tokens)
        self._may_cut = _uses_default_byte_level_split(self._tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all token ids as a flat array, with per-text offsets. Nulls are treated as empty."""
        data, offsets = arrays.flatten_bytes(texts)
        split_mask = _find_safe_splits(data) & self._may_cut
        if self._added:
            has_added_token = (
                pc.match_substring_regex(texts, self._added)
                .fill_null(False)
                .to_numpy(False)
            )
            for row in np.flatnonzero(has_added_token):
                split_mask[offsets[row] : offsets[row + 1]] = False
        split_mask[offsets] = True
        bounds = np.flatnonzero(split_mask)
        words = arrays.to_binary_array(data, bounds).dictionary_encode()
        cache_indices = self._numbers(words.dictionary.to_numpy(False).tolist())
        cached_ids = arrays.lists(np.asarray(self._ids), np.asarray(self._offsets))
        ids_per_word = cached_ids.take(cache_indices).take(words.indices)
        id_offsets = ids_per_word.offsets.to_numpy()[np.searchsorted(bounds, offsets)]
        return ids_per_word.values.to_numpy(), id_offsets.astype(np.int64)

    def _forget(self) -> None:
        self._known: dict[bytes, int] = {}
        self._ids, self._offsets = array("I"), array("i", [0])

    def _numbers(self, words: list[bytes]) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, adding any that are missing."""
        if len(self._known) > _MAX_CACHED_WORDS or len(self._ids) > _MAX_CACHED_IDS:
            self._forget()
        cache_indices = np.fromiter(
            map(self._known.get, words, repeat(-1)), np.int64, len(words)
        )
        model = self._tokenizer.model
        for i in np.flatnonzero(cache_indices < 0).tolist():
            self._ids.extend(self._ids_of(words[i], model))
            self._offsets.append(len(self._ids))
            cache_indices[i] = self._known[words[i]] = len(self._known)
        return cache_indices

    def _ids_of(self, word: bytes, model: Model) -> list[int]:
        if self._may_cut and _LATIN_WORD.fullmatch(word):
            # The pre-tokenizer would not split this word, and calling the model directly is twice as fast.
            byte_symbols, _ = codecs.charmap_decode(word, "strict", _BYTE_SYMBOLS)
            return [token.id for token in model.tokenize(byte_symbols)]
        return self._tokenizer.encode(word.decode(), add_special_tokens=False).ids


def _uses_default_byte_level_split(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    is_plain_byte_level = tokenizer.normalizer is None and isinstance(
        pre_tokenizer, ByteLevel
    )
    return (
        is_plain_byte_level
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )


def _find_safe_splits(data: np.ndarray) -> np.ndarray:
    """Return a mask of positions where the byte-level regex splits regardless of wider context.

    These lie between a letter and a punctuation mark, and before whitespace that follows a visible
    character. Only characters identifiable from their last one or two bytes are considered.
    """
    letters = list(string.ascii_letters.encode())
    punctuation = list(string.punctuation.encode())
    split_pairs = np.zeros((256, 256), bool)
    split_pairs[np.ix_(letters, punctuation)] = True
    split_pairs[np.ix_([*range(0x21, 0x7F), *range(0x80, 0xC0)], list(b" \t\r\n"))] = (
        True
    )
    split_mask = arrays.lookup_byte_pairs(data, split_pairs)
    # Non-ASCII whitespace is either two bytes starting with 0xC2 or three starting with 0xE1-0xE3.
    split_mask[np.flatnonzero(data == 0xC2) + 2] = False
    split_mask[np.flatnonzero((data >= 0xE1) & (data <= 0xE3)) + 3] = False
    return split_mask
