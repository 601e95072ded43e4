"""Length-limited canonical Huffman codes with block-wise encoding and decoding."""

import numpy as np

from waylake.llm import arrays

# Number of ids between the bit offsets (checkpoints) recorded in a block.
IDS_PER_CHECKPOINT = 256
# Bounds the decoding table, which has one entry per bit string of the maximum code length.
MAX_CODE_BITS = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return the codeword lengths of an optimal prefix code limited to ``max_bits`` per codeword.

    Uses package-merge (Larmore and Hirschberg, JACM 1990). Among symbols with equal counts, an
    earlier symbol never gets a shorter code than a later one.
    """
    n_symbols = len(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or n_symbols > 2**max_bits:
        raise ValueError(
            f"{n_symbols} symbols cannot be coded with a limit of {max_bits} bits."
        )
    if n_symbols < 2:
        return np.ones(n_symbols, np.int64)
    order = np.argsort(counts, kind="stable")
    weights, leaf_masks = np.zeros(0, np.int64), []
    for _ in range(max_bits):
        weights = np.concatenate([counts[order], weights[:-1:2] + weights[1::2]])
        merge_order = np.argsort(weights, kind="stable")
        weights = weights[merge_order]
        leaf_masks.append(merge_order < n_symbols)
    lengths = np.zeros(n_symbols, np.int64)
    n_selected = 2 * n_symbols - 2
    for is_leaf in reversed(leaf_masks):
        n_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[order[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class CanonicalCode:
    """Canonical Huffman code with codewords assigned in order of length, then id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids = ids[order]
        lengths = lengths[order].astype(np.int64)
        self._width = int(lengths.max(initial=1))
        n_entries = 1 << (self._width - lengths)
        self._table = np.repeat(ids.astype(np.uint32), n_entries)
        self._table_lengths = np.repeat(lengths.astype(np.uint8), n_entries)
        self._lengths = np.zeros(ids.max(initial=0) + 1, np.int64)
        self._lengths[ids] = lengths
        # Codewords are left-aligned in 64-bit integers.
        self._words = np.zeros(len(self._lengths), np.uint64)
        self._words[ids] = arrays.lengths_to_offsets(n_entries)[:-1].astype(
            np.uint64
        ) << (64 - self._width)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Encode ``ids`` and return the MSB-first bitstream and its checkpoint bit offsets."""
        offsets = arrays.lengths_to_offsets(self._lengths.take(ids))
        codewords = self._words.take(ids)
        shifts = (offsets[:-1] & 63).view(np.uint64)
        bounds = arrays.run_bounds(offsets[:-1] >> 6)
        packed = np.zeros(len(bounds), np.uint64)
        packed[:-1] = np.bitwise_or.reduceat(codewords >> shifts, bounds[:-1])
        last_indices = bounds[1:] - 1
        packed[1:] |= codewords[last_indices] << 1 << (63 - shifts[last_indices])
        n_bytes = (offsets[-1] + 7) // 8
        return packed.astype(">u8").tobytes()[:n_bytes], offsets[:-1:IDS_PER_CHECKPOINT]

    def decode(self, bits: bytes, checkpoints: np.ndarray, n_ids: int) -> np.ndarray:
        """Decode ``n_ids`` ids starting at the first checkpoint. Checkpoints must be consecutive.

        Decoding is vectorized across checkpoints, with one table lookup per id.
        """
        padding = bytes(IDS_PER_CHECKPOINT * MAX_CODE_BITS // 8)
        windows = arrays.sliding_uint64(np.frombuffer(bits + padding, np.uint8)).astype(
            np.uint64
        )
        bit_offsets = checkpoints.astype(np.int64)
        ids = np.empty((IDS_PER_CHECKPOINT, len(bit_offsets)), np.uint32)
        for step_ids in ids:
            lookahead = windows.take(bit_offsets >> 3) << (bit_offsets & 7).view(
                np.uint64
            )
            table_indices = (lookahead >> (64 - self._width)).view(np.int64)
            step_ids[:] = self._table.take(table_indices)
            bit_offsets += self._table_lengths.take(table_indices)
        return ids.T.ravel()[:n_ids]
