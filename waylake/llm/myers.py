"""Minimum edit distance between a pattern and any substring of a text (Myers, JACM 1999).

Each column of the dynamic-programming matrix is stored as two bit vectors marking the rows with a
vertical delta of +1 (``vp``) and -1 (``vn``). Each text character advances the column in a few
bit-parallel operations, using the corresponding horizontal deltas ``hp`` and ``hn``.
"""

from collections import defaultdict
from collections.abc import Hashable, Iterable
from typing import TypeVar

import numpy as np

WORD_BITS = 64

Bits = TypeVar("Bits", int, np.ndarray)


def position_masks(pattern: Iterable[Hashable]) -> dict[Hashable, int]:
    """Map each symbol in the pattern to a bitmask of its positions."""
    masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        masks[symbol] |= 1 << position
    return masks


def min_edit_distance(pattern: str, text: str) -> int:
    """Compute the distance for one non-empty pattern of any length, using Python's big integers."""
    masks = position_masks(pattern)
    last_bit = len(pattern) - 1
    vp = full_mask = (2 << last_bit) - 1
    vn = 0
    distance = len(pattern)
    min_distance = len(pattern)
    for symbol in text:
        vp, vn, hp, hn = _advance(masks[symbol], vp, vn)
        vp &= full_mask
        distance += (hp >> last_bit & 1) - (hn >> last_bit & 1)
        min_distance = min(min_distance, distance)
        if min_distance == 0:
            break
    return min_distance


def batch_min_edit_distance(
    match_masks: Iterable[np.ndarray], lengths: np.ndarray
) -> np.ndarray:
    """Compute the distances for many (pattern, text) pairs, with 1 to ``WORD_BITS`` pattern symbols.

    Each array in ``match_masks`` has every pattern's position mask for the next symbol of its text.
    """
    distances = lengths.astype(np.uint64)
    last_bit = distances - 1
    min_distances = distances.copy()
    vn = np.zeros_like(distances)
    vp = ~vn
    for matches in match_masks:
        vp, vn, hp, hn = _advance(matches, vp, vn)
        distances += (hp >> last_bit & 1) - (hn >> last_bit & 1)
        np.minimum(min_distances, distances, out=min_distances)
    return min_distances


def _advance(matches: Bits, vp: Bits, vn: Bits) -> tuple[Bits, Bits, Bits, Bits]:
    """Return the next column's vertical and horizontal deltas as ``(vp, vn, hp, hn)``."""
    diagonal_zero = (((matches & vp) + vp) ^ vp) | matches | vn
    hp = vn | ~(diagonal_zero | vp)
    hn = vp & diagonal_zero
    hp_shifted = hp << 1
    return hn << 1 | ~(diagonal_zero | hp_shifted), hp_shifted & diagonal_zero, hp, hn
