"""Parse a SentencePiece model file into a table of pieces.

A unigram model assigns each piece a cost and selects the minimum-cost path. A BPE model ranks its
merges instead, and always applies the lowest-ranked, leftmost one available. Its result is thus the
path whose sorted merges are lexicographically smallest. Appending the same piece to two paths
preserves that ordering, so the Viterbi algorithm finds the best path for both model types.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from sentencepiece import sentencepiece_model_pb2 as proto

PIECE_SCHEMA = "piece string, cost double, marks array<long>"

# A mark is a bit-packed integer: rank, position in the word and, for tokens, byte index and id.
# Tokens rank after all merges.
ID_BITS, POSITION_SHIFT, _RANK_SHIFT = 24, 26, 38
TOKEN_MARK = 2**ID_BITS << _RANK_SHIFT

# The symbol that represents a space in a model file.
SPACE_MARK = "▁"
# SentencePiece's penalty for an unknown character, added to the maximum piece cost.
_UNKNOWN_PENALTY = 10.0

_PieceType = proto.ModelProto.SentencePiece


class Piece(NamedTuple):
    """A row of ``PIECE_SCHEMA``, with marks for its token and for the merges that produce it."""

    piece: str
    cost: float
    marks: list[int]


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary pieces, with spaces unescaped, and the bytes that each token id decodes to."""

    pieces: list[Piece]
    surfaces: list[bytes]
    first_byte_id: int
    unknown_cost: float
    is_bpe: bool
    leading_space: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a BPE or unigram model that uses byte fallback and no text normalisation."""
        model = proto.ModelProto.FromString(content)
        _check_supported(model)
        entries = [
            (entry.piece.replace(SPACE_MARK, " "), entry) for entry in model.pieces
        ]
        pieces = [
            Piece(text, -entry.score, [TOKEN_MARK + token_id])
            for token_id, (text, entry) in enumerate(entries)
            if entry.type == _PieceType.NORMAL
        ]
        unknown_cost = max(piece.cost for piece in pieces) + _UNKNOWN_PENALTY
        if is_bpe := model.trainer_spec.model_type == proto.TrainerSpec.BPE:
            pieces, unknown_cost = _with_merges(pieces), 0.0
        special_surfaces = {
            _PieceType.UNKNOWN: model.trainer_spec.unk_surface,
            _PieceType.CONTROL: "",
        }
        surfaces = [
            (
                bytes.fromhex(text[3:5])
                if entry.type == _PieceType.BYTE
                else special_surfaces.get(entry.type, text).encode()
            )
            for text, entry in entries
        ]
        first_byte_id = [text for text, _ in entries].index("<0x00>")
        leading_space = model.normalizer_spec.add_dummy_prefix
        return cls(pieces, surfaces, first_byte_id, unknown_cost, is_bpe, leading_space)

    def word_breaks(self) -> np.ndarray:
        """Return a mask of safe split points: byte pairs that occur in no piece or character."""
        breaks = np.ones((256, 256), bool)
        breaks[:, 0x80:0xC0] = False
        for first, second in {
            p for piece in self.pieces for p in pairwise(piece.piece.encode())
        }:
            breaks[first, second] = False
        return breaks


def _check_supported(model: proto.ModelProto) -> None:
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    if (
        trainer.model_type not in (proto.TrainerSpec.BPE, proto.TrainerSpec.UNIGRAM)
        or not trainer.byte_fallback
        or trainer.treat_whitespace_as_suffix
        or normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces
        or any(
            entry.type in (_PieceType.USER_DEFINED, _PieceType.UNUSED)
            for entry in model.pieces
        )
    ):
        raise ValueError(
            "The model must be BPE or unigram with byte fallback, and have neither a normaliser "
            "nor user-defined pieces."
        )


def _with_merges(pieces: list[Piece]) -> list[Piece]:
    """Add the BPE merges that build each piece from its characters, dropping unreachable pieces."""
    rank_by_cost = {
        cost: rank for rank, cost in enumerate(sorted({p.cost for p in pieces}))
    }
    ranks = {piece.piece: rank_by_cost[piece.cost] for piece in pieces}
    reachable_pieces = []
    for piece in pieces:
        symbols, symbol_ranks, merges = list(piece.piece), [0] * len(piece.piece), []
        while candidates := [
            (ranks[a + b], i)
            for i, (a, b) in enumerate(pairwise(symbols))
            if a + b in ranks
        ]:
            rank, i = min(candidates)
            # A merge cannot rank before the merges that produce its two inputs.
            symbol_ranks[i : i + 2] = [max(rank, *symbol_ranks[i : i + 2])]
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            merges.append(
                symbol_ranks[i] << _RANK_SHIFT
                | len("".join(symbols[:i])) << POSITION_SHIFT
            )
        if len(symbols) == 1:
            reachable_pieces.append(Piece(piece.piece, 0.0, merges + piece.marks))
    return reachable_pieces
