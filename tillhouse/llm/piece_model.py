"""Load a SentencePiece model into a piece table for lattice-based tokenization.

In a unigram model, scores determine the best edge ending at each position. In a BPE model, merge
order does. A piece whose last merge joins `left` and `right` is formed if and only if the text up
to the end of `left`, encoded on its own, ends in `left` at the time of that merge. The final piece
of that prefix is then either `left` or a leftward extension of it built only from later merges.
Each piece's `place` is its index in an order that keeps these extensions contiguous, so the
condition reduces to a range check.

Pieces are stored as UTF-8 bytes, with the model's word boundary marker replaced by a space.
"""

from bisect import bisect_left
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

WORD_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
MAX_MERGE_RANK = 2**31 - 1
# Subtracted from the lowest piece score for unknown characters, matching SentencePiece.
UNKNOWN_PENALTY = 10
# A single character or byte needs no merge, so any piece may precede it.
UNMERGED_EDGE = {
    "place": -1,
    "right_length": 1,
    "first_place": -1,
    "last_place": MAX_MERGE_RANK,
}

Edges = dict[bytes, dict[str, Any]]
PieceType = ModelProto.SentencePiece


class PieceModel:
    """A lossless unigram or BPE model, with byte fallback and no normalisation.

    Attributes:
        pieces: One row per `piece`, with a `number` assigned in order of length and `edges` for
            all pieces that are suffixes of it, longest first.
        spellings: The decoded bytes for each token id.
        openings: The decoded bytes for each token id at the start of a text, without the prefix.
        prefix: The string prepended to non-empty text.
        longest: The maximum piece length in bytes.
    """

    def __init__(self, path: str):
        model = ModelProto.FromString(Path(path).read_bytes())
        _validate_model(model, path)
        self.prefix = " " if model.normalizer_spec.add_dummy_prefix else ""
        self.is_bpe = model.trainer_spec.model_type == TrainerSpec.BPE
        self.spellings = [_piece_to_bytes(model, piece) for piece in model.pieces]
        self.openings = [
            (
                piece_bytes.removeprefix(self.prefix.encode())
                if piece.type == PieceType.NORMAL
                else piece_bytes
            )
            for piece, piece_bytes in zip(model.pieces, self.spellings)
        ]
        edges = self._edges(model)
        self.longest = max(map(len, edges))
        rows = []
        for number, piece in enumerate(sorted(edges, key=len)):
            suffix_edges = [
                edges[piece[start:]]
                for start in range(len(piece))
                if piece[start:] in edges
            ]
            rows.append({"piece": piece, "number": number, "edges": suffix_edges})
        fields = (
            dict.fromkeys(UNMERGED_EDGE, pa.int32())
            if self.is_bpe
            else {"score": pa.float64()}
        )
        edge_type = pa.struct(fields | {"length": pa.int32(), "id": pa.int32()})
        columns = {
            "piece": pa.binary(),
            "number": pa.int32(),
            "edges": pa.list_(edge_type),
        }
        self.pieces = pa.Table.from_pylist(rows, pa.schema(columns))

    def word_starts(self) -> np.ndarray:
        """Return a mask of byte pairs that occur in no piece and whose second byte starts a character."""
        is_boundary = np.ones((256, 256), bool)
        is_boundary[:, 0x80:0xC0] = False
        for piece in self.pieces["piece"].to_pylist():
            for pair in pairwise(piece):
                is_boundary[pair] = False
        return is_boundary

    def _edges(self, model: ModelProto) -> Edges:
        def get_piece_ids(piece_type: int) -> dict[bytes, int]:
            return {
                self.spellings[i]: i
                for i, piece in enumerate(model.pieces)
                if piece.type == piece_type
            }

        scores = {
            piece: model.pieces[i].score
            for piece, i in get_piece_ids(PieceType.NORMAL).items()
        }
        edges = _bpe_edges(scores) if self.is_bpe else _unigram_edges(scores)
        return {
            piece: {
                **edges.get(piece, UNMERGED_EDGE),
                "length": len(piece),
                "id": piece_id,
            }
            for piece, piece_id in (
                get_piece_ids(PieceType.BYTE) | get_piece_ids(PieceType.NORMAL)
            ).items()
        }


def _validate_model(model: ModelProto, path: str) -> None:
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    error_conditions = {
        "is neither unigram nor BPE": trainer.model_type
        not in (trainer.UNIGRAM, trainer.BPE),
        "has no byte fallback": not trainer.byte_fallback,
        "normalises text": normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces,
        "does not mark the starts of words": (
            trainer.treat_whitespace_as_suffix or not normalizer.escape_whitespaces
        ),
        "has user-defined or unused pieces": any(
            piece.type in (PieceType.USER_DEFINED, PieceType.UNUSED)
            for piece in model.pieces
        ),
    }
    if errors := [message for message, failed in error_conditions.items() if failed]:
        raise ValueError(f"{path} {' and '.join(errors)}")


def _piece_to_bytes(model: ModelProto, piece: PieceType) -> bytes:
    if piece.type == PieceType.BYTE:
        return bytes.fromhex(piece.piece[3:5])
    if piece.type == PieceType.UNKNOWN:
        return model.trainer_spec.unk_surface.encode()
    return (
        b""
        if piece.type == PieceType.CONTROL
        else piece.piece.replace(WORD_MARK, " ").encode()
    )


def _unigram_edges(scores: dict[bytes, float]) -> Edges:
    # Apply the full penalty to an unknown character's leading byte; continuation bytes score 0.
    unknown_score = min(scores.values()) - UNKNOWN_PENALTY
    fallback_scores = {
        bytes([byte]): 0.0 if 0x80 <= byte < 0xC0 else unknown_score
        for byte in range(256)
    }
    return {
        piece: {"score": score} for piece, score in (fallback_scores | scores).items()
    }


def _bpe_edges(scores: dict[bytes, float]) -> Edges:
    # A piece's history lists the merges that built it from its last character. Later merges have
    # lower scores, so their histories sort directly after the history of the piece they extend.
    last_merges = {
        piece: _last_merge(piece, scores) for piece in sorted(scores, key=len)
    }
    histories = {None: ()}
    for piece, (_, right) in last_merges.items():
        histories[piece] = (*histories[right], (scores[piece], piece))
    sorted_histories = sorted(histories.values())

    edges = {}
    for piece, (left, right) in last_merges.items():
        edges[piece] = UNMERGED_EDGE | {
            "place": bisect_left(sorted_histories, histories[piece])
        }
        if right:
            edges[piece] |= {
                "right_length": len(right),
                "first_place": edges[left]["place"],
                "last_place": bisect_left(
                    sorted_histories, (*histories[left], (scores[piece],))
                )
                - 1,
            }
    return edges


def _last_merge(
    piece: bytes, scores: dict[bytes, float]
) -> tuple[bytes | None, bytes | None]:
    """Return the last pair of symbols merged when building a piece from its characters."""
    symbols = [char.encode() for char in piece.decode()]
    last_pair = (None, None)
    previous_rank = -MAX_MERGE_RANK
    if not all(symbol in scores for symbol in symbols):
        raise ValueError(f"the piece {piece!r} has a character that is no piece")
    while len(symbols) > 1:
        pairs = enumerate(map(b"".join, pairwise(symbols)))
        rank, index = min((-scores.get(pair, -MAX_MERGE_RANK), i) for i, pair in pairs)
        if not previous_rank <= rank < MAX_MERGE_RANK:
            raise ValueError(
                f"the piece {piece!r} is not made by merges in the order of score"
            )
        last_pair = (symbols[index], symbols[index + 1])
        previous_rank = rank
        symbols[index : index + 2] = [b"".join(last_pair)]
    return last_pair
