"""Best segmentation of giant texts with a unigram model, as a max-plus scan over chunks.

A chunk doesn't know where the piece that reaches into it ends. So it gives the best
score for every way of entering and leaving it: a matrix, small because pieces are
short. Matrices of neighbouring chunks combine with maximum in place of the sum and the
sum in place of the product, in any grouping. Once that has settled how the best path
enters and leaves each chunk, every chunk finds its own pieces, independent of the others.

A state at a chunk's border is the number of characters by which a piece reaches beyond
it. One state more, the last, stands for a border right after an unknown character, as
runs of those share one id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

#: What an unknown character costs beyond the least likely piece, as the library has it.
UNKNOWN_COST = 10.0


class Unigram:
    """The pieces of a unigram model with their ids and scores."""

    def __init__(self, content: bytes):
        spec = _read(content)
        kinds = type(spec.pieces[0])
        normal = [p.score for p in spec.pieces if p.type == kinds.NORMAL]
        self.pieces: dict[str, tuple[int, float]] = {}
        self.bytes: dict[int, int] = {}
        self.unknown = 0
        for number, piece in enumerate(spec.pieces):
            if piece.type == kinds.NORMAL:
                self.pieces[piece.piece] = number, piece.score
            elif piece.type == kinds.USER_DEFINED:
                self.pieces[piece.piece] = number, len(piece.piece.encode()) * max(normal) - 0.1
            elif piece.type == kinds.UNKNOWN:
                self.unknown = number
            elif piece.type == kinds.BYTE and spec.trainer_spec.byte_fallback:
                self.bytes[int(piece.piece[1:-1], 16)] = number
        self.longest = max(map(len, self.pieces))
        self.unknown_score = min(normal) - UNKNOWN_COST

    def steps(self, text: str, at: int) -> Iterator[tuple[int, int, float]]:
        """(end, id, score) of every piece that begins at a place of the text."""
        single = False
        for end in range(at + 1, min(at + self.longest, len(text)) + 1):
            if found := self.pieces.get(text[at:end]):
                single = single or end == at + 1
                yield end, *found
        if not single:
            yield at + 1, self.unknown, self.unknown_score


def _read(content: bytes):
    from sentencepiece import sentencepiece_model_pb2

    spec = sentencepiece_model_pb2.ModelProto()
    spec.ParseFromString(content)
    return spec


def is_unigram(content: bytes) -> bool:
    spec = _read(content).trainer_spec
    return spec.model_type == spec.UNIGRAM


@lru_cache(maxsize=2)
def unigram(content: bytes) -> Unigram:
    return Unigram(content)


def transfer(model: Unigram, text: str, size: int) -> np.ndarray:
    """Best score from every state at a chunk's begin (rows) to every state at its end.

    The chunk is the first ``size`` characters of ``text``; the rest is what pieces may reach into.
    """
    states = model.longest + 1
    best = np.full((size + states, states), -np.inf)
    best[[*range(model.longest), 0], range(states)] = 0
    for at in range(size):
        for end, piece, score in model.steps(text, at):
            place = best[size + model.longest if end == size and piece == model.unknown else end]
            np.maximum(place, best[at] + score, out=place)
    return best[size:].T


def combine(matrices: list[np.ndarray]) -> np.ndarray:
    """The transfer matrix of neighbouring chunks together."""
    out = matrices[0]
    for matrix in matrices[1:]:
        out = (out[:, :, None] + matrix[None]).max(1)
    return out


def states_between(matrices: list[np.ndarray], enter: int, leave: int | None = None) -> list[int]:
    """The states of the best path at every border, the first and last included."""
    scores, back = matrices[0][enter], []
    for matrix in matrices[1:]:
        paths = scores[:, None] + matrix
        back.append(paths.argmax(0))
        scores = paths.max(0)
    out = [int(scores.argmax()) if leave is None else leave]
    for before in reversed(back):
        out.append(int(before[out[-1]]))
    return [enter, *reversed(out)]


def piece_ids(model: Unigram, text: str, size: int, enter: int, leave: int) -> list[int]:
    """Ids of the pieces that begin in a chunk, on the best path between two states."""
    begin = enter % model.longest
    best = [-np.inf] * (size + model.longest + 1)
    back: list[tuple[int, int]] = [(0, 0)] * len(best)
    best[begin] = 0.0
    for at in range(begin, size):
        if best[at] > -np.inf:
            for end, piece, score in model.steps(text, at):
                place = size + model.longest if end == size and piece == model.unknown else end
                if best[at] + score > best[place]:
                    best[place], back[place] = best[at] + score, (at, piece)
    path, at = [], size + leave
    while at != begin:
        at, piece = back[at]
        path.append((at, piece))
    ids, before = [], enter == model.longest
    for at, piece in reversed(path):
        if piece != model.unknown:
            ids.append(piece)
        elif model.bytes:
            ids += [model.bytes[byte] for byte in text[at].encode()]
        elif not before:
            ids.append(piece)
        before = piece == model.unknown
    return ids
