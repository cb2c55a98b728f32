"""Vocabulary of a subword model file, read once by the caller and sent to the tasks as plain arrays."""

from __future__ import annotations

from dataclasses import dataclass, field

import sentencepiece

SPACE_MARK = "▁"


@dataclass
class Vocabulary:
    """Pieces by id. `kinds` is "text", "byte", "unknown" or "control"; a byte piece stands for one raw byte."""

    pieces: list[str]
    scores: list[float]
    kinds: list[str]
    end_id: int
    ids: dict[str, int] = field(init=False)

    def __post_init__(self):
        self.ids = {piece: i for i, piece in enumerate(self.pieces) if self.kinds[i] == "text"}

    @property
    def first_byte_id(self) -> int:
        return self.pieces.index("<0x00>")


def read_vocabulary(path: str) -> Vocabulary:
    """Read the pieces and scores of a SentencePiece model file."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    count = range(model.get_piece_size())
    kinds = ["byte" if model.is_byte(i) else "control" if model.is_control(i) else
             "unknown" if model.is_unknown(i) else "text" for i in count]
    return Vocabulary([model.id_to_piece(i) for i in count], [model.get_score(i) for i in count], kinds, model.eos_id())
