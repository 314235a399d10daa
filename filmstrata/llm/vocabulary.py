"""Load the vocabulary of a trained SentencePiece model."""

import os
from dataclasses import dataclass

from sentencepiece import SentencePieceProcessor

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


@dataclass(frozen=True)
class Vocabulary:
    """Pieces indexed by id, with space markers decoded. Special ids (control, unknown, byte) have empty pieces.

    `byte_ids` are the byte fallback ids for out-of-vocabulary characters. A model has tens of thousands of
    pieces regardless of corpus size, so it is small enough to broadcast.
    """

    pieces: list[str]
    scores: list[float]
    byte_ids: list[int]
    unknown_id: int


def load_vocabulary(model_path: str | None = None) -> Vocabulary:
    """Load a byte fallback model's vocabulary on the driver. Defaults to `DEFAULT_MODEL` in $TOKENIZER_DIR."""
    model = SentencePieceProcessor(
        model_file=model_path
        or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError(
            "the model has no byte fallback, so it cannot spell every text"
        )

    def decode_piece(piece_id: int) -> str:
        if any(
            check(piece_id)
            for check in (
                model.is_control,
                model.is_unknown,
                model.is_byte,
                model.is_unused,
            )
        ):
            return ""
        return model.id_to_piece(piece_id).replace(_SPACE_MARK, " ")

    ids = range(model.get_piece_size())
    return Vocabulary(
        list(map(decode_piece, ids)),
        list(map(model.get_score, ids)),
        byte_ids,
        model.unk_id(),
    )
