"""Locate tokenizer files and inspect SentencePiece vocabularies for safe split boundaries."""

import os
from pathlib import Path

from sentencepiece import SentencePieceProcessor

# SentencePiece uses this character to represent a space.
SPACE_MARKER = "▁"


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``.

    Only the driver reads the file. Its contents (a few megabytes) are broadcast to the executors.
    """
    if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(directory, name)


def text_pieces(model: SentencePieceProcessor) -> list[str]:
    """Return the vocabulary pieces that can match text, with space markers replaced by spaces."""
    return [
        model.id_to_piece(piece_id).replace(SPACE_MARKER, " ")
        for piece_id in range(model.vocab_size())
        if not (
            model.is_byte(piece_id)
            or model.is_control(piece_id)
            or model.is_unknown(piece_id)
        )
    ]
