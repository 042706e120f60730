"""Count tokens per document without storing the tokens.

An Arrow UDF encodes texts in batches and returns only the token counts, so token ids never reach
the JVM and no shuffle is needed. Tokenizer memory grows with input size, so batches are balanced by
bytes rather than rows, and long texts are first split at boundaries that cannot change their
tokenization.
"""

import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tierwise.llm.arrays import balanced_slices, start_offsets
from tierwise.llm.batches import byte_lengths, limit_arrow_batches
from tierwise.llm.frames import quoted_col
from tierwise.llm.vocabularies import SPACE_MARKER, text_pieces

TokenizerModel = Tokenizer | SentencePieceProcessor

# The byte-level pre-tokenizer never merges whitespace with the preceding text.
_BEFORE_WHITESPACE = re.compile(r"(?<=\S)(?=[ \t\r\n])")
_BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")
# SentencePiece prepends a space to every input, so drop the space at the split point.
_LONE_SPACE = re.compile(r"(?<=\w) (?=\w)")


def count_tokens(
    docs: DataFrame,
    tokenizer: str | Path,
    *,
    text_column: str = "text",
    batch_bytes: int = 2**18,
    part_chars: int = 2**13,
) -> DataFrame:
    """Add an ``n_tokens`` column with the token count of the full text.

    ``tokenizer`` is the path to a Hugging Face tokenizers ``.json`` file or a SentencePiece
    ``.model`` file. No special tokens, truncation or padding are applied. Texts are split at the
    first safe boundary after every ``part_chars`` characters. Text without a safe boundary is
    encoded unsplit, as is all text if the tokenizer's safe boundaries are unknown.

    Null and empty texts have 0 tokens, and invalid UTF-8 is replaced with U+FFFD. All rows
    (including duplicates) and columns are preserved; an existing ``n_tokens`` column is replaced.
    """
    model, boundary = _load_tokenizer(Path(tokenizer))
    limit_arrow_batches(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("bigint")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Each task has one core, and every tokenizer thread would keep its own cache and heap.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for texts in batches:
            counts = np.zeros(len(texts), np.int64)
            for rows in balanced_slices(byte_lengths(texts), batch_bytes):
                parts = [
                    split_text(t or "", boundary, part_chars)
                    for t in texts[rows].to_pylist()
                ]
                counts[rows] = _sum_token_counts(
                    parts, broadcast_model.value, batch_bytes
                )
            yield pa.array(counts)

    return docs.withColumn(
        "n_tokens", token_count(F.make_valid_utf8(quoted_col(text_column)))
    )


def split_text(text: str, boundary: re.Pattern | None, part_chars: int) -> list[str]:
    """Split a text at the first ``boundary`` match after every ``part_chars`` characters."""
    parts, start = [], 0
    while boundary and (match := boundary.search(text, start + part_chars)):
        parts.append(text[start : match.start()])
        start = match.end()
    return [*parts, text[start:]]


def _sum_token_counts(
    texts: list[list[str]], model: TokenizerModel, batch_bytes: int
) -> np.ndarray:
    """Return the total token count of each text, given as a list of parts."""
    parts = [part for text in texts for part in text]
    batches = balanced_slices(
        np.array([len(part.encode()) for part in parts]), batch_bytes
    )
    counts = [
        count for batch in batches for count in _count_part_tokens(model, parts[batch])
    ]
    return np.add.reduceat(
        counts, start_offsets(np.array([len(text) for text in texts]))
    )


def _count_part_tokens(model: TokenizerModel, parts: list[str]) -> Iterator[int]:
    if isinstance(model, Tokenizer):
        return map(len, model.encode_batch_fast(parts, add_special_tokens=False))
    return map(len, model.encode(parts, num_threads=1))


def _load_tokenizer(path: Path) -> tuple[TokenizerModel, re.Pattern | None]:
    """Load a tokenizer and the regex for its safe split boundaries (None if unknown)."""
    if path.suffix == ".model":
        model = SentencePieceProcessor(model_proto=path.read_bytes())
        return model, _get_sentencepiece_boundary(model)
    if path.suffix == ".json":
        model = Tokenizer.from_buffer(content := path.read_bytes())
        model.no_truncation()
        model.no_padding()
        return model, _get_json_boundary(json.loads(content))
    raise ValueError(f"{path.name} is neither a .json nor a .model tokenizer")


def _get_json_boundary(config: dict) -> re.Pattern | None:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if pre_tokenizer.get("type") != "ByteLevel" or not pre_tokenizer.get(
        "use_regex", True
    ):
        return None
    added_tokens = config.get("added_tokens", [])
    consumes_whitespace = any(
        token["rstrip"] or re.search(r"\s", token["content"]) for token in added_tokens
    )
    if config.get("normalizer") or consumes_whitespace:
        return None
    return (
        _BEFORE_SPACE if pre_tokenizer.get("add_prefix_space") else _BEFORE_WHITESPACE
    )


def _get_sentencepiece_boundary(model: SentencePieceProcessor) -> re.Pattern | None:
    has_multiword_pieces = any(" " in piece.lstrip(" ") for piece in text_pieces(model))
    return (
        _LONE_SPACE
        if model.normalize("a") == f"{SPACE_MARKER}a" and not has_multiword_pieces
        else None
    )
