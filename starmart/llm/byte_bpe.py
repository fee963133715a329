"""Byte-level BPE tokenization with tiktoken and a local rank file.

Token IDs are packed into binary values as little-endian unsigned 32-bit integers, the format that
training code memory-maps. None of these operations requires a shuffle.
"""

import base64
import os
from collections.abc import Callable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import regex
import tiktoken
from pyspark.sql import DataFrame

from starmart.llm.rows import select_as
from starmart.llm.tasks import map_values, encode_utf8

TOKEN_ID = np.dtype("<u4")

# Pre-tokenization pattern. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Splitting after these characters is safe: no SPLIT_PATTERN match or lookahead spans the boundary.
_SAFE_SPLIT_BOUNDARY = regex.compile(r"\S(?=[ \t\r\n])|[A-Za-z0-9](?=[!-/:-@\[-`{-~])")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Give the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(directory, name)


def read_ranks(rank_file: str | Path) -> dict[bytes, int]:
    """Read a rank file. The ranks are broadcast later, so executors do not need the file."""
    entries = (
        line.split() for line in Path(rank_file).read_bytes().splitlines() if line
    )
    return {base64.b64decode(token): int(rank) for token, rank in entries}


class ByteBpe:
    """Byte-level BPE tokenizer backed by a mapping from token bytes to merge rank."""

    def __init__(self, ranks: dict[bytes, int], part_chars: int = 1 << 15) -> None:
        self.ranks, self.part_chars = ranks, part_chars

    def encode(self, text: str) -> bytes:
        """Encode text as packed token IDs, treating special tokens as ordinary text."""
        return b"".join(
            np.array(self._ids(chunk), TOKEN_ID).tobytes() for chunk in self.parts(text)
        )

    def decode(self, ids: bytes) -> bytes:
        """Decode packed token IDs to raw bytes, which may contain incomplete UTF-8 sequences."""
        return self._by_pattern.decode_bytes(np.frombuffer(ids, TOKEN_ID).tolist())

    def parts(self, text: str) -> Iterator[str]:
        """Yield chunks of about ``part_chars`` characters without affecting tokenization."""
        start = 0
        while boundary := _SAFE_SPLIT_BOUNDARY.search(text, start + self.part_chars):
            yield text[start : boundary.end()]
            start = boundary.end()
        yield text[start:]

    def _ids(self, chunk: str) -> list[int]:
        if len(chunk) <= 2 * self.part_chars:
            return self._by_pattern.encode_ordinary(chunk)
        # A long chunk with no safe boundary can overflow the stack in tiktoken's regex engine.
        matches = regex.finditer(SPLIT_PATTERN, chunk)
        return [
            token
            for match in matches
            for token in self._whole.encode_ordinary(match[0])
        ]

    @cached_property
    def _by_pattern(self) -> tiktoken.Encoding:
        return self._encoding(SPLIT_PATTERN)

    @cached_property
    def _whole(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )


def encode_documents(
    documents: DataFrame,
    tokenizer: ByteBpe,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document and return (doc_id, ids).

    Null or empty text produces no tokens, text is never truncated, and invalid UTF-8 is replaced
    with U+FFFD. Null document IDs and duplicate rows are preserved, empty input returns no rows,
    and other columns are dropped.
    """
    text_df = _select_text_bytes(documents, id_column, text_column)
    return _map_with_vocabulary(
        text_df, tokenizer, lambda bpe, text: (_encode(bpe, text),), "ids binary"
    )


def decode_documents(
    encoded_df: DataFrame,
    tokenizer: ByteBpe,
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> DataFrame:
    """Decode each row's token IDs to raw bytes and return (doc_id, decoded).

    Null decodes to null, and an out-of-vocabulary token ID raises an error. Rows are otherwise
    handled as in ``encode_documents``.
    """

    def decode(bpe: ByteBpe, ids: bytes | None) -> tuple:
        return (None if ids is None else bpe.decode(ids),)

    ids_df = select_as(encoded_df, doc_id=id_column, ids=ids_column)
    return _map_with_vocabulary(ids_df, tokenizer, decode, "decoded binary")


def round_trip_documents(
    documents: DataFrame,
    tokenizer: ByteBpe,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return (doc_id, ids, decoded): ``encode_documents`` and ``decode_documents`` in one pass."""

    def round_trip(bpe: ByteBpe, text: bytes) -> tuple:
        ids = _encode(bpe, text)
        return ids, bpe.decode(ids)

    text_df = _select_text_bytes(documents, id_column, text_column)
    return _map_with_vocabulary(
        text_df, tokenizer, round_trip, "ids binary, decoded binary"
    )


def _select_text_bytes(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    return select_as(documents, doc_id=id_column, text=text_column).withColumn(
        "text", encode_utf8("text")
    )


def _encode(bpe: ByteBpe, text: bytes) -> bytes:
    return bpe.encode(text.decode(errors="replace"))


def _map_with_vocabulary(
    df: DataFrame,
    tokenizer: ByteBpe,
    func: Callable[[ByteBpe, bytes], tuple],
    result_schema: str,
) -> DataFrame:
    broadcast = df.sparkSession.sparkContext.broadcast(tokenizer)
    return map_values(
        df,
        lambda values: [func(broadcast.value, value) for value in values.to_pylist()],
        result_schema,
    )
