"""Tokenize documents with a Hugging Face tokenizer file and split them to fit a sequence length."""

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline
from tokenizers import Tokenizer

from starmart.llm.byte_bpe import TOKEN_ID, ByteBpe
from starmart.llm.rows import select_as
from starmart.llm.tasks import decode_utf8, map_values, encode_utf8

_BEYOND_LATIN_1 = re.compile(r"[^\x00-\xff]")


class FileTokenizer:
    """Produces the same token ids as ``tokenizers``, without adding or parsing special tokens.

    Plain byte-level BPE uses tiktoken, which applies the same merges and is six times as fast. The
    libraries may use different Unicode versions, so text with newer characters falls back to
    ``tokenizers``.
    """

    def __init__(self, tokenizer_file: str | Path) -> None:
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._fast = _as_byte_bpe(json.loads(self._definition))

    def encode(self, text: str) -> bytes:
        """Return the text's token ids as little-endian unsigned 32-bit integers."""
        if self._fast and all(
            map(_has_stable_unicode_class, set(_BEYOND_LATIN_1.findall(text)))
        ):
            return self._fast.encode(text)
        encoding = self._library.encode(text, add_special_tokens=False)
        return np.array(encoding.ids, TOKEN_ID).tobytes()

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def __getstate__(self) -> dict:
        # Exclude the cached Tokenizer, which loses its encode_special_tokens setting when pickled.
        return {"_definition": self._definition, "_fast": self._fast}


def split_into_pieces(
    documents: DataFrame,
    tokenizer: FileTokenizer,
    capacity: int,
    eos_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split into (doc_id, piece, start, length, ids) rows.

    Only documents longer than ``capacity`` tokens are split. The first piece holds the remainder
    and all others are full. ``ids`` contains little-endian unsigned 32-bit integers.

    Null or empty text yields one piece containing only ``eos_id``, and invalid UTF-8 is decoded as
    U+FFFD. Null document ids are preserved, duplicate rows each yield their own pieces, and empty
    input returns no rows. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(tokenizer)
    itemsize = TOKEN_ID.itemsize
    eos_bytes = np.array([eos_id], TOKEN_ID).tobytes()

    def iter_pieces(ids: bytes) -> Iterator[tuple]:
        token_count = len(ids) // itemsize
        ends = range((token_count - 1) % capacity + 1, token_count + 1, capacity)
        for index, (start, stop) in enumerate(zip([0, *ends], ends)):
            yield index, start, stop - start, ids[start * itemsize : stop * itemsize]

    def tokenize_and_split(texts: pa.Array) -> list[tuple]:
        return [
            (list(iter_pieces(tokenizer_bc.value.encode(text) + eos_bytes)),)
            for text in decode_utf8(texts)
        ]

    texts = select_as(documents, doc_id=id_column, text=text_column).withColumn(
        "text", encode_utf8("text")
    )
    result_ddl = "pieces array<struct<piece int, start long, length long, ids binary>>"
    return map_values(texts, tokenize_and_split, result_ddl).select(
        "doc_id", inline("pieces")
    )


def _as_byte_bpe(config: dict) -> ByteBpe | None:
    """Build a ``ByteBpe`` if the config is plain byte-level BPE with ids in merge order, else None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or not all(token["special"] for token in config["added_tokens"])
    ):
        return None
    # The vocabulary maps printable bytes to themselves and the rest to code points starting at 256.
    unprintable = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    byte_decoder = dict(enumerate(unprintable, start=256))
    alphabet = list(map(chr, {*range(256), *byte_decoder} - set(unprintable)))
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    vocab = model["vocab"]
    if not vocab.keys() >= set(alphabet) or merged_tokens != sorted(
        set(merged_tokens), key=vocab.get
    ):
        return None
    return ByteBpe(
        {
            t.translate(byte_decoder).encode("latin-1"): vocab[t]
            for t in alphabet + merged_tokens
        }
    )


@cache
def _has_stable_unicode_class(character: str) -> bool:
    """Check that Unicode 3.2 and the current version agree on the class: letter, number or other."""
    old = unicodedata.ucd_3_2_0.category(character)
    new = unicodedata.category(character)
    return new != "Cn" and (old[0] == new[0] or not {old[0], new[0]} & {"L", "N"})
