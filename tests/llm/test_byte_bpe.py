"""Tests for byte-level BPE: parity with tiktoken on unsplit texts, and encode/decode round trips."""

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import byte_bpe
from starmart.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    read_ranks,
    resolve_tokenizer_path,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, with_colliding_columns

TRICKY_TEXT = st.text(" \n\t\u00a0\x1c'sltdrev1.!é漢😀", max_size=60)


@pytest.fixture(scope="module")
def vocabulary():
    return ByteBpe(
        read_ranks(resolve_tokenizer_path("byte_bpe_50k.tiktoken")), part_chars=3
    )


@pytest.fixture(scope="module")
def library_ids(vocabulary):
    encoding = tiktoken.Encoding(
        "whole",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: np.array(encoding.encode_ordinary(text), "<u4").tobytes()


@settings(max_examples=500, deadline=None)
@given(text=TRICKY_TEXT)
def test_chunked_encoding_matches_tiktoken(vocabulary, library_ids, text):
    assert vocabulary.encode(text) == library_ids(text)
    assert vocabulary.decode(vocabulary.encode(text)) == text.encode()


def test_long_text_without_safe_split_point_round_trips(vocabulary):
    text = " " * 1_100_000 + "x" * 100_000
    assert vocabulary.decode(vocabulary.encode(text)) == text.encode()


def test_partial_character_decodes_to_raw_bytes(vocabulary):
    prefix = vocabulary.decode(vocabulary.encode("😀")[:4])
    assert 0 < len(prefix) < 4 and "😀".encode().startswith(prefix)


def test_edge_case_rows_round_trip(spark, vocabulary, library_ids):
    df = with_colliding_columns(make_documents(spark, EDGE_CASE_ROWS))
    expected = [
        (doc_id, library_ids(text or ""), (text or "").encode())
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert byte_bpe.round_trip_documents(df, vocabulary).collect() == expected
    encoded = byte_bpe.encode_documents(df, vocabulary)
    with_null = encoded.union(spark.createDataFrame([(0, None)], encoded.schema))
    decoded = byte_bpe.decode_documents(with_null, vocabulary).collect()
    assert decoded == [*((doc_id, raw) for doc_id, _, raw in expected), (0, None)]
