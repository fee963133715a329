"""Test sequence packing against a reference implementation and the tokenizers library."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.errors import InputError
from starmart.llm.byte_bpe import resolve_tokenizer_path
from starmart.llm.packing import (
    assemble_sequences,
    pack_documents,
    pack_pieces,
    plan_runs,
)
from starmart.llm.token_pieces import FileTokenizer
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents,
    generate_text,
    with_colliding_columns,
)

PIECES_SCHEMA = "doc_id long, piece int, length long"
TRICKY_TEXT = st.text(
    "  \n\t\u00a0\x1c\x85\u1680\u2003\u205f\u3000'slt1.!é漢😀", max_size=40
)


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path("byte_bpe_50k.json")))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def tokenizer():
    return FileTokenizer(resolve_tokenizer_path("byte_bpe_50k.json"))


def decode_token_ids(id_bytes):
    return np.frombuffer(id_bytes, "<u4").tolist()


def reference_packing(lengths, capacity):
    remaining = sorted(lengths, reverse=True)
    sequences = []
    while remaining and 3 * remaining[0] > capacity:
        sequences.append([remaining.pop(0)])
        candidates = [
            n
            for n in remaining
            if capacity < 3 * n <= 3 * (capacity - sequences[-1][0])
        ]
        if candidates:
            remaining.remove(candidates[0])
            sequences[-1].append(candidates[0])
    for length in remaining:
        if not (eligible := [s for s in sequences if sum(s) + length <= capacity]):
            sequences.append([])
        max(eligible or sequences[-1:], key=sum).append(length)
    return sequences


@settings(max_examples=500, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_plan_runs_matches_reference_packing(lengths):
    sequence_sizes, length_by_rank = Counter(), {}
    for run in plan_runs(Counter(lengths), 30):
        for index in range(run.pieces):
            sequence, position = divmod(index, run.per_sequence)
            assert (
                sequence_sizes[run.first_sequence + sequence]
                == run.first_offset + position * run.length
            )
            sequence_sizes[run.first_sequence + sequence] += run.length
            length_by_rank[run.first_rank + index] = run.length
    assert length_by_rank == dict(enumerate(sorted(lengths, reverse=True)))
    assert sorted(sequence_sizes) == list(range(len(sequence_sizes)))
    assert sorted(sequence_sizes.values()) == sorted(
        map(sum, reference_packing(lengths, 30))
    )


@settings(max_examples=1000, deadline=None)
@given(text=TRICKY_TEXT | st.text())
def test_token_ids_match_tokenizers_library(tokenizer, library_ids, text):
    assert decode_token_ids(tokenizer.encode(text)) == library_ids(text)


def test_other_tokenizer_types_fall_back_to_library():
    path = resolve_tokenizer_path("word_bpe_49k.json")
    text = "Any  TEXT at all"
    expected = Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    assert decode_token_ids(FileTokenizer(path).encode(text)) == expected


def test_packs_each_token_once_into_nearly_full_sequences(
    spark, many_partitions, library_ids
):
    rng = random.Random(8)
    rows = [
        *EDGE_CASE_ROWS,
        *((n, generate_text(n, rng.randrange(60))) for n in range(300)),
    ]
    rows += [(-1, " a" * 127), (-2, " a" * 128)]
    expected = Counter()
    for doc_id, text in rows:
        ids = (*library_ids(text or ""), 0)
        bounds = sorted({0, *range(len(ids), 0, -128)})
        expected.update(
            (doc_id, n, start, ids[start:end])
            for n, (start, end) in enumerate(zip(bounds, bounds[1:]))
        )

    docs_df = with_colliding_columns(make_documents(spark, rows))
    packed_df = pack_documents(docs_df, capacity=128, keep_ids=True)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    actual = Counter()
    for piece in packed_df.collect():
        ids = sequences[piece.sequence_id][4 * piece.offset :][: 4 * piece.length]
        assert zlib.crc32(ids) == piece.ids_crc32
        actual[
            piece.doc_id, piece.piece, piece.start, tuple(decode_token_ids(ids))
        ] += 1
    sizes = [len(ids) // 4 for ids in sequences.values()]
    assert actual == expected
    assert max(sizes) == 128 and np.mean(sizes) > 127


def test_tied_pieces_get_distinct_positions_and_invalid_lengths_raise(spark):
    pieces_df = spark.createDataFrame([(None, None, 5)] * 3, PIECES_SCHEMA)
    result = pack_pieces(with_colliding_columns(pieces_df), 10).collect()
    assert sorted((row.sequence_id, row.offset) for row in result) == [
        (0, 0),
        (0, 5),
        (1, 0),
    ]
    assert_columns_preserved(result)
    with pytest.raises(InputError, match="3 pieces"):
        pack_pieces(
            spark.createDataFrame(
                [(1, 0, n) for n in (None, 0, 10, 11)], PIECES_SCHEMA
            ),
            10,
        )
