"""Tests for line deduplication: chunk boundaries and duplicate chunk removal."""

import pytest
from pyspark.sql.functions import inline, length, split

from starmart.llm.expressions import hash_128, let
from starmart.llm.line_dedup import Chunking, remove_duplicate_chunks
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents,
    generate_text,
    with_colliding_columns,
)

PASSAGE = generate_text("passage", 40 * 12)
SHIFTED_ROWS = [
    (n, f"{generate_text(n, 12 * n)}\n{PASSAGE}\n{generate_text(100 + n, 24)}")
    for n in range(1, 9)
]


def collect_chunks(spark, rows, chunking=Chunking()):
    chunks = let(split("text", "\n"), chunking.chunks)
    return sorted(
        make_documents(spark, rows).select("doc_id", inline(chunks)).collect()
    )


@pytest.mark.parametrize(
    "chunking",
    [
        Chunking(),
        Chunking(spacing_bytes=512),
        Chunking(window=3, spacing_bytes=1024, min_lines=3),
    ],
)
def test_chunks_cover_every_line_and_are_shift_invariant(spark, chunking):
    chunks = collect_chunks(spark, SHIFTED_ROWS, chunking)
    passage_chunks = []
    for doc_id, text in SHIFTED_ROWS:
        lines, doc_chunks = text.split("\n"), [
            chunk[1:] for chunk in chunks if chunk.doc_id == doc_id
        ]
        assert {
            n for first, last, _ in doc_chunks for n in range(first, last + 1)
        } == set(range(len(lines)))
        for first, last, content in doc_chunks:
            assert last - first + 1 >= chunking.min_lines
            assert content == "\n".join(lines[first : last + 1])
        passage_chunks.append(
            {
                content
                for first, last, content in doc_chunks
                if first > doc_id + 2 and last < doc_id + 36
            }
        )
    assert passage_chunks[0] and all(
        contents == passage_chunks[0] for contents in passage_chunks
    )


@pytest.mark.parametrize("digest", [hash_128, length], ids=["sound", "colliding"])
def test_removes_duplicate_chunks_except_first_occurrence(spark, either_join, digest):
    rows = [
        *SHIFTED_ROWS,
        (50, generate_text("own", 300)),
        (51, "\n".join([generate_text("twice", 240)] * 2)),
    ]
    rows += [(n, "cookie notice\n\nprivacy notice") for n in range(100, 350)]
    seen = set()
    expected = {doc_id: set() for doc_id, _ in rows}
    for doc_id, first, last, content in collect_chunks(spark, rows):
        if content in seen:
            expected[doc_id].update(range(first, last + 1))
        seen.add(content)

    deduplicated = remove_duplicate_chunks(make_documents(spark, rows), digest=digest)
    result = {row.doc_id: row for row in deduplicated.collect()}
    for doc_id, text in rows:
        remaining_lines = [
            line for n, line in enumerate(text.split("\n")) if n not in expected[doc_id]
        ]
        assert result[doc_id].text == "\n".join(remaining_lines)
        assert result[doc_id].removed_lines == sorted(expected[doc_id])
        assert result[doc_id].removed_chars == len(text) - len(result[doc_id].text)
    assert not (expected[1] or expected[50] or expected[100])
    assert all(len(expected[n]) >= 32 for n in range(2, 9)) and len(expected[51]) >= 12
    assert result[101].text == ""


def test_groups_short_lines_into_larger_chunks(spark):
    chunks = collect_chunks(spark, [(1, generate_text("menu", 1000, per_line=1))])
    assert 50 < len(chunks) < 300
    assert max(chunk.last_line - chunk.first_line for chunk in chunks) > 10


def test_removes_duplicate_short_passages_and_paragraphs_but_preserves_other_text(
    spark,
):
    passages = [
        generate_text(f"shared {width}", 60, per_line=width)
        for width in (15, 20, 30, 60)
    ]
    passages.append(generate_text("barely a paragraph", 51, per_line=51))
    single_line = generate_text("not yet a paragraph", 50, per_line=50)
    rows, expected = [], {}
    for doc_id, shared in enumerate([*passages, single_line] * 3):
        prefix = generate_text(doc_id, 5 + 7 * doc_id)
        suffix = generate_text(100 + doc_id, 30, per_line=3)
        rows.append((doc_id, f"{prefix}\n{shared}\n{suffix}"))
        is_retained = doc_id < len(passages) or shared == single_line
        expected[doc_id] = rows[-1][1] if is_retained else f"{prefix}\n{suffix}"
    deduplicated = remove_duplicate_chunks(make_documents(spark, rows))
    assert dict(deduplicated.select("doc_id", "text").collect()) == expected


def test_paragraph_chunking_can_be_disabled(spark):
    rows = [(1, generate_text("paragraph", 80, per_line=80))]
    assert collect_chunks(spark, rows, Chunking(paragraph_words=None)) == []


def test_removes_all_occurrences_when_keep_first_is_false(spark):
    df = make_documents(spark, [(1, "a\nb"), (2, "a\nb"), (3, "a\nc")])
    result = remove_duplicate_chunks(df, keep_first=False).orderBy("doc_id").collect()
    assert [row.text for row in result] == ["", "", "a\nc"]


def test_preserves_edge_case_rows_and_single_lines(spark):
    rows = [row for row in EDGE_CASE_ROWS if "same line" not in (row[1] or "")]
    rows += [(1, "lone\n\n"), (2, "lone\n\n"), (3, "a\nb"), (3, "a\nb")]
    df = with_colliding_columns(make_documents(spark, [*rows, (None, "a\nb")]))
    result = remove_duplicate_chunks(df).collect()
    assert sorted(repr(row[:2]) for row in result) == sorted(
        map(repr, [*rows, (None, "")])
    )
    assert_columns_preserved(result)
