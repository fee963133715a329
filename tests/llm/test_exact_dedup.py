"""Tests for exact deduplication against a dictionary-based reference implementation."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import length

from starmart.errors import InputError
from starmart.llm.exact_dedup import collapse_whitespace, mark_exact_duplicates
from starmart.llm.expressions import hash_128
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents,
    with_colliding_columns,
)

ROWS = [
    *EDGE_CASE_ROWS,
    (None, "one"),
    *((n, "flood") for n in range(300, 0, -1)),
    (-5, "floom"),
]


@pytest.mark.parametrize("digest", [hash_128, length], ids=["sound", "colliding"])
def test_groups_byte_identical_texts(spark, either_join, digest):
    ids_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_text[text or ""].append(doc_id)
    expected = Counter()
    for ids in ids_by_text.values():
        keep_id = min(set(ids) - {None}, default=None)
        expected.update(
            (doc_id, keep_id, len(ids), doc_id == keep_id) for doc_id in ids
        )

    df = with_colliding_columns(make_documents(spark, ROWS))
    result = mark_exact_duplicates(df, digest=digest).collect()
    assert (
        Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in result) == expected
    )
    assert_columns_preserved(result, replaced=["kept"])


def test_collapses_only_ascii_whitespace(spark):
    df = make_documents(spark, [*EDGE_CASE_ROWS, (1, "a\tb \nc\n d  e ")])
    for text, collapsed in df.select("text", collapse_whitespace("text")).collect():
        assert collapsed == re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(InputError, match="body"):
        mark_exact_duplicates(make_documents(spark, []), text_column="body")
