"""Test secret scanning against a Python regex reference. All credentials are fake."""

import random
import re

from starmart.llm.secret_scan import redact_secrets, scan_secrets
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents,
    with_colliding_columns,
)

ASSIGN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    "assign": (ASSIGN, 2, 8),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}

HEX = "0123456789abcdef" * 2
ACCESS_KEY = "AKIA" + "MADEUP0123456789"
OPAQUE_TOKEN = "mAd3uP9xQ2rT7vB1nK8zL4wY"


def reference_spans(text):
    spans = [
        (match.start(), order, kind, match.start(group), match.end())
        for order, (kind, (pattern, group, min_length)) in enumerate(PATTERNS.items())
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans)


def test_spans_and_redaction_match_python_reference(spark):
    rng = random.Random(4)
    fragments = [
        "token",
        "API_key",
        "paſſword",
        "secret",
        ": ",
        "=",
        '"',
        " ",
        "\n",
        "😀",
        "\ufeff",
    ]
    fragments += [
        "abc",
        "hunter22",
        HEX,
        HEX[:31],
        ACCESS_KEY,
        ACCESS_KEY[:15],
        "token=",
        "Passwd' : '",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(400)]
    texts += ["token: secret: abcdefghij", f"é {HEX} " * 3000]
    docs_df = with_colliding_columns(
        make_documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    )
    scanned_df = scan_secrets(docs_df.withColumn("original", docs_df.text))
    result = redact_secrets(scanned_df, mask="§").collect()
    assert len(result) == len(texts) + len(EDGE_CASE_ROWS)
    for row in result:
        text = row.original or ""
        assert [s[:5] for s in row.secrets if s.kind != "opaque"] == reference_spans(
            text
        )
        secret_positions = {i for s in row.secrets for i in range(s.value_start, s.end)}
        masked = "".join(
            "§" if i in secret_positions else char for i, char in enumerate(text)
        )
        assert row.text == (row.original and re.sub("§+", "§", masked))
    assert_columns_preserved(result, replaced=["secrets"])


def test_owner_count_distinguishes_example_keys_from_live_keys(spark, either_join):
    rows = [(n, f"see {ACCESS_KEY}", None, f"owner{n % 7}") for n in range(300)]
    rows += [(n, f"key {HEX}", None, "owner1") for n in range(300, 320)]
    rows += [
        (n, f"blob {OPAQUE_TOKEN[::-1]}", None, f"owner{n}") for n in range(320, 330)
    ]
    rows += [
        (400, "password=aaaaaaaa"),
        (401, "src/main/java/Version2/SomeLongClassName"),
    ]
    rows += [(None, f"Bearer {OPAQUE_TOKEN}")] * 2
    result = redact_secrets(scan_secrets(make_documents(spark, rows))).collect()
    actual = {
        (
            row.text,
            *((s.kind, s.verdict, s.owners, s.repositories) for s in row.secrets),
        )
        for row in result
    }
    assert len(result) == len(rows)
    assert actual == {
        (f"see {ACCESS_KEY}", ("access", "example", 7, 300)),
        ("key [REDACTED]", ("hex", "live", 1, 20)),
        (f"blob {OPAQUE_TOKEN[::-1]}",),
        ("password=[REDACTED]", ("assign", "weak", 1, 1)),
        ("src/main/java/Version2/SomeLongClassName",),
        ("Bearer [REDACTED]", ("opaque", "live", 1, 1)),
    }
