"""Small test corpora. All texts, hosts and credentials are synthetic."""

import random

from pyspark.sql.functions import lit

COLUMNS = "doc_id bigint, text string, lang string, source string"

# Names that collide with the operators' internal and output columns.
COLLIDING_NAMES = [
    "id",
    "group",
    "count",
    "kept",
    "content",
    "digest",
    "document",
    "shard",
    "size",
    "node",
    "secrets",
    "_salt",
    "_column_0",
    "a.b",
    "host",
    "matches",
    "gone",
    "before",
    "rows",
]


def generate_text(seed, num_words, per_line=12):
    """Generate lines of random words that are almost all unique."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("ghijklmnopqrstuv", k=rng.randrange(4, 8)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + per_line]) for i in range(0, num_words, per_line)
    )


def make_documents(spark, rows):
    """Build a DataFrame from (doc_id, text, lang, source) rows. Missing trailing fields are null."""
    return spark.createDataFrame(
        [(*row, None, None)[:4] for row in rows], COLUMNS
    ).coalesce(3)


def with_colliding_columns(df):
    """Add a literal column for each colliding name, using the name as its value."""
    return df.select("*", *(lit(name).alias(name) for name in COLLIDING_NAMES))


def assert_columns_preserved(result, replaced=()):
    """Assert that the colliding columns are unchanged, except for those in ``replaced``."""
    assert result
    for name in set(COLLIDING_NAMES) - set(replaced):
        assert {row[name] for row in result} == {name}


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t\r\n",
    "one",
    "One",
    "two words",
    "  two \x0b\x0c words\n",
    "Ä ä \u00a0 x\u2003y \x1c \x00 😀😀 <|endoftext|> don't 12,5% <b>&",
    "a a a a a a a a a a a a",
    "same line\nsame line\n \n \nsame line\nsame line",
    "x" * 5000,
    generate_text("long", 30_000),
]

# One row per edge-case text, plus a duplicate row and a row with a null id.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, start=1000),
    (1006, EDGE_CASE_TEXTS[6]),
    (None, "nobody's text"),
]
