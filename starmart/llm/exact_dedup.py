"""Exact deduplication: group by a 128-bit hash, then compare content to rule out collisions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, regexp_replace

from starmart.llm.expressions import Digest, hash_128, null_to_empty
from starmart.llm.rows import restore_columns, stash_columns
from starmart.operators.joins import join_skewed_groups
from starmart.session import checkpoint


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of ASCII whitespace with a single space. Null is treated as empty."""
    # The pattern skips single spaces, which are the common case and need no replacement.
    return regexp_replace(null_to_empty(text), r"\s(?:\s+|(?<! ))", " ")


def mark_exact_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    digest: Digest = hash_128,
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept``, marking the smallest ID per text as kept.

    Full texts are compared byte for byte, so normalise them first if needed. Null text equals the
    empty string, and null IDs sort last. Rows tied on the smallest ID, such as duplicate rows, are
    all counted and all kept. Empty input returns no rows. Input columns are preserved unless an
    output column of the same name overwrites them.
    """
    df = stash_columns(documents, place=id_column, content=text_column)
    df = df.withColumn("content", null_to_empty("content"))
    joined_df = join_first_occurrences(
        df.withColumn("digest", digest(col("content"))), "left"
    )
    keep_id = coalesce("first_place", "place")
    output_cols = {
        "keep_id": keep_id,
        "group_size": coalesce("copies", lit(1)),
        "kept": keep_id.eqNullSafe(col("place")),
    }
    return restore_columns(joined_df, documents, output_cols)


def join_first_occurrences(
    hashed_df: DataFrame,
    how: str,
    with_content: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Join (digest, place) rows to their duplicate group's first occurrence and size.

    Adds ``first_place`` (the minimum ``place``) and ``copies`` (the row count) for rows with
    identical content. ``with_content`` supplies the ``content`` column if it is missing. Rows with
    a unique hash have no join match and need no content comparison. Partial aggregation shuffles
    each distinct content once per task, so heavily duplicated content cannot overload a partition.
    """
    first_place = F.min("place").alias("first_place")
    copies = count("*").alias("copies")
    duplicate_hashes_df = checkpoint(
        hashed_df.groupBy("digest").agg(copies).filter("copies > 1")
    )
    salting = {"size": "copies", "spread_by": "place"}
    candidates_df = with_content(
        join_skewed_groups(
            hashed_df,
            duplicate_hashes_df,
            ["digest"],
            "left_semi",
            group_bytes=24,
            **salting
        )
    )
    groups_df = checkpoint(
        candidates_df.groupBy("digest", "content").agg(first_place, copies)
    )
    if groups_df.count() > duplicate_hashes_df.count():
        # There is a hash collision, so the join key must include the content.
        content_df = candidates_df if how == "inner" else with_content(hashed_df)
        return join_skewed_groups(
            content_df, groups_df, ["digest", "content"], how, **salting
        )
    return join_skewed_groups(
        hashed_df, groups_df.drop("content"), ["digest"], how, group_bytes=48, **salting
    )
