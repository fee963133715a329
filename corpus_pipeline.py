"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve the input columns and update ``n_chars`` when the text changes. See each operator
for how it handles nulls, duplicate rows, empty tables and extra columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from starmart.llm.expressions import WORD_PATTERN
from starmart.llm.line_dedup import remove_duplicate_chunks
from starmart.llm.near_dedup import remove_near_duplicates
from starmart.llm.packing import pack_documents
from starmart.llm.quality_rules import evaluate_hosts, compute_quality_metrics
from starmart.llm.rows import restore_columns, stash_columns
from starmart.llm.secret_scan import redact_secrets, scan_secrets
from starmart.session import written
from starmart.sources.files import read_table_parallel


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, short, repetitive or from low-quality sources."""
    metrics = compute_quality_metrics(stash_columns(docs, text="text", source="source"))
    return restore_columns(
        evaluate_hosts(metrics.drop("text")).filter("kept"), docs, {}
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line chunks, keeping the first, and drop documents this leaves without words."""
    deduped = remove_duplicate_chunks(
        stash_columns(docs, doc_id="doc_id", text="text", before="text")
    )
    is_emptied = (size("removed_lines") > 0) & ~col("text").rlike(WORD_PATTERN)
    return _with_updated_text(deduped.filter(~is_emptied), docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of near-duplicates."""
    return remove_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets, except for widely copied example values. No documents are dropped."""
    stashed = stash_columns(
        docs, doc_id="doc_id", text="text", source="source", before="text"
    )
    return _with_updated_text(redact_secrets(scan_secrets(stashed)), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result to shared storage."""
    docs = read_table_parallel(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs


def _with_updated_text(updated: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore the columns of ``docs`` with the new ``text``, updating ``n_chars`` where it changed."""
    overrides = {"text": col("text")}
    if "n_chars" in docs.columns:
        old_length = updated[updated.columns[docs.columns.index("n_chars")]]
        new_length = length("text").cast(docs.schema["n_chars"].dataType)
        overrides["n_chars"] = when(col("text") != col("before"), new_length).otherwise(
            old_length
        )
    return restore_columns(updated, docs, overrides)
