"""Incrementally ingest newly landed files into the lake, tracking processed files in a ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, sha2, when, zeroifnull
from pyspark.sql.types import StructType

from starmart.operators.joins import broadcast_if_small
from starmart.operators.ranking import deduplicate_by_key
from starmart.plans.ingest import Extras, append_to_lake, parse_records
from starmart.session import checkpoint, ensure_parallelism
from starmart.sources.batches import BATCH_COLUMN, AppendTable
from starmart.sources.catalog import Namespace
from starmart.sources.envelopes import OK
from starmart.sources.files import FILE_COLUMNS, select_document_columns

_LEDGER_SCHEMA = (
    "file_id bigint, file_name string, fetched_at timestamp_ntz, digest string, "
    "run_no int, outcome string, lake_rows bigint"
)
_MARK_BYTES = 24


def get_ledger_table(namespace: Namespace, lake_table: str) -> AppendTable:
    """Return a lake table's ledger: one row per processed file, with its run and outcome."""
    return AppendTable(
        namespace, f"{lake_table}_ledger", StructType.fromDDL(_LEDGER_SCHEMA)
    )


def ingest_new_files(
    documents: DataFrame,
    namespace: Namespace,
    lake_table: str,
    run_no: int | None = None,
    extras: Extras | None = None,
) -> int:
    """Append records from unprocessed files to the lake and return the number of files processed.

    The ledger is written last. A run that fails before then is retried under the same batch id,
    overwriting any partial output. Concurrent runs are not supported. ``run_no`` identifies the
    run in the ledger and defaults to a running count of the runs that processed at least one file.
    """
    ledger = get_ledger_table(namespace, lake_table)
    batch_id = max(ledger.batches(), default=0) + 1
    processed_files = ledger.read().filter(col(BATCH_COLUMN) < batch_id)

    # Compute a lower bound from ids and timestamps alone to avoid reading older file bodies.
    pending_files = documents.join(processed_files, "file_id", "left_anti")
    (min_fetched_at,) = pending_files.agg(F.min("fetched_at").cast("string")).first()
    if min_fetched_at is None:
        return 0
    recent_documents = select_document_columns(
        documents.filter(col("fetched_at") >= min_fetched_at)
    )
    new_files = checkpoint(_find_new_files(recent_documents, processed_files))

    duplicate_flags = broadcast_if_small(
        new_files.select("file_id", "is_repeat"), _MARK_BYTES
    )
    new_documents = ensure_parallelism(
        recent_documents.join(duplicate_flags, "file_id"), scan=recent_documents
    )
    # Referencing record_no prevents predicate pushdown past the parser. Spark would push a filter on
    # verdict alone into the join, duplicating the parser for every use of the parsed document.
    is_rejected = isnull("record_no") & (col("verdict") != OK)
    deduplicated_df = parse_records(new_documents, extras).filter(
        is_rejected | ~col("is_repeat")
    )
    append_to_lake(deduplicated_df.drop("is_repeat"), namespace, lake_table, batch_id)
    loaded_df, rejected_df = (
        namespace.read(table).filter(col(BATCH_COLUMN) == batch_id)
        for table in (lake_table, f"{lake_table}_rejected_documents")
    )
    entries = _with_outcomes(new_files, rejected_df, loaded_df)
    ledger.append(entries.withColumn("run_no", lit(run_no or batch_id)), batch_id)
    return new_files.count()


def _with_outcomes(
    files: DataFrame, rejected_df: DataFrame, loaded_df: DataFrame
) -> DataFrame:
    """Add each file's outcome (``rejected``, ``repeat`` or ``loaded``) and its lake row count."""
    outcome = (
        when(isnotnull("reason"), "rejected")
        .when(col("is_repeat"), "repeat")
        .otherwise("loaded")
    )
    return (
        files.join(rejected_df.select("file_id", "reason"), "file_id", "left")
        .join(loaded_df.groupBy("file_id").count(), "file_id", "left")
        .withColumns({"outcome": outcome, "lake_rows": zeroifnull("count")})
    )


def _find_new_files(documents: DataFrame, processed_files: DataFrame) -> DataFrame:
    """Return unprocessed files, flagging duplicates of earlier files by content hash."""
    digests = documents.select(*FILE_COLUMNS, sha2("body", 256).alias("digest"))
    new_files = checkpoint(digests.join(processed_files, "file_id", "left_anti"))
    originals = (
        deduplicate_by_key(new_files, ["digest"], ["fetched_at", "file_id"])
        .join(processed_files.filter(col("outcome") == "loaded"), "digest", "left_anti")
        .select("file_id", lit(False).alias("is_repeat"))
    )
    return new_files.join(originals, "file_id", "left").fillna({"is_repeat": True})
