"""File-based sources: Parquet tables and raw documents in landing folders."""

import re
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    input_file_name,
    lit,
    timestamp_millis,
    try_validate_utf8,
    when,
    xxhash64,
    zeroifnull,
)

from starmart.sources.base import Source

# File metadata columns of a landed document.
FILE_COLUMNS = ("file_id", "file_name", "fetched_at")

# Optional column that records why a landed file was skipped.
SKIP_REASON = "unread_because"

# File names that Spark ignores when listing a folder.
_HIDDEN_NAME_PATTERN = re.compile(r"\..*|_[^=]*|.*\._COPYING_", re.DOTALL)
_MIN_SPLIT_BYTES = 4 << 20
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class ParquetFolder(Source):
    """A folder that holds each table as a Parquet file or folder named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark)
        self.folder = folder

    def read(self, table: str) -> DataFrame:
        return read_table(self.spark, self.folder, table)


def table_path(folder: str, table: str) -> str:
    """Return the path of a table in a Parquet folder."""
    return f"{str(folder).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one table from a Parquet folder."""
    return spark.read.parquet(table_path(folder, table))


def read_tables(spark: SparkSession, folder: str, *tables: str) -> list[DataFrame]:
    """Read several tables from a Parquet folder."""
    return [read_table(spark, folder, table) for table in tables]


def count_files_and_bytes(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the file count and total size in bytes at a path, without reading file contents."""
    return (
        _read_binary_files(spark, path)
        .agg(count("*"), zeroifnull(F.sum("length")))
        .first()
    )


def read_table_parallel(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table for CPU-heavy work, repartitioning across all cores if too small to split."""
    df = read_table(spark, folder, table)
    parallelism = spark.sparkContext.defaultParallelism
    _, size_bytes = count_files_and_bytes(spark, table_path(folder, table))
    return (
        df.repartition(parallelism)
        if size_bytes < parallelism * _MIN_SPLIT_BYTES
        else df
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read a landing folder, one document per file, as (file_id, file_name, fetched_at, body).

    The body is null for files that are not valid UTF-8. It is also null for files reported by
    ``list_skipped_documents``, whose skip reason is given in an additional column.
    """
    files = _read_binary_files(spark, folder)
    return _as_documents(files).unionByName(
        _build_skipped_documents(files, folder), allowMissingColumns=True
    )


def stream_documents(
    spark: SparkSession, folder: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream documents from a landing folder, excluding those in ``list_skipped_documents``."""
    files = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch)
        .load(str(folder))
    )
    return _as_documents(files)


def list_skipped_documents(spark: SparkSession, folder: str) -> DataFrame:
    """List the landed files that Spark skips, so that they can be quarantined.

    The skip reason is ``empty_file``, or ``hidden_name`` if the name of the file or a parent
    folder starts with a dot or an underscore, as is typical of incomplete uploads.
    """
    return _build_skipped_documents(_read_binary_files(spark, folder), folder)


def select_document_columns(documents: DataFrame) -> DataFrame:
    """Select the file metadata, the body and, if present, the skip reason."""
    return documents.select(
        *FILE_COLUMNS, "body", *({SKIP_REASON} & set(documents.columns))
    )


def _read_binary_files(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(folder))
    )


def _as_documents(files: DataFrame, *extra_columns: str) -> DataFrame:
    return files.select(
        xxhash64("path", "modificationTime").alias("file_id"),
        col("path").alias("file_name"),
        col("modificationTime").cast("timestamp_ntz").alias("fetched_at"),
        try_validate_utf8(col("content").cast("string")).alias("body"),
        *extra_columns,
    )


def _build_skipped_documents(files: DataFrame, folder: str) -> DataFrame:
    spark = files.sparkSession
    metadata_by_path = {
        status.getPath().toString(): (status.getModificationTime(), status.getLen())
        for status in _iter_skipped_files(files, folder)
    }
    rows = [(path, *metadata) for path, metadata in metadata_by_path.items()]
    skipped_df = spark.createDataFrame(
        rows, "path string, millis bigint, length bigint"
    ).coalesce(1)
    derived_columns = {
        "modificationTime": timestamp_millis("millis"),
        "content": lit(None),
        SKIP_REASON: when(col("length") == 0, "empty_file").otherwise("hidden_name"),
    }
    return _as_documents(skipped_df.withColumns(derived_columns), SKIP_REASON)


def _iter_skipped_files(files: DataFrame, folder: str) -> Iterator[JavaObject]:
    """Yield the Hadoop FileStatus of each file a scan skips. All other paths stay in the JVM."""
    spark = files.sparkSession
    jvm = spark._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(str(folder)).getFileSystem(spark._jsc.hadoopConfiguration())

    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files._jdf.inputFiles()
    )
    paths_ds = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    skipped_df = DataFrame(paths_ds.toDF(), spark).subtract(
        files.select(input_file_name())
    )
    for (uri,) in skipped_df.toLocalIterator():
        yield fs.getFileStatus(hadoop_path(jvm.java.net.URI(uri)))

    parent_glob, hidden = str(folder).rstrip("/"), []
    while fs.globStatus(hadoop_path(f"{parent_glob}/*")):
        matches = (
            fs.globStatus(hadoop_path(f"{parent_glob}/{{[._]*,*._COPYING_}}")) or []
        )
        hidden += [
            match
            for match in matches
            if _HIDDEN_NAME_PATTERN.fullmatch(match.getPath().getName())
        ]
        parent_glob += "/*"
    while hidden:
        status = hidden.pop()
        if status.isDirectory():
            hidden += fs.listStatus(status.getPath())
        else:
            yield status
