"""Queries that run each corpus operator on the full ``documents`` table in a folder.

The operators return texts, spans and token ids. These queries summarize them as counts and digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from starmart.llm import byte_bpe
from starmart.llm.exact_dedup import collapse_whitespace, mark_exact_duplicates
from starmart.llm.language import identify_languages, train_language_model
from starmart.llm.licenses import scan_licenses
from starmart.llm.line_dedup import remove_duplicate_chunks
from starmart.llm.near_dedup import mark_near_duplicates
from starmart.llm.packing import pack_documents
from starmart.llm.quality_rules import evaluate_hosts, compute_quality_metrics
from starmart.llm.secret_scan import BASE_DETECTORS, scan_secrets
from starmart.llm.sharding import assign_shards
from starmart.llm.tasks import encode_utf8
from starmart.sources.files import read_table_parallel


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each document's license, if any, and the lines that match a license template."""
    return scan_licenses(_read_documents(spark, folder)).drop("text")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Train a language classifier on two thirds of the documents and label all of them by span."""
    documents = _read_documents(spark, folder, "lang")
    held_out = (crc32(encode_utf8(col("doc_id").cast("string"))) % 3 == 1).alias(
        "held_out"
    )
    model = train_language_model(documents.filter(~held_out))
    predictions = identify_languages(documents, model)
    return predictions.select("doc_id", held_out, "lang_pred", "score", "spans")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, co-locating identical texts."""
    return assign_shards(_read_documents(spark, folder), shards=8).select(
        "doc_id",
        (octet_length(encode_utf8("text")).cast("long") + 1).alias("size"),
        crc32(encode_utf8("text")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every text with byte-level BPE, and return digests of both outputs."""
    rank_file = byte_bpe.resolve_tokenizer_path("byte_bpe_50k.tiktoken")
    vocabulary = byte_bpe.ByteBpe(byte_bpe.read_ranks(rank_file))
    return byte_bpe.round_trip_documents(
        _read_documents(spark, folder), vocabulary
    ).select(
        "doc_id",
        (octet_length("ids") / byte_bpe.TOKEN_ID.itemsize)
        .cast("long")
        .alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def texts_without_repeated_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Return every text without the chunks of lines that occur earlier in the corpus."""
    return remove_duplicate_chunks(_read_documents(spark, folder))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicates (five-word shingles, Jaccard >= 75%) and keep one per cluster."""
    return mark_near_duplicates(_read_documents(spark, folder))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates after collapsing whitespace, and keep one document per group."""
    normalized_df = _read_documents(spark, folder).withColumn(
        "text", collapse_whitespace("text")
    )
    marked_df = mark_exact_duplicates(
        normalized_df.withColumn("text_sha256", sha2("text", 256))
    )
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Locate each document's secrets and count them by kind and verdict (live, weak or example)."""
    kinds = [detector.kind for detector in BASE_DETECTORS]

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def count_secrets(field: str, value: str) -> Column:
        return size(filter_secrets(field, value)).cast("long").alias(f"n_{value}")

    def format_spans(secrets: Column) -> Column:
        spans = transform(secrets, lambda s: concat_ws(":", s.kind, s.start, s.end))
        return concat_ws(",", spans)

    return scan_secrets(_read_documents(spark, folder, "source")).select(
        "doc_id",
        *(count_secrets("kind", kind) for kind in kinds),
        sha2(format_spans(filter_secrets("kind", *kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        *(count_secrets("verdict", verdict) for verdict in ("live", "weak", "example")),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the document-level and host-level quality checks to every document."""
    metrics_df = compute_quality_metrics(_read_documents(spark, folder, "source"))
    return evaluate_hosts(metrics_df.drop("text")).drop("source")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize all documents and assign each piece a position in a 2,048-token sequence."""
    return pack_documents(_read_documents(spark, folder))


def _read_documents(spark: SparkSession, folder: str, *more_columns: str) -> DataFrame:
    return read_table_parallel(spark, folder, "documents").select(
        "doc_id", "text", *more_columns
    )
