"""Near-duplicate detection using MinHash LSH, with sequential Bayesian verification.

1. Compute a signature per text in one pass, and collapse exact duplicates by 128-bit digest.
2. Treat texts that share an LSH bucket as candidate pairs. Compare their signatures batch by batch,
   and prune a pair as soon as its posterior probability of reaching the threshold is negligible.
3. Group the remaining pairs into connected components. Fetch only those texts, once each, and
   verify the candidate pairs on their full shingle sets.
4. The connected components of the verified links are the near-duplicate clusters.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
)

from starmart.llm.expressions import hash_128
from starmart.llm.linking import link_within_groups
from starmart.llm.minhash import MinHash
from starmart.llm.rows import (
    DOCUMENT_KEY_BYTES,
    document_key,
    restore_columns,
    stash_columns,
)
from starmart.llm.tasks import map_values, encode_utf8
from starmart.operators.graph import connected_components
from starmart.operators.joins import broadcast_if_small, join_skewed_groups
from starmart.session import SMALL_ARROW_BATCHES, checkpoint, defaulting

# A block holds fewer texts when their average size exceeds this.
_TYPICAL_TEXT_BYTES = 8192


def mark_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    minhash: MinHash = MinHash(),
    block_rows: int = 128,
) -> DataFrame:
    """Cluster near-duplicates and return (doc_id, n_shingles, component_id, kept) for every row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Words
    are split on ASCII whitespace, and only A to Z are lowercased. A task compares about twice
    ``block_rows`` texts at a time, or twice as many signatures; this does not affect the results.

    A null, empty or blank text has no shingles and no links, and is kept. Texts are never
    truncated, and the similarity threshold is inclusive. Null ids sort last, and ties on id are
    broken by a hash of the text. Duplicate rows get identical results. Empty input returns no
    rows, and other columns are ignored.
    """
    keyed_df = _with_document_key(documents, id_column, text_column)
    return _with_canonical_documents(keyed_df, minhash, block_rows).select(
        col("document.id").alias("doc_id"),
        "n_shingles",
        col("keeper.id").alias("component_id"),
        (col("document") == col("keeper")).alias("kept"),
    )


def remove_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    minhash: MinHash = MinHash(),
    block_rows: int = 128,
) -> DataFrame:
    """Return the documents that ``mark_near_duplicates`` keeps, with all their columns.

    Rows with the same id and text are deduplicated to a single row.
    """
    keyed_df = _with_document_key(documents, id_column, text_column)
    duplicates = checkpoint(
        _with_canonical_documents(keyed_df, minhash, block_rows)
        .groupBy("document", (col("document") == col("keeper")).alias("kept"))
        .count()
        .filter("NOT kept OR count > 1")
    )
    duplicate_keys = broadcast_if_small(
        duplicates.select("document"), DOCUMENT_KEY_BYTES
    )
    deduped_df = keyed_df.join(duplicate_keys, "document", "left_anti")
    if not (canonical_duplicates := duplicates.filter("kept")).isEmpty():
        deduped_df = deduped_df.union(
            keyed_df.join(canonical_duplicates, "document", "left_semi").dropDuplicates(
                ["document"]
            )
        )
    return restore_columns(deduped_df, documents, {})


def _with_document_key(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    df = stash_columns(documents, id=id_column, text=text_column).withColumn(
        "text", encode_utf8("text")
    )
    return df.withColumn("document", document_key(hash_128))


def _with_canonical_documents(
    keyed_df: DataFrame, minhash: MinHash, block_rows: int
) -> DataFrame:
    """Return (document, n_shingles, keeper) per row; ``keeper`` is its cluster's minimum key."""
    texts = keyed_df.select("document", "text")
    with defaulting(keyed_df.sparkSession, SMALL_ARROW_BATCHES):
        sketches = checkpoint(_compute_sketches(texts, minhash))
    sketches = sketches.withColumn("digest", col("document.text_hash"))
    # Create one node per distinct text, represented by its minimum document key.
    nodes = checkpoint(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("document").alias("document"),
            count("*").alias("size"),
            *(
                any_value(name).alias(name)
                for name in ("n_bytes", "buckets", "signature")
            ),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    bands = nodes.select(
        explode("buckets").alias("group"), "node", lit(1).alias("weight")
    )
    candidate_links = link_within_groups(
        bands, nodes.select("node", "signature"), minhash.signature_test, 2 * block_rows
    )
    candidate_nodes = checkpoint(
        connected_components(candidate_links).join(
            nodes.select("node", "document", "n_bytes"), "node"
        )
    )
    verified_links = _verify_candidate_links(
        candidate_nodes, texts, minhash, block_rows
    )
    canonical_df = checkpoint(
        nodes.join(
            _min_document_per_component(verified_links, candidate_nodes), "node", "left"
        )
        .filter("size > 1 OR keeper IS NOT NULL")
        .select("digest", "size", coalesce("keeper", "document").alias("keeper"))
    )
    shingle_counts = sketches.select("digest", "document", "n_shingles")
    joined_df = join_skewed_groups(
        shingle_counts,
        canonical_df,
        ["digest"],
        "left",
        size="size",
        spread_by="document",
    )
    return joined_df.select(
        "document", "n_shingles", coalesce("keeper", "document").alias("keeper")
    )


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> Iterator[tuple]:
        for text in batch.to_pylist():
            hashes = minhash.shingle_hashes(text)
            minima = minhash.minima(hashes)
            signature = minhash.signature(minima).tobytes()
            yield len(text), len(hashes), minhash.buckets(minima), signature

    output_schema = (
        "n_bytes long, n_shingles long, buckets array<long>, signature binary"
    )
    return map_values(texts, sketch_batch, output_schema)


def _verify_candidate_links(
    candidate_nodes: DataFrame, texts: DataFrame, minhash: MinHash, block_rows: int
) -> DataFrame:
    weight = greatest("n_bytes", lit(_TYPICAL_TEXT_BYTES)).alias("weight")
    members = candidate_nodes.select(col("component").alias("group"), "node", weight)
    node_lookup = broadcast_if_small(
        candidate_nodes.select("document", "node"), DOCUMENT_KEY_BYTES
    )
    node_texts = texts.join(node_lookup, "document").select("node", "text").distinct()
    return link_within_groups(
        members, node_texts, minhash.text_test, block_rows * _TYPICAL_TEXT_BYTES
    )


def _min_document_per_component(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return (node, keeper) per linked node; ``keeper`` is its component's minimum document key."""
    labels = checkpoint(
        connected_components(links).join(nodes.select("node", "document"), "node")
    )
    min_document = F.min("document").alias("keeper")
    size = count("*").alias("size")
    components = checkpoint(labels.groupBy("component").agg(min_document, size))
    joined_df = join_skewed_groups(
        labels, components, ["component"], size="size", spread_by="node"
    )
    return joined_df.select("node", "keeper")
