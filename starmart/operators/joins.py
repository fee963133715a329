"""Skew-tolerant equi-joins. A side is broadcast only when its size is known."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from starmart.functions.text import quoted
from starmart.session import get_bucket_count, checkpoint

BROADCAST_BYTES_SETTING = "spark.starmart.broadcast.maxBytes"

_DEFAULT_BROADCAST_BYTES = 32 << 20
_MAX_FILTER_KEYS = 100
_MAX_HOT_KEYS = 10_000
_ROWS_PER_SALT = 100
# Salts are hash-partitioned, so an even distribution needs several salts per task.
_SALTS_PER_TASK = 4
# The Bloom filter is broadcast as one 64-bit word per row; each key sets four bits in one word.
_KEYS_PER_WORD, _WORD_ROW_BYTES = 6, 32


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named keys using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Join group aggregates onto each row, avoiding a window that runs each group in one task.

    Adaptive query execution splits a skewed key only if both sides of the join come directly from
    a shuffle. Checkpointing ensures this for the aggregated side.
    """
    return join_null_safe(rows, checkpoint(rows.groupBy(*keys).agg(*aggregates)), keys)


def fits_broadcast(rows: DataFrame, row_bytes: Column | int) -> bool:
    """Measure stored rows against ``spark.starmart.broadcast.maxBytes``, 32 MB by default."""
    max_bytes = _get_broadcast_limit(rows.sparkSession)
    return (rows.agg(F.sum(lit(row_bytes))).first()[0] or 0) <= max_bytes


def broadcast_if_small(rows: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Checkpoint one side of a join and add a broadcast hint if it fits the broadcast limit."""
    rows = checkpoint(rows)
    return broadcast(rows) if fits_broadcast(rows, row_bytes) else rows


def filter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep the rows whose key appears in the single-column ``keys_df``.

    Small key sets use an ``isin`` filter instead of a semi join, which enables data skipping.
    """
    keys_df, (key_col,) = checkpoint(keys_df), keys_df.columns
    key_values = [key for (key,) in keys_df.take(_MAX_FILTER_KEYS + 1)]
    if len(key_values) <= _MAX_FILTER_KEYS:
        return rows.filter(col(key_col).isin(key_values))
    return rows.join(keys_df, key_col, "left_semi")


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows, without a shuffle, into possible matches in ``keys_df`` and definite non-matches.

    The Bloom filter is capped at ``spark.starmart.broadcast.maxBytes``. Its false positive rate is
    about 2% and rises once the cap is reached. Rows with equal keys, including nulls, always end
    up in the same output.
    """
    keys_df, key_hash = checkpoint(keys_df), xxhash64(*map(quoted, keys_df.columns))
    max_words = _get_broadcast_limit(rows.sparkSession) // _WORD_ROW_BYTES
    word_index, mask = _bloom_word_and_mask(
        key_hash, max(min(keys_df.count() // _KEYS_PER_WORD, max_words), 1)
    )
    coalesced_df = keys_df.coalesce(rows.sparkSession.sparkContext.defaultParallelism)
    bloom_df = checkpoint(
        coalesced_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    probed_df = rows.join(broadcast(bloom_df), word_index == col("_word"), "left")
    might_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed_df.filter(might_match).drop(*bloom_df.columns), probed_df.filter(
        ~might_match
    ).drop(*bloom_df.columns)


def join_skewed_groups(
    rows: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    size: str,
    spread_by: Column | str,
    group_bytes: Column | int | None = None,
) -> DataFrame:
    """Join rows to their materialised groups, salting hot keys to handle skew.

    ``size`` names the row count column of ``groups``. Rows of the 10,000 largest groups are salted
    by ``spread_by``, and the group row is replicated for each salt; any other group holds under
    0.01% of the rows. Hot groups are identified by the first join key. If the rows are expensive
    to shuffle, pass ``group_bytes`` to broadcast ``groups`` when it is small enough.
    """
    if group_bytes is not None and fits_broadcast(groups, group_bytes):
        return rows.join(broadcast(groups), list(keys), how)
    salt_count = _salt_counts(groups, keys[0], size)
    salted_rows = rows.withColumn("_salt", pmod(xxhash64(spread_by), salt_count))
    replicated_groups = groups.withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    )
    return salted_rows.join(replicated_groups, [*keys, "_salt"], how).drop("_salt")


def _get_broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)))


def _bloom_word_and_mask(key_hash: Column, word_count: int) -> tuple[Column, Column]:
    """Return a key's word index (from the high 40 hash bits) and four-bit mask (from the low 24)."""
    positions = (
        shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in (0, 6, 12, 18)
    )
    masks = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in positions
    )
    return pmod(shiftright(key_hash, 24), lit(word_count)), reduce(
        lambda acc, mask: acc.bitwiseOR(mask), masks
    )


def _salt_counts(groups: DataFrame, key: str, size: str) -> Column:
    """Return the number of salts for each key: a power of two, and 1 for all but hot keys."""
    hot_keys = (
        groups.filter(col(size) > _ROWS_PER_SALT).orderBy(desc(size)).select(key, size)
    )
    target_salts = _SALTS_PER_TASK * get_bucket_count(groups.sparkSession)
    keys_by_salt_count = defaultdict(list)
    for value, row_count in hot_keys.take(_MAX_HOT_KEYS):
        keys_by_salt_count[
            1 << int(min(row_count // _ROWS_PER_SALT, target_salts)).bit_length()
        ].append(value)
    count_exprs = (
        when(col(key).isin(values), count)
        for count, values in keys_by_salt_count.items()
    )
    return coalesce(*count_exprs, lit(1))
