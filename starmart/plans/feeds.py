"""Loading feeds of different types into a single lake table, partitioned by feed."""

from __future__ import annotations

from collections.abc import Sequence
from os import PathLike

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, struct, to_json

from starmart.cases import COUNT_COLUMNS, DATE, MEASURES, TEXT_COLUMNS
from starmart.functions.counts import sum_counts
from starmart.operators.aggregate import grouped_sum
from starmart.operators.reshape import unpivot_by_case
from starmart.plans.ingest import ingest
from starmart.plans.lake import INVALID_COLUMNS, split_bad_counts, cast_lake_columns
from starmart.sources.base import compact_partitions
from starmart.sources.catalog import Namespace
from starmart.spec import AreaLevel, TimeGrain

FEED = "feed"


def load_table_feed(df: DataFrame, lake: Namespace, lake_table: str, feed: str) -> None:
    """Overwrite a feed's partition with ``df``, casting dates and codes to strings and NaN to null.

    Rows with a count that is not a valid 64-bit integer are written to ``<lake_table>_rejected``.
    """
    valid_df, invalid_df = split_bad_counts(df)
    _overwrite_feed_partition(
        lake,
        lake_table,
        feed,
        cast_lake_columns(valid_df),
        _format_rejected_rows(invalid_df, _bad_count_reason(INVALID_COLUMNS)),
    )


def load_document_feed(
    source: DataFrame | str | PathLike, lake: Namespace, lake_table: str, feed: str
) -> None:
    """Overwrite a feed's partition with the records that ``ingest`` accepts from documents."""
    staging_table = f"{lake_table}_from_{feed}"
    ingest(source, lake, staging_table)
    rejected_documents = _format_rejected_rows(
        lake.read(f"{staging_table}_rejected_documents"), col("reason")
    )
    rejected_records = _format_rejected_rows(
        lake.read(f"{staging_table}_rejected_records"), _bad_count_reason("bad_counts")
    )
    _overwrite_feed_partition(
        lake,
        lake_table,
        feed,
        lake.read(staging_table),
        rejected_documents.union(rejected_records),
    )


def with_feed_contributions(
    fact_df: DataFrame,
    lake_df: DataFrame,
    level: AreaLevel,
    grain: TimeGrain,
    feeds: Sequence[str],
) -> DataFrame:
    """Add a ``from_<feed>`` column with each feed's contribution to the fact table's totals."""
    keys = [level.id_column, grain.column]
    totals_df = grouped_sum(lake_df, [level.key(), grain.period(DATE), FEED], MEASURES)
    feed_filters = {f"from_{feed}": col(FEED) == feed for feed in feeds}
    wide_df = totals_df.groupBy(*keys).agg(
        *(
            sum_counts(measure, condition).alias(f"{name}_{measure}")
            for name, condition in feed_filters.items()
            for measure in MEASURES
        )
    )
    contributions_df = unpivot_by_case(
        wide_df, keys, MEASURES, **{name: name + "_{}" for name in feed_filters}
    )
    return fact_df.join(contributions_df, [*keys, "case_id"]).select(
        *fact_df.columns, *feed_filters
    )


def _overwrite_feed_partition(
    lake: Namespace,
    lake_table: str,
    feed: str,
    valid_df: DataFrame,
    rejected_df: DataFrame,
) -> None:
    string_cols = [col(name).cast("string") for name in TEXT_COLUMNS]
    lake.create()
    lake.replace_partition(
        lake_table, valid_df.select(*string_cols, *COUNT_COLUMNS), FEED, feed
    )
    lake.replace_partition(
        f"{lake_table}_rejected", compact_partitions(rejected_df), FEED, feed
    )


def _format_rejected_rows(df: DataFrame, reason: Column) -> DataFrame:
    return df.select(reason.alias("reason"), to_json(struct("*")).alias("content"))


def _bad_count_reason(invalid_names_col: str) -> Column:
    return concat(lit("bad_count:"), invalid_names_col)
