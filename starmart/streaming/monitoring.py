"""Bulletins, incidence alerts and reporting gaps, based on row timestamps, not wall-clock time."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    floor,
    lead,
    lit,
    posexplode,
    unix_date,
)

from starmart.cases import DISTRICT, NEW_CASES, PROVINCE
from starmart.functions.counts import incidence, meets_incidence_threshold, sum_counts
from starmart.functions.dates import DAYS_PER_WEEK, week_start
from starmart.operators.aggregate import drop_null_rows
from starmart.operators.joins import filter_by_keys
from starmart.operators.reshape import stack
from starmart.plans.reports import (
    REPORT_DATE,
    filter_valid_reports,
    get_populated_districts,
)
from starmart.session import checkpoint
from starmart.sources.base import compact_partitions
from starmart.sources.batches import BATCH_COLUMN, AppendTable, KeyedTable
from starmart.sources.catalog import Namespace
from starmart.streaming.job import StreamJob


def bulletin_job(
    reports: DataFrame, namespace: Namespace, grace_days: int = 3
) -> StreamJob:
    """Maintain ``weekly_bulletins`` per province and append late rows to ``late_reports``.

    A bulletin closes ``grace_days`` after its week ends. Lateness uses each row's ``received_at``.
    """
    deadline = date_add("week_start", DAYS_PER_WEEK + grace_days)
    flagged_df = (
        filter_valid_reports(reports, PROVINCE)
        .withColumn("week_start", week_start(REPORT_DATE))
        .withColumn("is_late", col("received_at").cast("date") >= deadline)
    )
    keys = ["province_id", "week_start"]
    is_late = col("is_late")

    def aggregate_weekly(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(*keys).agg(
            count_if(~is_late).alias("timely_rows"),
            sum_counts(NEW_CASES, where=~is_late).alias("timely_cases"),
            count_if(is_late).alias("late_rows"),
            sum_counts(NEW_CASES, where=is_late).alias("late_cases"),
        )

    bulletins = KeyedTable(
        namespace, "weekly_bulletins", aggregate_weekly(flagged_df).schema, keys
    )
    late_reports = AppendTable(namespace, "late_reports", reports.schema)

    def store_batch(batch_df: DataFrame, batch_id: int) -> None:
        late_reports.append(compact_partitions(batch_df.filter(is_late)), batch_id)
        bulletins.add(aggregate_weekly(batch_df), batch_id)

    return StreamJob(flagged_df, store_batch, bulletins.read)


def alert_job(
    reports: DataFrame, register: DataFrame, namespace: Namespace, threshold: int = 200
) -> StreamJob:
    """Maintain ``incidence_alerts``: seven-day windows that reach ``threshold`` cases per 100,000.

    The state store holds every window's sum, so a batch re-evaluates only the windows it affects.
    A window that is below the threshold only because of negative counts may have had an alert, so
    a delete is issued for it. This avoids having to read the stored alerts.
    """
    window_sums_df = _seven_day_sums(filter_valid_reports(reports, DISTRICT))
    keys = ["district_id", "window_end"]
    cases = col("cases")
    population = col("population")

    def get_alert_candidates(batch_df: DataFrame) -> DataFrame:
        return (
            batch_df.join(get_populated_districts(register), "district_id")
            .select("*", posexplode("sums").alias("day_no", "cases"))
            .filter(
                meets_incidence_threshold(
                    cases - col("corrections"), population, threshold
                )
            )
            .withColumn("window_end", date_add("week_start", "day_no"))
            .withColumn("per_100k", incidence(cases, population))
        )

    schema = (
        get_alert_candidates(window_sums_df).select(*keys, cases, "per_100k").schema
    )
    alerts = KeyedTable(namespace, "incidence_alerts", schema, keys)

    def store_batch(batch_df: DataFrame, batch_id: int) -> None:
        # State is committed only if the batch is fully consumed, which a join does not guarantee.
        changes_df = get_alert_candidates(checkpoint(batch_df))
        alerts.upsert(
            changes_df,
            batch_id,
            delete=~meets_incidence_threshold(cases, population, threshold),
        )

    return StreamJob(window_sums_df, store_batch, alerts.read)


def silence_job(
    reports: DataFrame, namespace: Namespace, longer_than_days: int = DAYS_PER_WEEK
) -> StreamJob:
    """Maintain ``silences``: each district's closed and ongoing reporting gaps.

    It is a view over ``spells``, which groups arrivals into sessions with no gap exceeding
    ``longer_than_days``. An out-of-order row extends a session, merges two, or starts one inside a
    gap. A batch recomputes only its own districts and those whose session times out as it advances
    ``feed_clock``.
    """
    if longer_than_days < 1:
        raise ValueError("A silence lasts at least a day")
    max_gap = lit(timedelta(days=longer_than_days))
    arrivals_df = drop_null_rows(reports, DISTRICT.code).select(
        DISTRICT.key(), "received_at"
    )
    received_at = col("received_at")
    last_heard = col("last_heard")
    time_columns = [
        received_at.alias(name) for name in ("first_heard", "last_heard", "resumed_at")
    ]
    schema = arrivals_df.select(
        "district_id", *time_columns, lit(True).alias("falls_silent")
    ).schema
    sessions = KeyedTable(namespace, "spells", schema, ["district_id", "last_heard"])
    feed_clock = AppendTable(
        namespace, "feed_clock", arrivals_df.select(received_at).schema
    )
    namespace.declare_view(
        "silences",
        f"SELECT district_id, last_heard, resumed_at FROM {namespace.qualified(sessions.name)} "
        "WHERE falls_silent",
    )

    def get_max_timestamp(df: DataFrame) -> Column:
        (timestamp_str,) = df.agg(F.max(received_at).cast("string")).first()
        return lit(timestamp_str).cast(schema["last_heard"].dataType)

    def store_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A time bucket is too short to contain a gap, so only its first and last arrivals matter.
        time_bucket = floor(unix_date(received_at.cast("date")) / longer_than_days)
        intervals_df = checkpoint(
            batch_df.groupBy("district_id", time_bucket.alias("slot"))
            .agg(
                F.min(received_at).alias("first_heard"),
                F.max(received_at).alias("last_heard"),
            )
            .drop("slot")
        )
        clock_df = (
            feed_clock.read()
            .filter(col(BATCH_COLUMN) == batch_id - 1)
            .select(received_at)
        )
        previous_ts = get_max_timestamp(clock_df)
        current_ts = get_max_timestamp(clock_df.union(intervals_df.select(last_heard)))
        stored_df = sessions.before(batch_id)
        expiring_df = stored_df.filter(
            (last_heard >= previous_ts - max_gap) & (last_heard < current_ts - max_gap)
        )
        affected_districts_df = intervals_df.select("district_id").union(
            expiring_df.filter(~col("falls_silent")).select("district_id")
        )
        existing_df = checkpoint(
            filter_by_keys(stored_df, affected_districts_df.distinct())
        )
        merged_df = _merge_intervals(
            intervals_df.union(existing_df.select(intervals_df.columns)), max_gap
        )
        precedes_gap = coalesce("resumed_at", current_ts) > last_heard + max_gap
        sessions.sync(
            existing_df, merged_df.withColumn("falls_silent", precedes_gap), batch_id
        )
        feed_clock.append(
            batch_df.sparkSession.range(1).select(current_ts.alias("received_at")),
            batch_id,
        )

    return StreamJob(arrivals_df, store_batch, lambda: namespace.read("silences"))


def _seven_day_sums(df: DataFrame) -> DataFrame:
    """Compute, per district and week, the rolling seven-day ``sums`` ending on each day.

    Each row contributes to windows that end in its own week and the next. Keying by week takes two
    updates per row and one seventh of the state needed to key by window.
    """
    week_offsets = [{"weeks_on": 0}, {"weeks_on": 1}]
    sums = [
        sum_counts(NEW_CASES, col("day_no").between(end - DAYS_PER_WEEK + 1, end))
        for end in range(DAYS_PER_WEEK)
    ]
    corrections = sum_counts(NEW_CASES, where=col(NEW_CASES) < 0)
    return (
        stack(df, ["district_id", REPORT_DATE, NEW_CASES], week_offsets)
        .withColumn(
            "week_start",
            date_add(week_start(REPORT_DATE), col("weeks_on") * DAYS_PER_WEEK),
        )
        .withColumn("day_no", datediff(REPORT_DATE, "week_start"))
        .groupBy("district_id", "week_start")
        .agg(array(*sums).alias("sums"), corrections.alias("corrections"))
    )


def _merge_intervals(intervals_df: DataFrame, max_gap: Column) -> DataFrame:
    """Merge intervals at most ``max_gap`` apart and set ``resumed_at`` to the next one's start."""
    window = Window.partitionBy("district_id").orderBy("first_heard")
    previous_max_end = F.max("last_heard").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.withColumn(
            "ends_silence", col("first_heard") > previous_max_end + max_gap
        )
        .withColumn("spell", count_if("ends_silence").over(window))
        .groupBy("district_id", "spell")
        .agg(
            F.min("first_heard").alias("first_heard"),
            F.max("last_heard").alias("last_heard"),
        )
        .withColumn("resumed_at", lead("first_heard").over(window))
    )
