"""Rule-based quality filtering for documents and their source hosts.

``compute_quality_metrics`` is a plain projection. ``evaluate_hosts`` aggregates failures per host,
shrinks the failure rates towards a beta prior fitted across all hosts, and joins the results back
to the documents. Only built-in Spark functions are used.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    flatten,
    get,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_count,
    regexp_extract,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    split,
    sqrt,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from starmart.llm.expressions import (
    WORD_PATTERN,
    indices,
    let,
    extract_matches,
    null_to_empty,
)
from starmart.llm.rows import columns_by_name, restore_columns, stash_columns
from starmart.operators.joins import join_skewed_groups
from starmart.session import checkpoint

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOL = r"[#*$%&|<>]"
_WINDOW_WORDS = 3
_LOW_32_BITS_MASK = 0xFFFFFFFF

# Bounds on the prior's effective sample size in documents, regardless of between-host variance.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The first two reject a document; all affect its host's failure rate."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.3
    mean_word_length: tuple[float, float] = (3.0, 10.0)


def compute_quality_metrics(
    documents: DataFrame,
    text_column: str = "text",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add quality metrics, a ``base_failed`` flag and a ``failed_rules`` array to each document.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines that contain a word and duplicate an earlier line) and ``n_repeat_words``
    (words covered by a repeated trigram). ``base_failed`` means too short or too repetitive.

    A null or empty text gets 0 for every metric and fails as too short. Texts are never truncated,
    and each takes O(n log n) time. A value equal to its threshold passes. Rows are evaluated
    independently, so duplicate rows get identical results and empty input returns no rows. Other
    columns pass through, and output columns overwrite any with the same name.
    """
    text = null_to_empty("text")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_word_stats(words: Column) -> Column:
        return struct(
            size(words).cast("long").alias("n_words"),
            length(concat_ws("", words)).cast("long").alias("word_chars"),
            _count_repeated_words(words).cast("long").alias("n_repeat_words"),
        )

    df = stash_columns(documents, text=text_column).withColumns(
        {
            "counts": let(extract_matches(text, WORD_PATTERN), compute_word_stats),
            "lines": lines,
        }
    )
    df = df.select(
        "*",
        "counts.*",
        regexp_count(text, lit(_SYMBOL)).cast("long").alias("n_symbols"),
        (size("lines") - size(array_distinct("lines")))
        .cast("long")
        .alias("n_dup_lines"),
    )
    n_words, (min_length, max_length) = col("n_words"), rules.mean_word_length
    violations = {
        "short": n_words < rules.min_words,
        "repetitive": 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words,
        "symbols": col("n_symbols") > rules.max_symbols_per_word * n_words,
        "duplicate_lines": col("n_dup_lines")
        > rules.max_duplicate_line_share * size("lines"),
        "word_length": ~col("word_chars").between(
            min_length * n_words, max_length * n_words
        ),
    }
    failed_rules = array(
        *(when(condition, name) for name, condition in violations.items())
    )
    status_columns = {
        "base_failed": violations["short"] | violations["repetitive"],
        "failed_rules": array_compact(failed_rules),
    }
    return restore_columns(df, documents, columns_by_name(*_COUNTS) | status_columns)


def evaluate_hosts(
    metrics_df: DataFrame,
    host_column: str = "source",
    max_failure_rate: float = 0.5,
    z_threshold: float = 2.0,
) -> DataFrame:
    """Add ``host``, ``host_documents``, ``host_failure_rate``, ``host_rejected`` and ``kept``.

    The failure rate is the posterior mean fraction of a host's documents that fail any rule. A host
    is rejected if it exceeds ``max_failure_rate`` by more than ``z_threshold`` standard deviations,
    so a few bad pages are not enough. A document is kept unless it failed a base rule or its host
    is rejected. The input, from ``compute_quality_metrics``, is checkpointed once, so drop unneeded
    columns first.

    ``host_column`` holds hostnames or URLs. If it is null or empty, the document has no host and
    only the document-level rules apply. Duplicate rows are all counted, and empty input returns no
    rows. Other columns pass through, and output columns overwrite any with the same name.
    """
    df = stash_columns(
        metrics_df, host=host_column, failed="base_failed", broken="failed_rules"
    )
    df = checkpoint(
        df.withColumns(
            {"host": extract_host(col("host")), "origin": spark_partition_id()}
        )
    )
    host_counts = checkpoint(
        df.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            count("*").alias("host_documents"),
            count_if(size("broken") > 0).alias("bad"),
        )
    )
    alpha, beta = fit_beta_prior(host_counts, col("bad"), col("host_documents"))
    posterior_strength = col("host_documents") + alpha + beta
    rate = (col("bad") + alpha) / posterior_strength
    lower_bound = rate - z_threshold * sqrt(
        rate * (1 - rate) / (posterior_strength + 1)
    )
    host_stats = host_counts.withColumns(
        {"host_failure_rate": rate, "host_rejected": lower_bound > max_failure_rate}
    )
    joined_df = join_skewed_groups(
        df,
        host_stats,
        ["host"],
        "left",
        size="host_documents",
        spread_by="origin",
        group_bytes=octet_length("host") + 40,
    )
    is_rejected = coalesce("host_rejected", lit(False))
    status_columns = {
        "host_rejected": is_rejected,
        "kept": ~col("failed") & ~is_rejected,
    }
    stats_columns = columns_by_name("host", "host_documents", "host_failure_rate")
    return restore_columns(joined_df, metrics_df, stats_columns | status_columns)


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL or bare hostname, without ``www.``, or null if empty."""
    pattern = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
    return nullif(regexp_extract(lower(trim(url)), pattern, 1), lit(""))


def fit_beta_prior(
    groups: DataFrame, failures: Column, trials: Column
) -> tuple[float, float]:
    """Fit (alpha, beta) to the groups' failure rates by the beta-binomial method of moments.

    Only overdispersion (between-group variance beyond sampling noise) widens the prior.
    """
    trials = trials.cast("double")
    n_groups, n_trials, n_failures, sum_sq_trials, weighted_sum_sq_rates = groups.agg(
        count("*"),
        F.sum(trials),
        F.sum(failures),
        F.sum(trials * trials),
        F.sum(failures * (failures / trials)),
    ).first()
    if not n_groups:
        return 1.0, 1.0
    mean, (min_strength, max_strength) = n_failures / n_trials, _PRIOR_STRENGTH_BOUNDS
    bernoulli_variance = mean * (1 - mean)
    max_excess = bernoulli_variance * (
        n_trials - sum_sq_trials / n_trials - (n_groups - 1)
    )
    excess = (
        weighted_sum_sq_rates - n_failures * mean - bernoulli_variance * (n_groups - 1)
    )
    strength = (
        max_strength
        if excess <= 0
        else min(max(max_excess / excess - 1, min_strength), max_strength)
    )
    return mean * strength, (1 - mean) * strength


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Each n-gram is packed into a long (hash in the high bits, position in the low bits), which is
    cheap to sort and leaves few candidates. Their words are then compared, so the count is exact.
    """

    def get_ngram(position: Column) -> list[Column]:
        return [words[position + offset] for offset in range(_WINDOW_WORDS)]

    def unpack_ngram(key: Column) -> Column:
        position = key.bitwiseAND(_LOW_32_BITS_MASK).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(position)).alias("words"), position.alias("at")
        )

    packed_keys = transform(
        indices(size(words) - (_WINDOW_WORDS - 1)),
        lambda position: shiftleft(xxhash64(*get_ngram(position)), 32) + position,
    )
    candidates = _keep_duplicate_keys(packed_keys, lambda key: shiftright(key, 32))
    repeats = _keep_duplicate_keys(
        transform(candidates, unpack_ngram), lambda item: item["words"]
    )
    covered = transform(
        repeats, lambda item: sequence(item.at, item.at + (_WINDOW_WORDS - 1))
    )
    return size(array_distinct(flatten(covered)))


def _keep_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the items whose key occurs more than once. Items must sort primarily by their key."""

    def filter_sorted(sorted_items: Column) -> Column:
        def has_duplicate_key(item: Column, i: Column) -> Column:
            prev_key = key(get(sorted_items, i - 1))
            next_key = key(get(sorted_items, i + 1))
            return (key(item) == prev_key) | (key(item) == next_key)

        return F.filter(sorted_items, has_duplicate_key)

    return let(sort_array(items), filter_sorted)
