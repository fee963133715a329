"""Finding credentials, and telling widely copied examples from those that belong to one owner.

Patterns give candidates. The hash of each candidate's value is counted over the whole corpus by
distinct repositories and owners: a key from a tutorial turns up under many owners, while a leaked
key stays with one, in however many repositories. No result holds a secret itself. Built-in
functions do all the work.
"""

import codecs
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    decode,
    encode,
    get,
    inline,
    length,
    lit,
    log2,
    make_valid_utf8,
    octet_length,
    regexp_count,
    regexp_extract,
    replace,
    sha2,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from starmart.llm.expressions import (
    indices,
    let,
    extract_matches,
    null_to_empty,
    prefix_sums,
)
from starmart.llm.rows import (
    attach_item_lists,
    document_key,
    columns_by_name,
    restore_columns,
    stash_columns,
)
from starmart.operators.joins import join_skewed_groups
from starmart.session import checkpoint


@dataclass(frozen=True)
class Detector:
    """A pattern whose group ``value_group`` is the secret. That group must end the match."""

    kind: str
    pattern: str
    min_length: int
    value_group: int = 0


# The shapes that are reported wherever they occur.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=8,
        value_group=2,
    ),
    Detector("access", r"AKIA[A-Z0-9]+", min_length=16),
    Detector("hex", r"[0-9a-f]{32,}", min_length=32),
)

# Any long token is a candidate too, but is reported only if it proves to be live.
OPAQUE_TOKEN_DETECTOR = Detector(
    "opaque", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}", min_length=20
)

# Words that mark a value as a stand-in for a real one.
_PLACEHOLDER = r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|x{6}"


def scan_secrets(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    owner_column: str = "source",
    repository_column: str = "doc_id",
    example_owners: int = 3,
    example_repositories: int = 5,
    min_entropy: float = 3.0,
) -> DataFrame:
    """Add ``secrets``: each text's findings, by start and then in the order of the detectors.

    A finding has ``kind``, ``start``, ``value_start`` and ``end`` (code points, end exclusive),
    ``value_sha256``, the numbers of ``owners`` and ``repositories`` that hold its value, and a
    ``verdict``. That is ``example`` from ``example_owners`` owners and ``example_repositories``
    repositories on. Below, it is ``live`` if the value has ``min_entropy`` bits per character and
    is no placeholder, else ``weak``. Findings of different kinds may overlap.

    A null or empty text has no findings, and a text of any length is scanned whole. All null
    owners count as one owner, and an owner's null repositories as one. Null ids are allowed.
    Repeated rows get equal findings and add no owner or repository. An empty table gives no rows.
    Other columns pass through, unless a result has their name and replaces them.
    """
    roles = {"owner": owner_column, "repository": repository_column}
    rows = stash_columns(documents, id=id_column, text=text_column, **roles)
    rows = rows.withColumn("document", document_key())
    candidates = checkpoint(_extract_candidates(rows, min_entropy))
    spread = checkpoint(_aggregate_value_usage(candidates))
    copied = (col("owners") >= example_owners) & (
        col("repositories") >= example_repositories
    )
    verdict = when(copied, "example").when(col("looks_live"), "live").otherwise("weak")
    place = ["start", "detector", "kind", "value_start", "end"]
    finding = struct(*place, "value_sha256", "owners", "repositories", "verdict")
    findings = (
        join_skewed_groups(
            candidates,
            spread,
            ["value_sha256"],
            size="occurrences",
            spread_by="document",
        )
        .withColumn("verdict", verdict)
        .filter(
            (col("kind") != OPAQUE_TOKEN_DETECTOR.kind) | (col("verdict") == "live")
        )
        .select("document", finding.alias("secrets"))
    )
    found = attach_item_lists(rows, findings, "secrets", item_bytes=128)
    return restore_columns(found, documents, columns_by_name("secrets"))


def redact_secrets(
    scanned: DataFrame,
    text_column: str = "text",
    verdicts: Sequence[str] = ("live", "weak"),
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Mask the values that ``scan_secrets`` gave one of the verdicts. Overlaps get one mask.

    Any other text, a null one included, stays as it is.
    """
    rows = stash_columns(scanned, text=text_column, secrets="secrets")
    valid = make_valid_utf8("text")
    chosen = F.filter("secrets", lambda secret: secret.verdict.isin(*verdicts))

    def edge(at: str, step: int) -> Column:
        return transform(
            chosen, lambda s: struct(s[at].alias("at"), lit(step).alias("step"))
        )

    def outermost(edges: Column) -> Column:
        """Return where masks begin and end. A value opens with -1, so that it sorts first."""

        def keep(depths: Column) -> Column:
            return F.filter(
                edges, lambda e, at: (depths[at] == 0) | (depths[at] == e.step)
            ).at

        return let(prefix_sums(edges.step), keep)

    def masked(wide: Column) -> Column:
        def between(cuts: Column) -> Column:
            def stretch(number: Column) -> Column:
                start = cuts[2 * number]
                end = cuts[2 * number + 1]
                part = substring(wide, 4 * start + 1, 4 * (end - start))
                return decode(concat(lit(codecs.BOM_UTF32_BE), part), "UTF-32")

            return concat_ws(
                mask, transform(indices(shiftright(size(cuts), 1)), stretch)
            )

        inner = let(
            sort_array(concat(edge("value_start", -1), edge("end", 1))), outermost
        )
        return let(concat(array(lit(0)), inner, array(length(valid))), between)

    # In UTF-32 a position is found at once; in UTF-8 each cut would walk the text from its start.
    text = when(size(chosen) > 0, let(encode(valid, "UTF-32"), masked))
    return restore_columns(rows, scanned, {text_column: text.otherwise(col("text"))})


def _extract_candidates(rows: DataFrame, min_entropy: float) -> DataFrame:
    """Return one row per match, with the hash of its value in place of the value."""
    detectors = enumerate((*BASE_DETECTORS, OPAQUE_TOKEN_DETECTOR))
    *base, opaque = (_spans(null_to_empty("text"), *numbered) for numbered in detectors)

    def without_known_tokens(spans: Column) -> Column:
        """Leave out the tokens that end together with a base match, which sorts before them."""

        def is_new(span: Column, at: Column) -> Column:
            return (span.kind != OPAQUE_TOKEN_DETECTOR.kind) | ~span.end.eqNullSafe(
                get(spans, at - 1).end
            )

        return F.filter(spans, is_new)

    by_end = sort_array(
        concat(*base, F.filter(opaque, lambda span: _looks_generated(span.value)))
    )
    found = inline(let(by_end, without_known_tokens))
    matches = rows.select("document", "owner", "repository", found)
    value = col("value")
    looks_live = (_entropy(value) >= min_entropy) & ~value.rlike(_PLACEHOLDER)
    facts = {"value_sha256": sha2(value, 256), "looks_live": looks_live}
    return matches.withColumns(facts).drop("value")


def _spans(text: Column, number: int, detector: Detector) -> Column:
    """Locate a detector's matches: each ends after the gaps and matches up to it."""

    def locate(matches: Column) -> Column:
        gaps = F.slice(split(text, detector.pattern), 1, size(matches))
        ends = prefix_sums(zip_with(gaps, matches, lambda a, b: length(a) + length(b)))

        def span(match: Column, end: Column) -> Column:
            value = regexp_extract(match, detector.pattern, detector.value_group)
            return struct(
                end.alias("end"),
                lit(number).alias("detector"),
                lit(detector.kind).alias("kind"),
                (end - length(match)).alias("start"),
                (end - length(value)).alias("value_start"),
                value.alias("value"),
            )

        spans = zip_with(matches, ends, span)
        long_enough = F.filter(
            spans, lambda found: length(found.value) >= detector.min_length
        )
        return when(size(matches) > 0, long_enough).otherwise(array())

    return let(extract_matches(text, detector.pattern), locate)


def _looks_generated(token: Column) -> Column:
    """Tell a generated token from words and paths: it has digits and keeps changing its case."""
    changes = regexp_count(
        token, lit("[a-z](?=[A-Z0-9])|[A-Z](?=[0-9])|[0-9](?=[A-Za-z])")
    )
    has_all = token.rlike("[0-9]") & token.rlike("[A-Z]") & token.rlike("[a-z]")
    return has_all & (5 * changes >= length(token))


def _entropy(value: Column) -> Column:
    """Return the Shannon entropy of an ASCII value, in bits per character."""

    def add(bits: Column, character: Column) -> Column:
        share = 1 - octet_length(replace(value, character)) / octet_length(value)
        return let(share, lambda p: bits - p * log2(p))

    return aggregate(array_distinct(split(value, "")), lit(0.0), add)


def _aggregate_value_usage(candidates: DataFrame) -> DataFrame:
    """Count each value's occurrences, repositories and owners, combining at every step."""
    per_owner = candidates.groupBy("value_sha256", "owner").agg(
        count("*").alias("occurrences"),
        count_distinct(struct("repository")).alias("repositories"),
    )
    return per_owner.groupBy("value_sha256").agg(
        F.sum("occurrences").alias("occurrences"),
        F.sum("repositories").alias("repositories"),
        count("*").alias("owners"),
    )
