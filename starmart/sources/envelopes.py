"""Parsing of JSON documents that contain a list of records at ``data.content``.

Records are parsed as string maps because their keys are not known in advance, and a fixed schema
would silently return null for any key with different casing. Strings keep their value, and all
other values become their JSON text.

Spark's parser converts decimals to doubles, which would round 1.00000000000000000001 to a whole
number and turn 32010000.0 into 3.201E7. Such numbers are therefore parsed as strings prefixed
with a marker. The marker is a hash of the body, so it cannot occur in the body itself.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    from_json,
    get,
    lit,
    lower,
    map_entries,
    map_keys,
    octet_length,
    regexp_replace,
    replace,
    reverse,
    sha2,
    size,
    sort_array,
    substring,
    transform,
    when,
)

from starmart.sources.files import SKIP_REASON

OK = "ok"
MALFORMED = "malformed"
NO_CONTENT = "no_content"
NAME_COLLISION = "name_clash"

MARKER_COLUMN = "_mark"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_ENVELOPE_SCHEMA = (
    "struct<data: struct<content: array<map<string, string>>>, fence: string>"
)

# These patterns consume whole strings left to right, so their contents are never read as syntax.
_STRING_TAIL = r'(?:[^"\\]++|\\.)*+"'
# Matches a string and, if it is a key with a string value, that value too.
_KEY_AND_STRING = rf'("{_STRING_TAIL})(?:[ \t\r\n]*+(:)[ \t\r\n]*+(")({_STRING_TAIL}))?'
# Matches numbers that round-trip through the parser unchanged.
_SAFE_NUMBER = r"(?:-?[1-9]\d{0,17}+|0|-?\d{1,7}+\.\d)(?![\d.eE])"
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_VALUE_END = r"(?=[ \t\r\n]*+(?:[,\]}]|\z))"


def parse_envelopes(
    documents: DataFrame, text: Column | None = None, mark_booleans: bool = False
) -> DataFrame:
    """Parse each document's ``body`` and add ``records``, ``verdict`` and ``clashing_keys``.

    ``records`` is null unless ``data.content`` is a list of objects. Read its values with
    ``written_text``, which requires the added ``MARKER_COLUMN``. The verdict is the first that
    applies of: the file's skip reason, ``malformed``, ``no_content``, ``name_clash`` (two record
    keys differ only in case) and ``ok``. If given, ``text`` is parsed instead of the body.
    """
    text = col("body") if text is None else text
    marker = col(MARKER_COLUMN)
    parsed = col("_parsed")
    records = col("records")
    names = col("_names")
    content = get(parsed["items"], 1)["data"]["content"]
    is_envelope = _is_fully_parsed(parsed, parsed["items"]["fence"], marker)
    has_content = is_envelope & ~exists(content, lambda record: record.isNull())
    distinct_keys = array_distinct(flatten(transform(records, lambda r: map_keys(r))))
    collisions = array_distinct(
        F.filter(names, lambda name, i: name == get(names, i - 1))
    )

    # Only documents without content are reparsed, to distinguish NO_CONTENT from MALFORMED.
    reparsed = _parse_with_sentinels(col("_marked"), "string")
    is_json = _is_fully_parsed(reparsed, reparsed["items"], _sentinel_json())
    has_collision = array_size("_clashes") > 0
    verdict = (
        when(records.isNull(), when(is_json, NO_CONTENT).otherwise(MALFORMED))
        .when(has_collision, NAME_COLLISION)
        .otherwise(OK)
    )
    # Spark may re-evaluate this for every record, so it must not scan the document.
    has_markers = octet_length("_marked") > octet_length("_text")
    return (
        documents.withColumns(
            {MARKER_COLUMN: substring(sha2("body", 256), 1, 32), "_text": text}
        )
        .withColumn("_marked", _mark_literals(col("_text"), mark_booleans))
        .withColumn("_parsed", _parse_with_sentinels(col("_marked"), _ENVELOPE_SCHEMA))
        .withColumn("records", when(has_content, content))
        .withColumn(
            "_names", sort_array(transform(distinct_keys, lambda key: lower(key)))
        )
        .withColumn("_clashes", collisions)
        .withColumns(
            {
                "verdict": (
                    coalesce(SKIP_REASON, verdict)
                    if SKIP_REASON in documents.columns
                    else verdict
                ),
                "clashing_keys": when(has_collision, array_join("_clashes", ",")),
                MARKER_COLUMN: when(has_markers, marker),
            }
        )
        .drop("_text", "_marked", "_parsed", "_names", "_clashes")
    )


def written_text(value: Column) -> Column:
    """Strip the markers from a record value, restoring the original text of each number."""
    marker = col(MARKER_COLUMN)
    unmarked_json = regexp_replace(
        value, concat(lit('"'), marker, lit('([^"]*)"')), "$1"
    )
    return (
        when(value.startswith(marker), replace(value, marker))
        .when(value.contains(marker), unmarked_json)
        .otherwise(value)
    )


def extract_boolean_literal(value: Column) -> Column:
    """Return the boolean for unquoted JSON true or false, else null. Requires ``mark_booleans``."""
    literal = when(value.startswith(col(MARKER_COLUMN)), replace(value, MARKER_COLUMN))
    return when(literal.isin("true", "false"), literal == "true")


def record_entries(record: Column) -> Column:
    """Return a record's (key, value) pairs, keeping the last value of any duplicate key."""
    keys = map_keys(record)
    entries = map_entries(record)
    deduplicated = F.filter(
        entries, lambda e, i: array_position(reverse(keys), e["key"]) == size(keys) - i
    )
    return when(size(array_distinct(keys)) == size(keys), entries).otherwise(
        deduplicated
    )


def mark_string_values(text: Column) -> Column:
    """Prefix each key's string value with a colon, so that "7" and 7 parse differently."""
    return regexp_replace(text, _KEY_AND_STRING, "$1$2$3$2$4")


def json_type(value: Column) -> Column:
    """Return the JSON type of a ``written_text`` value parsed after ``mark_string_values``."""
    return (
        when(value.isNull(), "null")
        .when(value.startswith(":"), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"\A-?\d+\z"), "integer")
        .otherwise("float")
    )


def _mark_literals(text: Column, mark_booleans: bool) -> Column:
    """Quote and mark numbers the parser might alter, and optionally booleans, in one pass."""
    first_chars, literal = (
        ("tf", f"{_NUMBER}|true|false") if mark_booleans else ("", _NUMBER)
    )
    safe_prefix = rf'(?:[^"0-9{first_chars}-]++|"{_STRING_TAIL}|{_SAFE_NUMBER})*+'
    replacement = concat(lit('$1"'), MARKER_COLUMN, lit('$2"'))
    return regexp_replace(
        text, rf"\G({safe_prefix})({literal}){_VALUE_END}", replacement
    )


def _sentinel_json() -> Column:
    return concat(lit('{"fence":"'), MARKER_COLUMN, lit('"}'))


def _parse_with_sentinels(text: Column, item_type: str) -> Column:
    """Parse ``text`` as an array item between sentinels, as ``from_json`` ignores trailing data."""
    items = concat(_sentinel_json(), lit(","), text, lit(","), _sentinel_json())
    wrapped = concat(lit('{"items":['), items, lit("]}"))
    return from_json(
        wrapped, f"items array<{item_type}>, corrupt string", _STRICT_JSON_OPTIONS
    )


def _is_fully_parsed(parsed: Column, items: Column, sentinel: Column) -> Column:
    has_sentinels = (get(items, 0) == sentinel) & (get(items, 2) == sentinel)
    return parsed["corrupt"].isNull() & (array_size(items) == 3) & has_sentinels
