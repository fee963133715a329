"""Ingest raw JSON documents into the lake and quarantine invalid documents and records.

The lake schema is declared by the caller, never inferred. It consists of the load columns, the typed
extra fields, ``file_id``, and a map holding all remaining fields as strings.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from os import PathLike

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    map_keys,
    map_values,
    posexplode_outer,
    reverse,
    struct,
    to_json,
    transform,
    transform_values,
    when,
)

from starmart.cases import COUNT_COLUMNS, LOAD_COLUMNS, TEXT_COLUMNS
from starmart.errors import InputError
from starmart.functions.counts import real_number, whole_number, parse_integers
from starmart.functions.text import literal, quoted
from starmart.session import ensure_parallelism
from starmart.sources.base import PART_COLUMN, Store
from starmart.sources.batches import BATCH_COLUMN, AppendTable
from starmart.sources.catalog import Namespace
from starmart.sources.envelopes import (
    MARKER_COLUMN,
    OK,
    parse_envelopes,
    extract_boolean_literal,
    written_text,
)
from starmart.sources.files import (
    FILE_COLUMNS,
    SKIP_REASON,
    select_document_columns,
    read_documents,
)

EXTRA_FIELDS = "extra_fields"

# Maps field name to type for record fields that get their own column in addition to the load columns.
Extras = Mapping[str, str]

_LAKE_COLUMNS = [*LOAD_COLUMNS, "declared.*", EXTRA_FIELDS]
_EXTRA_TYPES = ("bigint", "double", "boolean", "string")


def explode_records(documents: DataFrame, mark_booleans: bool = False) -> DataFrame:
    """Explode accepted documents into one row per record, keeping one row for empty or rejected ones.

    Input columns pass through, but ``body`` is null unless the document was rejected. Adds
    ``verdict``, ``clashing_keys``, a zero-based ``record_no``, ``record``, and the helper columns
    used by ``field_lookup_sql``.
    """
    is_accepted = col("verdict") == OK
    names = transform(map_keys("record"), lambda k: lower(k))
    values = map_values("record")
    raw_values = when(isnull(MARKER_COLUMN), values).otherwise(
        transform(values, written_text)
    )
    return (
        parse_envelopes(documents, mark_booleans=mark_booleans)
        .withColumn("body", when(~is_accepted, col("body")))
        .select(
            *documents.columns,
            "verdict",
            "clashing_keys",
            MARKER_COLUMN,
            posexplode_outer(when(is_accepted, col("records"))).alias(
                "record_no", "record"
            ),
        )
        .withColumns({"_names": reverse(names), "_values": reverse(raw_values)})
    )


def field_lookup_sql(key_sql: str, values_sql: str = "_values") -> str:
    """Return SQL that looks up a raw value by lowercase key in the output of ``explode_records``.

    Both arguments are SQL expressions. Names and values are stored in reverse order, so a duplicate
    key resolves to its last value.
    """
    return f"get({values_sql}, int(array_position(_names, {key_sql})) - 1)"


def parse_records(documents: DataFrame, extras: Extras | None = None) -> DataFrame:
    """Explode records and parse them into typed load columns, ``declared`` extras and ``extra_fields``.

    ``bad_counts`` lists the measures with non-integer values. Such records are also preserved in
    full in ``record``, as JSON with every value quoted. An extra field that fails its cast does not
    reject the record: its column is null and its raw value stays in ``extra_fields``.
    """
    extra_types = _validate_extras(extras or {})
    typed_extras = [
        _cast_extra_field(name, dtype).alias(name)
        for name, dtype in extra_types.items()
    ]
    parsed_names = (
        f"nvl2(declared.{quoted(name)}, {literal(name)}, NULL)" for name in extra_types
    )
    extracted_names = _array_sql([*map(literal, LOAD_COLUMNS), *parsed_names])
    extra_names = f"sort_array(array_except(_names, {extracted_names}))"
    raw_counts = col("_written")
    counts = col("_counts")
    invalid_names = F.filter(
        lit(list(COUNT_COLUMNS)),
        lambda _, i: counts[i].isNull() & raw_counts[i].isNotNull(),
    )
    record_json = to_json(
        transform_values("record", lambda _, value: written_text(value))
    )
    return (
        explode_records(documents, mark_booleans="boolean" in extra_types.values())
        .withColumn("declared", struct(*typed_extras, "file_id"))
        .selectExpr(
            "* EXCEPT (_names, _values)",
            *(f"{field_lookup_sql(literal(name))} AS {name}" for name in TEXT_COLUMNS),
            f"{_array_sql(field_lookup_sql(literal(name)) for name in COUNT_COLUMNS)} AS _written",
            f"map_from_entries(transform({extra_names}, n -> (n, {field_lookup_sql('n')}))) AS {EXTRA_FIELDS}",
        )
        .withColumn("_counts", parse_integers(raw_counts))
        .withColumn("bad_counts", array_join(invalid_names, ","))
        .withColumn("record", when(is_bad_record(), record_json))
        .selectExpr(
            f"* EXCEPT (_written, _counts, {MARKER_COLUMN})",
            *(
                f"_counts[{index}] AS {name}"
                for index, name in enumerate(COUNT_COLUMNS)
            ),
        )
        .drop(SKIP_REASON)
    )


def is_bad_record() -> Column:
    """Return a predicate matching parsed records that have an invalid count."""
    return col("bad_counts") != ""


def select_valid_records(unpacked: DataFrame) -> DataFrame:
    """Return the valid records, projected to the lake columns."""
    return unpacked.filter(isnotnull("record_no") & ~is_bad_record()).select(
        *_LAKE_COLUMNS
    )


def ingest(
    source: DataFrame | str | PathLike,
    lake: Store,
    lake_table: str,
    extras: Extras | None = None,
) -> None:
    """Parse the documents and overwrite the lake table and its two quarantine tables.

    ``source`` is a folder of JSON files or a DataFrame of (file_id, file_name, fetched_at, body).
    ``extras`` maps case-insensitive field names to bigint, double, boolean or string. Numbers may be
    quoted, booleans may not. Each document is parsed once and nothing is cached.
    """
    documents = (
        source if isinstance(source, DataFrame) else read_documents(lake.spark, source)
    )
    unpacked = parse_records(
        ensure_parallelism(select_document_columns(documents)), extras
    )
    lake.create()
    lake.replace_parts(
        _with_target_table(unpacked, lake_table), _columns_by_table(lake_table)
    )


def get_extra_field(name: str) -> Column:
    """Return a field's string value from the ``extra_fields`` map."""
    return col(EXTRA_FIELDS)[name].alias(name)


def append_to_lake(
    unpacked: DataFrame, lake: Namespace, lake_table: str, batch_id: int
) -> None:
    """Append a batch of parsed documents to the lake and quarantine tables.

    Rerunning a batch overwrites it. The three tables match those written by ``ingest``, plus a
    ``batch_id`` column.
    """
    if lake.kind_of(lake_table) == "TABLE":
        raise InputError(
            f"{lake_table} was not written in batches; appending would overwrite it"
        )
    parts_table = AppendTable(lake, f"{lake_table}_parts", unpacked.schema, parted=True)
    parts_table.append(_with_target_table(unpacked, lake_table), batch_id)
    projections = {
        table: [*cols, BATCH_COLUMN]
        for table, cols in _columns_by_table(lake_table).items()
    }
    lake.declare_parts(
        parts_table.name,
        {name: projections[name] for name in projections if not lake.has(name)},
    )


def _columns_by_table(lake_table: str) -> dict[str, list[str]]:
    """Return the SQL select expressions for the lake table and its two quarantine tables."""
    rejection_columns = ["verdict AS reason", "clashing_keys", "body"]
    return {
        lake_table: _LAKE_COLUMNS,
        f"{lake_table}_rejected_documents": [*FILE_COLUMNS, *rejection_columns],
        f"{lake_table}_rejected_records": [
            *FILE_COLUMNS,
            "record_no",
            "bad_counts",
            "record",
        ],
    }


def _with_target_table(unpacked: DataFrame, lake_table: str) -> DataFrame:
    """Tag each row with its target table, or null for a document with an empty record list."""
    valid_table, rejected_documents_table, rejected_records_table = _columns_by_table(
        lake_table
    )
    target_table = (
        when(col("verdict") != OK, rejected_documents_table)
        .when(is_bad_record(), rejected_records_table)
        .when(isnotnull("record_no"), valid_table)
    )
    return unpacked.withColumn(PART_COLUMN, target_table)


def _validate_extras(extras: Extras) -> dict[str, str]:
    extra_types = {name.lower(): dtype for name, dtype in extras.items()}
    conflicts = sorted(
        extra_types.keys() & {*LOAD_COLUMNS, "file_id", EXTRA_FIELDS, BATCH_COLUMN}
    )
    if conflicts or len(extra_types) < len(extras):
        raise InputError(
            f"Extras need names of their own: {', '.join(conflicts or extras)}"
        )
    if not set(extra_types.values()) <= set(_EXTRA_TYPES):
        raise InputError(f"The type of an extra is one of {', '.join(_EXTRA_TYPES)}")
    return extra_types


def _cast_extra_field(name: str, dtype: str) -> Column:
    if dtype == "boolean":
        return extract_boolean_literal(
            expr(field_lookup_sql(literal(name), "reverse(map_values(record))"))
        )
    raw_value = expr(field_lookup_sql(literal(name)))
    return (
        raw_value
        if dtype == "string"
        else (whole_number if dtype == "bigint" else real_number)(raw_value)
    )


def _array_sql(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"
