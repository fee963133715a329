"""Counts as exact 64-bit integers, and arithmetic on them that stays exact."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    concat_ws,
    expr,
    isnan,
    length,
    lit,
    regexp_replace,
    rint,
    transform,
    try_divide,
    when,
    zip_with,
)

from starmart.functions.text import quoted

INCIDENCE_SCALE = 100_000

_LONG_DIGITS = 19
_EXACT_DECIMAL = f"decimal(38, {_LONG_DIGITS})"
_FLOATS = ("float", "double")
_ZERO = r"\A-?0(?:\.0+)?(?:[eE][+-]?\d+)?\z"
_JSON_NUMBER = r"\A-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?0*\d{1,4})?\z"


def whole_number(text: Column) -> Column:
    """Return the value of a JSON number such as 7, 7.0 or 7e2 if it is whole and fits 64 bits.

    Everything else is null. A plain cast would accept " 7" and "+7", and cut 1.5 down to 1.
    """
    integer = text.try_cast("bigint")
    significant_digits = length(
        btrim(regexp_replace(text, r"[eE].*|[-.]", ""), lit("0"))
    )
    # With no more significant digits than a long has, this decimal holds the value unrounded.
    value = text.try_cast(_EXACT_DECIMAL)
    is_whole = (significant_digits <= _LONG_DIGITS) & (value != 0) & (value % 1 == 0)
    # A cast that fails is slow, so the common 7.0 does not attempt one.
    return (
        when(~text.contains(".") & (integer.cast("string") == text), integer)
        .when(text.rlike(_ZERO), 0)
        .when(text.rlike(_JSON_NUMBER), when(is_whole, value.try_cast("bigint")))
    )


def real_number(text: Column) -> Column:
    """Return the double nearest to a JSON number, or null if there is none or it is no number."""
    value = when(text.rlike(_JSON_NUMBER), text.try_cast("double"))
    return when(F.abs(value) < float("inf"), value)


def parse_integers(texts: Column) -> Column:
    """Apply ``whole_number`` to an array. An array of plain integers needs only one cast."""
    integers = texts.try_cast("array<bigint>")
    is_plain = ~array_join(texts, "").contains(".") & (
        integers.cast("array<string>") == texts
    )
    return when(is_plain, integers).otherwise(transform(texts, whole_number))


def bad_counts(types: Mapping[str, str]) -> Column:
    """Name, with commas, those of the given (column, type) that hold no whole 64-bit number.

    Null and NaN are merely missing. The test is written once per kind of column, over an array;
    a copy for each column would make the generated code too large for the JVM to compile.
    """
    floats = [name for name, kind in types.items() if kind in _FLOATS]
    others = [name for name in types if name not in floats]
    kinds = [
        (floats, "double", _is_invalid_float),
        (others, "string", _is_invalid_text),
    ]
    return concat_ws(",", *(_invalid_column_names(*kind) for kind in kinds if kind[0]))


def cast_count(name: str, kind: str) -> Column:
    """Return a column that ``bad_counts`` has passed as a bigint, with null for NaN."""
    value = col(quoted(name))
    if kind in _FLOATS:
        return when(~isnan(value), value.try_cast("bigint"))
    return value.try_cast(_EXACT_DECIMAL).try_cast("bigint")


def sum_counts(counts: Column | str, where: Column | None = None) -> Column:
    """Sum the counts, or those that meet a condition. Nulls and sums over nothing are 0."""
    counts = col(counts) if isinstance(counts, str) else counts
    return coalesce(F.sum(counts if where is None else when(where, counts)), lit(0))


def sum_count_columns(names: Iterable[str], weight: str | None = None) -> list[Column]:
    """Return the ``total`` of each column under its own name, rows counting ``weight`` times."""
    times = f" * {quoted(weight)}" if weight else ""
    return [
        expr(f"coalesce(sum({name}{times}), 0) AS {name}")
        for name in map(quoted, names)
    ]


def widen_count(count: Column) -> Column:
    """Return the count in a type that can hold the exact product of two counts."""
    return count.cast(f"decimal({_LONG_DIGITS}, 0)")


def safe_ratio(part: Column, whole: Column) -> Column:
    """Return part / whole, or null unless the whole is positive."""
    return when(whole > 0, try_divide(part, whole))


def incidence(cases: Column, population: Column) -> Column:
    """Return the cases per 100,000 inhabitants, or null unless the population is positive."""
    return safe_ratio(cases.cast("double") * INCIDENCE_SCALE, population)


def meets_incidence_threshold(
    cases: Column, population: Column, threshold: int
) -> Column:
    """Tell, without rounding, whether there are at least ``threshold`` cases per 100,000."""
    return widen_count(cases) * INCIDENCE_SCALE >= widen_count(population) * threshold


def _invalid_column_names(
    names: list[str], kind: str, is_bad: Callable[[Column], Column]
) -> Column:
    values = array(*(col(quoted(name)).cast(kind) for name in names))
    return zip_with(lit(names), values, lambda name, value: when(is_bad(value), name))


def _is_invalid_float(value: Column) -> Column:
    fits = (value == rint(value)) & (value >= -(2.0**63)) & (value < 2.0**63)
    return ~(fits | isnan(value))


def _is_invalid_text(text: Column) -> Column:
    return text.isNotNull() & whole_number(text).isNull()
