"""Shared column expressions for strings and arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    get,
    lit,
    log2,
    nvl,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    substring,
    transform,
    unhex,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

Digest = Callable[[Column], Column]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    Spark re-evaluates expressions inside a higher-order function for every array element, which
    would otherwise take quadratic time on long texts.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def hash_128(content: Column) -> Column:
    """Return the first 128 bits of the content's SHA-256 digest."""
    return unhex(substring(sha2(content, 256), 1, 32))


def extract_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Return all non-overlapping regex matches, left to right, or one capture group from each."""
    return regexp_extract_all(text, lit(pattern), group)


def indices(count: Column) -> Column:
    """Return the integers 0 to ``count`` - 1, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def prefix_sums(numbers: Column) -> Column:
    """Compute inclusive prefix sums with a Hillis-Steele scan, doubling the stride each pass."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(acc, lambda x, i: x + nvl(get(acc, i - stride), lit(0)))

    def scan(values: Column) -> Column:
        return aggregate(indices(ceil(log2(size(values)))), values, scan_step)

    return let(numbers.cast("array<int>"), scan)
