"""Column expressions for parsing manually entered dates and for calendar arithmetic."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    date_sub,
    lit,
    regexp_extract,
    regexp_replace,
    sequence,
    substring,
    transform,
    unix_date,
    weekday,
    when,
)

DAYS_PER_WEEK = 7

_EXACT_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_YEAR_FIRST = r"\A((?!0000)\d{4}-\d\d?-\d\d?)(?: |\z)"
_DAY_FIRST = r"\A(\d\d)/(\d\d)/((?!0000)\d{4})\z"


def is_exact_date(text: Column) -> Column:
    """Check for a valid date in strict YYYY-MM-DD format. A cast alone is too permissive."""
    return text.rlike(_EXACT_DATE) & text.try_cast("date").isNotNull()


def exact_date(text: Column) -> Column:
    """Parse a date in strict YYYY-MM-DD format, or return null if it is invalid."""
    return when(text.rlike(_EXACT_DATE), text.try_cast("date"))


def repaired_date(text: Column) -> Column:
    """Parse Y-M-D (ignoring anything after a space) or DD/MM/YYYY; otherwise return null.

    Invalid dates such as 30 February become null rather than rolling over.
    """
    return (
        when(text.rlike(_YEAR_FIRST), regexp_extract(text, _YEAR_FIRST, 1))
        .when(text.rlike(_DAY_FIRST), regexp_replace(text, _DAY_FIRST, "$3-$2-$1"))
        .try_cast("date")
    )


def week_start(day: Column | str) -> Column:
    """Return the Monday of the week containing ``day``."""
    return date_sub(day, weekday(day))


def month_label(day: Column | str) -> Column:
    """Format a date as YYYY-MM."""
    return substring((col(day) if isinstance(day, str) else day).cast("string"), 1, 7)


def date_range(start: Column, end: Column, step: int = 1) -> Column:
    """Return dates from start to end inclusive, ``step`` days apart, or null if end < start."""
    epoch_days = sequence(unix_date(start), unix_date(end), lit(step))
    return when(start <= end, transform(epoch_days, lambda n: date_from_unix_date(n)))
