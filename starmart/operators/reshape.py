"""Wide-to-long reshaping. Jobs aggregate first and unpivot last, so shuffles use wide rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from starmart.functions.text import quoted


def stack(
    rows: DataFrame,
    keep: Sequence[Column | str],
    projections: Sequence[Mapping[str, object]],
) -> DataFrame:
    """Expand each row into one row per projection, with the ``keep`` columns first.

    A projection maps column names to SQL expressions. All projections must have the same columns.
    """
    names = list(projections[0])
    structs = (
        f"struct({', '.join(f'{projection[name]} AS {quoted(name)}' for name in names)})"
        for projection in projections
    )
    return rows.select(*keep, expr(f"inline(array({', '.join(structs)}))"))


def unpivot_by_case(
    rows: DataFrame,
    keep: Sequence[Column | str],
    measures: Sequence[str],
    **values: str,
) -> DataFrame:
    """Unpivot to one row per measure, numbered from 1 in ``case_id``. Null values are retained.

    By default, measure values go in ``total``. Keyword arguments instead map output columns to
    input column name patterns: ``so_far="{}_running"`` reads ``<measure>_running``.
    """
    patterns = values or {"total": "{}"}
    projections = [
        {
            "case_id": case_id,
            **{
                name: quoted(pattern.format(measure))
                for name, pattern in patterns.items()
            },
        }
        for case_id, measure in enumerate(measures, start=1)
    ]
    return stack(rows, keep, projections)
