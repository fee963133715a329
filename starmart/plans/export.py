"""Full export of the lake as sorted files with row numbers, for consumers outside Spark."""

from pyspark.sql import DataFrame

from starmart.cases import DATE, DISTRICT, LOAD_COLUMNS, PROVINCE
from starmart.operators.columns import select_columns
from starmart.operators.numbering import add_row_numbers
from starmart.sources.catalog import Namespace

EXPORT_COLUMNS = ("report_id", *LOAD_COLUMNS, "received_at")
EXPORT_ORDER = (DATE, PROVINCE.code, DISTRICT.code, "report_id", "received_at")


def export_sorted(reports: DataFrame, namespace: Namespace, table: str) -> None:
    """Overwrite the export with all reports sorted by date and area, numbered 1..N in ``row_id``.

    Each file holds a sorted, contiguous range of row ids, and file names sort in the same order.
    """
    numbered_df = add_row_numbers(
        select_columns(reports, EXPORT_COLUMNS), EXPORT_ORDER, "row_id"
    )
    namespace.create()
    namespace.replace(table, numbered_df.select("row_id", *EXPORT_COLUMNS))
