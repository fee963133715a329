"""Helpers for inspecting Spark physical plans."""

import re
from contextlib import redirect_stdout
from io import StringIO


def physical_plan(df):
    """Return a DataFrame's physical plan as text."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def fixed_shuffle_partition_counts(df):
    """Return the partition counts of hash shuffles that AQE cannot coalesce."""
    counts = re.findall(
        r"hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", physical_plan(df)
    )
    return list(map(int, counts))
