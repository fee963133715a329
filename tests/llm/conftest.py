"""Fixtures for the corpus operators."""

import pytest

from starmart.operators.joins import BROADCAST_BYTES_SETTING


@pytest.fixture
def shuffled_joins(configure, many_partitions):
    """Force shuffle joins, as if both sides were too large to broadcast."""
    configure({BROADCAST_BYTES_SETTING: "-1", "spark.sql.shuffle.partitions": "3"})


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    """Run a test once with broadcast joins and once with shuffle joins."""
    if request.param == "shuffled":
        request.getfixturevalue("shuffled_joins")
