"""Test batch-written tables against a reference dict with the same changes applied."""

import random

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StringType, StructType

from starmart.errors import InputError
from starmart.sources.batches import AppendTable, KeyedTable

SCHEMA = StructType().add("key", StringType()).add("n", LongType())


def rows(spark, values):
    return spark.createDataFrame(list(values.items()), SCHEMA).coalesce(1)


def as_dict(df):
    records = df.collect()
    assert len(records) == len(dict(records))
    return dict(records)


@pytest.mark.parametrize("buckets", [None, 3])
def test_upsert_handles_deletes_replays_and_snapshots(spark, namespace, buckets):
    table = KeyedTable(namespace, "numbers", SCHEMA, ["key"], buckets)
    table.snapshot_every = 2
    rng, expected = random.Random(4), {}
    for batch_id in range(6):
        changes = {
            key: rng.randrange(3) for key in rng.sample([None, "", "a", "A", "b"], 3)
        }
        for _ in range(1 + (batch_id in (1, 2))):
            table.upsert(rows(spark, changes), batch_id, delete=col("n") == 0)
        assert as_dict(table.before(batch_id)) == expected
        expected = {key: n for key, n in (expected | changes).items() if n}
        assert as_dict(table.read()) == expected
    assert table.live_batches() == [4, 5]
    assert as_dict(namespace.read("numbers")) == expected


def test_compacts_only_after_enough_rows_change(spark, namespace):
    table = KeyedTable(namespace, "numbers", SCHEMA, ["key"], precedence=["n DESC"])
    table.snapshot_every = 1
    initial = {str(key): 5 for key in range(10)}
    for batch_id, changes in enumerate(
        [initial, {"0": 9}, dict.fromkeys("0123", 1), {"1": 2}]
    ):
        table.upsert(rows(spark, changes), batch_id)
        assert table.live_batches()[0] == (3 if batch_id == 3 else 0)
    assert as_dict(table.read()) == initial | {"0": 9}


def test_add_is_idempotent_per_batch(spark, namespace):
    table = KeyedTable(namespace, "numbers", SCHEMA, ["key"])
    table.add(rows(spark, {"a": 1, "b": 2, None: 3}), 0)
    table.add(rows(spark, {}), 1)
    for _ in range(2):
        table.add(rows(spark, {"a": -1, None: 3, "c": 5}), 2, delete=col("n") == 0)
    assert as_dict(table.read()) == {"b": 2, None: 6, "c": 5}


def test_sync_writes_only_changed_rows(spark, namespace):
    table = KeyedTable(namespace, "numbers", SCHEMA, ["key"])
    table.sync(table.before(0), rows(spark, {"same": None, "changed": 1, "gone": 2}), 0)
    table.sync(
        table.before(1), rows(spark, {"same": None, "changed": None, "new": 3}), 1
    )
    assert as_dict(table.read()) == {"same": None, "changed": None, "new": 3}
    assert namespace.read("numbers_changes").filter("batch_id = 1").count() == 3


def test_append_overwrites_replayed_batch(spark, namespace):
    table = AppendTable(namespace, "numbers", SCHEMA)
    for batch_id, values in [(1, {"a": 1}), (2, {"b": 2}), (2, {"c": 3})]:
        table.append(rows(spark, values), batch_id)
    assert sorted(table.read().collect()) == [("a", 1, 1), ("c", 3, 2)]
    assert table.batches() == [1, 2]


def test_append_table_rejects_existing_unbatched_table(spark, namespace):
    namespace.replace("numbers", rows(spark, {"a": 1}))
    with pytest.raises(InputError, match="not written in batches"):
        AppendTable(namespace, "numbers", SCHEMA)


def test_rejects_out_of_order_batch(spark, namespace):
    append_table = AppendTable(namespace, "appended", SCHEMA)
    keyed_table = KeyedTable(namespace, "keyed", SCHEMA, ["key"])
    for write in (append_table.append, keyed_table.upsert):
        write(rows(spark, {"a": 1}), 1)
        with pytest.raises(InputError, match="reached batch 1 and cannot take batch 0"):
            write(rows(spark, {"a": 2}), 0)
