"""Shared building blocks: global positions, versioned store pointer."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from triagekit.operators.common import latest_by, with_position
from triagekit.sources.store import VersionedStore


def test_position_equals_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("a"), F.col("id").cast("string").alias("b"))
    got = with_position(df.repartition(7), [F.col("a").desc(), F.col("b")])
    want = df.withColumn("position", F.row_number().over(Window.orderBy(F.col("a").desc(), "b")))
    assert sorted(map(tuple, got.select("a", "b", "position").collect())) == \
        sorted(map(tuple, want.select("a", "b", "position").collect()))


def test_latest_by_takes_greatest_order(spark):
    df = spark.createDataFrame([("k", 1, "x"), ("k", 3, "z"), ("k", 2, "y"), ("j", 5, "w")], "key string, seq int, v string")
    got = sorted(map(tuple, latest_by(df, "key", "seq", ["v", "seq"]).collect()))
    assert got == [("j", "w", 5), ("k", "z", 3)]


def test_store_versions_and_pointer(spark, scratch):
    store = VersionedStore(spark, f"{scratch}/t")
    assert store.current_version() is None
    store.write_version(spark.range(3), store.next_counter())
    v2 = store.next_counter()
    store.write_version(spark.range(5), v2, move_pointer=False)
    assert store.read().count() == 3  # pointer not moved yet
    store.publish(v2)
    assert store.read().count() == 5 and store.current_version() == v2
    with pytest.raises(FileExistsError):
        store.write_version(spark.range(1), v2)
    s1, s2 = store.next_stamp(), None
    store.write_version(spark.range(1), s1)
    s2 = store.next_stamp()
    assert s2 > s1 and len(s2) == len("20250101T000000Z")
