import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shoal.sources.versions import read_tables, store_tables


def _values(tables):
    return {name: sorted(r[0] for r in df.collect()) for name, df in tables.items()}


def test_readers_see_whole_changes_only(spark):
    store = os.path.join(tempfile.mkdtemp(prefix="shoal-store-"), "shop")
    assert read_tables(spark, store) == {}
    store_tables(spark, store, {"a": spark.range(2), "b": spark.range(3)})
    old = read_tables(spark, store)
    # The second table of this change cannot be computed, after the first has been written.
    broken = spark.range(1).select(F.raise_error(F.lit("stopped")).cast("bigint").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        store_tables(spark, store, {"a": old["a"].where("id > 0"), "b": broken})
    assert _values(read_tables(spark, store)) == {"a": [0, 1], "b": [0, 1, 2]}
    store_tables(spark, store, {"a": old["a"].where("id > 0"), "c": spark.range(1)})
    assert _values(read_tables(spark, store)) == {"a": [1], "b": [0, 1, 2], "c": [0]}
    assert _values(old) == {"a": [0, 1], "b": [0, 1, 2]}


def test_second_of_two_concurrent_changes_fails(spark, monkeypatch):
    from shoal.sources import versions
    store = os.path.join(tempfile.mkdtemp(prefix="shoal-store-"), "shop")
    store_tables(spark, store, {"a": spark.range(1)})
    before = versions._commits(spark, store)
    store_tables(spark, store, {"a": spark.range(2)})
    monkeypatch.setattr(versions, "_commits", lambda *_: before)  # as seen before the other change
    with pytest.raises(Exception, match="exist"):
        store_tables(spark, store, {"a": spark.range(3)})
    monkeypatch.undo()
    assert _values(read_tables(spark, store)) == {"a": [0, 1]}
