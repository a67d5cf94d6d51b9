"""The case mart brought up to date file by file equals one built from all files."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shoal.plans.case_mart import case_mart
from shoal.plans.mart_upkeep import update_mart
from shoal.sources.versions import Merge, merge_tables, read_tables, table_folders
from shoal.streaming.case_status import follow_reports


def bag(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture
def store():
    return os.path.join(tempfile.mkdtemp(prefix="shoal-store-"), "mart")


def test_untouched_buckets_keep_their_files(spark, store):
    def add(keys, value):
        rows = spark.createDataFrame([(k, value) for k in keys], "key long, value long")
        merge = Merge(rows, F.col("key") % 4, lambda r: r.groupBy("key").agg(F.max("value").alias("value")))
        return merge_tables(spark, store, {"t": merge})["t"]

    add(range(8), 1)
    first = table_folders(spark, store, "t")
    before, after = add([2, 6, 10], 5)
    second = table_folders(spark, store, "t")
    assert len(first) == len(second) == 4 and len(set(first) & set(second)) == 3
    assert bag(before) == bag(spark.createDataFrame([(2, 1), (6, 1)], before.schema))
    assert {tuple(r) for r in after.collect()} == {(2, 5), (6, 5), (10, 5)}
    assert {tuple(r) for r in read_tables(spark, store)["t"].collect()} == {(k, 5 if k in (2, 6) else 1) for k in range(8)} | {(10, 5)}
    add([], 0)
    assert table_folders(spark, store, "t") == second


def test_stream_of_reports_updates_the_mart(spark, sf0001, store):
    table = f"{sf0001}/daily_reports.parquet"
    stream = spark.readStream.schema(spark.read.parquet(table).schema).parquet(f"{table}*")
    follow_reports(stream, store, f"{store}/checkpoint", update_mart)
    assert bag(read_tables(spark, store)["cases"]) == bag(case_mart(spark, sf0001)[1])
