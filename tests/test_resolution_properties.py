"""Survivor selection and state expansion against independent pandas versions, and their laws."""

import os

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from shoal.operators.resolution import GROUP_KEY, LOCATION_COLUMNS, pick_survivors, with_group_key
from shoal.plans import case_mart, locations
from tests.conftest import as_bag, spark_rows

SCHEMA = ("id bigint, fips bigint, admin2 string, city string, state string, country string, latitude double, "
          "longitude double, combined_key string")


def flat_map_rows(df, fn, schema):
    """Apply ``fn`` to every batch of ``df``."""
    return df.mapInPandas(lambda batches: (fn(batch) for batch in batches), schema)


def map_groups(df, keys, fn, schema):
    """Apply ``fn`` to all rows of each key."""
    return df.groupBy(*keys).applyInPandas(fn, schema)


def _rank(row):
    ck, fips, state = row["combined_key"], row["fips"], row["state"]
    if ck is not None and not pd.isna(fips):
        tier, score = 3, int(fips)
    elif ck is not None:
        tier, score = 2, len(ck.strip())
    elif pd.isna(fips) and state is not None:
        tier, score = 1, len(state.strip())
    else:
        tier, score = 0, 0
    if score <= 0:
        tier, score = 0, 0
    return (-tier, -score, row["id"])


def _best_of_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.astype(object).where(pdf.notna(), None)
    order = sorted(range(len(pdf)), key=lambda i: _rank(pdf.iloc[i]))
    return pdf.iloc[[order[0]]][LOCATION_COLUMNS]


def _pandas_survivors(df):
    keyed = with_group_key(df).withColumn("_g", F.coalesce(F.concat_ws("|", "_g_lat", "_g_lon"), F.lit("")))
    keyed = keyed.withColumn("_g", F.when(F.col("_g_id").isNotNull(), F.concat(F.lit("id"), F.col("_g_id")))
                             .otherwise(F.col("_g")))
    return map_groups(keyed.select("_g", *LOCATION_COLUMNS), ["_g"], _best_of_group, SCHEMA)


def test_survivors_match_pandas_version(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    locs = case_mart.build_location_dimension(spark, root)
    got = pick_survivors(with_group_key(locs), GROUP_KEY).select(*LOCATION_COLUMNS)
    want = _pandas_survivors(locs)
    assert as_bag(spark_rows(got)) == as_bag(spark_rows(want))


coords = st.sampled_from([None, 0.0, -0.0, 1.5, 2.5])
texts = st.sampled_from([None, "", " TX ", "Texas", "tx", "US", "Travis, Texas, US", "\tWA"])
rows = st.lists(st.tuples(st.integers(1, 30), st.sampled_from([None, 0, 48001, 48453]), texts,
                          st.sampled_from(["US", " us", "Canada"]), coords, coords, texts),
                min_size=1, max_size=25)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_resolution_laws(spark, data):
    # Made-up location rows with every kind of odd coordinate and text.
    records = [(i, f, None, None, s, c, la, lo, k) for i, f, s, c, la, lo, k in data]
    df = spark.createDataFrame(records, SCHEMA)
    once = locations.resolve(df).resolved
    shuffled = locations.resolve(df.repartition(7, "state").orderBy(F.rand(3))).resolved
    assert as_bag(spark_rows(once)) == as_bag(spark_rows(shuffled))
    twice = locations.resolve(once).resolved
    assert as_bag(spark_rows(twice)) == as_bag(spark_rows(once))
    run = locations.resolve(df)
    kept = {r["id"] for r in run.resolved.collect()}
    removed = {r["rid_id"] for r in run.crosswalk.collect()}
    assert not kept & removed
    assert kept | removed == {r["id"] for r in df.collect()}
