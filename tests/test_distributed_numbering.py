"""Distributed numbering (file line numbers, ids of identical rows) against brute-force versions."""

import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shoal.sources.csv_files import file_lines

line = st.text(alphabet="abcxyz,\" 0123", min_size=0, max_size=30)
files = st.lists(st.lists(line, min_size=1, max_size=60), min_size=1, max_size=4)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(files)
def test_line_numbers_survive_small_splits(spark, contents):
    folder = tempfile.mkdtemp(prefix="shoal-lines-")
    want = set()
    for i, lines in enumerate(contents):
        path = os.path.join(folder, f"f{i}.csv")
        with open(path, "w") as f:
            f.write("\n".join(lines) + "\n")
        want |= {(f"f{i}.csv", n, text) for n, text in enumerate(lines, start=1)}
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        got = {(r["file_path"].rsplit("/", 1)[1], r["line_no"], r["line"]) for r in file_lines(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert got == want


rows = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 2)), min_size=1, max_size=80)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows, st.integers(1, 9))
def test_row_ids_do_not_depend_on_layout(spark, data, parts):
    from collections import Counter

    from shoal.plans.app_documents import with_row_ids
    df = spark.createDataFrame(data, "k string, v int")
    one = {(r["k"], r["v"], r["rid"]) for r in with_row_ids(df.coalesce(1), "rid").collect()}
    many = {(r["k"], r["v"], r["rid"]) for r in with_row_ids(df.repartition(parts), "rid").collect()}
    assert one == many and len(one) == len(data)
    per_row = Counter((k, v) for k, v, _ in one)
    for (k, v), n in per_row.items():
        ordinals = sorted(int(rid.rsplit("-", 1)[1]) for kk, vv, rid in one if (kk, vv) == (k, v))
        assert ordinals == list(range(n))
