import collections

import numpy as np
import pytest

from shoal.llm.sharding import fill_lookup_table, place, write_shards


def test_shards_claim_equal_shares():
    counts = np.bincount(fill_lookup_table([f"s{i}" for i in range(7)], 997))
    assert counts.max() - counts.min() <= 1 and counts.sum() == 997


def test_removing_a_shard_moves_little_else():
    names = [f"s{i}" for i in range(10)]
    before, after = fill_lookup_table(names, 9973), fill_lookup_table(names[:-1], 9973)
    stayed = before != 9
    assert (before[stayed] != after[stayed]).mean() < 0.15


def test_bad_tables_are_refused():
    for shards, size in (([], 7), (["a", "a"], 7), (["a", "b"], 8), (["a", "b", "c"], 3)):
        with pytest.raises(ValueError):
            fill_lookup_table(shards, size)


def test_every_row_is_placed_and_written_once(spark, tmp_path):
    rows = [(i % 50 if i % 7 else None, "t" * i) for i in range(300)] + [(5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'old' AS shard")
    placed = place(docs, ["a", "b", "c"]).collect()
    assert collections.Counter((r["doc_id"], r["text"]) for r in placed) == collections.Counter(rows)
    assert all(len({r["shard"] for r in placed if r["doc_id"] == k}) == 1 for k in {r["doc_id"] for r in placed})
    write_shards(docs, ["a", "b", "c"], str(tmp_path / "out"))
    stored = spark.read.parquet(str(tmp_path / "out")).collect()
    assert collections.Counter((r["doc_id"], r["text"], r["shard"]) for r in stored) == \
        collections.Counter((r["doc_id"], r["text"], r["shard"]) for r in placed)
    assert place(docs.limit(0), ["a"]).collect() == []


def test_columns_named_like_helpers_stay(spark):
    docs = spark.createDataFrame([(1, "s", "old")], "doc_id long, shard_slot string, shard string")
    assert place(docs, ["a"]).first().asDict() == {"doc_id": 1, "shard_slot": "s", "shard": "a"}
