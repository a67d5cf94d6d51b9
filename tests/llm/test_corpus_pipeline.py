"""The whole pipeline over a small made-up corpus with one case for each stage."""

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdefghijklm", k=rng.randrange(2, 9))) for _ in range(2000)]

    def text(n):
        return " ".join(rng.choices(vocabulary, k=n))

    item, passage, copied = text(30), text(60), text(250)
    # The insult is made up for the test.
    docs = {i: text(120) + (" muckwit muckwit" * 2 if i % 5 == 0 else "") for i in range(200)}
    docs |= {301: copied, 302: copied + " ", 303: text(50) + " " + passage + text(50), 304: passage + " " + text(70), 305: text(40) + " " + item, 306: None, 307: ""}
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(i, t, None, "s", len(t or "")) for i, t in docs.items()], columns).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == {i for i in docs if i >= 200 or i % 5} - {302, 305, 307}
    assert all(r["exact"] for r in got.values())
    assert got[304]["n_tokens"] < got[1]["n_tokens"] and got[306]["n_tokens"] == 0


def test_stages_with_odd_rows_and_clashing_columns(spark, tmp_path):
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    extra = ["kept_id", "leaked_id", "score", "kept", "removed", "n_bytes", "doc", "fingerprint", "component_id"]
    docs = spark.createDataFrame([(i, t, 0, *extra) for i, t in [(1, "a b c d"), (1, "a b c d"), (None, "e f g h"), (2, None), (3, "")]],
                                 "doc_id long, text string, n_chars long, " + ", ".join(f"{c} string" for c in extra))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, docs, str(tmp_path)).collect()
        assert rows and all(r[c] == c for r in rows for c in extra), name
        assert len(rows) == (4 if name == "simhash_near_dedup" else 5), name
        assert stage(spark, docs.limit(0), str(tmp_path)).columns == docs.columns
