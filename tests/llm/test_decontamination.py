"""Leaks planted in made-up documents, and the latent basis against a full SVD."""

import random

import numpy as np

from shoal.llm.decontamination import common_subsequence, find_leaks, latent_basis, position_masks


def plain_lcs(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(row[j + 1], new[-1]))
        row = new
    return row[-1]


def test_common_subsequence():
    rng = random.Random(2)
    for _ in range(200):
        a, b = (rng.choices("abcd", k=rng.randrange(1, 30)) for _ in range(2))
        assert common_subsequence(position_masks(a), len(a), b) == plain_lcs(a, b)


def test_basis_spans_the_leading_singular_vectors(spark):
    rng = np.random.default_rng(1)
    dense = rng.normal(size=(40, 6)) @ rng.normal(size=(6, 30)) + rng.normal(size=(40, 30)) * 1e-3
    basis = latent_basis(spark, [(np.arange(30), row) for row in dense], 30, 6)
    leading = np.linalg.svd(dense)[2][:6]
    assert np.allclose(np.linalg.svd(leading @ basis)[1], 1, atol=1e-4)


def test_copied_and_reworded_items_are_found(spark):
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 8))) for _ in range(3000)]
    common = vocabulary[:40]

    def text(n):
        return [rng.choice(common if rng.random() < 0.5 else vocabulary) for _ in range(n)]

    items = [(i, text(rng.randrange(12, 130))) for i in range(60)]
    docs, want = [(1000 + i, " ".join(text(rng.randrange(1, 900)))) for i in range(200)], set()
    for i, words in items:
        reworded = [w for k, w in enumerate(words) if k % 6 != 2 or k >= len(words) - 5]
        own = words if i % 2 else reworded
        docs.append((i, " ".join(text(rng.randrange(300)) + own + text(rng.randrange(300)))))
        want.add((i, i))
    docs += [docs[-1], (None, None), (5000, ""), (5001, " ".join(text(60_000) + items[3][1]))]
    want.add((5001, 3))
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS item_id", "2 AS id")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items] + [(98, None), (99, " "), (None, "x")], "item_id long, text string")
    found = [(r["doc_id"], r["item_id"]) for r in find_leaks(df, benchmark).collect()]
    assert set(found) == want and len(found) == len(want) + 1
    assert find_leaks(df, benchmark.limit(0)).collect() == [] == find_leaks(df.limit(0), benchmark).collect()


def test_copies_are_found_in_benchmarks_larger_than_the_latent_space(spark):
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(8000)]
    rarity = [1 / (k + 3) for k in range(len(vocabulary))]
    items = [(i, rng.choices(vocabulary, rarity, k=rng.randrange(6, 30))) for i in range(900)]
    docs = [(i, " ".join(rng.choices(vocabulary, rarity, k=60) + words + rng.choices(vocabulary, rarity, k=60))) for i, words in items]
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in items], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()}
    assert {(i, i) for i, _ in items} <= found


def test_short_items_match_only_words_that_stand_together(spark):
    scattered = "who filler filler once filler filler filler wrote filler filler filler the filler filler long filler filler filler poem " * 3
    docs = [(1, scattered), (2, "tell me who once wrote the long poem please"), (3, "what filler " * 9 + "is filler " * 9), (4, "what is it")]
    benchmark = spark.createDataFrame([(1, "Who once wrote the long poem?"), (2, "what is")], "item_id long, text string")
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert [(r["doc_id"], r["item_id"]) for r in found] == [(2, 1)]
