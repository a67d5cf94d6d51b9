"""SimHash groups against all pairs, over made-up texts."""

import random
import re

import numpy as np
import xxhash

from shoal.llm.simhash import allocate, close_fingerprints, near_duplicates


def plain_fingerprint(text, k=3):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, distance=3):
    label = {i: i for i, _ in prints}
    for _ in prints:
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= distance:
                    label[i] = label[j] = min(label[i], label[j])
    return label


def test_matches_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [None, "", " \t\n", "One", "one", "one two", "É x É", "x " * 3000]
    for _ in range(12):
        words = rng.choices(vocabulary, k=400)
        texts.append(" ".join(words))
        for at in range(4):
            words[rng.randrange(400)] = f"edit{at}"
            texts.append(" ".join(words))
    rows = list(enumerate(texts, 10))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS fingerprint", "1 AS id")
    prints = [(i, plain_fingerprint(t)) for i, t in rows]
    want = plain_groups(prints)
    assert len(set(want.values())) < len(rows) - 20
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in near_duplicates(docs).collect()}
    assert got == {i: (f"{p:016x}", want[i]) for i, p in prints}
    assert near_duplicates(docs.limit(0)).collect() == []


def test_search_finds_every_close_pair(spark):
    rng = random.Random(1)
    values = set()
    for _ in range(60):
        base = rng.getrandbits(40)  # high bits never vary, so some bit groups hold one value
        values.update(base ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for _ in range(6))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    got = {tuple(sorted(r)) for r in close_fingerprints(spark.createDataFrame([(v,) for v in signed], "bits long"), 3).collect()}
    assert got == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}


def test_budgets_cover_the_distance_at_least_cost():
    costs = np.random.default_rng(0).random((4, 5, 50)).cumsum(axis=1)
    budgets = allocate(costs, 3)
    assert ((budgets + 1).sum(axis=0) == 4).all()
    spread = [(a, b, c, 4 - a - b - c) for a in range(5) for b in range(5 - a) for c in range(5 - a - b)]
    for i in range(50):
        assert np.isclose(sum(costs[g, budgets[g, i] + 1, i] for g in range(4)), min(sum(costs[g, s[g], i] for g in range(4)) for s in spread))
