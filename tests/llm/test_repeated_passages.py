"""Repeats against a brute-force count of all strings, and suffix arrays against plain sorting."""

import collections
import random

import pytest

from shoal.llm import repeated_passages
from shoal.llm.repeated_passages import remove_repeats
from shoal.llm.suffix_array import common_prefixes, suffix_array


@pytest.mark.parametrize("alphabet", [b"ab", b"a", b"abcdefgh", bytes(range(256))])
def test_suffix_array(alphabet):
    rng = random.Random(alphabet[-1])
    for n in (0, 1, 2, 3, 50, 400):
        text = bytes(rng.choices(alphabet, k=n))
        order = suffix_array(text, n + 1)
        assert order.tolist() == sorted(range(n), key=lambda i: text[i:])
        want = [next((k for k in range(30) if text[a + k:a + k + 1] != text[b + k:b + k + 1] or max(a, b) + k >= n), 30) for a, b in zip(order, order[1:])]
        assert common_prefixes(text, order, 30).tolist() == want


def brute(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), sum(gone), runs, bytes(b for b, g in zip(d, gone) if not g)))
    return out


@pytest.mark.parametrize("compared", [4000, 3])
@pytest.mark.parametrize("length", [40, 37])
def test_matches_brute_force(spark, monkeypatch, length, compared):
    monkeypatch.setattr(repeated_passages, "MAX_COMPARED", compared)
    monkeypatch.setattr(repeated_passages, "_CHUNK_BYTES", 500)
    rng = random.Random(length)

    def fresh(n):
        return "".join(rng.choices("abcdefé ñ\n", k=n))

    passages = [fresh(rng.randrange(20, 150)) for _ in range(8)]
    texts = [None, "", "x", "a" * 300, "ab" * 70, "b" + "ab" * 21, "abc" * 14, fresh(2500)]
    for _ in range(60):
        texts.append("".join(rng.choice([fresh(rng.randrange(60)), rng.choice(passages), rng.choice(passages)[rng.randrange(15):]]) for _ in range(5)))
    base = fresh(200)
    texts += [base[:i] + "#" + base[i + 1:] for i in range(0, 200, 9)] + [texts[-1]] * 3 + [texts[-1] + texts[-1]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS kept", "2 AS n", "3 AS stop")
    got = {r["doc_id"]: (r["n_bytes"], r["n_bytes"] - len(r["kept"]), len(r["removed"]), bytes(r["kept"])) for r in remove_repeats(docs, length).collect()}
    want = dict(enumerate(brute(texts, length)))
    assert [(i, got[i][:3], want[i][:3]) for i in want if got[i] != want[i]] == []
    assert remove_repeats(docs.limit(0), length).collect() == []


def test_columns_named_like_helpers_stay(spark):
    names = ["key", "spans", "text_bytes", "text_key", "cut", "row"]
    docs = spark.createDataFrame([("abcdefgh", *names), ("xabcdefy", *names)], ", ".join(f"`{c}` string" for c in ["text", *names]))
    rows = remove_repeats(docs, length=6).collect()
    assert {bytes(r["kept"]) for r in rows} == {b"gh", b"xy"}
    assert all(r[c] == c for r in rows for c in names)
