import re
from collections import Counter

import numpy as np
import pytest

from shoal.llm import collocations
from shoal.llm.collocations import document_collocations, find_collocations, merge_summaries
from shoal.tables import read_table

COLUMNS = ["group", "rank", "phrase", "a", "l", "r", "n", "score"]


def plainly(rows, least=10, listed=2000):
    """The same report with dictionaries of all phrases."""
    counts = {}
    for group, text in rows:
        found = counts.setdefault(group or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            found.update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for group, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {p for q, b in candidates.items() if len(q) == 3 for p in (q[:2], q[1:]) if 100 * b >= 50 * f[p]}
        ranked = []
        for p, a in candidates.items():
            if p not in covered:
                score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(c for p, c in f.items() if len(p) == 1)
        out += [(group, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:listed], 1)]
    return sorted(out)


def test_equal_to_counting_every_phrase(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    want = plainly([(r["lang"], r["text"]) for r in docs.collect()])
    assert len(want) > 100
    assert sorted(map(tuple, document_collocations(spark, sf0001).collect())) == want


def test_odd_texts_and_small_chunks(spark, monkeypatch):
    monkeypatch.setattr(collocations, "_CHUNK", 300)
    rows = [("en", "New York is big. new york\tis far; New, York"), ("en", None), ("en", ""), (None, "a b a b a b"), ("xx", " . ,\r\n"),
            ("en", "Été Été  \x00   x" * 40), ("de", "z" * 5000 + " y " + "z" * 5000 + " y")] * 6
    found = find_collocations(spark.createDataFrame([(g, t, 1) for g, t in rows], "lang string, text string, n int"), group_column="lang")
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect())) == plainly(rows)


def test_no_rows(spark):
    assert find_collocations(spark.createDataFrame([], "text string")).collect() == []


@pytest.mark.parametrize("least", [2, 5, 10])
def test_summaries_keep_every_frequent_key(least):
    random = np.random.default_rng(least)
    stream = np.minimum(random.zipf(1.3, 20000), 5000).astype(np.uint32)
    capacity = len(stream) // least + 1
    keys, counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
    for part in np.array_split(stream, 50):
        keys, counts = merge_summaries(np.append(keys, part), np.append(counts, np.ones(len(part), np.int64)), capacity // 4)
        assert len(keys) <= capacity // 4
    often = {k for k, n in Counter(stream.tolist()).items() if n > 4 * least}
    assert often and often <= set(keys.tolist())
