import random
import re
import zlib
from collections import Counter

import pytest

from shoal.llm.spelling_variants import document_variants, group_variants, link_near_words, minimal_automaton, near_pairs
from shoal.tables import read_table


def plain_pairs(words):
    """Near words by trying every deletion: both ways of a deletion, and equal rests of a replacement."""
    known, by_rest, pairs = set(words), {}, set()
    for w in words:
        for i in range(len(w)):
            rest = w[:i] + w[i + 1:]
            if rest in known:
                pairs |= {(w, rest), (rest, w)}
            by_rest.setdefault((i, rest), set()).add(w)
    for group in by_rest.values():
        pairs |= {(a, b) for a in group for b in group if a != b}
    return pairs


def made_up_words(seed, n, letters="abé", lengths=(7, 8, 9, 12)):
    draw = random.Random(seed)
    return sorted({"".join(draw.choices(letters, k=draw.choice(lengths))) for _ in range(n)})


def test_automaton_is_minimal():
    start = minimal_automaton(["tap", "taps", "top", "tops"])
    assert start["t"]["a"] is start["t"]["o"]
    assert minimal_automaton([]) == {}


@pytest.mark.parametrize("seed", range(5))
def test_composition_finds_every_pair_once(seed):
    words = made_up_words(seed, 300, lengths=(1, 2, 3, 4, 5, 6))
    found = list(near_pairs(minimal_automaton(words)))
    assert len(found) == len(set(found) | {(b, a) for a, b in found}) / 2
    assert {p for a, b in found for p in ((a, b), (b, a))} == plain_pairs(words)


@pytest.mark.parametrize("most_words", [50_000, 20])
def test_partitions_lose_no_pair(spark, most_words):
    words = made_up_words(7, 1500)
    found = link_near_words(spark.createDataFrame([(w,) for w in words], "word string"), most_words=most_words)
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain_pairs(words)


def plain_variants(counts):
    near = {}
    for a, b in plain_pairs(counts):
        near.setdefault(a, []).append((-counts[b], b))
    forms = {w: min(found)[1] for w, found in near.items() if -min(found)[0] >= 10 * counts[w]}

    def root(w):
        return root(forms[w]) if w in forms else w

    return sorted((w, forms.get(w), root(w), n, len(near.get(w, [])), counts.get(forms.get(w))) for w, n in counts.items())


def test_document_words(spark, sf0001):
    counts = Counter()
    for r in read_table(spark, sf0001, "documents").collect():
        for run in re.findall("[A-Za-zÀ-ÿ]+", r["text"] or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{r['doc_id']}:{run}".encode())
            counts[run[:h % len(run)] + run[h % len(run) + 1:] if h % 31 == 0 else run] += 1
    want = plain_variants({w: n for w, n in counts.items() if len(w) >= 7 and n >= 2})
    found = sorted(map(tuple, document_variants(spark, sf0001).collect()))
    assert len(found) > 100 and found == want


def test_forms_are_followed_to_the_last(spark):
    counts = {"abcdefgh": 1, "abcdefg": 10, "abcdefx": 100, "abcdeyx": 1000, "abcdeyz": 10000, "zzzzzzz": 3, "zzzzzzzz": 3}
    found = group_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert sorted(map(tuple, found.collect())) == plain_variants(counts)
    assert group_variants(spark.createDataFrame([], "word string, n long")).collect() == []
