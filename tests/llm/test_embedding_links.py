"""Embedding links against all pairs, over made-up vectors."""

import numpy as np
import pytest

from shoal.llm import embedding_links
from shoal.llm.embedding_links import near_duplicates
from shoal.llm.hnsw import NavigableGraph

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute(rows, threshold=0.93):
    unit = {}
    for i, v, label in rows:
        if v and label is not None and None not in v and np.isfinite(v).all() and np.any(v):
            x = np.array(v, dtype=np.float32).astype(float)
            unit[i] = (label, x / np.linalg.norm(x))
    links = {i: {j for j, (k, y) in unit.items() if i in unit and j != i and k == unit[i][0] and len(y) == len(unit[i][1]) and y @ unit[i][1] >= threshold}
             for i, *_ in rows}
    label = {i: i for i in links}
    for _ in range(50):
        for i, near in links.items():
            label[i] = min([label[i], *(label[j] for j in near)])
    return {i: (len(links[i]), label[i], label[i] == i) for i in links}


def made_up_rows():
    rng = np.random.default_rng(3)
    vectors = []
    for _ in range(25):
        centre = rng.normal(size=16)
        vectors += [(centre + rng.normal(size=16) * rng.choice([0.02, 0.3])).astype(np.float32).tolist() for _ in range(rng.integers(1, 25))]
    vectors += vectors[:9] + [(np.array(vectors[0]) * 3).astype(np.float32).tolist()]
    rows = [(int(i), v, int(rng.integers(2))) for i, v in zip(rng.permutation(len(vectors)), vectors)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0] * 3, [1.0] * 3]
    return rows + [(10_000 + i, v, 1) for i, v in enumerate(odd)] + [(20_000, vectors[0], None)]


@pytest.mark.parametrize("shard_vectors", [60, 100_000])
def test_matches_all_pairs(spark, shard_vectors):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS id", "2 AS n_links")
    got = {r[0]: tuple(r)[1:] for r in near_duplicates(df, shard_vectors=shard_vectors).collect()}
    assert got == brute(rows)


def test_no_vectors(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_graph_finds_near_copies_among_unrelated_vectors():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(3000, 64))
    x[1500:] = x[:1500] + rng.normal(size=(1500, 64)) * 0.2
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    graph = NavigableGraph(x)
    found = sum(i + 1500 in graph.within(x[i], 0.93, 64) for i in range(0, 1500, 5))
    assert found >= 0.9 * 300


def test_beam_is_widened_for_few_links(monkeypatch):
    class NarrowGraph(NavigableGraph):
        """Finds only the vector itself until the beam is wide."""

        def __init__(self, vectors):
            self.vectors = vectors

        def within(self, query, radius, beam):
            near = self.vectors @ query
            return np.flatnonzero(near >= (radius if beam >= 256 else 1 - 1e-9))

    monkeypatch.setattr(embedding_links, "NavigableGraph", NarrowGraph)
    x = np.random.default_rng(5).normal(size=(3000, 64))
    x[:3] = x[3:6] + 0.01
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    shard = embedding_links._Shard(np.arange(3000), np.ones(3000, dtype=int), x, 0.93)
    assert shard.beam == 256 and shard.link(x[3], 3) == (1, 0)
