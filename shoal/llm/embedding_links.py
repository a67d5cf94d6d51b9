"""Near-duplicate embeddings: small-world graphs per shard, searched by every vector of a label.

Vectors of one label are dealt over shards of bounded size. Each shard is indexed by one task, and
every vector of the label then searches every shard; the vectors stream through, so a task holds
one index and one batch. Before answering, the task compares searches for vectors that have links
with brute force and widens its beam until they agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.llm.hnsw import NavigableGraph
from shoal.operators.components import connected_components
from shoal.session import cut_lineage
from shoal.tables import read_table

SHARD_VECTORS = 200_000
AUDITED_SEARCHES = 1000
_AUDIT_BATCH = 64
#: Random arrangements in which vectors with links are looked for, and neighbours compared in each.
_AUDIT_TABLES, _AUDIT_NEIGHBOURS = 8, 4
TARGET_RECALL = 0.995
#: Single precision decides which vectors are verified in double precision.
_SLACK = 1e-5


def _unit(embeddings: pd.Series) -> np.ndarray:
    vectors = np.stack(embeddings.to_list()).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class _Shard:
    """One indexed shard that links vectors and remembers which of its members belong together."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, threshold: float):
        self.ids, self.copies, self.vectors, self.threshold = ids, copies, vectors, threshold
        self.graph = NavigableGraph(vectors)
        self.parent = np.arange(len(ids))
        self.beam = self._audited_beam()

    def _likely_linked(self, single: np.ndarray) -> np.ndarray:
        """Members that lie on the same side of random planes as a vector they link to, in random order."""
        rng, found = np.random.default_rng(7), np.zeros(len(single), dtype=bool)
        bits = min(16, max(1, len(single).bit_length() - 3))
        for _ in range(_AUDIT_TABLES):
            sides = single @ rng.normal(size=(single.shape[1], bits)).astype(np.float32) > 0
            code = sides @ (1 << np.arange(bits))
            order = np.lexsort((rng.random(len(code)), code))
            for step in range(1, min(_AUDIT_NEIGHBOURS + 1, len(order))):
                one, other = order[:-step], order[step:]
                together = code[one] == code[other]
                one, other = one[together], other[together]
                near = np.einsum("ij,ij->i", single[one], single[other]) >= self.threshold
                found[one[near]] = found[other[near]] = True
        return rng.permutation(np.flatnonzero(found))

    def _linked_sample(self) -> list[tuple[int, np.ndarray]]:
        """Up to ``AUDITED_SEARCHES`` vectors that have links, each with all vectors it links to.

        Likely ones are compared with the whole shard first, then as many random ones, so the work
        grows with the shard and not with its square.
        """
        single, linked = self.vectors.astype(np.float32), []
        likely = self._likely_linked(single)[:AUDITED_SEARCHES]
        others = np.setdiff1d(np.arange(len(single)), likely)
        order = np.concatenate([likely, np.random.default_rng(7).permutation(others)[:AUDITED_SEARCHES - len(likely)]])
        for at in range(0, len(order), _AUDIT_BATCH):
            drawn = order[at:at + _AUDIT_BATCH]
            for i, near in zip(drawn, single[drawn] @ single.T >= self.threshold - _SLACK):
                near[i] = False
                others = np.flatnonzero(near)
                others = others[self.vectors[others] @ self.vectors[i] >= self.threshold]
                if len(others):
                    linked.append((i, others))
        return linked

    def _audited_beam(self) -> int:
        linked = self._linked_sample()
        wanted = TARGET_RECALL * sum(len(others) for _, others in linked)
        beam = 32
        while beam < len(self.ids) and sum(len(np.intersect1d(self.search(self.vectors[i], beam), others)) for i, others in linked) < wanted:
            beam *= 2
        return beam

    def search(self, vector: np.ndarray, beam: int) -> np.ndarray:
        hits = self.graph.within(vector, self.threshold - _SLACK, beam)
        return hits[self.vectors[hits] @ vector >= self.threshold]

    def link(self, vector: np.ndarray, own_id: int) -> tuple[int, int] | None:
        """How many vectors other than ``own_id`` are linked, copies counted, and the smallest id met."""
        hits = self.search(vector, self.beam)
        hits = hits[self.ids[hits] != own_id]
        if not len(hits):
            return None
        roots = self.parent[hits]
        while (self.parent[roots] != roots).any():
            roots = self.parent[roots]
        self.parent[hits] = self.parent[roots] = roots.min()
        return int(self.copies[hits].sum()), int(self.ids[hits[0]])

    def member_links(self) -> pd.DataFrame:
        up = np.flatnonzero(self.parent != np.arange(len(self.parent)))
        return pd.DataFrame({"id": self.ids[up], "other": self.ids[self.parent[up]], "links": 0})


def _search_shards(batches: Iterator[pd.DataFrame], threshold: float) -> Iterator[pd.DataFrame]:
    """Rows sorted by shard, members before searches, to ``id, other, links``."""
    key, members, shard = None, [], None
    for batch in batches:
        for (part, searches), rows in batch.groupby(["shard_key", "searches"], sort=True):
            if part != key:
                if shard:
                    yield shard.member_links()
                key, members, shard = part, [], None
            ids, vectors = rows["id"].to_numpy(), _unit(rows["embedding"])
            if not searches:
                members.append((ids, rows["copies"].to_numpy(), vectors))
                continue
            if shard is None:
                shard = _Shard(*(np.concatenate(x) for x in zip(*members)), threshold)
                members = []
            found = [(i, hit[1], hit[0]) for i, v in zip(ids.tolist(), vectors) if (hit := shard.link(v, i))]
            yield pd.DataFrame(found, columns=["id", "other", "links"])
    if shard:
        yield shard.member_links()


def near_duplicates(vectors: DataFrame, threshold: float = 0.93, id_column: str = "vec_id", vector_column: str = "embedding",
                    label_column: str = "label", shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """``<id>, n_links, component_id, kept`` for every row of ``vectors``.

    Two vectors are linked when they share a label and their cosine, in double precision, is at
    least ``threshold``. ``n_links`` counts the other vectors linked directly, ``component_id`` is
    the smallest id reachable by links and ``kept`` marks the row that carries it. Vectors that are
    NULL, empty, zero or hold NULL or non-finite numbers, and those without a label, link with
    nothing; vectors of different length never link. Ids are unique integers. Exact copies are
    searched once and counted as linked. Other columns are ignored.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"),
                          F.col(vector_column).alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    distinct = cut_lineage(rows.where(usable).groupBy("label", "embedding").agg(F.min("id").alias("first_id"), F.count("*").alias("copies")))
    sizes = distinct.groupBy("label", F.size("embedding").alias("dims")).agg(F.ceil(F.count("*") / shard_vectors).cast("int").alias("shards"))
    sized = distinct.withColumn("dims", F.size("embedding")).join(sizes, ["label", "dims"])

    def shard_key(shard: Column) -> Column:
        return F.concat_ws("/", "dims", shard.cast("string"), F.col("label").cast("string"))

    columns = ["shard_key", "searches", F.col("first_id").alias("id"), "copies", "embedding"]
    members = sized.withColumn("shard_key", shard_key(F.pmod(F.xxhash64("first_id"), F.col("shards")))).withColumn("searches", F.lit(False))
    searches = (sized.withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
                .withColumn("shard_key", shard_key(F.col("shard"))).withColumn("searches", F.lit(True)))
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = (members.select(*columns).union(searches.select(*columns)).repartition(partitions, "shard_key")
             .sortWithinPartitions("shard_key", "searches", "id"))
    found = cut_lineage(dealt.mapInPandas(lambda b: _search_shards(b, threshold), "id long, other long, links long"))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("id", "other"))
    judged = cut_lineage(
        distinct.join(counts, F.col("first_id") == counts["id"], "left").drop("id").join(components, F.col("first_id") == F.col("node"), "left")
        .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "first_id").alias("component_id")))
    joined = rows.join(judged, ["label", "embedding"], "left")
    component = F.coalesce("component_id", "id")
    return joined.select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), (component == F.col("id")).alias("kept"))


def link_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and near-duplicate groups of every stored embedding."""
    return near_duplicates(read_table(spark, root, "embeddings"))
