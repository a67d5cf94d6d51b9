"""Near-duplicate documents by SimHash fingerprints and generalised pigeonhole search.

Two fingerprints within a small bit distance must agree closely on at least one group of bits. The
search groups correlated bits, so that the groups tell fingerprints apart evenly, and gives each
fingerprint its own distance budget per group: groups where its value is common get none, groups
where it is rare get more. The budgets are chosen by dynamic programming on exact counts of how
many fingerprints each group would bring up.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.operators.components import connected_components
from shoal.session import cut_lineage
from shoal.tables import read_table

BITS = 64
GROUPS = 4
GROUP_BITS = BITS // GROUPS
SEED = 42
#: Cost of sending one probe, in verified candidates.
PROBE_COST = 3.0


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 when it has no words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(itertools.islice(words, i, None) for i in range(shingle_words)), strict=False))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in shingles], dtype=np.uint64)
    counts = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at:at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int, id_column: str, text_column: str) -> DataFrame:
    """``id, bits`` for every row; ``bits`` is the fingerprint as a signed 64-bit integer."""
    id_type = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.array([fingerprint(t, shingle_words) for t in batch["text"]], dtype=np.uint64).view(np.int64)
            yield pd.DataFrame({"id": batch["id"], "bits": bits})

    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInPandas(run, f"id {id_type}, bits long")


def _bit(column: str, b: int) -> Column:
    return F.shiftrightunsigned(column, b).bitwiseAND(F.lit(1))


def group_correlated_bits(distinct: DataFrame) -> list[list[int]]:
    """Four groups of sixteen bit numbers, strongly correlated bits together."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        together = np.zeros((BITS, BITS))
        rows = 0
        for batch in batches:
            raw = batch["bits"].to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8)
            ones = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float32)
            together += ones.T @ ones
            rows += len(ones)
        if rows:
            pairs = [(a, b) for a in range(BITS) for b in range(a, BITS)]
            yield pd.DataFrame({"a": [p[0] for p in pairs], "b": [p[1] for p in pairs],
                                "n": [together[p] for p in pairs], "total": float(rows)})

    sums = distinct.mapInPandas(count, "a int, b int, n double, total double").groupBy("a", "b").agg(F.sum("n"), F.sum("total")).collect()
    share = np.zeros((BITS, BITS))
    for a, b, n, total in sums:
        share[a, b] = share[b, a] = n / total
    p = np.diag(share)
    spread = np.sqrt(np.outer(p * (1 - p), p * (1 - p)))
    tie = np.abs(np.divide(share - np.outer(p, p), spread, out=np.zeros_like(share), where=spread > 1e-12))
    left, groups = set(range(BITS)), []
    for _ in range(GROUPS):
        own = [max(sorted(left), key=lambda b: tie[b, sorted(left)].sum())]
        left.discard(own[0])
        while len(own) < GROUP_BITS:
            own.append(max(sorted(left), key=lambda b: tie[b, own].sum()))
            left.discard(own[-1])
        groups.append(sorted(own))
    return groups


def _group_value(groups: list[list[int]], g: int) -> Column:
    value = F.lit(0).cast("long")
    for at, b in enumerate(groups[g]):
        value = value.bitwiseOR(F.shiftleft(_bit("bits", b), at))
    return value.cast("int")


def candidate_counts(histogram: np.ndarray, max_distance: int) -> np.ndarray:
    """For each distance t and value v, how many fingerprints have a group value within t bits of v."""
    exact = np.zeros((max_distance + 1, len(histogram)))
    exact[0] = histogram
    values = np.arange(len(histogram))
    for b in range(GROUP_BITS):
        flipped = exact[:, values ^ (1 << b)]
        exact[1:] += flipped[:-1]
    return np.cumsum(exact, axis=0)


def allocate(costs: np.ndarray, max_distance: int) -> np.ndarray:
    """Per-group distance budgets of least total cost, by dynamic programming.

    ``costs[g, t + 1, i]`` is what budget ``t`` (-1: the group is skipped) costs fingerprint ``i``
    in group ``g``. Budgets plus one add up to the maximum distance plus one, so a fingerprint
    within that distance stays within budget in some group.
    """
    n_groups, n_budgets, n = costs.shape
    total = max_distance + 1
    best = np.full((total + 1, n), np.inf)
    best[0] = 0
    choice = np.zeros((n_groups, total + 1, n), dtype=np.int8)
    for g in range(n_groups):
        new = np.full_like(best, np.inf)
        for spent in range(total + 1):
            for used in range(min(spent, n_budgets - 1) + 1):
                cost = best[spent - used] + costs[g, used]
                better = cost < new[spent]
                new[spent] = np.where(better, cost, new[spent])
                choice[g, spent] = np.where(better, used, choice[g, spent])
        best = new
    budgets = np.empty((n_groups, n), dtype=np.int8)
    spent = np.full(n, total)
    rows = np.arange(n)
    for g in reversed(range(n_groups)):
        budgets[g] = choice[g, spent, rows] - 1
        spent = spent - budgets[g] - 1
    return budgets


def close_fingerprints(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Pairs ``a, b`` of the distinct ``bits`` values at most ``max_distance`` bits apart."""
    spark = distinct.sparkSession
    groups = group_correlated_bits(distinct)
    keyed = distinct.select("bits", *[_group_value(groups, g).alias(f"g{g}") for g in range(GROUPS)])
    index = keyed.select("bits", F.posexplode(F.array(*[f"g{g}" for g in range(GROUPS)])).alias("part", "value"))
    # At most 4 x 65,536 counts, however many fingerprints there are.
    counts = index.groupBy("part", "value").count().toPandas()
    histogram = np.zeros((GROUPS, 1 << GROUP_BITS))
    histogram[counts["part"], counts["value"]] = counts["count"]
    masks = [np.array([sum(1 << b for b in flips) for flips in itertools.combinations(range(GROUP_BITS), t)], dtype=np.int32)
             for t in range(max_distance + 1)]
    probes = np.cumsum([0] + [len(m) for m in masks])
    tables = np.stack([np.vstack([np.zeros(1 << GROUP_BITS), candidate_counts(h, max_distance)]) for h in histogram])
    shared = spark.sparkContext.broadcast((tables + PROBE_COST * probes[None, :, None]).astype(np.float32))

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for at in range(0, len(whole), 5000):
                batch = whole.iloc[at:at + 5000]
                values = np.stack([batch[f"g{g}"].to_numpy() for g in range(GROUPS)])
                budgets = allocate(np.stack([shared.value[g][:, values[g]] for g in range(GROUPS)]), max_distance)
                bits = batch["bits"].to_numpy()
                for g in range(GROUPS):
                    for t in range(max_distance + 1):
                        rows = np.flatnonzero(budgets[g] >= t)
                        if len(rows):
                            yield pd.DataFrame({"a": np.repeat(bits[rows], len(masks[t])), "part": np.int32(g),
                                                "value": (values[g][rows][:, None] ^ masks[t][None, :]).ravel()})

    probed = keyed.mapInPandas(probe, "a long, part int, value int")
    near = (F.col("a") < F.col("bits")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("bits"))) <= max_distance)
    found = probed.join(index, (probed["part"] == index["part"]) & (probed["value"] == index["value"]) & near)
    return found.select("a", F.col("bits").alias("b"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``<id>, fingerprint, component_id`` for every row of ``docs``.

    Texts are lower-cased (A-Z) and cut into words at white space; texts shorter than a shingle
    form one, and texts without words (NULL, empty, blank) have fingerprint zero. Fingerprints that
    differ in at most ``max_distance`` bits are linked, and ``component_id`` is the smallest id
    reachable by links. Repeated rows stay and share a component. Other columns are ignored.
    """
    stored = cut_lineage(fingerprints(docs, shingle_words, id_column, text_column))
    distinct = cut_lineage(stored.groupBy("bits").agg(F.min("id").alias("first_id")))
    links = close_fingerprints(distinct.select("bits"), max_distance)
    groups = connected_components(links)
    labelled = distinct.join(groups, F.col("bits") == F.col("node"), "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("root"))
    roots = labelled.groupBy("root").agg(F.min("first_id").alias("component_id"))
    final = cut_lineage(labelled.join(roots, "root").select("bits", "component_id"))
    return stored.join(final, "bits").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def link_documents(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, root, "documents"))
