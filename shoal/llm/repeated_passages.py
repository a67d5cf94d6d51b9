"""Remove byte strings that occur more than once in a corpus, found with suffix arrays.

A string of the given length can only repeat where a shorter sample string inside it repeats. Each
text gives samples chosen by its content, so that every string of full length holds one, and the
same string always holds the same one. Samples that occur once are dropped. The rest meet by value,
and the text around them is compared in suffix arrays: equal strings stand next to each other.
Surroundings that are equal as a whole are compared once, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.llm.suffix_array import common_prefixes, suffix_array
from shoal.session import cut_lineage
from shoal.tables import read_table

REPEAT_BYTES = 200
#: Surroundings compared in one suffix array; a sample with more is compared string by string.
MAX_COMPARED = 4000
_CHUNK_BYTES = 1 << 20
_POSITION_BITS = np.uint64(21)
_BYTE_CODES = np.random.default_rng(5).integers(0, 2**64, 256, dtype=np.uint64) | np.uint64(1)
_FACTOR = 0x9E3779B97F4A7C15
_SPANS = "array<struct<start:bigint,stop:bigint>>"


def _sample_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes at each position, built from hashes of doubling lengths."""
    block, size, result, done = _BYTE_CODES[codes], 1, None, 0
    while True:
        factor = np.uint64(pow(_FACTOR, size, 2**64))
        if length & size:
            result = block if result is None else block[:len(codes) - done - size + 1] * np.uint64(pow(_FACTOR, done, 2**64)) + result[size:]
            done += size
        if size * 2 > length:
            break
        block = block[:-size] * factor + block[size:]
        size *= 2
    result = result ^ (result >> np.uint64(29))
    result = result * np.uint64(0xBF58476D1CE4E5B9)
    return result ^ (result >> np.uint64(32))


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:])


def choose_samples(text: bytes, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The samples of several joined texts, whose ``starts`` end with the total length.

    Returns the hash of each sample, and the first and last start of the strings that hold it.

    In every string of ``length`` bytes within one text, the sample of half that length with the
    least hash is chosen, the first of equals.
    """
    half = length // 2
    whole = np.concatenate([np.arange(a, b - length + 1) for a, b in zip(starts[:-1], starts[1:])] or [np.zeros(0, np.int64)]).astype(np.int64)
    if not len(whole):
        return whole.astype(np.uint64), whole, whole
    hashes = _sample_hashes(np.frombuffer(text, dtype=np.uint8), half)
    mask = (np.uint64(1) << _POSITION_BITS) - np.uint64(1)
    packed = (hashes & ~mask) | np.arange(len(hashes), dtype=np.uint64)
    chosen = (_window_minimum(packed, length - half + 1)[whole] & mask).astype(np.int64)
    first = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
    last = np.append(first[1:], len(chosen)) - 1
    return hashes[chosen[first]], whole[first], whole[last]


def _chunks(batch: pd.DataFrame, length: int, chunk_bytes: int) -> Iterator[tuple[list[tuple[bytes, int, int]], bytes]]:
    """Texts joined to chunks: (key, offset in its text, length) of each part, and the joined bytes.

    Long texts are cut into parts that overlap, so that every string of ``length`` is in one part.
    """
    parts, size = [], 0
    for key, text in zip(batch["key"], batch["text"]):
        for at in range(0, max(1, len(text) - length + 1), chunk_bytes):
            part = text[at:at + chunk_bytes + length - 1]
            if size + len(part) > chunk_bytes * 3 // 2 and parts:
                yield [p[:3] for p in parts], b"".join(p[3] for p in parts)
                parts, size = [], 0
            parts.append((key, at, len(part), part))
            size += len(part)
    if parts:
        yield [p[:3] for p in parts], b"".join(p[3] for p in parts)


def _samples(texts: DataFrame, length: int) -> DataFrame:
    """``key, start, stop, sample, around``: each sample's hash, the text that its strings cover, and a hash of that."""
    chunk_bytes = _CHUNK_BYTES

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for parts, joined in _chunks(batch, length, chunk_bytes):
                ends = np.cumsum([0, *(size for _, _, size in parts)])
                hashes, first, last = choose_samples(joined, ends, length)
                owner = np.searchsorted(ends, first, side="right") - 1
                moved = np.array([p[1] for p in parts], dtype=np.int64)[owner] - ends[owner]
                around = [xxhash.xxh3_64_intdigest(joined[a:b + length]) for a, b in zip(first.tolist(), last.tolist())]
                yield pd.DataFrame({"key": [parts[o][0] for o in owner], "start": first + moved, "stop": last + moved + length,
                                    "sample": hashes.view(np.int64), "around": np.array(around, dtype=np.uint64).view(np.int64)})

    return texts.mapInPandas(run, "key binary, start long, stop long, sample long, around long")


def repeated_starts(contexts: pd.DataFrame, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which strings of ``length`` bytes in some pieces of text occur at two places.

    ``contexts`` has ``key, start, copied, context``; ``copied`` pieces stand for several places.
    Returns the row of the piece and the start in its text of every such string.
    """
    pieces = contexts["context"].tolist()
    joined = b"\xff".join(pieces)  # a byte that UTF-8 never uses
    bases = np.cumsum([0, *(len(p) + 1 for p in pieces)])[:-1]
    counts = np.array([max(0, len(p) - length + 1) for p in pieces])
    owner = np.full(len(joined), -1)
    for i, (base, count) in enumerate(zip(bases, counts)):
        owner[base:base + count] = i
    order = suffix_array(joined, length)
    order = order[owner[order] >= 0]
    if not len(order):
        return order, order
    rows = owner[order]
    starts = order - bases[rows] + contexts["start"].to_numpy()[rows]
    place = (pd.factorize(contexts["key"])[0].astype(np.int64) << 40)[rows] + starts
    firsts = np.flatnonzero(np.append(True, common_prefixes(joined, order, length) < length))
    repeated = (np.minimum.reduceat(place, firsts) != np.maximum.reduceat(place, firsts)) | np.logical_or.reduceat(
        contexts["copied"].to_numpy(dtype=bool)[rows], firsts)
    hit = np.repeat(repeated, np.diff(np.append(firsts, len(order))))
    return rows[hit], starts[hit]


def _spans_of(contexts: pd.DataFrame, length: int) -> pd.DataFrame:
    rows, starts = repeated_starts(contexts, length)
    order = np.lexsort((starts, rows))
    rows, starts = rows[order], starts[order]
    first = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]) | (starts[1:] > starts[:-1] + length))) if len(rows) else rows
    last = np.append(first[1:], len(rows)) - 1 if len(rows) else rows
    return pd.DataFrame({"key": contexts["key"].to_numpy()[rows[first]], "start": starts[first], "stop": starts[last] + length})


def _compare(contexts: DataFrame, length: int) -> DataFrame:
    """Repeated spans within pieces of text that share a sample; several samples fill one suffix array."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            whole = pd.concat([*held, batch], ignore_index=True)
            cut = int(np.searchsorted(whole["sample"].to_numpy(), whole["sample"].iloc[-1])) if len(whole) else 0
            held = [whole.iloc[cut:]]
            yield from compare(whole.iloc[:cut])
        yield from compare(pd.concat(held, ignore_index=True) if held else pd.DataFrame())

    most = MAX_COMPARED // 2

    def compare(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        if not len(rows):
            return
        samples = rows["sample"].to_numpy()
        ends = np.append(np.flatnonzero(samples[1:] != samples[:-1]) + 1, len(rows))
        begin = 0
        for end, following in zip(ends, np.append(ends[1:], ends[-1] + most + 1)):
            if following - begin > most:
                yield _spans_of(rows.iloc[begin:end].reset_index(drop=True), length)
                begin = end

    partitions = int(contexts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = contexts.repartition(partitions, "sample").sortWithinPartitions("sample")
    return dealt.mapInPandas(run, "key binary, start long, stop long")


def _compare_crowded(contexts: DataFrame, length: int) -> DataFrame:
    """The same for samples with very many different surroundings: count each string by its digest."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, start, copied, context in zip(batch["key"], batch["start"], batch["copied"], batch["context"]):
                n = max(0, len(context) - length + 1)
                yield pd.DataFrame({"key": [key] * n, "start": np.arange(start, start + n), "copied": copied,
                                    "string": [xxhash.xxh3_128_digest(context[i:i + length]) for i in range(n)]})

    strings = contexts.mapInPandas(run, "key binary, start long, copied boolean, string binary")
    place = F.struct("key", "start")
    repeated = strings.groupBy("string").agg(F.min(place).alias("a"), F.max(place).alias("b"), F.max("copied").alias("copied")).where("a != b OR copied")
    return strings.join(repeated.select("string"), "string").select("key", "start", (F.col("start") + length).alias("stop"))


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """``key, start, stop`` of stretches made of repeated strings; they can overlap.

    ``texts`` has ``key`` (a digest of the text) and ``text`` as bytes, at least ``length`` long.
    """
    # Equal texts share their key, so a place that only copies of one text hold counts once.
    samples = cut_lineage(_samples(texts, length).withColumn("place", F.xxhash64("key", "start")))
    extremes = [F.min("place").alias("least"), F.max("place").alias("most")]
    # Aggregates reduce a passage that very many texts share before the shuffle. They are stored before
    # they are joined, because adaptive execution splits a crowded key only between two plain shuffles.
    repeated = cut_lineage(samples.groupBy("sample").agg(*extremes).where("least != most").select("sample"))
    found = cut_lineage(samples.join(repeated, "sample", "left_semi"))
    groups = cut_lineage(found.groupBy("sample", "around").agg(*extremes))
    kinds = cut_lineage(groups.groupBy("sample").agg(
        F.count("*").alias("n_groups"), F.count_if(F.col("least") == F.col("most")).alias("alone")))
    marked = cut_lineage(groups.join(kinds, "sample").select(
        "sample", "around", (F.col("least") != F.col("most")).alias("copied"), F.when(F.col("alone") > 0, F.col("least")).alias("fetched"),
        (F.col("n_groups") > MAX_COMPARED).alias("crowded")))
    found = cut_lineage(found.join(marked, ["sample", "around"]).select(
        "key", "start", "stop", "sample", "copied", "crowded", F.coalesce(F.col("place") == F.col("fetched"), F.lit(False)).alias("fetch")))
    certain = found.where("copied").select("key", "start", "stop")
    wanted = found.where("fetch").groupBy("key").agg(F.collect_set(F.struct("start", "stop", "sample", "copied", "crowded")).alias("wanted"))
    around = F.transform("wanted", lambda w: F.struct(
        w["sample"].alias("sample"), w["copied"].alias("copied"), w["crowded"].alias("crowded"), w["start"].alias("start"),
        F.substring("text", (w["start"] + 1).cast("int"), (w["stop"] - w["start"]).cast("int")).alias("context")))
    different = texts.groupBy("key").agg(F.first("text").alias("text"))
    contexts = cut_lineage(different.join(wanted, "key").select("key", F.inline(around)))
    columns = ["key", "sample", "start", "copied", "context"]
    return (certain.union(_compare(contexts.where("NOT crowded").select(*columns), length))
            .union(_compare_crowded(contexts.where("crowded").select(*columns), length)))


def remove_repeats(docs: DataFrame, length: int = REPEAT_BYTES, text_column: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes``, ``removed`` and ``kept``.

    Every byte covered by a string of ``length`` bytes that also starts anywhere else, in the same
    or another text, is removed; matches never cross texts. ``removed`` lists the maximal runs of
    removed bytes (``start``, ``stop``), ``kept`` holds the other bytes. Texts are taken as UTF-8,
    NULL as empty. Repeated rows count as separate texts, so all of their strings repeat. Columns
    of ``docs`` named like an added one are replaced.
    """
    data = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    text_key = F.unhex(F.md5(data))
    texts = docs.select(text_key.alias("key"), data.alias("text")).where(F.octet_length("text") >= length)
    copies = texts.groupBy("key").agg(F.count("*").alias("n"), F.first(F.octet_length("text").cast("long")).alias("stop")).where("n > 1")
    spans = repeated_spans(texts, length).union(copies.select("key", F.lit(0).cast("long"), "stop"))
    per_text = spans.groupBy("key").agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans"))
    keyed = docs.select(F.struct("*").alias("row"), text_key.alias("text_key"))
    joined = keyed.join(per_text, F.col("text_key") == F.col("key"), "left")

    @F.pandas_udf(f"struct<removed:{_SPANS},kept:binary>")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, own in zip(texts, spans):
            runs: list[dict] = []
            for span in () if own is None else own:
                start, stop = int(span["start"]), min(int(span["stop"]), len(text))
                if runs and start <= runs[-1]["stop"]:
                    runs[-1]["stop"] = max(stop, runs[-1]["stop"])
                else:
                    runs.append({"start": start, "stop": stop})
            ends = [0, *(x for r in runs for x in (r["start"], r["stop"])), len(text)]
            out.append((runs, b"".join(text[a:b] for a, b in zip(ends[::2], ends[1::2]))))
        return pd.DataFrame(out, columns=["removed", "kept"])

    data = F.coalesce(F.col("row")[text_column], F.lit("")).cast("binary")
    own = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("n_bytes", "removed", "kept")]
    return joined.withColumn("cut", cut(data, "spans")).select(*own, F.octet_length(data).cast("long").alias("n_bytes"), "cut.removed", "cut.kept")


def deduplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``."""
    cleaned = remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    return cleaned.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
