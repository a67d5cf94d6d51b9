"""Collocations: phrases whose words stand together more often than apart.

Frequent phrases are found in two passes over the texts. The first keeps Misra-Gries summaries of
phrase fingerprints, one for each range of hashes. A summary has room for more counters than its
range has phrases divided by the least count, so every frequent phrase survives in it. The second
pass counts the survivors exactly. Only counters and frequent phrases are shuffled, never the mass of
phrases that occur once or twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoal.session import cut_lineage
from shoal.tables import read_table

LEAST_COUNT = 10
MOST_WORDS = 3
#: Phrases are dropped if a longer one covers this percentage of their occurrences.
COVERED_PERCENT = 50
LISTED = 2000

_SEPARATORS = b".,;:!?\n\x0b\x0c\r"
_BREAK = b"."
_TO_BREAK = bytes.maketrans(_SEPARATORS, _BREAK * len(_SEPARATORS))
_CHUNK = 4_000_000
#: Text for each range of hashes; about half as many phrases fall into it.
_RANGE_BYTES = 8_000_000
#: Bits of the filter that the second pass reads, whatever the size of the corpus. A full filter lets
#: more rare phrases through, which the exact count then drops.
_FILTER_BITS = 27
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(31))) * _MIX
    return keys ^ (keys >> np.uint64(29))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts of one group, joined by breaks."""
    texts: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for group, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            texts.setdefault(group, []).append((text or "").encode("utf-8", "replace"))
            size += len(text or "")
            if size > _CHUNK:
                yield from ((g, _BREAK.join(t)) for g, t in texts.items())
                texts, size = {}, 0
    yield from ((g, _BREAK.join(t)) for g, t in texts.items())


class _Phrases:
    """The words of a chunk as numbers, and where phrases of each length start."""

    def __init__(self, group: str, text: bytes, most_words: int):
        text = text.lower().translate(_TO_BREAK).replace(_BREAK, b" . ")
        tokens = pc.ascii_split_whitespace(pa.array([b". " + text + b" ."], pa.binary()).cast(pa.string())).values.dictionary_encode()
        self.words, self.codes = tokens.dictionary, tokens.indices.to_numpy().astype(np.int64)
        is_word = self.codes != 0  # the first token is a break
        self.n_words = int(is_word.sum())
        own = np.fromiter((xxhash.xxh64_intdigest(w) for w in self.words.to_pylist()), np.uint64, len(self.words))[self.codes]
        hashes, starts = np.full(len(own), xxhash.xxh64_intdigest(group), np.uint64), np.arange(len(own))
        self.starts: list[np.ndarray] = []
        self.hashes: list[np.ndarray] = []
        for size in range(most_words):
            inside = starts + size < len(own)
            starts, hashes = starts[inside], hashes[inside]
            goes_on = is_word[starts + size]
            starts = starts[goes_on]
            hashes = _mixed(hashes[goes_on] + own[starts + size])
            self.starts.append(starts)
            self.hashes.append(hashes)

    def counted(self, size: int, chosen: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Distinct phrases of ``size`` words at the chosen starts, and how often each is there."""
        starts = self.starts[size - 1][chosen]
        key = self.codes[starts]
        for k in range(1, size):  # numbers for longer and longer beginnings, so that no two phrases share one
            key = np.unique(key, return_inverse=True)[1] << 32 | self.codes[starts + k]
        _, first, counts = np.unique(key, return_index=True, return_counts=True)
        words = [self.words.take(pa.array(self.codes[starts[first] + k])) for k in range(size)]
        return (pc.binary_join_element_wise(*words, " ") if size > 1 else words[0]), counts


def merge_summaries(keys: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Add up counters of equal keys, then keep at most ``capacity`` of them, as Misra and Gries do.

    All counters are lowered by the largest one that has no room. Each unit taken off costs more than
    ``capacity`` occurrences, so over all merges a count shrinks by less than the total mass divided
    by ``capacity``.
    """
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
    keys, counts = keys[first], np.add.reduceat(counts, first) if len(keys) else counts
    if len(keys) > capacity:
        counts = counts - np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1]
        keys, counts = keys[counts > 0], counts[counts > 0]
    return keys, counts


def _survivors(texts: DataFrame, range_bits: int, most_words: int, least: int) -> np.ndarray:
    """A bit for each hash prefix of ``_FILTER_BITS`` bits: whether a phrase that may be frequent has it."""

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, text in _chunks(batches):
            keys, counts = np.unique(np.concatenate(_Phrases(group, text, most_words).hashes), return_counts=True)
            of_range = (keys >> np.uint64(64 - range_bits)).astype(np.int64)
            ends = np.append(np.flatnonzero(np.diff(of_range)) + 1, len(keys)) if len(keys) else []
            rows, start = [], 0
            for end in ends:
                # 32 bits beyond the range's own: equal fingerprints only let a rare phrase through.
                prints = (keys[start:end] << np.uint64(range_bits) >> np.uint64(32)).astype(np.uint32)
                rows.append((int(of_range[start]), int(counts[start:end].sum()), prints.tobytes(), counts[start:end].astype(np.uint32).tobytes()))
                start = end
            yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=["range", "mass", "prints", "counts"]), preserve_index=False) if rows else \
                pa.RecordBatch.from_pylist([], pa.schema([("range", pa.int64()), ("mass", pa.int64()), ("prints", pa.binary()), ("counts", pa.binary())]))

    segment_bits = _FILTER_BITS - range_bits

    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Merge the summaries of each range, which come one after the other."""
        at, capacity, waiting, n_waiting = None, 0, [], 0

        def merge() -> tuple[np.ndarray, np.ndarray]:
            return merge_summaries(np.concatenate([k for k, _ in waiting]), np.concatenate([c for _, c in waiting]), capacity)

        def segment() -> pd.DataFrame:
            keys, _ = merge()
            bits = np.zeros(1 << segment_bits, dtype=bool)
            bits[keys >> np.uint32(32 - segment_bits)] = True
            return pd.DataFrame({"range": [at], "bits": [np.packbits(bits).tobytes()]})

        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.range != at:
                    if at is not None:
                        yield segment()
                    at, capacity, waiting, n_waiting = row.range, row.total // least + 1, [], 0
                waiting.append((np.frombuffer(row.prints, np.uint32), np.frombuffer(row.counts, np.uint32).astype(np.int64)))
                n_waiting += len(waiting[-1][0])
                if n_waiting > 4 * capacity + 1_000_000:
                    waiting = [merge()]
                    n_waiting = len(waiting[0][0])
        if at is not None:
            yield segment()

    parts = texts.mapInArrow(summaries, "range long, mass long, prints binary, counts binary")
    parts = parts.withColumn("total", F.sum("mass").over(Window.partitionBy("range")))
    found = np.zeros((1 << range_bits, 1 << (segment_bits - 3)), dtype=np.uint8)
    for row in parts.mapInPandas(merged, "range long, bits binary").toLocalIterator():
        found[row["range"]] = np.frombuffer(row["bits"], np.uint8)
    return found.ravel()


def frequent_phrases(docs: DataFrame, text_column: str = "text", group_column: str | None = None, least: int = LEAST_COUNT,
                     most_words: int = MOST_WORDS) -> DataFrame:
    """``group, phrase, words, n``: phrases of up to ``most_words`` words that occur ``least`` times or more in a group.

    Words stand between blanks and tabs, with A-Z in lower case; phrases don't cross punctuation,
    line breaks or texts. Each group also has one row with an empty phrase, 0 words and the number of
    all its words. NULL texts are empty; NULL groups are the group ``und``.
    """
    group = F.coalesce(F.col(group_column).cast("string"), F.lit("und")) if group_column else F.lit("und")
    texts = docs.select(group.alias("group"), F.col(text_column).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    range_bits = min(_FILTER_BITS - 3, max(3, (size // _RANGE_BYTES).bit_length()))
    passing = docs.sparkSession.sparkContext.broadcast(_survivors(texts, range_bits, most_words, least))

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["group", "phrase", "words", "n"]
        for group, text in _chunks(batches):
            phrases = _Phrases(group, text, most_words)
            yield pa.RecordBatch.from_arrays([pa.array([group]), pa.array([""]), pa.array([0]), pa.array([phrases.n_words])], names)
            for words, hashes in enumerate(phrases.hashes, 1):
                prefix = hashes >> np.uint64(64 - _FILTER_BITS)
                chosen = passing.value[prefix >> np.uint64(3)] >> (np.uint8(7) - (prefix & np.uint64(7)).astype(np.uint8)) & 1
                found, n = phrases.counted(words, np.flatnonzero(chosen))
                yield pa.RecordBatch.from_arrays([pa.array([group] * len(n), pa.string()), found, pa.array(np.full(len(n), words)), pa.array(n)], names)

    counted = texts.mapInArrow(exact, "group string, phrase string, words long, n long")
    return counted.groupBy("group", "phrase", "words").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("words") == 0))


def _part(first: Column | int, size: Column | int) -> Column:
    """Words of a phrase from place ``first``, counted from 1."""
    return F.array_join(F.slice("each", first, size), " ")


def find_collocations(docs: DataFrame, text_column: str = "text", group_column: str | None = None, least: int = LEAST_COUNT,
                      most_words: int = MOST_WORDS, listed: int = LISTED) -> DataFrame:
    """The ``listed`` strongest phrases of each group: ``group, rank, phrase, a, l, r, n, score``.

    A phrase that occurs ``a`` times is cut in two parts that occur ``l`` and ``r`` times; ``score``
    is a million times ``a * a / (l * r)``, rounded down, at the weakest cut. A million means that the parts never
    occur apart. Phrases that mostly occur inside one longer phrase are left out. Counts are exact.
    A table without phrases gives no rows.
    """
    frequent = cut_lineage(frequent_phrases(docs, text_column, group_column, least, most_words))
    phrases = frequent.where(F.col("words") > 1).withColumn("each", F.split("phrase", " "))
    places = F.sequence(F.lit(1), F.col("words").cast("int") - 1)

    cuts = phrases.select("group", "phrase", "words", F.col("n").alias("a"), "each", F.explode(places).alias("k")).select(
        "group", "phrase", "a", "k", _part(1, F.col("k")).alias("left"), _part(F.col("k") + 1, F.col("words").cast("int") - F.col("k")).alias("right"))
    parts = frequent.where(F.col("words") > 0)
    left = parts.select("group", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = parts.select("group", F.col("phrase").alias("right"), F.col("n").alias("r"))
    a, l, r = (F.col(c).cast("decimal(19,0)") for c in "alr")  # products need more than 64 bits
    scored = (cuts.join(left, ["group", "left"]).join(right, ["group", "right"])
              .withColumn("product", (a * a).cast("decimal(31,0)") * F.lit(1_000_000).cast("decimal(7,0)")).withColumn("apart", l * r)
              .withColumn("score", F.expr("product div apart"))
              .groupBy("group", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("weakest")))

    inner = phrases.where(F.col("words") > 2).select("group", "n", "words", "each", F.explode(F.sequence(F.lit(2), F.col("words").cast("int") - 1)).alias("size"))
    inner = inner.select("group", "n", "each", "size", F.explode(F.sequence(F.lit(1), F.col("words").cast("int") - F.col("size") + 1)).alias("at"))
    covered = inner.select("group", _part(F.col("at"), F.col("size")).alias("phrase"), "n").groupBy("group", "phrase").agg(F.max("n").alias("inside"))
    kept = scored.join(covered, ["group", "phrase"], "left").where(F.coalesce(100 * F.col("inside") < COVERED_PERCENT * F.col("a"), F.lit(True)))

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    rows = kept.select("group", "phrase", "a", "weakest.*")
    # The best of each share of the phrases first, so that no task sorts all phrases of a group.
    shares = Window.partitionBy("group", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    rows = rows.withColumn("rank", F.row_number().over(shares)).where(F.col("rank") <= listed)
    rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy("group").orderBy(*order))).where(F.col("rank") <= listed)
    totals = frequent.where(F.col("words") == 0).select("group", F.col("n").alias("total"))
    return rows.join(totals, "group").select(
        "group", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of two and three words in each language of the documents."""
    return find_collocations(read_table(spark, root, "documents"), group_column="lang").withColumnRenamed("group", "lang")
