"""Toxicity by compression distance: which of two dictionaries makes a text's windows shorter.

One zstandard dictionary holds ordinary text, the other holds toxic text as well. A window that
compresses clearly better with the second is toxic. Windows are single words between blanks: in
wider ones a short insult vanishes in the noise, and a repeated word needs compressing only once.
How much better a window must get, and what a number of such windows says about a text, is
calibrated on labelled texts.
"""

from __future__ import annotations

import functools
import math
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.llm.word_cache import WordCache
from shoal.tables import read_table

#: Labelled texts used for fitting, however many there are.
TRAINING_TEXTS = 5000
_WORD = re.compile(r"[^\W\d_]{1,64}")
#: In both dictionaries, and before every window, so that short windows are compressed at all.
_LEAD = b" the of and in to "
#: After every window: the compressor starts no match in the last eight bytes.
_TAIL = b"\x00\x01\x02\x03\x04\x05\x06\x07"
_COMMON_WORDS = 300
#: Expected share of words in the toxic dictionary that are there by chance.
_FALSE_WORDS = 0.01
_MOST_HITS = 3


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    reach = max(12, len(content + _LEAD).bit_length())  # the compressor forgets the start of what its tables cannot hold
    settings = zstandard.ZstdCompressionParameters(
        window_log=reach + 1, hash_log=reach - 1, chain_log=reach, search_log=6, min_match=4, target_length=64,
        strategy=zstandard.STRATEGY_LAZY2, write_content_size=False, write_checksum=False, write_dict_id=False)
    dictionary = zstandard.ZstdCompressionDict(content + _LEAD, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(compression_params=settings, dict_data=dictionary)


def _words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


@dataclass
class ToxicityModel:
    """Two dictionaries, the gain that makes a window toxic, and a score per number of toxic windows."""

    toxic_text: bytes
    ordinary_text: bytes
    threshold: float = 0.5
    scores: tuple[float, ...] = (0.0,) * (_MOST_HITS + 1)

    def __post_init__(self):
        self._toxic, self._ordinary = _compressor(self.toxic_text + self.ordinary_text), _compressor(self.ordinary_text)
        # What a window costs that a dictionary holds whole.
        self._least = len(self._ordinary.compress(_LEAD + b" the " + _TAIL))
        self._gains = WordCache(24_000_000)

    def __reduce__(self):
        return _shared_model, (self.toxic_text, self.ordinary_text, self.threshold, self.scores)

    def gain(self, word: str) -> float:
        """What the toxic dictionary saves on a window, as a share of the most that can be saved."""
        known = self._gains.known.get(word)
        if known is None:
            window = f" {word} ".encode()
            ordinary, toxic = (len(c.compress(_LEAD + window + _TAIL)) for c in (self._ordinary, self._toxic))
            known = (ordinary - toxic) / max(2, ordinary - self._least)
            self._gains.add(word, known)
        return known

    def hits(self, text: str | None) -> int:
        """Toxic windows in the whole text, counted up to a few."""
        return min(_MOST_HITS, sum(gain >= self.threshold for gain in map(self.gain, _words(text))))

    def score(self, text: str | None) -> float:
        return self.scores[self.hits(text)]


@functools.lru_cache(maxsize=2)
def _shared_model(*fields) -> ToxicityModel:
    """One model per process, so that later tasks know the words of earlier ones."""
    return ToxicityModel(*fields)


def _without_near_copies(texts: Iterable[tuple[str, int]]) -> Iterator[tuple[list[str], int]]:
    """Texts as words, without those that share a least shingle hash with an earlier one.

    Copies of one text would make its rare words look typical of its label.
    """
    seen: set[tuple[int, int]] = set()
    for text, label in texts:
        words = _words(text)
        shingles = {zlib.crc32(" ".join(words[i:i + 5]).encode()) for i in range(max(1, len(words) - 4))}
        least = {(m, min(h * m % 4294967291 for h in shingles)) for m in (1, 40503, 2654435761, 2246822519)}
        if not least & seen:
            yield words, label
        seen |= least


def _words_apart(toxic: Counter, ordinary: Counter, n_toxic: int, n_ordinary: int) -> list[str]:
    """Words ten times as common in toxic texts as in ordinary ones, where chance does not explain it.

    The counters have the number of texts with each word. Fisher's exact test gives each word's
    probability, and the Benjamini-Hochberg procedure the limit for all of them together, so rare
    words enter as soon as the evidence is clear.
    """

    def log_choose(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    @functools.cache
    def chance(n: int, total: int) -> float:
        """Of at least ``n`` toxic texts among the ``total`` that hold a word."""
        every = log_choose(n_toxic + n_ordinary, total)
        return sum(math.exp(log_choose(n_toxic, k) + log_choose(n_ordinary, total - k) - every)
                   for k in range(max(n, total - n_ordinary), min(total, n_toxic) + 1))

    # Words too rare to be told from chance even if all their texts were toxic are no tests.
    tests = sum(chance(min(n, n_toxic), n) <= _FALSE_WORDS for w, n in (toxic + ordinary).items() if len(w) > 2)
    ranked = sorted((chance(n, n + ordinary[w]), n, w) for w, n in toxic.items()
                    if len(w) > 2 and n * n_ordinary >= 10 * ordinary[w] * n_toxic)
    passed = max((rank for rank, (p, _, _) in enumerate(ranked, 1) if p * tests <= _FALSE_WORDS * rank), default=0)
    return [w for _, n, w in sorted(ranked[:passed], key=lambda r: r[1:])]


def fit(texts: Iterable[tuple[str, int]]) -> ToxicityModel:
    """Fit a model to texts labelled 1 (toxic) or 0.

    The toxic dictionary holds the words that set toxic texts apart, however rare each of them is.
    Without such words every text gets the overall rate.
    """
    kept = list(_without_near_copies(texts))
    totals = Counter(label for _, label in kept)
    found = {0: Counter(), 1: Counter()}
    for words, label in kept:
        found[label].update(set(words))
    apart = _words_apart(found[1], found[0], totals[1], totals[0])
    common = [w for w, _ in found[0].most_common(_COMMON_WORDS)]
    model = ToxicityModel(f" {' '.join(apart)} ".encode() if apart else b"", f" {' '.join(reversed(common))} ".encode())
    rate = (totals[1] + 1) / (sum(totals.values()) + 2)

    best_gains = [(sorted(map(model.gain, words))[-_MOST_HITS:], label) for words, label in kept]

    def calibrated(threshold: float) -> tuple[float, tuple[float, ...]]:
        counts = Counter((sum(g >= threshold for g in gains), label) for gains, label in best_gains)
        scores, least = [], 0.0
        for hits in range(_MOST_HITS + 1):
            toxic, ordinary = counts[hits, 1], counts[hits, 0]
            least = max(least, (toxic + rate) / (toxic + ordinary + 1))
            scores.append(least)
        return sum(n * math.log(scores[h] if label else 1 - scores[h]) for (h, label), n in counts.items()), tuple(scores)

    options = [(*calibrated(t), t) for t in (0.25, 0.3, 0.35, 0.4, 0.45, 0.5, 0.6, 0.7)] if apart else [(0.0, (rate,) * (_MOST_HITS + 1), 1.0)]
    _, scores, threshold = max(options)
    return ToxicityModel(model.toxic_text, model.ordinary_text, threshold, scores)


def held_out(id_column: str = "doc_id") -> Column:
    """Rows never used for fitting: one in five, by the checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def fit_on(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
           training_texts: int = TRAINING_TEXTS) -> ToxicityModel:
    """Fit a model to up to ``training_texts`` labelled rows that are not held out, in one task.

    ``labels`` has the id and ``toxic``. The sample is the same in every run.
    """
    chosen = (labels.where(~held_out(id_column) & F.col("toxic").isin(0, 1)).select(F.col(id_column).alias("id"), "toxic")
              .orderBy(F.xxhash64("id"), "id", "toxic").limit(training_texts))
    sample = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(chosen), "id")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = sorted((i, text or "", int(toxic)) for batch in batches for i, text, toxic in zip(batch["id"], batch["text"], batch["toxic"]))
        model = fit((text, toxic) for _, text, toxic in rows)
        yield pd.DataFrame([(model.toxic_text, model.ordinary_text, model.threshold, list(model.scores))],
                           columns=["toxic_text", "ordinary_text", "threshold", "scores"])

    schema = "toxic_text binary, ordinary_text binary, threshold double, scores array<double>"
    row = sample.repartition(1).mapInPandas(run, schema).first()
    if row is None:
        return ToxicityModel(b"", b"")
    return ToxicityModel(bytes(row["toxic_text"]), bytes(row["ordinary_text"]), row["threshold"], tuple(row["scores"]))


def score_texts(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """``docs`` with a ``score`` from 0 to 1, higher for texts more likely toxic.

    Whole texts are scored. Texts without words (NULL, empty) get the score of a text without toxic
    windows. Every row stays, and a column named ``score`` is replaced.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([own.score(t) for t in texts], dtype=float)

    own = model
    return docs.withColumn("score", score(F.col(text_column)))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted``."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = score_texts(docs, fit_on(docs, read_table(spark, root, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
