"""Find documents that contain benchmark items, also reworded ones.

Benchmark texts are cut into passages and weighted by TF-IDF, with document frequencies counted
over the whole corpus. A distributed randomised SVD of these passages gives a small latent space.
Every stretch of every document is projected into it, and those close to a passage, or with its
rarest word, are compared with it word by word: by their longest common subsequence, and for looser
matches also by whether the item's answer, its closing words, is there.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.tables import read_table

#: Benchmark items indexed at a time; bounds the model that tasks receive.
ITEMS_AT_A_TIME = 10_000
PASSAGE_WORDS = 40
LATENT_DIMENSIONS = 96
POWER_STEPS = 2
#: Of the cosine that a passage has to a stretch which holds it whole among unrelated words.
MIN_COSINE_SHARE = 0.5
#: Shares of a passage's words found in order: enough alone, and enough if the answer is there too.
COPIED, REWORDED = 0.8, 0.6
ANSWER_WORDS = 5
#: Shorter items are phrases that any text may hold.
LEAST_WORDS = 5
_CHUNK_BLOCKS = 200
_WORD = re.compile(r"\w+")
_ASCII_GAPS = {c: " " for c in range(128) if not _WORD.match(chr(c))}


def words_of(text: str | None) -> list[str]:
    text = (text or "").lower()
    return text.translate(_ASCII_GAPS).split() if text.isascii() else _WORD.findall(text)  # the first is three times faster


def common_subsequence(masks: dict[str, int], n: int, words: list[str]) -> int:
    """Length of the longest common subsequence with a passage of ``n`` words.

    ``masks`` has, for each word of the passage, the bits of its positions.
    """
    full = (1 << n) - 1
    row = full
    for word in words:
        match = row & masks.get(word, 0)
        if match:
            row = ((row + match) | (row - match)) & full
    return n - row.bit_count()


def position_masks(words: list[str]) -> dict[str, int]:
    masks: dict[str, int] = {}
    for at, word in enumerate(words):
        masks[word] = masks.get(word, 0) | 1 << at
    return masks


@dataclass
class Passage:
    item: int
    words: list[str]
    answer: list[str]

    def __post_init__(self):
        self.masks, self.answer_masks = position_masks(self.words), position_masks(self.answer)

    def overlap(self, words: list[str]) -> float:
        """The share of the passage found close together in ``words``, or 0 if that is not enough for a match.

        The words found lie in a run of at most one and a half times the passage's length, so that
        a short passage does not match words scattered over a long stretch.
        """
        reach = len(self.words) + len(self.words) // 2
        if len(words) <= reach or not self._share(words):
            return self._share(words)
        return max(self._share(words[at:at + reach]) for at, word in enumerate(words) if word in self.masks)

    def _share(self, words: list[str]) -> float:
        share = common_subsequence(self.masks, len(self.words), words) / len(self.words)
        if share >= COPIED:
            return share
        answered = share >= REWORDED and common_subsequence(self.answer_masks, len(self.answer), words) == len(self.answer)
        return share if answered else 0.0


def cut_passages(item: int, text: str | None) -> list[Passage]:
    """Passages of at most ``PASSAGE_WORDS`` words that together cover the text."""
    words = words_of(text)
    starts = [*range(0, max(1, len(words) - PASSAGE_WORDS), PASSAGE_WORDS), max(0, len(words) - PASSAGE_WORDS)]
    return [Passage(item, words[s:s + PASSAGE_WORDS], words[-ANSWER_WORDS:]) for s in sorted(set(starts))] if len(words) >= LEAST_WORDS else []


def document_frequencies(docs: DataFrame, vocabulary: dict[str, int]) -> tuple[np.ndarray, int]:
    """In how many texts each word of ``vocabulary`` occurs, and how many texts there are."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(len(vocabulary) + 1, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                seen[[vocabulary[w] for w in vocabulary.keys() & set(words_of(text))]] += 1
            seen[-1] += len(batch)
        used = np.flatnonzero(seen)
        yield pd.DataFrame({"word": used, "n": seen[used]})

    counts = np.zeros(len(vocabulary) + 1)
    for word, n in docs.select("text").mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n")).collect():
        counts[word] = n
    return counts[:-1], int(counts[-1])


def latent_basis(spark: SparkSession, rows: list[tuple[np.ndarray, np.ndarray]], n_terms: int, dimensions: int) -> np.ndarray:
    """The leading right singular vectors (terms x dimensions) of a sparse matrix.

    ``rows`` are (term numbers, weights). Tasks multiply their rows with a random block and add up
    the products in a tree; each pass sharpens the block towards the leading vectors.
    """
    width = min(n_terms, len(rows), dimensions + 16)
    matrix = spark.sparkContext.parallelize(rows, min(len(rows), spark.sparkContext.defaultParallelism)).cache()

    def multiply(block: np.ndarray) -> np.ndarray:
        shared = spark.sparkContext.broadcast(block)

        def partial(own: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[np.ndarray]:
            total = np.zeros_like(shared.value)
            for terms, weights in own:
                total[terms] += np.outer(weights, weights @ shared.value[terms])
            yield total

        return matrix.mapPartitions(partial).treeReduce(np.add)

    basis = np.random.default_rng(11).normal(size=(n_terms, width))
    for _ in range(POWER_STEPS + 1):
        basis, _ = np.linalg.qr(multiply(basis))
    _, rotation = np.linalg.eigh(basis.T @ multiply(basis))
    matrix.unpersist()
    return basis @ rotation[:, ::-1][:, :dimensions]


@dataclass
class LatentIndex:
    """Passages of some benchmark items, searchable by text."""

    passages: list[Passage]
    vocabulary: dict[str, int]
    term_vectors: np.ndarray
    term_squares: np.ndarray
    passage_vectors: np.ndarray
    #: Length that is left of each passage's unit vector in the latent space; small in large benchmarks.
    latent_lengths: np.ndarray

    def __post_init__(self):
        self.lengths = np.array([len(p.words) for p in self.passages])
        self.least_cosines = (MIN_COSINE_SHARE * np.sqrt(self.lengths / (2 * PASSAGE_WORDS)) * self.latent_lengths).astype(np.float32)
        self.terms = np.full((len(self.passages), PASSAGE_WORDS), len(self.vocabulary))  # distinct ones, then padding
        self.by_rarest: dict[int, list[int]] = {}
        for number, passage in enumerate(self.passages):
            terms = sorted((self.vocabulary[w] for w in passage.masks), key=lambda term: (-self.term_squares[term], term))
            self.terms[number, :len(terms)] = terms
            self.by_rarest.setdefault(terms[0], []).append(number)
        self.repeated = self.lengths - (self.terms < len(self.vocabulary)).sum(axis=1)
        self.is_rarest = np.isin(np.arange(len(self.vocabulary) + 1), list(self.by_rarest))

    @classmethod
    def build(cls, docs: DataFrame, passages: list[Passage]) -> LatentIndex:
        vocabulary = {w: i for i, w in enumerate(sorted({w for p in passages for w in p.words}))}
        frequencies, n_docs = document_frequencies(docs, vocabulary)
        idf = np.log((n_docs + 1) / (frequencies + 0.5)).clip(0.01)
        rows = []
        for passage in passages:
            terms, counts = np.unique([vocabulary[w] for w in passage.words], return_counts=True)
            weights = counts * idf[terms]
            rows.append((terms, weights / np.linalg.norm(weights)))
        basis = latent_basis(docs.sparkSession, rows, len(vocabulary), LATENT_DIMENSIONS)
        own = np.stack([weights @ basis[terms] for terms, weights in rows])
        latent_lengths = np.linalg.norm(own, axis=1)
        own /= latent_lengths[:, None].clip(1e-12)
        # Last: words of no passage. They point nowhere, but make a stretch longer like a typical word.
        vectors = np.vstack([basis * idf[:, None], np.zeros(basis.shape[1])])
        squares = np.append(idf, np.median(idf)) ** 2
        return cls(passages, vocabulary, vectors.astype(np.float32), squares.astype(np.float32), own.astype(np.float32), latent_lengths)

    def search(self, text: str | None) -> dict[int, tuple[float, float]]:
        """``{item: (cosine, overlap)}`` of the items found anywhere in ``text``."""
        words, found = words_of(text), {}
        if not words:
            return found
        get, unknown = self.vocabulary.get, len(self.vocabulary)
        terms = np.fromiter(map(get, words, itertools.repeat(unknown)), np.int64, len(words))
        for at in range(0, len(words), _CHUNK_BLOCKS * PASSAGE_WORDS):
            part = terms[at:at + (_CHUNK_BLOCKS + 1) * PASSAGE_WORDS]
            starts = np.arange(0, len(part), PASSAGE_WORDS)
            blocks, squares = np.add.reduceat(self.term_vectors[part], starts, axis=0), np.add.reduceat(self.term_squares[part], starts)
            blocks[:-1] += blocks[1:].copy()  # stretches of two blocks hold every passage whole
            squares[:-1] += squares[1:].copy()
            cosines = blocks @ self.passage_vectors.T / np.sqrt(squares)[:, None]
            near = cosines >= self.least_cosines
            for place in np.flatnonzero(self.is_rarest[part]):  # whole copies have it, however little the cosine tells
                block = place // PASSAGE_WORDS
                near[max(block - 1, 0):block + 1, self.by_rarest[part[place]]] = True
            for block, number in zip(*self._with_enough_words(part, *np.nonzero(near))):
                passage, start = self.passages[number], at + block * PASSAGE_WORDS
                overlap = passage.overlap(words[start:start + 2 * PASSAGE_WORDS])
                if overlap > found.get(passage.item, (0, 0))[1]:
                    found[passage.item] = float(cosines[block, number]), overlap
        return found

    def _with_enough_words(self, part: np.ndarray, blocks: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Those pairs of stretch and passage that share enough words, in any order, for a match."""
        own = np.arange(len(part)) // PASSAGE_WORDS
        present = np.zeros((own[-1] + 1, len(self.vocabulary) + 1), dtype=bool)
        present[own, part] = present[np.maximum(own - 1, 0), part] = True
        present[:, -1] = False
        shared = present[blocks[:, None], self.terms[numbers]].sum(axis=1)
        enough = (self.repeated[numbers] + shared) / self.lengths[numbers] >= REWORDED
        return blocks[enough], numbers[enough]


def _search_all(docs: DataFrame, index: LatentIndex, id_type: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(doc, item, *scores) for doc, text in zip(batch["id"], batch["text"]) for item, scores in shared.value.search(text).items()]
            yield pd.DataFrame(rows, columns=["id", "item_id", "cosine", "overlap"])

    return docs.mapInPandas(run, f"id {id_type}, item_id long, cosine double, overlap double")


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``<id>, item_id, cosine, overlap`` for each benchmark item found in each row of ``docs``.

    ``benchmark`` has ``item_id`` (integer) and ``text``; it is the query set and is searched for in
    blocks. ``overlap`` is the largest share of one of the item's passages found in order and close
    together. Items of fewer than ``LEAST_WORDS`` words match nothing, nor do documents without words
    and items with a NULL id. Repeated documents are each reported; other columns are ignored.

    Each block of ``ITEMS_AT_A_TIME`` items reads the documents twice, once to weigh words and once
    to search, and compares every stretch with all passages of the block.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    items = benchmark.where("item_id IS NOT NULL").select("item_id", "text").toLocalIterator()
    found = [docs.sparkSession.createDataFrame([], f"id {id_type}, item_id long, cosine double, overlap double")]
    while block := list(itertools.islice(items, ITEMS_AT_A_TIME)):
        passages = [p for item, text in block for p in cut_passages(item, text)]
        if passages:
            found.append(_search_all(source, LatentIndex.build(source, passages), id_type))
    return reduce(DataFrame.union, found[1:] or found).withColumnRenamed("id", id_column)


def leaked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
