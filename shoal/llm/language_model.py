"""Language-model scores of documents: log10 probability of a text, summed over all segmentations.

Every word of a text is a lattice. Its arcs are the pieces of an existing subword vocabulary and, for
words of the training texts, the word as a whole. The forward recursion over the lattice adds up all
segmentations, so rare and unknown words get the probability of their spelling. Whole words have one
weight for each language of the training texts; a document's probability is the mean over the
languages, so nobody has to say which language a text is in.

Word counts cover the whole corpus and stay distributed. Only what has a fixed size reaches the
driver: the weights of the vocabulary's pieces, totals for each language, and the words that make up
at least one in ``COMMON_SHARE`` of all tokens.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.llm.piece_lattice import PieceLattice, starting_weights, vocabulary
from shoal.session import cut_lineage
from shoal.tables import read_table

#: Words with at least this part of all tokens are scored where the text is read: as many words at most.
COMMON_SHARE = 250_000
#: Languages with a smaller part of the training tokens than one in so many share one class.
CLASS_SHARE = 50
#: Rounds in which piece weights are fitted to the corpus.
FITTING_ROUNDS = 2
#: The token that ends every text. No word can be a line break.
END = "\n"
_CHUNK = 4_000_000


def _tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case, as UTF-8."""
    return (text or "").encode("utf-8", "replace").lower().split()


def _strings(words: list[bytes]) -> pa.Array:
    return pa.array(words, pa.binary()).cast(pa.string())


def count_words(docs: DataFrame, trains: Column, text_column: str = "text", class_column: str | None = None) -> DataFrame:
    """``word, class, n``: occurrences of every token in the texts for which ``trains`` holds.

    Words of the other texts are there with ``n`` 0. Counts are added up in each task before they
    are shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, bool], Counter] = {}
        size = 0

        def counted() -> Iterator[pa.RecordBatch]:
            for (name, learn), words in found.items():
                n = np.fromiter(words.values(), np.int64, len(words)) * learn
                yield pa.RecordBatch.from_arrays([_strings(list(words)), pa.array([name] * len(words), pa.string()), pa.array(n)], ["word", "class", "n"])
            found.clear()

        for batch in batches:
            for text, name, learn in zip(*(column.to_pylist() for column in batch.columns)):
                found.setdefault((name, learn), Counter()).update([*_tokens(text), END.encode()])
                size += len(text or "")
                if size > _CHUNK:
                    yield from counted()
                    size = 0
        yield from counted()

    name = F.coalesce(F.col(class_column).cast("string"), F.lit("")) if class_column else F.lit("")
    rows = docs.select(F.col(text_column).alias("text"), name.alias("class"), F.coalesce(trains, F.lit(False)).alias("trains"))
    return rows.mapInArrow(run, "word string, class string, n long").groupBy("word", "class").agg(F.sum("n").alias("n"))


def fit_pieces(words: DataFrame, classes: list[str], model_file: str, rounds: int = FITTING_ROUNDS) -> tuple[PieceLattice, list[np.ndarray]]:
    """Piece weights of each class, fitted by expectation maximisation to the words that occur in it.

    ``classes`` are columns with a word's count in each class. Every distinct word counts once, since
    the spelling of a word matters only where the word itself is rare.
    """
    pieces, scores = vocabulary(model_file)
    lattice = PieceLattice(pieces)
    weights = [starting_weights(scores)] * len(classes)
    for _ in range(rounds):

        def expected(batches: Iterator[pd.DataFrame], weights=weights) -> Iterator[pd.DataFrame]:
            total = np.zeros((len(classes), len(pieces) + 1))
            for batch in batches:
                for k, name in enumerate(classes):
                    total[k] += lattice.expected_counts(batch["word"][batch[name] > 0].tolist(), weights[k])
            k, piece = np.nonzero(total)
            yield pd.DataFrame({"k": k, "piece": piece, "n": total[k, piece]})

        counts = np.full((len(classes), len(pieces) + 1), 0.01)  # so that no piece becomes impossible
        found = words.select("word", *classes).mapInPandas(expected, "k int, piece int, n double").groupBy("k", "piece").agg(F.sum("n").alias("n"))
        for k, piece, n in found.collect():
            counts[k, piece] += n
        weights = list(np.log(counts / counts.sum(axis=1, keepdims=True)))
    return lattice, weights


def _spelled(words: DataFrame, lattice: PieceLattice, weights: list[np.ndarray]) -> DataFrame:
    """``words`` with ``spelling``: for each class, log10 probability over all segmentations into pieces."""

    @F.pandas_udf("array<double>")
    def spelling(column: pd.Series) -> pd.Series:
        return pd.Series(list(lattice.log_probabilities(column.tolist(), weights) / np.log(10)))

    return words.withColumn("spelling", spelling("word"))


def score_texts(docs: DataFrame, trains: Column, model_file: str, text_column: str = "text", class_column: str | None = None,
                keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns and ``n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    The model learns from the rows for which ``trains`` is true, with one class of word weights for
    each larger value of ``class_column``. ``score`` is the log10 probability of the whole text and
    its end. ``base_score`` is that of single words with half a count added to each. NULL texts are
    empty: they have one token, the end. Repeated rows are scored one by one. Without training
    texts, all words are spelled in pieces.
    """
    counts = cut_lineage(count_words(docs, trains, text_column, class_column))
    sizes = {row["class"]: row["n"] for row in
             counts.groupBy("class").agg(F.sum("n").alias("n"))
             .where(F.col("n") * CLASS_SHARE >= F.lit(counts.agg(F.sum("n")).first()[0] or 0)).where("n > 0").collect()}
    named = sorted(sizes)
    classes = range(len(named) + 1)  # the last one holds all other languages
    own_count = [F.sum(F.when(F.col("class") == name, F.col("n")).otherwise(0)).alias(f"n{k}") for k, name in enumerate(named)]
    others = F.sum(F.when(F.col("class").isin(named), 0).otherwise(F.col("n"))).alias(f"n{len(named)}")
    words = cut_lineage(counts.groupBy("word").agg(F.sum("n").alias("n"), *own_count, others))

    totals = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count_if(F.col("n") > 0).alias("words"),
        *[column for k in classes for column in (
            F.coalesce(F.sum(f"n{k}"), F.lit(0)).alias(f"tokens{k}"), F.count_if(F.col(f"n{k}") > 0).alias(f"words{k}"),
            F.count_if(F.col(f"n{k}") == 1).alias(f"once{k}"), F.count_if(F.col(f"n{k}") == 2).alias(f"twice{k}"))]).first()
    tokens = totals["tokens"]
    in_use = [k for k in classes if totals[f"tokens{k}"]] or [0]
    lattice, weights = fit_pieces(words.where(F.col("word") != END), [f"n{k}" for k in in_use], model_file)

    def weight(k: int, spelling: Column) -> Column:
        """Log10 probability of a word in class ``k``: as a whole, with a discount that goes to its spelling."""
        discount = (totals[f"once{k}"] + 1) / (totals[f"once{k}"] + 2 * totals[f"twice{k}"] + 2)
        size = totals[f"tokens{k}"]
        spelled = discount * totals[f"words{k}"] / size if size else 1.0
        whole = (F.col(f"n{k}") - discount) / max(size, 1)
        return F.when(F.col(f"n{k}") > 0, F.log10(whole + spelled * F.pow(F.lit(10.0), spelling))).otherwise(spelling + float(np.log10(spelled)))

    base = F.log10((F.col("n") + 0.5) / (tokens + 0.5 * (totals["words"] + 1)))
    weighted = cut_lineage(_spelled(words, lattice, weights).select(
        "word", "n", (F.col("n") > 0).cast("long").alias("n_known"), base.alias("base_score"), 
        *[weight(k, F.col("spelling")[at]).alias(f"score{k}") for at, k in enumerate(in_use)]))

    measures = ["n_known", "base_score", *[f"score{k}" for k in in_use]]
    common = weighted.where((F.col("n") * COMMON_SHARE >= F.lit(tokens)) & (F.col("n") > 0)).select("word", *measures).collect()
    rows = cut_lineage(_add_common(docs.select(F.col(text_column).alias("text"), *keep), keep, common, measures))

    rare = rows.select("row", F.explode("rare").alias("r")).select("row", "r.word", "r.times")
    added = (rare.join(weighted, "word").groupBy("row").agg(*[F.sum(F.col(m) * F.col("times")).alias(f"rare_{m}") for m in measures]))
    sums = {m: F.col(m) + F.coalesce(F.col(f"rare_{m}"), F.lit(0)) for m in measures}
    prior = [float(np.log10(totals[f"tokens{k}"] / tokens)) if tokens else 0.0 for k in in_use]
    each = [sums[f"score{k}"] + p for k, p in zip(in_use, prior)]
    most = F.greatest(*each) if len(each) > 1 else each[0]
    score = most + F.log10(sum((F.pow(F.lit(10.0), e - most) for e in each[1:]), F.pow(F.lit(10.0), each[0] - most)))
    return rows.join(added, "row", "left").select(
        *keep, "n_tokens", sums["n_known"].cast("long").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        sums["base_score"].alias("base_score"), score.alias("score"))


def _add_common(docs: DataFrame, keep: tuple[str, ...], common: list, measures: list[str]) -> DataFrame:
    """Each text's sums over common words, and its other words with how often they occur."""
    place = {row["word"].encode(): i for i, row in enumerate(common)}
    values = np.array([[row[m] for m in measures] for row in common], dtype=float).reshape(len(common), len(measures))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                n_tokens, sums, rare, times, ends = [], np.zeros((batch.num_rows, len(measures))), [], [], [0]
                for i, text in enumerate(batch.column(0).to_pylist()):
                    tokens = [*_tokens(text), END.encode()]
                    found = Counter(tokens)
                    known = [(place[w], n) for w, n in found.items() if w in place]
                    if known:
                        where, often = np.array(known).T
                        sums[i] = often @ values[where]
                    n_tokens.append(len(tokens))
                    others = [w for w in found if w not in place]
                    rare += others
                    times += [found[w] for w in others]
                    ends.append(len(rare))
                pairs = pa.StructArray.from_arrays([_strings(rare), pa.array(times, pa.int64())], ["word", "times"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(first, first + batch.num_rows)), *batch.columns[1:], pa.array(n_tokens, pa.int64()),
                     *map(pa.array, sums.T.copy()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)],
                    ["row", *keep, "n_tokens", *measures, "rare"])
                first += batch.num_rows

    kept = "".join(f", `{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.mapInArrow(run, f"row long{kept}, n_tokens long, {', '.join(f'{m} double' for m in measures)}, rare array<struct<word:string,times:long>>")


def score_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document; one in five is held out, by the checksum of its id."""
    part = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5, F.lit(1))
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang", (part == 1).alias("held_out"))
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return score_texts(docs, ~F.col("held_out"), model_file, class_column="lang", keep=("doc_id", "held_out"))
