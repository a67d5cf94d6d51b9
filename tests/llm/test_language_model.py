import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoal.llm.language_model import score_corpus, score_texts
from shoal.llm.piece_lattice import PieceLattice

PIECES = ["▁a", "b", "ab", "▁", "a", "▁ab"]
SHARES = [0.2, 0.1, 0.2, 0.1, 0.2, 0.1, 0.1]
SCHEMA = "doc_id long, text string, lang string, trains boolean, score double"


def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def paths(text):
    """All ways to cut a text into pieces, with their probabilities."""
    if not text:
        yield [], 1.0
    for size in range(1, len(text) + 1):
        share = SHARES[PIECES.index(text[:size])] if text[:size] in PIECES else SHARES[-1] / 0x110000 if size == 1 else 0
        for rest, p in paths(text[size:]) if share else ():
            yield [text[:size], *rest], share * p


def test_all_segmentations_are_added_up():
    words = ["ab", "aab", "bab", "", "xa", "abababab"]
    found = PieceLattice(PIECES).log_probabilities(words, [np.log(SHARES)])
    assert np.exp(found[:, 0]) == pytest.approx([sum(p for _, p in paths("▁" + w)) for w in words])


def test_expected_counts_weight_each_segmentation():
    every = list(paths("▁abab"))
    whole = sum(p for _, p in every)
    expected = [sum(p * parts.count(piece) for parts, p in every) / whole for piece in PIECES]
    assert PieceLattice(PIECES).expected_counts(["abab"], np.log(SHARES))[:-1] == pytest.approx(expected)


def test_scores_of_odd_rows(spark):
    rows = [(1, "Red red x\tblue", "en", True, 1.0), (2, None, None, False, None), (2, None, None, False, None), (3, "", "en", True, None),
            (4, "blau rot " * 3000 + "z" * 20000, "de", False, None), (None, "red", "en", None, None)]
    found = score_texts(spark.createDataFrame(rows, SCHEMA), F.col("trains"), model_file(), class_column="lang").collect()
    assert sorted((r["doc_id"] or 0, r["n_tokens"], r["n_known"], r["train_tokens"]) for r in found) == [
        (0, 2, 2, 5), (1, 4, 4, 5), (2, 1, 1, 5), (2, 1, 1, 5), (3, 1, 1, 5), (4, 6002, 1, 5)]
    base = {r["doc_id"]: r["base_score"] for r in found}
    assert base[3] == pytest.approx(math.log10(2.5 / 7.5))  # two ends among five training tokens, four of them distinct
    assert base[None] == pytest.approx(math.log10(1.5 / 7.5) + math.log10(2.5 / 7.5))
    assert all(r["score"] < 0 and math.isfinite(r["score"]) for r in found)


def test_no_rows_and_no_training_rows(spark):
    assert score_texts(spark.createDataFrame([], SCHEMA), F.col("trains"), model_file()).count() == 0
    row = score_texts(spark.createDataFrame([(1, "a b", "en", False, 0.0)], SCHEMA), F.col("trains"), model_file(), class_column="lang").first()
    assert (row["train_tokens"], row["n_known"], row["base_score"]) == (0, 0, 0.0)
    assert row["score"] < 0


def test_held_out_texts_are_likelier_than_by_single_words(spark, data_dir):
    sums = score_corpus(spark, os.path.join(data_dir, "sf0.1")).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert sums[0] > sums[1]
