"""Turn a raw document table into token ids for training, stage by stage.

Each stage takes ``(spark, docs, sf_dir)``, works on every document that the stage before it kept
and returns the documents that go on. Its result is stored as Parquet and read again before the
next stage, so a lost executor costs one stage at most. All stages but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.llm import decontamination, repeated_passages, sentence_pieces, simhash, toxicity
from shoal.session import cut_lineage
from shoal.tables import read_table

TOXIC_SCORE = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are less likely toxic than not, judged by a model fitted to ``labels``."""
    model = toxicity.fit_on(docs, read_table(spark, sf_dir, "labels"))
    scored = toxicity.score_texts(docs.select("text", F.struct("*").alias("doc")), model)
    return scored.where(F.col("score") < TOXIC_SCORE).select("doc.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group.

    Rows without an id cannot be told apart: all of them stay if one of them stands for a group.
    """
    groups = simhash.near_duplicates(docs)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.alias("doc").join(kept.alias("group"), F.col("doc.doc_id").eqNullSafe(F.col("group.kept_id")), "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that occur more than once.

    Characters of which a part was removed are replaced by U+FFFD. NULL texts stay NULL.
    """
    text = F.when(F.col("text").isNotNull(), F.make_valid_utf8(F.col("kept").cast("string")))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("doc")
    cleaned = repeated_passages.remove_repeats(docs.select("text", others))
    return cleaned.select(*[changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no item of ``benchmark`` was found."""
    leaks = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    leaked = cut_lineage(leaks.select(F.col("doc_id").alias("leaked_id")).distinct())
    return docs.alias("doc").join(leaked.alias("leak"), F.col("doc.doc_id").eqNullSafe(F.col("leak.leaked_id")), "left_anti")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return sentence_pieces.encode_documents(docs, sentence_pieces.default_model_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the result of the last."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
