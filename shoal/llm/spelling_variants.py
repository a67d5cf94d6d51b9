"""Spelling variants: words one edit apart, each led to its most frequent spelling.

The vocabulary is a minimal automaton. Composed with a transducer that makes exactly one edit, and
with the automaton again, it accepts just the pairs of near words. Two near words are equal before the
edit and behind it, so one of the two equal parts has half of the letters. Pairs are therefore
enumerated in partitions: one for each beginning (the state that it leads to) and one for each ending,
in an automaton of reversed words. Partitions with too many words are split by one more letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.session import cut_lineage
from shoal.tables import read_table

LEAST_LETTERS = 7
LEAST_COUNT = 2
#: How much more frequent a near word must be to be the form of a word.
FORM_RATIO = 10
#: Words of a partition that one task composes at once. Larger partitions are split.
MOST_WORDS = 50_000

#: A state: its arcs by letter. The empty letter marks words that end here.
State = dict[str, "State"]


def minimal_automaton(words: list[str]) -> State:
    """The smallest automaton that accepts ``words``, which must be sorted and distinct.

    States with the same continuations are one object.
    """
    known: dict[tuple, State] = {}

    def shared(state: State) -> State:
        return known.setdefault(tuple((letter, id(target)) for letter, target in state.items()), state)

    end = shared({})
    path: list[State] = [{}]
    last = ""
    for word in [*words, None]:
        same = 0
        while word is not None and same < min(len(word), len(last)) and word[same] == last[same]:
            same += 1
        for depth in range(len(last), same, -1):  # nothing more comes below these states
            path[depth - 1][last[depth - 1]] = shared(path.pop())
        if word is not None:
            for letter in word[same:]:
                path.append({})
                path[-2][letter] = path[-1]
            path[-1][""] = end
            last = word
    return path[0]


def near_pairs(start: State) -> Iterator[tuple[str, str]]:
    """All pairs of accepted words that differ by one inserted, deleted or replaced letter, each once.

    Walks the composition of the automaton, a one-edit transducer and the automaton. Before the edit
    both sides are in the same state; behind it they must accept the same rest.
    """
    known: dict[tuple[int, int], list[str]] = {}

    def rests(a: State, b: State) -> list[str]:
        """What both states accept."""
        key = (id(a), id(b)) if id(a) < id(b) else (id(b), id(a))
        found = known.get(key)
        if found is None:
            if len(b) < len(a):
                a, b = b, a
            found = known[key] = [letter + rest for letter, target in a.items() if letter in b
                                  for rest in (rests(target, b[letter]) if letter else [""])]
        return found

    open_states = [("", start)]
    while open_states:
        begin, state = open_states.pop()
        arcs = [(letter, target) for letter, target in state.items() if letter]
        for i, (letter, target) in enumerate(arcs):
            open_states.append((begin + letter, target))
            for other, other_target in arcs[:i]:
                for rest in rests(target, other_target):
                    yield begin + letter + rest, begin + other + rest
            for rest in rests(target, state):
                # In a run of equal letters the edit is made at the last one only.
                if not rest.startswith(letter):
                    yield begin + letter + rest, begin + rest


def _keyed(words: DataFrame, begin: int, end: int) -> DataFrame:
    """``words`` in the partition of their first ``begin`` and last ``end`` letters."""
    key = F.concat_ws(" ", F.lit(f"{begin}"), F.substring("word", 1, begin), F.expr(f"right(word, {end})"))
    return words.select("word", key.alias("key"), F.lit(begin).alias("begin"), F.lit(end).alias("end"))


def link_near_words(words: DataFrame, least_letters: int = LEAST_LETTERS, most_words: int = MOST_WORDS) -> DataFrame:
    """``word, near`` for all pairs of ``word`` values that are one edit apart, in both directions.

    Words have ``least_letters`` letters or more and are distinct. Each pair comes once per direction.
    """
    words = words.select("word")
    half = (least_letters - 1) // 2
    small, waiting = [], {(half, 0): words, (0, half): words}
    while waiting:
        finer: dict[tuple[int, int], DataFrame] = {}
        for (begin, end), rows in waiting.items():
            keyed = _keyed(rows, begin, end)
            crowded = cut_lineage(keyed.groupBy("key").count().where(F.col("count") > most_words).select("key"))
            if crowded.isEmpty():
                small.append(keyed)
                continue
            small.append(keyed.join(crowded, "key", "left_anti"))
            split = cut_lineage(keyed.join(crowded, "key", "left_semi"))
            # Words with at most one letter between the two parts are few for each key. The others
            # share one more letter with their near words, before the edit or behind it.
            fixed = begin + end
            small.append(split.where(F.length("word") <= fixed + 1).withColumn("key", F.concat(F.lit("="), "key")))
            longer = split.where(F.length("word") > fixed).select("word")
            for place in ((begin + 1, end), (begin, end + 1)):
                finer[place] = finer[place].union(longer).distinct() if place in finer else longer
        waiting = finer

    parts = small[0]
    for more in small[1:]:
        parts = parts.unionByName(more)

    def compose(group: pd.DataFrame) -> pd.DataFrame:
        # Reversed where the ending is what all words share, so that the edit comes behind the common part.
        backwards = group["end"].iat[0] > group["begin"].iat[0]
        found = near_pairs(minimal_automaton(sorted(w[::-1] if backwards else w for w in group["word"])))
        pairs = [(a[::-1], b[::-1]) if backwards else (a, b) for a, b in found]
        return pd.DataFrame(pairs + [(b, a) for a, b in pairs], columns=["word", "near"], dtype=object)

    return parts.groupBy("key", "begin", "end").applyInPandas(compose, "word string, near string").distinct()


def group_variants(words: DataFrame, least_letters: int = LEAST_LETTERS, most_words: int = MOST_WORDS) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``words`` (``word, n``, words distinct).

    ``form`` is the near word with the largest ``n``, the first in code-point order among equals, if
    it is at least ten times as frequent. ``root`` is where the chain of forms ends, the word itself
    without one. No rows in, no rows out.
    """
    words = cut_lineage(words.select("word", "n"))
    links = cut_lineage(link_near_words(words, least_letters, most_words))
    near = links.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= FORM_RATIO * F.col("n")
    formed = cut_lineage(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n")))

    # Each step doubles the links that a root has followed. A chain is as long as ``n`` has digits.
    roots = formed.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = cut_lineage(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        if roots.where("moved").isEmpty():
            break
        roots = roots.select("word", "root")
    return formed.join(roots.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def count_document_words(docs: DataFrame) -> DataFrame:
    """``word, n``: long words of Latin letters that ``docs`` have twice or more, some with a slip made on purpose.

    One occurrence in 31, by a checksum of document and word, loses a letter. So the table has
    variants whose right form is known. NULL texts have no words.
    """
    found = F.regexp_extract_all("text", F.lit("[A-Za-zÀ-ÿ]{7,}"), F.lit(0))
    run = docs.select(F.col("doc_id").cast("string").alias("id"), F.explode(found).alias("run")).select("id", lower_ascii(F.col("run")).alias("run"))
    mark = run.withColumn("mark", F.crc32(F.concat(F.coalesce("id", F.lit("")), F.lit(":"), "run").cast("binary")))
    place = (F.col("mark") % F.length("run")).cast("int")
    slipped = F.concat(F.col("run").substr(F.lit(1), place), F.col("run").substr(place + 2, F.length("run")))
    return (mark.select(F.when(F.col("mark") % 31 == 0, slipped).otherwise(F.col("run")).alias("word"))
            .where(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT))


def document_variants(spark: SparkSession, root: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return group_variants(count_document_words(read_table(spark, root, "documents")))
