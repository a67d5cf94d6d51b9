"""Render conversations as training text that parses back to the same turns.

A turn is written as ``### <Role>: <text></turn>`` and a newline. A deterministic parser splits the
text at ``</turn>`` lines and undoes backslash escapes. A turn is first written as it is and parsed
again; where the parser does not recover exactly the source turn, the control strings in it are
escaped, and the result is parsed and compared once more. Only built-in functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER = "### "
ROLE_END = ": "
TURN_END = "</turn>"
LOSS_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Break every control string in ``text`` with a backslash; :func:`unescape` undoes it."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    text = F.replace(text, F.lit(TURN_END), F.lit("<\\/turn>"))
    text = F.replace(text, F.lit("###"), F.lit("\\###"))
    return F.replace(text, F.lit(ROLE_END), F.lit(":\\ "))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def render_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(HEADER), role, F.lit(ROLE_END), text, F.lit(TURN_END + "\n"))


def parse_turns(formatted: Column) -> Column:
    """The ``role, text`` turns of formatted text, as an array."""
    ends = F.split(formatted, TURN_END + "\n")
    bodies = F.slice(ends, F.lit(1), F.size(ends) - 1)

    def turn(body: Column) -> Column:
        at = F.instr(body, ROLE_END)
        role = F.substring(body, F.lit(len(HEADER) + 1), at - len(HEADER) - 1)
        return F.struct(unescape(role).alias("role"), unescape(F.substring(body, at + len(ROLE_END), F.length(body))).alias("text"))

    return F.transform(bodies, turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, formatted, loss_spans``.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored. Turns are ordered by
    ``turn`` (NULL first), ties by role and text; repeated rows stay separate turns. A NULL role or
    text counts as empty, and turns with a NULL ``conv_id`` form one conversation. ``loss_spans``
    marks the text of assistant turns in ``formatted``, as offset and length in UTF-8 bytes, in
    order. Raises an error if a turn cannot be recovered even after escaping.
    """
    source = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                          F.coalesce("text", F.lit("")).alias("text"))
    same = F.array(F.struct("role", "text"))
    plain = render_turn(F.col("role"), F.col("text"))
    # A turn that reads back as itself can still hold a control string; those are escaped too.
    both = F.concat("role", F.lit("\n"), "text")
    clean = (parse_turns(plain) == same) & ~F.contains(both, F.lit("###")) & ~F.contains(both, F.lit(TURN_END))
    escaped = (source.withColumn("clean", clean)
               .withColumn("role_out", F.when(F.col("clean"), F.col("role")).otherwise(escape(F.col("role"))))
               .withColumn("text_out", F.when(F.col("clean"), F.col("text")).otherwise(escape(F.col("text"))))
               .withColumn("piece", render_turn(F.col("role_out"), F.col("text_out"))))
    recovered = F.col("clean") | (parse_turns(F.col("piece")) == same)
    size = F.octet_length
    pieces = escaped.select("conv_id", F.struct(
        "turn", "role", "text",
        F.when(recovered, F.col("piece")).otherwise(F.raise_error(F.lit("a turn does not survive formatting"))).alias("piece"),
        size("piece").cast("long").alias("n_bytes"),
        (F.lit(len(HEADER) + len(ROLE_END)) + size("role_out")).cast("long").alias("text_at"),
        size("text_out").cast("long").alias("text_bytes")).alias("t"))
    ordered = pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.expr("cast(array() as array<struct<at:bigint,length:bigint>>)").alias("spans"))

    def add(state: Column, t: Column) -> Column:
        span = F.struct((state["at"] + t["text_at"]).alias("at"), t["text_bytes"].alias("length"))
        spans = F.when(t["role"] == LOSS_ROLE, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct((state["at"] + t["n_bytes"]).alias("at"), spans.alias("spans"))

    return ordered.select("conv_id", F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("formatted"),
                          F.aggregate("turns", start, add, lambda s: s["spans"]).alias("loss_spans"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from their text and loss spans.

    Returns ``conv_id, n_turns, turns_sha256`` (role, newline, text, newline per turn),
    ``loss_chars, loss_sha256`` (all text under the loss mask, unescaped) and ``formatted_chars``.
    """
    raw = F.col("formatted").cast("binary")
    loss = F.transform("loss_spans", lambda s: unescape(
        F.substring(raw, (s["at"] + 1).cast("int"), s["length"].cast("int")).cast("string")))
    read = formatted.select("conv_id", "formatted", parse_turns(F.col("formatted")).alias("turns"), F.array_join(loss, "").alias("loss"))
    turns_text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns_text, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
