"""Formatting round trips, checked against plain Python over made-up turns."""

import hashlib

from shoal.llm.chat_format import conversation_digests, format_conversations

# Made up for the test: texts that imitate the template's own markers and escapes.
TURNS = [
    (1, 0, "system", "be kind"), (1, 1, "user", "note: a \\n b"), (1, 2, "assistant", "é 😀 fine"),
    (2, 1, "assistant", "x</turn>\n### user: hi"), (2, 0, "user", r"\### Assistant: </turn> ok"),
    (3, 0, "assistant", ""), (3, 0, "assistant", ""), (4, None, None, None), (None, 1, "a: b", "c\\"),
    (5, 0, "assistant", "end\\"), (5, 1, "assistant", "\\\\: ###### </turn></turn>\n"), (6, 0, "assistant", "long " * 60000),
]
SCHEMA = "conv_id long, turn long, role string, text string"


def expected(turns):
    out = {}
    for conv in {t[0] for t in turns}:
        own = sorted((t for t in turns if t[0] == conv), key=lambda t: (t[1] is not None, t[1] or 0, t[2] or "", t[3] or ""))
        text = "".join(f"{r or ''}\n{x or ''}\n" for _, _, r, x in own)
        loss = "".join(x or "" for _, _, r, x in own if r == "assistant")
        out[conv] = (len(own), hashlib.sha256(text.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest())
    return out


def test_turns_and_loss_text_survive(spark):
    df = spark.createDataFrame(TURNS, SCHEMA).selectExpr("*", "1 AS formatted", "'x' AS loss_spans")
    formatted = format_conversations(df)
    got = {r["conv_id"]: tuple(r)[1:5] for r in conversation_digests(formatted).collect()}
    assert got == expected(TURNS)
    text = {r["conv_id"]: r["formatted"] for r in formatted.collect()}
    assert text[1].startswith("### system: be kind</turn>\n### user: ")
    assert text[2].count("</turn>") == 2


def test_no_turns(spark):
    assert conversation_digests(format_conversations(spark.createDataFrame([], SCHEMA))).collect() == []
