"""Encoding against the sentencepiece library, and exact round trips."""

import os

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from shoal.llm.sentence_pieces import Codec, StreamingEncoder, decode_documents, encode_documents

MODEL_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
with open(MODEL_FILE, "rb") as _file:
    MODEL = _file.read()
CODEC, LIBRARY = Codec(MODEL), sentencepiece.SentencePieceProcessor(model_proto=MODEL)
TEXTS = ["", " ", "\n", "  two  spaces  ", "Hello\n\n world", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "naïve 😀 \u0001 żółć", "x" * 5000, "ab c" * 20000]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from("aeinorst the\n  .,éñ😀中\t-=<0x1>"), max_size=80))
def test_same_ids_as_the_library(text):
    assert CODEC.encode(text).tolist() == LIBRARY.encode(text)
    assert CODEC.decode(CODEC.encode(text)) == text


@pytest.mark.parametrize("text", TEXTS)
def test_odd_texts(text):
    assert CODEC.encode(text).tolist() == LIBRARY.encode(text)


def test_window_stays_small_and_boundaries_do_not_matter():
    text = "".join(f" thing{i} of_{i % 7}internationalization" for i in range(3000))
    stream, pieces, widest = StreamingEncoder(CODEC.model), [], 0
    for at in range(0, len(text), 37):
        pieces += stream.feed(text[at:at + 37])
        widest = max(widest, len(stream.text))
    pieces += stream.finish()
    assert CODEC._ids(pieces) == CODEC.encode(text[1:]).tolist() and widest < 200


def test_shared_beginnings_are_searched_once(monkeypatch):
    words = [" internationalize", "x" * 3000, " international", " inter", " internationals", " zebra", " 😀"]
    encoder, searched, advance = StreamingEncoder(CODEC.model), [], StreamingEncoder._advance
    monkeypatch.setattr(StreamingEncoder, "_advance", lambda self, more: searched.append(more) or advance(self, more))
    found = dict(encoder.words(words))
    assert sum(len(part) for part in searched if "inter" in part or part in ("national", "ize", "s")) == len(" internationalizes")
    assert found == {w: encoder.feed(w) + encoder.finish() for w in words}


@pytest.mark.parametrize("text", [" international 123 aaaa", "naïve 中b😀 thing", "   x\u0001y"])
def test_search_visits_only_pieces_that_end_at_a_character(text):
    model, stream = CODEC.model, StreamingEncoder(CODEC.model)
    stream.feed(text)
    for end in range(1, len(text) + 1):
        pieces = [text[i:end] for i in range(end) if text[i:end] in model.ids or i == end - 1]
        ends = stream.begun[end].ends or [model.ending(text[end - 1])]
        assert [piece for piece, _, _ in ends] == pieces


def test_words_keep_the_spaces_before_them():
    parts = CODEC.model.split(" a  b\n\n   \n c\td    ")
    assert [p for p in parts if p] == [" a", "  b", "\n", "\n", "   ", "\n", " c\td", "    "]


def test_documents_round_trip(spark):
    rows = [*enumerate(TEXTS), (0, None), (None, "twice"), (None, "twice"), (99, "a▁b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS ids", "2 AS n_tokens")
    encoded = encode_documents(docs, MODEL_FILE)
    assert sorted(r["exact"] for r in encoded.collect()) == [False] + [True] * (len(rows) - 1)
    got = sorted(map(tuple, decode_documents(encoded, MODEL_FILE).collect()), key=repr)
    assert got == sorted(((i, (t or "").replace("▁", " ")) for i, t in rows), key=repr)
    assert encode_documents(docs.limit(0), MODEL_FILE).collect() == []
