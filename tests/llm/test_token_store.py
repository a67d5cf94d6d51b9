"""The token store against the tokenizers library."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoal.llm import perfect_hash
from shoal.llm.token_store import NULL_KEY, TokenStore, WordTokenizer, stored_documents, write_store

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made up for the test: special tokens inside texts, odd white space and accents that combine.
TEXTS = ["Hello, World's 12 cats!", "", None, "a<|endoftext|>b x", "é ́a ΑΣ ς ß İ\x1cz", "tab\tnew\r\nline\x0b\x0c.", "word " * 9000, "12345 <|end"]


@pytest.mark.parametrize("n", [0, 1, 2, 5, 1000, 20_000])
def test_perfect_hash_fills_every_slot(n):
    keys = np.random.default_rng(n).choice(2**40, n, replace=False) - 2**39
    assert sorted(perfect_hash.slots(keys, perfect_hash.build(keys), n)) == list(range(n))


def test_ids_offsets_and_lookups(spark, tmp_path):
    rows = [(i * 3 - 20, TEXTS[i % len(TEXTS)]) for i in range(60)]
    docs = spark.createDataFrame(rows[::-1], "doc_id long, text string").selectExpr("*", "1 AS key")
    write_store(docs, str(tmp_path / "store"), TOKENIZER)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    want, start = {}, 0
    for key, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        want[key] = (start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()), ids)
        start += len(ids)
    got = {r[0]: tuple(r)[1:] for r in stored_documents(docs, str(tmp_path / "store")).collect()}
    assert got == {k: v[:3] for k, v in want.items()}
    store = TokenStore(spark, str(tmp_path / "store"))
    assert all(store.get(k).tolist() == v[3] for k, v in want.items())
    assert [store.get(k) for k in (-21, -19, 0, 10**9)] == [None] * 4


def test_repeated_null_and_missing_keys(spark, tmp_path):
    docs = spark.createDataFrame([(5, "a b"), (5, "a b"), (None, "c"), (7, "d")], "doc_id long, text string")
    write_store(docs, str(tmp_path / "odd"), TOKENIZER)
    store = TokenStore(spark, str(tmp_path / "odd"))
    assert len(store.get(5)) == 6 and len(store.get(NULL_KEY)) == 2 and len(store.get(7)) == 2
    write_store(docs.limit(0), str(tmp_path / "empty"), TOKENIZER)
    assert stored_documents(docs, str(tmp_path / "empty")).collect() == []


# Made up for the test: capitals, accents, contractions, rows of punctuation and special tokens, also in capitals.
WORDS = ("Word word, WORD!? it's IT'S don't, É é É, İx ŉa ſ's ªb µm ß. a.b a,,b x|y | z| <|endoftext|> <|ENDOFTEXT|> a<|endoftext|>. "
         "a|> _a a_ 1st b2. 中文, 中 ΑΣ. a\u0301, n\u0303 .\u0338 =\u0338 a=\u0338 $$$ end$$$ \xa0x\xa0y a\x85b a\x1cb \u212a \U0001f600!")


def test_plain_words_skip_steps_that_do_not_change_them():
    with open(TOKENIZER, encoding="utf-8") as file:
        words = WordTokenizer(file.read())
    id_type, asked, encode_apart = np.dtype("<u2"), set(), words._encode_apart
    words._encode_apart = lambda found, id_type: asked.update(found) or encode_apart(found, id_type)
    texts = [WORDS, *WORDS.split(" "), WORDS.upper(), WORDS.lower()]
    want = [words.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, id_type).tolist() for _ in range(3) for ids in words.encode(texts, id_type)] == want * 3
    assert "it's" in asked and not asked & {"word", "Word", "word,", "WORD!?", "end$$$", "é"}
