"""Tokenized documents in binary shards with constant-time access by document key.

A store is a folder of shards. ``<shard>.bin`` holds nothing but token ids, little-endian, document
after document in ascending key order; ``<shard>.idx`` maps keys to offsets through a minimal
perfect hash with a stored fingerprint per key; ``manifest`` lists the shards. Tasks write files of
their own, and only those listed in the manifest count, so a repeated task does no harm.
"""

from __future__ import annotations

import functools
import io
import json
import os
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from shoal.llm import perfect_hash
from shoal.llm.word_cache import WordCache
from shoal.session import run_folder
from shoal.tables import read_table

END_ID = 1
#: Stands for a NULL key.
NULL_KEY = -(2**63)
_MANIFEST = "shard string, first_key long, last_key long, n_documents long, n_tokens long, bytes_per_id int"
_MARK = "|"


#: Latin letters that stay one letter in lower case, then ASCII punctuation but no apostrophe, on a line of their own.
_PLAIN = re.compile(r"^([A-Za-z\u00aa\u00b5\u00ba\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u017f]+)([!-&(-/:-@\[-`{-~]*)$", re.M)
#: What a tokenizer does that lowers such letters, cuts them from the punctuation and changes nothing else about them.
_LOWERS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
_CUTS = {"type": "Split", "behavior": "Removed", "invert": True,
         "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}}
_BYTES = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)


class WordTokenizer:
    """Encodes texts with a tokenizer that treats words apart, each distinct word once.

    Only for tokenizers that drop white space and never look across it. Where a tokenizer is known
    to do no more to plain words than to lower them and to cut off the punctuation, that is done
    here, and ``lean``, the same tokenizer without these steps, encodes the rest.
    """

    def __init__(self, model: str):
        self.tokenizer = Tokenizer.from_str(model)
        self.cache = WordCache(96_000_000)
        self.mark_id, = self.tokenizer.encode(_MARK, add_special_tokens=False).ids
        self.lean = None
        steps = json.loads(model)
        normalizers = (steps["normalizer"] or {}).get("normalizers")
        cuts = (steps["pre_tokenizer"] or {}).get("pretokenizers") or [None]
        # Added tokens are found before all other steps. None of these lies in letters that punctuation follows.
        apart = all(re.match(r"\W.*[a-z]", token["content"]) for token in steps["added_tokens"])
        suffix, vocabulary = steps["model"].get("end_of_word_suffix"), self.tokenizer.get_vocab()
        whole = suffix and all(byte + suffix in vocabulary for byte in pre_tokenizers.ByteLevel.alphabet())
        if whole and apart and normalizers == _LOWERS and cuts[0] == _CUTS and [c["type"] for c in cuts[1:]] == ["ByteLevel"]:
            self.added = [token["content"].encode() for token in steps["added_tokens"]]
            self.is_end = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
            self.is_end[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
            self.lean = Tokenizer.from_str(model)
            self.lean.normalizer = None
            self.lean.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), _BYTES])

    def _encode_letters(self, words: Iterable[str], id_type: np.dtype) -> dict[str, bytes]:
        """Ids of words of lower-case letters. The last id of each says that a word ends."""
        words = list(words)
        texts = [" ".join(words[i:i + 200]) for i in range(0, len(words), 200)]
        encoded = self.lean.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, dtype=id_type) for e in encoded])
        ends = ((np.flatnonzero(self.is_end[ids]) + 1) * id_type.itemsize).tolist()
        data = ids.tobytes()
        return {word: data[start:end] for word, start, end in zip(words, [0, *ends[:-1]], ends, strict=True)}

    def _encode_apart(self, words: Iterable[str], id_type: np.dtype) -> dict[str, bytes]:
        """Ids of each word. Many words go through the tokenizer as one text, with a mark between them."""
        found = {"": b""}
        plain = [w for w in words if _MARK not in w]
        runs = [plain[i:i + 200] for i in range(0, len(plain), 200)] + [[w] for w in words if _MARK in w]
        texts = [f" {_MARK} ".join(run) for run in runs]
        for run, encoded in zip(runs, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(encoded.ids, dtype=id_type)
            ends = np.append(np.flatnonzero(ids == self.mark_id) if len(run) > 1 else [], len(ids)).astype(int) * id_type.itemsize
            data, start = ids.tobytes(), 0
            for word, end in zip(run, ends.tolist(), strict=True):
                found[word] = data[start:end]
                start = end + id_type.itemsize
        return found

    def _find(self, words: set[bytes], id_type: np.dtype) -> dict[bytes, bytes]:
        lines = b"\n".join(words).decode()
        plain = _PLAIN.findall(lines) if self.lean else []
        written = [(letters + rest).encode() for letters, rest in plain]
        others = words.difference(written)
        found = self._encode_apart({w.decode() for w in others} | {rest for _, rest in plain if rest}, id_type)
        lowered = [letters.lower() for letters, _ in plain]
        stems = self._encode_letters(set(lowered), id_type) if plain else {}
        encoded = {word: stems[low] + found[rest] for word, low, (_, rest) in zip(written, lowered, plain)}
        return encoded | {w: found[w.decode()] for w in others}

    def _lower(self, text: bytes) -> bytes:
        """The text in lower case if the tokenizer makes no difference, so that fewer words are distinct."""
        lowered = text.lower() if self.lean else text
        return text if self.lean and any(token in lowered for token in self.added) else lowered

    def encode(self, texts: list[str], id_type: np.dtype) -> list[bytes]:
        # Unlike texts, bytes are split at ASCII white space only.
        return self.cache.join([self._lower(t.encode()).split() for t in texts], lambda words: self._find(words, id_type))


@functools.lru_cache(maxsize=1)
def _shared_tokenizer(model: str) -> WordTokenizer:
    """One tokenizer per process, so that later tasks know the words of earlier ones."""
    return WordTokenizer(model)


def _create(folder: str, name: str):
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    return system.open_output_stream(f"{path}/{name}")


def _read(folder: str, name: str, offset: int = 0, size: int | None = None) -> bytes:
    system, path = fs.FileSystem.from_uri(folder)
    with system.open_input_file(f"{path}/{name}") as file:
        file.seek(offset)
        return file.read(size)


def _write_index(folder: str, shard: str, keys: list[int], lengths: list[int]) -> None:
    """Store offsets by slot; rows with the same key share one entry that spans them all."""
    distinct, first = np.unique(np.array(keys, dtype=np.int64), return_index=True)
    starts = np.cumsum([0, *lengths])
    spans = np.diff(np.append(starts[first], starts[-1]))
    displacements = perfect_hash.build(distinct)
    slot = perfect_hash.slots(distinct, displacements, len(distinct))
    arrays = {"offsets": starts[first], "lengths": spans, "fingerprints": perfect_hash.fingerprints(distinct)}
    by_slot = {name: np.empty_like(values) for name, values in arrays.items()}
    for name, values in arrays.items():
        by_slot[name][slot] = values
    out = io.BytesIO()
    np.savez(out, displacements=displacements, **by_slot)
    with _create(folder, f"{shard}.idx") as file:
        file.write(out.getvalue())


def write_store(docs: DataFrame, folder: str, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text",
                end_id: int = END_ID) -> None:
    """Tokenize ``docs`` and write them to a new store at ``folder``, in ascending key order.

    ``end_id`` follows every document, so NULL and empty texts hold just that. Keys are integers;
    NULL keys come first and are found under ``NULL_KEY``. Rows with the same key are stored one
    after the other and found together. Other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        model = file.read()
    vocabulary = Tokenizer.from_str(model).get_vocab_size(with_added_tokens=True)
    id_type = np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")
    end = np.array([end_id], dtype=id_type).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, keys, lengths, out, tokenizer = uuid.uuid4().hex, [], [], None, _shared_tokenizer(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                out = out or _create(folder, f"{shard}.bin")
                for ids in tokenizer.encode([t or "" for t in part.column(1).to_pylist()], id_type):
                    out.write(ids + end)
                    lengths.append(len(ids) // id_type.itemsize + 1)
                keys += part.column(0).to_pylist()
        if out:
            out.close()
            _write_index(folder, shard, keys, lengths)
            row = [[shard], [keys[0]], [keys[-1]], [len(keys)], [sum(lengths)]]
            yield pa.RecordBatch.from_arrays([*map(pa.array, row), pa.array([id_type.itemsize], pa.int32())],
                                             ["shard", "first_key", "last_key", "n_documents", "n_tokens", "bytes_per_id"])

    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NULL_KEY)).alias("key"), F.col(text_column).alias("text"))
    ordered = keyed.repartitionByRange(partitions, "key").sortWithinPartitions("key")
    ordered.mapInArrow(run, _MANIFEST).write.parquet(f"{folder}/manifest")


class Shard:
    """One shard of a store, opened for lookups by key."""

    def __init__(self, folder: str, name: str, bytes_per_id: int):
        self.folder, self.name, self.id_type = folder, name, np.dtype(f"<u{bytes_per_id}")
        self.index = dict(np.load(io.BytesIO(_read(folder, f"{name}.idx"))))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Offset and length, in ids, of each key's tokens; length -1 for keys the shard does not hold."""
        slot = perfect_hash.slots(keys, self.index["displacements"], len(self.index["offsets"]))
        held = self.index["fingerprints"][slot] == perfect_hash.fingerprints(keys)
        return self.index["offsets"][slot], np.where(held, self.index["lengths"][slot], -1)

    def read(self, offset: int, length: int) -> np.ndarray:
        size = self.id_type.itemsize
        return np.frombuffer(_read(self.folder, f"{self.name}.bin", int(offset) * size, int(length) * size), self.id_type)


class TokenStore:
    """Keyed access to a store from one process."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.shards = spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest").orderBy("first_key").collect()
        self.first_keys = np.array([s["first_key"] for s in self.shards], dtype=np.int64)
        self.opened: dict[int, Shard] = {}

    def get(self, key: int) -> np.ndarray | None:
        """The ids stored for ``key``, or ``None``."""
        at = int(np.searchsorted(self.first_keys, key, side="right")) - 1
        if at < 0 or key > self.shards[at]["last_key"]:
            return None
        if at not in self.opened:
            self.opened[at] = Shard(self.folder, self.shards[at]["shard"], self.shards[at]["bytes_per_id"])
        offset, length = self.opened[at].find(np.array([key]))
        return self.opened[at].read(offset[0], length[0]) if length[0] >= 0 else None


def stored_documents(keys: DataFrame, folder: str, id_column: str = "doc_id") -> DataFrame:
    """``<id>, start, n_tokens, ids_crc32`` read from a store for every key of ``keys`` that it holds.

    ``start`` counts the ids of all documents before it in the whole store, ``ids_crc32`` covers the
    ids as little-endian 32-bit integers.
    """
    spark = keys.sparkSession
    store = TokenStore(spark, folder)  # one row per shard
    shards = store.shards
    starts = np.cumsum([0, *(s["n_tokens"] for s in shards)])
    if not shards:
        return spark.createDataFrame([], f"{id_column} long, start long, n_tokens long, ids_crc32 long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, shard, payload = None, None, None
        for batch in batches:
            wanted = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            at = np.maximum(np.searchsorted(store.first_keys, wanted, side="right") - 1, 0)
            for number in np.unique(at):
                own = wanted[at == number]
                if opened != number:
                    opened, shard = number, Shard(folder, shards[number]["shard"], shards[number]["bytes_per_id"])
                    payload = shard.read(0, shards[number]["n_tokens"])
                offsets, lengths = shard.find(own)
                held = np.flatnonzero(lengths >= 0)
                crcs = [zlib.crc32(payload[offsets[i]:offsets[i] + lengths[i]].astype("<u4").tobytes()) for i in held]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own[held]), pa.array(offsets[held] + starts[number]), pa.array(lengths[held]), pa.array(crcs, pa.int64())],
                    [id_column, "start", "n_tokens", "ids_crc32"])

    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (keys.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NULL_KEY)).alias("key")).distinct()
               .repartitionByRange(partitions, "key").sortWithinPartitions("key"))
    return ordered.mapInArrow(run, f"`{id_column}` long, start long, n_tokens long, ids_crc32 long")


def store_corpus(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write every document to a new token store and read each back through the store's index."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs, folder = read_table(spark, root, "documents"), run_folder(spark, "tokens")
    write_store(docs, folder, tokenizer_file)
    return stored_documents(docs, folder)
