"""SentencePiece encoding and decoding of whole documents with a streaming Viterbi search.

The search goes through the text once and keeps, for each position, the last piece of the one valid
segmentation that ends there, with a pointer back to where the piece starts. A piece-merging model
allows two neighbouring pieces only if merging their joint text gives the same two pieces, and a
segmentation whose neighbours all fit is the model's own. Ids are committed as soon as all paths
that could still continue meet in one boundary, so only a window bounded by the longest piece is
kept, however long the text.
"""

from __future__ import annotations

import functools
import os
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.llm.word_cache import WordCache
from shoal.tables import read_table

SPACE = "▁"
_CACHED_PAIRS = 500_000
#: A piece, its length, and for pieces met before it whether it can follow them.
Ending = tuple[str, int, dict[str, bool]]


class Beginning(dict):
    """What one or more pieces begin with. Leads from each next character to the longer beginning.

    ``shorter`` is the longest other beginning that this one ends with. ``ends`` are the pieces it
    ends with, longest first, and last its last character, whether that is a piece or not.
    """

    __slots__ = ("shorter", "ends")


def piece_beginnings(pieces: Iterable[str], ending: Callable[[str], Ending]) -> Beginning:
    """The empty beginning, from which all others are reached (an Aho-Corasick automaton)."""
    known = set(pieces)
    texts = sorted({piece[:i] for piece in known for i in range(len(piece) + 1)}, key=len)
    found = {text: Beginning() for text in texts}
    empty = found[""]
    empty.shorter, empty.ends = empty, ()
    for text in texts[1:]:
        beginning = found[text[:-1]][text[-1]] = found[text]
        beginning.shorter = next(found[text[i:]] for i in range(1, len(text) + 1) if text[i:] in found)
        shorter = beginning.shorter.ends or ((ending(text[-1]),) if len(text) > 1 else ())
        beginning.ends = (ending(text), *shorter) if text in known or len(text) == 1 else shorter
    return empty


class PieceModel:
    """Pieces, scores and byte pieces of a merging (BPE) model with byte fallback."""

    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = sp.vocab_size()
        normal = [i for i in range(self.size) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        self.ids = {sp.id_to_piece(i).replace(SPACE, " "): i for i in normal}
        self.scores = {piece: sp.get_score(i) for piece, i in self.ids.items()}
        self.byte_ids = {int(sp.id_to_piece(i)[3:5], 16): i for i in range(self.size) if sp.is_byte(i)}
        if len(self.byte_ids) != 256:
            raise ValueError("the model needs byte pieces, so that every text can be encoded")
        self.longest = max(map(len, self.ids))
        self._endings: dict[str, Ending] = {}
        self._pairs = 0
        self.beginnings = piece_beginnings(self.ids, self.ending)
        self.text = [b""] * self.size
        for piece, i in self.ids.items():
            self.text[i] = piece.encode()
        for byte, i in self.byte_ids.items():
            self.text[i] = bytes([byte])
        # No piece has a space after another character, so words are encoded independently.
        self.word_bound = not any(" " in p.lstrip(" ") or "\n" in p for p in self.ids)

    def split(self, text: str) -> list[str]:
        """The parts of a text that are encoded independently: line ends, and words with the spaces before them."""
        if not self.word_bound:
            return [text]
        # The space mark, which the text no longer holds, goes to each place where it is cut.
        text = text.replace(" ", SPACE + " ").replace("\n", f"{SPACE}\n{SPACE}")
        while f" {SPACE} " in text:
            text = text.replace(f" {SPACE} ", "  ")
        return text.split(SPACE)

    def merge(self, text: str) -> list[str]:
        """Merge neighbours into pieces, best score first, leftmost of equals."""
        parts, scores = list(text), self.scores
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def ending(self, piece: str) -> Ending:
        return self._endings.setdefault(piece, (piece, len(piece), {}))

    def fit(self, left: str, right: str) -> bool:
        """Whether two pieces can stand next to each other."""
        lefts = self.ending(right)[2]
        if left not in lefts:
            if self._pairs >= _CACHED_PAIRS:
                for _, _, others in self._endings.values():
                    others.clear()
                self._pairs = 0
            lefts[left] = self.merge(left + right) == [left, right]
            self._pairs += 1
        return lefts[left]


class StreamingEncoder:
    """Encodes text fed in parts; :meth:`feed` and :meth:`finish` return the pieces committed so far."""

    def __init__(self, model: PieceModel):
        self.model = model
        self._restart()

    def _restart(self) -> None:
        self.text, self.last, self.begun = "", [""], [self.model.beginnings]

    def feed(self, text: str) -> list[str]:
        committed: list[str] = []
        step = 4 * self.model.longest
        for at in range(0, len(text), step):
            self._advance(text[at:at + step])
            if len(self.text) > step:
                committed += self._commit()
        return committed

    def finish(self) -> list[str]:
        pieces = self._path(len(self.text))
        self._restart()
        return pieces

    def words(self, words: Iterable[str]) -> Iterator[tuple[str, list[str]]]:
        """Each of ``words`` with its pieces, in alphabetical order.

        What ends at a position depends only on the text before it, so the search goes on from the
        beginning that a word shares with the one before.
        """
        most = 4 * self.model.longest
        self._restart()
        for word in sorted(words):
            if len(word) > most:
                self._restart()
                yield word, self.feed(word) + self.finish()
                continue
            shared = min(len(word), len(self.text))
            while word[:shared] != self.text[:shared]:
                shared -= 1
            del self.last[shared + 1:], self.begun[shared + 1:]
            self.text = word[:shared]
            self._advance(word[shared:])
            yield word, self._path(len(word))
        self._restart()

    def _advance(self, more: str) -> None:
        self.text += more
        fit, ending, empty = self.model.fit, self.model.ending, self.model.beginnings
        last, begun = self.last, self.begun
        beginning = begun[-1]
        for end, char in enumerate(more, len(last)):
            while char not in beginning and beginning is not empty:
                beginning = beginning.shorter
            beginning = beginning.get(char, empty)
            for piece, length, lefts in beginning.ends or (ending(char),):
                before = last[end - length]
                fits = lefts.get(before) if before else True
                if fits or fits is None and fit(before, piece):
                    last.append(piece)
                    begun.append(beginning)
                    break

    def _path(self, end: int) -> list[str]:
        pieces = []
        while end > 0:
            pieces.append(self.last[end])
            end -= len(self.last[end])
        return pieces[::-1]

    def _commit(self) -> list[str]:
        n = len(self.text)
        open_ends = set(range(n - self.model.longest + 1, n + 1))
        while len(open_ends) > 1:  # follow the furthest path back until all have met
            furthest = max(open_ends)
            open_ends.remove(furthest)
            open_ends.add(furthest - len(self.last[furthest]))
        meeting = open_ends.pop()
        if meeting <= 0:
            return []
        pieces = self._path(meeting)
        # The piece before the boundary stays as context for the next one.
        self.text, self.last, self.begun = self.text[meeting:], self.last[meeting:], self.begun[meeting:]
        return pieces


class Codec:
    """Text to ids and back, equal to the model's own encoding."""

    def __init__(self, model: bytes):
        self.model = PieceModel(model)
        self.encoder = StreamingEncoder(self.model)
        self.cache = WordCache()

    def _ids(self, pieces: list[str]) -> list[int]:
        ids, byte_ids = self.model.ids, self.model.byte_ids
        out = []
        for piece in pieces:
            found = ids.get(piece)
            if found is not None:
                out.append(found)
            else:
                out += [byte_ids[b] for b in piece.encode("utf-8", "replace")]
        return out

    def _find(self, words: Iterable[str]) -> dict[str, bytes]:
        return {word: array("i", self._ids(pieces)).tobytes() for word, pieces in self.encoder.words(words)}

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; a space is put before it, as the model expects. Empty texts have none."""
        spaced = [" " + t.replace(SPACE, " ") if t else "" for t in texts]
        encoded = self.cache.join([self.model.split(t) for t in spaced], self._find)
        return [np.frombuffer(ids, dtype=np.int32) for ids in encoded]

    def encode(self, text: str) -> np.ndarray:
        return self.encode_all([text])[0]

    def decode(self, ids: np.ndarray) -> str:
        pieces = self.model.text
        return b"".join([pieces[i] for i in ids.tolist()]).decode("utf-8", "replace")[1:]


@functools.lru_cache(maxsize=1)
def _shared_codec(model: bytes) -> Codec:
    """One codec per process, so that later tasks know the words of earlier ones."""
    return Codec(model)


def _map_documents(docs: DataFrame, model_file: str, schema: str, run) -> DataFrame:
    with open(model_file, "rb") as file:
        model = file.read()

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _shared_codec(model)
        for batch in rows:
            for at in range(0, batch.num_rows, 500):
                yield run(codec, batch.slice(at, 500))

    return docs.mapInArrow(batches, schema)


def encode_documents(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``<id>, ids, n_tokens, exact`` for every row of ``docs``.

    ``exact`` tells whether decoding the ids gives the text back; it does unless the text holds the
    model's own space mark (U+2581), which reads back as a space. NULL and empty texts have no ids.
    Repeated rows stay and other columns are ignored.
    """

    def run(codec: Codec, batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [t or "" for t in batch.column(1).to_pylist()]
        ids = codec.encode_all(texts)
        exact = [codec.decode(i) == t for i, t in zip(ids, texts)]
        ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        values = pa.array(np.concatenate([*ids, np.zeros(0, np.int32)]))
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.ListArray.from_arrays(pa.array(ends), values), pa.array(np.diff(ends).astype(np.int64)), pa.array(exact, pa.bool_())],
            [id_column, "ids", "n_tokens", "exact"])

    id_type = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(id_column, F.col(text_column).alias("source_text"))
    return _map_documents(rows, model_file, f"`{id_column}` {id_type}, ids array<int>, n_tokens long, exact boolean", run)


def decode_documents(encoded: DataFrame, model_file: str, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """``<id>, text`` for every row of ``encoded``; NULL ids decode to empty text."""

    def run(codec: Codec, batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [codec.decode(np.array(ids or [], dtype=np.int32)) for ids in batch.column(1).to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], [id_column, "text"])

    id_type = encoded.schema[id_column].dataType.simpleString()
    return _map_documents(encoded.select(id_column, ids_column), model_file, f"`{id_column}` {id_type}, text string", run)


def default_model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Ids of every document, each decoded again to confirm that its text survives."""
    return encode_documents(read_table(spark, root, "documents"), default_model_file())
