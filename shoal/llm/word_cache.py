"""Results for recurring words, in little memory."""

from __future__ import annotations

import sys
from collections.abc import Callable
from typing import Any

#: Rough size of a dictionary entry besides its word and value.
_ENTRY_BYTES = 110


class WordCache:
    """Keeps the values of words that come again, up to ``most_bytes``.

    Most distinct words of a corpus occur once or twice, so a word is kept only when it is added for
    the second time. First times leave no more than a mark in a table of fixed size. Frequent words
    come early and stay; once there is no room, further words are simply not kept.
    """

    def __init__(self, most_bytes: int = 64_000_000, marks: int = 1 << 20):
        self.known: dict[str | bytes, Any] = {}
        self.room = most_bytes
        self._marks = bytearray(marks)
        self._marked = 0

    def join(self, texts: list[list], find: Callable[[set], dict[Any, bytes]]) -> list[bytes]:
        """The values of each text's words in a row; ``find`` gives those of words that are not kept."""
        words = set().union(*texts)
        found = find(words.difference(self.known))
        values = {word: self.known[word] for word in words.difference(found)} | found
        if self.room > _ENTRY_BYTES:
            for word, value in found.items():
                self.add(word, value)
        return [b"".join(map(values.__getitem__, own)) for own in texts]

    def add(self, word: str | bytes, value: Any) -> None:
        place = hash(word) % len(self._marks)
        if self._marks[place]:
            size = sys.getsizeof(word) + sys.getsizeof(value) + _ENTRY_BYTES
            if word not in self.known and size <= self.room:
                self.known[word] = value
                self.room -= size
        else:
            if 2 * self._marked > len(self._marks):  # a full table would let every word in
                self._marks = bytearray(len(self._marks))
                self._marked = 0
            self._marks[place] = 1
            self._marked += 1
