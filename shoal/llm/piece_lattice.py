"""Unigram piece model: log probability of a word over all ways to cut it into vocabulary pieces.

The lattice of a word has an arc for each vocabulary piece that occurs in it. A forward recursion in
log space sums the probabilities of all paths. Many words go through the recursion at once, one
column of the lattice after the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import sentencepiece

SPACE = "▁"
_CODE_POINTS = 0x110000
_CELLS = 20_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def vocabulary(model_file: str) -> tuple[list[str], np.ndarray]:
    """The text pieces of a SentencePiece vocabulary and their scores."""
    sp = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = [i for i in range(sp.vocab_size()) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
    return [sp.id_to_piece(i) for i in ids], np.array([sp.get_score(i) for i in ids])


def starting_weights(scores: np.ndarray) -> np.ndarray:
    """Log probabilities of the pieces, and last of a character that is no piece, from vocabulary scores.

    Log probabilities are taken as they are. Scores that are ranks (0, -1, -2 ...), as merging models
    have them, become probabilities by Zipf's law.
    """
    usable = scores > -1e6
    is_rank = bool(np.all(scores == np.round(scores)))
    weights = np.where(usable, 1 / (3 - np.minimum(scores, 0)) if is_rank else np.exp(np.maximum(scores, -700)), 0)
    weights = np.append(np.maximum(weights, weights[usable].min()), weights[usable].min())
    return np.log(weights / weights.sum())


class PieceLattice:
    """Finds pieces in words and runs recursions over them.

    ``weights`` are log probabilities of the pieces and, last, of a character that is no piece.
    """

    def __init__(self, pieces: list[str]):
        self.longest = max(map(len, pieces))
        keys = np.zeros(len(pieces), dtype=np.uint64)
        for i, piece in enumerate(pieces):
            for code in piece:
                keys[i:i + 1] = self._extend(keys[i:i + 1], np.uint64(ord(code)))
        self._order = np.argsort(keys)
        self._keys = keys[self._order]
        if len(np.unique(keys)) != len(keys):
            raise ValueError("two pieces have the same hash")
        self._begins = np.zeros(1 << 20, dtype=bool)  # by a hash's first bits: most strings are no piece
        self._begins[self._keys >> np.uint64(44)] = True

    @staticmethod
    def _extend(keys: np.ndarray, codes: np.ndarray) -> np.ndarray:
        keys = (keys + codes + np.uint64(1)) * _MIX
        return keys ^ (keys >> np.uint64(29))

    def _batches(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of words of one length, and their arcs.

        ``arcs[last, length - 1]`` has, for each word, the number of the piece of that length whose
        last character is at ``last``. Where there is none it is one more than all numbers.
        """
        lengths = np.array([len(w) for w in words], dtype=int)
        order = np.argsort(lengths, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if words else ():
            width = lengths[group[0]] + 1
            step = max(1, _CELLS // width)
            for at in range(0, len(group), step):
                part = group[at:at + step]
                text = "".join(SPACE + words[i] for i in part).encode("utf-32-le", "surrogatepass")
                yield part, self._arcs(np.frombuffer(text, dtype=np.uint32).reshape(len(part), width).T.astype(np.uint64))

    def _arcs(self, codes: np.ndarray) -> np.ndarray:
        width, n = codes.shape
        longest = min(self.longest, width)
        arcs = np.full((width, longest, n), len(self._keys) + 1, dtype=np.int32)
        arcs[:, 0] -= 1  # a character that is no piece
        keys = np.zeros((width, n), dtype=np.uint64)
        for length in range(1, longest + 1):
            keys = self._extend(keys[:width - length + 1], codes[length - 1:])  # of the characters from each place
            start, word = np.nonzero(self._begins[keys >> np.uint64(44)])
            found = keys[start, word]
            at = np.minimum(np.searchsorted(self._keys, found), len(self._keys) - 1)
            is_piece = self._keys[at] == found
            arcs[start[is_piece] + length - 1, length - 1, word[is_piece]] = self._order[at[is_piece]]
        return arcs

    @staticmethod
    def _costs(arcs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.append(weights[:-1], [weights[-1] - np.log(_CODE_POINTS), -np.inf])[arcs]

    @staticmethod
    def _forward(costs: np.ndarray) -> np.ndarray:
        """Log probability of all paths to each boundary, for each word."""
        width, longest, n = costs.shape
        reach = np.zeros((width + 1, n))
        for last in range(width):
            m = min(longest, last + 1)
            paths = costs[last, :m] + reach[last + 1 - m:last + 1][::-1]
            most = paths.max(axis=0)
            reach[last + 1] = most + np.log(np.exp(paths - most).sum(axis=0))
        return reach

    def log_probabilities(self, words: list[str], weights: list[np.ndarray]) -> np.ndarray:
        """Natural logarithm of each word's probability over all segmentations, a column for each of ``weights``."""
        out = np.zeros((len(words), len(weights)))
        for part, arcs in self._batches(words):
            for k, own in enumerate(weights):
                out[part, k] = self._forward(self._costs(arcs, own))[-1]
        return out

    def expected_counts(self, words: list[str], weights: np.ndarray) -> np.ndarray:
        """How often each piece is used in ``words``, weighted by the probability of each segmentation."""
        counts = np.zeros(len(weights) + 1)
        for _, arcs in self._batches(words):
            costs = self._costs(arcs, weights)
            width, longest, n = costs.shape
            reach = self._forward(costs)
            rest = np.zeros((width + 1, n))  # of all paths from each boundary to the word's end
            for start in range(width - 1, -1, -1):
                steps = np.arange(min(longest, width - start))
                paths = costs[start + steps, steps] + rest[start + 1 + steps]
                most = paths.max(axis=0)
                shares = np.exp(paths - most)
                whole = shares.sum(axis=0)
                rest[start] = most + np.log(whole)
                shares *= np.exp(reach[start] + most - reach[-1])
                counts += np.bincount(arcs[start + steps, steps].ravel(), shares.ravel(), minlength=len(counts))
        return counts[:-1]
