"""A growing table of word vectors, so that a worker computes each distinct word once."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain, islice

import numpy as np


class Places(dict):
    """The place of each key; a new one gets the next place when it is looked up."""

    def __missing__(self, key: str) -> int:
        self[key] = place = len(self)
        return place

    def of(self, keys: list[list[str]]) -> np.ndarray:
        """The places of all keys in one array."""
        return np.fromiter(map(self.__getitem__, chain.from_iterable(keys)), dtype=np.int64, count=sum(map(len, keys)))

    def since(self, first: int) -> list[str]:
        """The keys from place ``first`` on."""
        return list(islice(reversed(self), len(self) - first))[::-1]


class WordTable:
    """Rows of ``width`` numbers by word; ``vectors`` computes those of new words.

    The table starts anew once it holds more than ``keep`` words, which bounds memory and
    changes no result.
    """

    def __init__(self, width: int, vectors: Callable[[list[str]], np.ndarray], keep: int = 250_000):
        self.vectors, self.keep = vectors, keep
        self.row = Places()
        self.table = np.zeros((1024, width), dtype=np.float32)

    def rows(self, texts: list[list[str]]) -> list[np.ndarray]:
        """For each text, the row of ``table`` of each of its words."""
        if len(self.row) > self.keep:
            self.row.clear()
        first = len(self.row)
        found = self.row.of(texts)
        if len(self.row) > first:
            last = len(self.row)
            if last > len(self.table):
                grown = np.zeros((max(last, 2 * len(self.table)), self.table.shape[1]), dtype=np.float32)
                grown[:first] = self.table[:first]
                self.table = grown
            self.table[first:last] = self.vectors(self.row.since(first))
        return np.split(found, np.cumsum([len(words) for words in texts], dtype=np.int64)[:-1])[:len(texts)]


class SplitTable:
    """The words of whole texts in a ``WordTable``, where ``split`` takes words apart that no white space separates.

    Most of a text is repeated, so ``split`` sees each distinct piece between white space once. It
    must never give a word that spans white space.
    """

    def __init__(self, words: WordTable, split: Callable[[str], list[str]]):
        self.words, self.split = words, split
        self.piece = Places()
        self.ends, self.flat = np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def rows(self, texts: list[str]) -> list[np.ndarray]:
        """For each text, the row of the word table of each of its words."""
        if max(len(self.words.row), len(self.piece)) > self.words.keep:
            self.piece.clear()                                  # the word table starts anew, too
            self.ends, self.flat = self.ends[:1], self.flat[:0]
            self.words.row.clear()
        pieces, first = [text.split() for text in texts], len(self.piece)
        at = self.piece.of(pieces)
        if len(self.piece) > first:
            found = list(map(self.split, self.piece.since(first)))
            self.ends = np.append(self.ends, self.ends[-1] + np.cumsum([len(words) for words in found]))
            self.flat = np.append(self.flat, self.words.rows([list(chain.from_iterable(found))])[0])
        n = self.ends[at + 1] - self.ends[at]
        after = np.append(0, np.cumsum(n))
        rows = self.flat[np.repeat(self.ends[at] - after[:-1], n) + np.arange(after[-1])]
        return np.split(rows, after[np.cumsum([len(own) for own in pieces], dtype=np.int64)[:-1]])[:len(texts)]
