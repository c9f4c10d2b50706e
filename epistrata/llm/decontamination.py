"""Benchmark decontamination: a generalised suffix automaton of test items, streamed over training texts."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .texts import blank, small_batches

# Words: ASCII digits and letters (lower-cased) and everything outside ASCII; the rest separates.
_SEPARATOR = re.compile(rb"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")
WORD_BYTES = bytes(32 if _SEPARATOR.match(bytes([b])) else b + 32 if 65 <= b <= 90 else b for b in range(256))
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

FOUND = "n_words long, items array<string>, spans array<struct<first: long, last: long>>, rest string"
AUTOMATON_WORDS = 200_000       # item words in one automaton; more items make more automata


def item_words(text: str | None) -> list[bytes]:
    return blank(text).encode("utf-8", "replace").translate(WORD_BYTES).split()


class SuffixAutomaton:
    """Every run of words of every item, in states linked from each run to its longest proper suffix.

    Streaming a text through it gives, at each word, the longest run of item words that ends
    there. A window is ``window`` consecutive words of an item, or a whole shorter item.
    """

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.window = window
        self.ids: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        walks = []
        for name, words in items:
            codes = [self.ids.setdefault(w, len(self.ids)) for w in words]
            last = 0
            for code in codes:
                last = self._extend(last, code)
            walks.append((name, codes))
        self.items: list[set] = [set() for _ in self.link]          # items with the state's runs
        self.whole: list[set] = [set() for _ in self.link]          # short items that are the state's longest run
        for name, codes in walks:
            state = 0
            for code in codes:
                state = self.next[state][code]
                up = state
                while up > 0 and self.length[up] >= window and name not in self.items[up]:
                    self.items[up].add(name)
                    up = self.link[up]
            if 0 < len(codes) < window:
                self.whole[state].add((len(codes), name))
        self.shortest = min((min(window, len(codes)) for _, codes in walks if codes), default=window)
        self.short_lengths = any(self.whole)

    def _new(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, state: int, target: int, code: int) -> int:
        """The state for the runs that end in ``state``'s longest run and ``code``."""
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._new(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = clone
        while state >= 0 and self.next[state].get(code) == target:
            self.next[state][code] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, code: int) -> int:
        if code in self.next[last]:
            return self._split(last, self.next[last][code], code)
        new = self._new(self.length[last] + 1, 0, {})
        while last >= 0 and code not in self.next[last]:
            self.next[last][code] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, self.next[last][code], code)
        return new

    def scan(self, codes: list[int], at: int, spans: list[list[int]], names: set) -> None:
        """Add the spans (first and last word) and item names of all windows in known words ``codes``."""
        state, matched = 0, 0
        for i, code in enumerate(codes, at):
            while state and code not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if code in self.next[state]:
                state, matched = self.next[state][code], matched + 1
            run = 0
            if matched >= self.window:
                run, up = self.window, state
                while self.length[self.link[up]] >= self.window:
                    up = self.link[up]
                names |= self.items[up]
            if self.short_lengths:
                up = state
                while up > 0:
                    for length, name in self.whole[up]:
                        if length <= matched:
                            run = max(run, length)
                            names.add(name)
                    up = self.link[up]
            if run:
                first = i - run + 1
                while spans and spans[-1][1] >= first - 1:
                    first = min(first, spans.pop()[0])
                spans.append([first, i])

    def find(self, words: list[bytes]) -> tuple[list[list[int]], set]:
        """The merged spans of item windows in a text, and the names of the items they are from."""
        spans: list[list[int]] = []
        names: set = set()
        get = self.ids.get
        codes = [get(w, -1) for w in words]
        breaks = np.flatnonzero(np.array(codes, dtype=np.int64) < 0)
        edges = np.concatenate(([-1], breaks, [len(codes)]))
        for k in np.flatnonzero(np.diff(edges) > self.shortest).tolist():
            first, last = int(edges[k]) + 1, int(edges[k + 1])
            self.scan(codes[first:last], first, spans, names)
        return spans, names


def merge_spans(spans: list) -> list[list[int]]:
    out: list[list[int]] = []
    for first, last in sorted(map(list, spans)):
        if out and first <= out[-1][1] + 1:
            out[-1][1] = max(out[-1][1], last)
        else:
            out.append([first, last])
    return out


def _automata(items: DataFrame, item_id: str, item_text: str, window: int) -> Iterator[SuffixAutomaton]:
    """Automata of bounded size that together hold every item; an item lies whole in one of them."""
    items = items.select(items[item_id].cast("string").alias("item"), items[item_text].alias("text"))
    n_chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    parts = 1 + n_chars // (6 * AUTOMATON_WORDS)
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        yield SuffixAutomaton([(r["item"], item_words(r["text"])) for r in rows], window)


def find_items(text: Column, items: DataFrame, *, item_id: str = "item_id", item_text: str = "text",
               window: int = 10, cut_over: int | None = None) -> Column:
    """A struct of ``n_words``, ``items`` (sorted ids, as text, of the items with a window in the
    text), ``spans`` (first and last word, merged) and ``rest`` for each text. With ``cut_over``,
    ``rest`` is the text without its spans of more words than that; otherwise it is null.

    A window is ``window`` consecutive words of an item; a shorter item with any word is one
    window. Words are ASCII-lower-cased runs of digits, letters and non-ASCII characters. A
    null or empty text has no words and no spans. Items without words match nothing; an item
    with a null id is found in the spans but not named; rows that repeat an id count as one
    item. The items are held in automata of bounded size, applied one after the other.
    """
    spark = items.sparkSession
    small_batches(spark)
    found = F.lit(None).cast(StructType.fromDDL(FOUND))
    for automaton in _automata(items, item_id, item_text, window):
        found = _scanner(spark.sparkContext.broadcast(automaton), cut_over)(text, found)
    return found


def _scanner(shared: Broadcast, cut_over: int | None) -> Callable[[Column, Column], Column]:
    """The function that adds what one automaton finds to what others have found."""

    @F.pandas_udf(FOUND)
    def scan(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        for texts, before in batches:
            rows = []
            for text, names, old in zip(texts, before["items"], before["spans"]):
                words = item_words(text)
                spans, new = shared.value.find(words)
                if old is not None and len(old):
                    spans = merge_spans([(s["first"], s["last"]) for s in old] + spans)
                if names is not None:
                    new = new.union(names)
                rows.append((len(words), sorted(n for n in new if n is not None), [{"first": a, "last": b} for a, b in spans],
                             None if cut_over is None else without_spans(text, spans, cut_over)))
            yield pd.DataFrame(rows, columns=["n_words", "items", "spans", "rest"])

    return scan.asNondeterministic()  # evaluated once, wherever its fields are used


def span_words(found: Column) -> Column:
    """The number of words inside spans."""
    return F.aggregate(found["spans"], F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)


def without_spans(text: str | None, spans: list, over: int) -> str | None:
    """A text without its spans of more than ``over`` words; what is left is joined by line breaks."""
    spans = [(first, last) for first, last in spans if last - first + 1 > over]
    if not spans:
        return text
    data = text.encode("utf-8", "replace")
    places = [m.span() for m in _WORD.finditer(data)]
    kept, at = [], 0
    for first, last in spans:
        kept.append(data[at:places[first][0]])
        at = places[last][1]
    kept.append(data[at:])
    return "\n".join(k.decode("utf-8").strip() for k in kept if k.strip())


def remove_items(docs: DataFrame, items: DataFrame, *, text_col: str = "text", window: int = 10,
                 most_words: int = 0, most_coverage: float = 0.5) -> DataFrame:
    """``docs`` without the passages of ``items``.

    Spans of more than ``most_words`` matched words are cut out of the text; a document of which
    spans cover more than ``most_coverage`` is removed whole. Documents without a span keep
    their text to the letter. The columns stay as they are, null and empty texts included.
    """
    found = "__found_items"
    return (docs.withColumn(found, find_items(docs[text_col], items, window=window, cut_over=most_words))
            .where(span_words(F.col(found)) <= most_coverage * F.col(found)["n_words"])
            .withColumn(text_col, F.col(found)["rest"]).drop(found))
