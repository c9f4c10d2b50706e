"""Tokenising many texts with one tokenizer: each distinct word is encoded once per worker."""

from __future__ import annotations

import os
import string
import unicodedata

import numpy as np

from .texts import kept_by_worker

# str.split() takes these for white space; tokenizers give them ids.
SEPARATORS = "\x1c\x1d\x1e\x1f"


class WordEncoder:
    """Texts to token ids (unsigned 32-bit, little-endian), equal to ``Tokenizer.encode``.

    A tokenizer that lower-cases, drops white space and ends each word's last token with
    a mark gives a text the ids of its words in turn, so ids are remembered by word.
    Texts for which that may not hold (special tokens, information separators, unusual
    Unicode forms) and tokenizers of another kind go to ``Tokenizer.encode`` whole.
    """

    WORDS_KEPT = 700_000

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        self.vocabulary_size = max(vocabulary.values()) + 1
        self.word_end = np.zeros(self.vocabulary_size, dtype=bool)
        for token, i in vocabulary.items():
            self.word_end[i] = token.endswith("</w>")
        self.words: dict[str, bytes] = {}
        probe = "Two words, then two MORE"
        pieces = ["two", "words", ",", "then", "two", "more"]
        self.by_word = self._whole(probe) == b"".join(map(self._whole, pieces)) and bool(self.word_end.any())

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _plain(self, text: str, lowered: str) -> bool:
        return (self.by_word and "<|" not in text and "Σ" not in text and "\0" not in text
                and not any(c in text for c in SEPARATORS)
                and unicodedata.is_normalized("NFC", text) and unicodedata.is_normalized("NFC", lowered))

    def _learn_letters(self, words: list[str]) -> None:
        """Encode words of letters only, as one text, and cut its ids where words end."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, dtype="<u4")
        ends = ((np.flatnonzero(self.word_end[ids]) + 1) * 4).tolist()
        data, start = ids.tobytes(), 0
        for word, end in zip(words, ends, strict=True):
            self.words[word] = data[start:end]
            start = end

    def _learn(self, unseen: set[str]) -> None:
        known = self.words
        stems = {w: w.rstrip(string.punctuation) for w in unseen}
        letters = {s for s in stems.values() if s.isalpha() and s not in known}
        if letters:
            self._learn_letters(list(letters))
        for word, stem in stems.items():
            if word in known:
                continue
            if stem.isalpha():
                mark = word[len(stem):]
                if mark not in known:
                    known[mark] = self._whole(mark)
                known[word] = known[stem] + known[mark]
            else:
                known[word] = self._whole(word)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; an empty text has none."""
        if len(self.words) > self.WORDS_KEPT:
            self.words.clear()
        out: list[bytes | None] = []
        split: list[tuple[int, list[str]]] = []
        for i, text in enumerate(texts):
            lowered = text.lower()
            if self._plain(text, lowered):
                split.append((i, lowered.split()))
                out.append(None)
            else:
                out.append(self._whole(text))
        unseen = set().union(*(words for _, words in split)).difference(self.words)
        if unseen:
            self._learn(unseen)
        of = self.words.__getitem__
        for i, words in split:
            out[i] = b"".join(map(of, words))
        return out


def worker_encoder(tokenizer_json: str) -> WordEncoder:
    """This Python worker's encoder, kept between tasks."""
    return kept_by_worker(f"encoder {hash(tokenizer_json)}", lambda: WordEncoder(tokenizer_json))


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, read once on the driver and sent along with the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()
