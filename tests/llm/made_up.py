"""Small invented texts for the tests; none of them is real."""

from __future__ import annotations

import random

SYLLABLES = {"aa": ["ba", "ka", "la", "ma", "ra", "ta"], "oo": ["bo", "ko", "lo", "mo", "ro", "to"]}


def sentence(rng: random.Random, words: int, lang: str = "aa") -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def odd_texts() -> list[str | None]:
    """Null, empty, white space, no letters, one word, accents, and a very long text."""
    return [None, "", " \n\t ", "123 !!", "word", "Ünïcode Straße «ça»", "long text " * 40_000]
