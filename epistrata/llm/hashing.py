"""64-bit hashes of the words of a text, computed for all words at once."""

from __future__ import annotations

import numpy as np

from .texts import ASCII_LOWER, blank

ODD = np.uint64(0x9E3779B97F4A7C15)     # any large odd number: its powers have inverses modulo 2^64
PIECE = 1 << 20                         # bytes of a text that are hashed in one go

_BYTE = np.random.default_rng(20_09).integers(1, 1 << 63, 256, dtype=np.uint64)[np.frombuffer(ASCII_LOWER, np.uint8)]
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of the unsigned 64-bit numbers over the whole result; one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of ``ODD`` modulo 2^64, and their inverses."""
    out = []
    for base in (ODD, np.uint64(pow(int(ODD), -1, 1 << 64))):
        steps = np.full(n, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps))
    return out[0], out[1]


_UP, _DOWN = _powers(1 << 12)


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word, A-Z lower-cased, between ASCII white space.

    A word's hash is a polynomial of its bytes: the difference of two running sums, shifted
    back to the word's start.
    """
    global _UP, _DOWN
    data, out, at = blank(text).encode("utf-8", "replace"), [], 0
    while at < len(data):
        end = min(len(data), at + PIECE)
        while end < len(data) and not _SPACE[data[end]]:        # a piece ends where a word does
            end += 1
        codes = np.frombuffer(data, np.uint8, end - at, at)
        if len(codes) >= len(_UP):
            _UP, _DOWN = _powers(2 * len(codes))
        space = np.concatenate(([True], _SPACE[codes], [True]))
        starts = np.flatnonzero(space[:-1] & ~space[1:])
        ends = np.flatnonzero(~space[:-1] & space[1:])
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[codes] * _UP[:len(codes)], dtype=np.uint64)))
        out.append(mix((sums[ends] - sums[starts]) * _DOWN[starts] + (ends - starts).astype(np.uint64)))
        at = end
    return np.concatenate(out) if out else np.zeros(0, np.uint64)
