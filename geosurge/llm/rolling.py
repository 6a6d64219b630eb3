"""Hashes of words and of runs of words, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

#: Bytes of text that are hashed together.
PORTION = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype="u1")
_LOWER[65:91] += 32


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse below 2**bits."""
    with np.errstate(over="ignore"):
        ones = [np.full(1 << bits, b, "u8") for b in (_BASE, _INVERSE)]
        for x in ones:
            x[0] = 1
        return tuple(np.multiply.accumulate(x) for x in ones)


def scrambled(x: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def portions(texts: list[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """(index of the first text, encoded texts), in portions of bounded size."""
    first, part, size = 0, [], 0
    for i, text in enumerate(texts):
        part.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(part[-1])
        if size >= PORTION:
            yield first, part
            first, part, size = i + 1, [], 0
    if part:
        yield first, part


def word_hashes(texts: list[bytes], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, one after the other, and where each
    text's words begin (one more entry than texts)."""
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", "u1")
    gap = _SPACE[data]
    starts = np.flatnonzero(gap[:-1] & ~gap[1:]) + 1
    ends = np.flatnonzero(~gap[:-1] & gap[1:]) + 1
    words = Substrings(_LOWER[data] if lower else data).hashes(starts, ends)
    begin = np.cumsum([1] + [len(t) + 1 for t in texts])
    return words, np.searchsorted(starts, begin)


class Substrings:
    """Hashes of any substrings of one array of bytes."""

    def __init__(self, data: np.ndarray) -> None:
        up, self.down = _powers(max(len(data) + 1, 1 << 16).bit_length())
        with np.errstate(over="ignore"):
            value = scrambled(np.arange(1, 257, dtype="u8"))[data] * up[: len(data)]
            self.total = np.concatenate([np.zeros(1, "u8"), np.cumsum(value, dtype="u8")])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return scrambled((self.total[ends] - self.total[starts]) * self.down[starts] + (ends - starts).astype("u8"))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` successive words."""
    n = max(len(words) - length + 1, 0)
    out = np.zeros(n, "u8")
    with np.errstate(over="ignore"):
        for i in range(length):
            out = out * np.uint64(_BASE) + words[i : i + n]
        return scrambled(out)
