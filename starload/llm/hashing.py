"""Vectorised word and shingle hashing of whole texts.

A text's words are its runs of characters between separators, with A-Z
lower-cased. Hashes are 64 bits wide and the same in every process.
"""

from __future__ import annotations

import numpy as np

#: For each byte value, whether it separates words: white space, or all ASCII but letters and digits.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
PUNCTUATION = np.array([i < 0x80 and not chr(i).isalnum() for i in range(256)])
_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.cumprod(np.full(256, _BASE))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(length: int) -> np.ndarray:
    global _powers
    if length > len(_powers):
        _powers = np.cumprod(np.full(2 * length, _BASE))
    return _powers


def word_hashes(text: str | None, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each word, and its first and last-plus-one byte in the UTF-8 text."""
    codes = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), dtype=np.uint8)
    inside = np.zeros(len(codes) + 2, dtype=np.int8)
    inside[1:-1] = ~separators[codes]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if not len(starts):
        return np.empty(0, dtype=np.uint64), starts, ends
    lengths = ends - starts
    letters = codes[inside[1:-1].astype(bool)].astype(np.uint64) + np.uint64(1)
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(firsts, lengths)
    letters *= _power_table(int(lengths.max()))[place]
    return mix(np.add.reduceat(letters, firsts)), starts, ends


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words, in order; fewer words make one shingle."""
    size = min(size, len(words))
    if not size:
        return np.empty(0, dtype=np.uint64)
    count = len(words) - size + 1
    out = np.full(count, size, dtype=np.uint64)
    for i in range(size):
        out = out * _BASE + words[i : i + count]
    return mix(out)


def run_hashes(words: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Hash of each run of words, given by its first word and its number of words, at least one."""
    if not len(first):
        return np.empty(0, dtype=np.uint64)
    begins = np.cumsum(size) - size
    place = np.arange(int(size.sum())) - np.repeat(begins, size)
    return mix(np.add.reduceat(words[np.repeat(first, size) + place] * _power_table(int(size.max()))[place], begins))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The text's distinct shingles, sorted."""
    keys = np.sort(shingle_hashes(word_hashes(text)[0], size))
    return keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """How many shingles two sets share."""
    both = np.sort(np.concatenate([a, b]))
    return int((both[1:] == both[:-1]).sum())


class UniversalMinima:
    """Minima of a set of 64-bit hashes under many universal hash functions.

    Each function maps the upper 32 bits x of a hash to a * x + b in 32 bits,
    with a and b drawn from ``seed`` and a odd.
    """

    def __init__(self, count: int, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.a, self.b = draw.integers(0, 2**32, size=(2, count, 1), dtype=np.uint32)
        self.a |= np.uint32(1)

    def values(self, keys: np.ndarray) -> np.ndarray:
        """One row of hash values for each function."""
        return self.a * (keys >> np.uint64(32)).astype(np.uint32) + self.b

    def signature(self, keys: np.ndarray) -> np.ndarray:
        """The minimum of each function, for a set that isn't empty."""
        step = 2048  # keeps the table of hash values inside the CPU's cache
        return np.minimum.reduce([self.values(keys[i : i + step]).min(axis=1) for i in range(0, len(keys), step)])
