"""Hashes of a text's words and of runs of words, computed for all of them at once."""

from __future__ import annotations

import numpy as np

_random = np.random.default_rng(2_718_281)
#: A random number for every byte value; white space (and what ASCII counts as such) ends words.
BYTE_CODES = _random.integers(1 << 63, size=256, dtype=np.uint64)
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 28, 29, 30, 31, 32])
STEP = 0x9E37_79B9_7F4A_7C15
MASK = (1 << 64) - 1
BLOCK = 1 << 16


def _power_table(base: int) -> np.ndarray:
    out = np.full(BLOCK, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


UP, DOWN = _power_table(STEP), _power_table(pow(STEP, -1, 1 << 64))


def power(table: np.ndarray, exponents: np.ndarray) -> np.ndarray:
    """STEP (table UP) or its inverse (table DOWN) to each exponent, modulo 2 ** 64."""
    if not len(exponents) or exponents[-1] < BLOCK:
        return table[exponents]
    top = int(exponents.max()) // BLOCK + 1
    block = int(table[-1]) * int(table[1]) & MASK
    blocks = np.array([pow(block, i, 1 << 64) for i in range(top)], np.uint64)
    return table[exponents % BLOCK] * blocks[exponents // BLOCK]


def running_hash(data: np.ndarray) -> np.ndarray:
    """A sum from which ``span_hash`` gets the hash of any part of ``data``."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * power(DOWN, np.arange(len(data))), out=out[1:])
    return out


def span_hash(running: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Equal for equal bytes, wherever they stand."""
    return mixed((running[stops] - running[starts]) * power(UP, starts))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit over all others."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8_FEB8_6659_FD93)
    return values ^ values >> np.uint64(32)


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and stops."""
    edge = np.diff(np.concatenate([[True], SPACE[data], [True]]).astype(np.int8))
    return np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)


def word_hashes(data: np.ndarray) -> np.ndarray:
    return span_hash(running_hash(data), *word_spans(data))


def shingles(words: np.ndarray, length: int = 5) -> np.ndarray:
    """A hash for each run of ``length`` words; a shorter text is one run."""
    if not len(words):
        return words
    length = min(length, len(words))
    count = len(words) - length + 1
    out = np.zeros(count, np.uint64)
    for i in range(length):
        out = mixed(out + words[i : i + count])
    return out
