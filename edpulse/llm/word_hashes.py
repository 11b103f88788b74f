"""Hashes of all words of a text at once."""

from __future__ import annotations

import numpy as np
import xxhash

#: Words hashed together.
WORDS_AT_ONCE = 1 << 18

_BASE, _STEP = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95
_BYTE_HASH = np.array([xxhash.xxh64_intdigest(bytes([b]), 1) for b in range(256)], np.uint64)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word ``data[start:end]`` that doesn't depend on its place; words are in order."""
    out = np.empty(len(starts), np.uint64)
    for i in range(0, len(out), WORDS_AT_ONCE):
        first, last = starts[i], ends[i:i + WORDS_AT_ONCE][-1]
        low, high = starts[i:i + WORDS_AT_ONCE] - first, ends[i:i + WORDS_AT_ONCE] - first
        power = np.cumprod(np.r_[np.uint64(1), np.full(last - first, _BASE, np.uint64)])
        back = np.cumprod(np.r_[np.uint64(1), np.full(last - first - 1, pow(_BASE, -1, 1 << 64), np.uint64)])
        sums = np.r_[np.uint64(0), np.cumsum(_BYTE_HASH[data[first:last]] * back)]
        out[i:i + len(low)] = (sums[high] - sums[low]) * power[low]
    return out


def mixed(keys: np.ndarray) -> np.ndarray:
    """Keys with every bit spread over all others."""
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(_STEP)
    return keys ^ (keys >> np.uint64(29))


def extended(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Keys of phrases that go on with one more word each."""
    return mixed(keys * np.uint64(_STEP) + words)
