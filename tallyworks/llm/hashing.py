"""64-bit hashes of words and word n-grams, deterministic across machines."""

from collections.abc import Iterable

import numpy as np
from xxhash import xxh3_64_intdigest


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_words(texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word hashes of `texts` and the word count of each text."""
    hashes = [
        np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64) for text in texts
    ]
    return np.concatenate(hashes), np.fromiter(map(len, hashes), np.int64)


def hash_windows(
    word_hashes: np.ndarray, starts: np.ndarray, width: int, seed: int = 0
) -> np.ndarray:
    """Hash the window of `width` words at each of `starts`. Each seed gives independent hashes."""
    hashes = splitmix64(np.full(1, seed + 1, np.uint64)).repeat(len(starts))
    for offset in range(width):
        hashes ^= word_hashes[offset:].take(starts)
        hashes *= 0x9E3779B97F4A7C15
        hashes ^= hashes >> 29
    return hashes
