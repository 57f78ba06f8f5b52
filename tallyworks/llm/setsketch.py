"""SetSketch registers (Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", 2021).

Each set element is hashed to one exponentially distributed value per register. A register stores
the set's minimum, quantized to powers of `BASE` and clipped to 16 bits. Sketches merge by
element-wise maximum. The register collision probability of two sets is slightly higher than their
Jaccard similarity.
"""

import numpy as np

from tallyworks.llm.chunks import offsets
from tallyworks.llm.hashing import splitmix64

BASE = 1.001
RATE = 20.0
REGISTER_DTYPE = np.dtype("<u2")
_SIMILARITY_GRID = np.linspace(0, 1, 101)


def build_sketches(hash_sets: list[np.ndarray], num_registers: int) -> np.ndarray:
    """Build one row of registers per set of 64-bit hashes. An empty set yields all zeros."""
    sizes = np.fromiter(map(len, hash_sets), np.int64)
    non_empty = np.flatnonzero(sizes)
    sketches = np.zeros((len(hash_sets), num_registers), REGISTER_DTYPE)
    if not len(non_empty):
        return sketches
    elements = (np.concatenate(hash_sets) >> 32).astype(np.uint32) | 1
    # Multiplying by an odd number permutes the odd 32-bit values.
    multipliers = (
        splitmix64(np.arange(1, num_registers + 1, dtype=np.uint64)).astype(np.uint32)
        | 1
    )
    starts = offsets(sizes)[non_empty]
    permuted = np.empty_like(elements)
    min_hashes = [
        np.minimum.reduceat(np.multiply(elements, multiplier, out=permuted), starts)
        for multiplier in multipliers
    ]
    minima = -np.log1p(np.transpose(min_hashes) / -(2.0**32)) / RATE
    levels = np.floor(1 - np.log(minima) / np.log(BASE))
    sketches[non_empty] = np.clip(levels, 0, np.iinfo(REGISTER_DTYPE).max)
    return sketches


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of their sets' union."""
    return np.maximum(left, right)


def estimate_similarity(
    sketch: np.ndarray, size: int, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Estimate the Jaccard similarity between one non-empty set and each of the others.

    Maximizes the likelihood of the counts of greater, smaller and equal registers, given the set
    sizes, on a grid with a resolution of about 0.01.
    """
    num_greater = (sketch > other_sketches).sum(axis=1, keepdims=True)
    num_smaller = (sketch < other_sketches).sum(axis=1, keepdims=True)
    rel_size = (size / (size + other_sizes))[:, None]
    other_rel_size = 1 - rel_size
    similarities = (
        np.minimum(rel_size / other_rel_size, other_rel_size / rel_size)
        * _SIMILARITY_GRID
    )
    p_greater = _greater_register_probability(rel_size - other_rel_size * similarities)
    p_smaller = _greater_register_probability(other_rel_size - rel_size * similarities)
    log_likelihood = (
        num_greater * np.log(p_greater)
        + num_smaller * np.log(p_smaller)
        + (len(sketch) - num_greater - num_smaller)
        * np.log(np.maximum(1 - p_greater - p_smaller, 1e-12))
    )
    return similarities[np.arange(len(other_sketches)), log_likelihood.argmax(axis=1)]


def _greater_register_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return the probability that set A's register exceeds B's, given |A - B| / |A union B|."""
    return np.maximum(
        -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / np.log(BASE), 1e-12
    )
