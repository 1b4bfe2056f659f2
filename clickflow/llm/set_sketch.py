"""SetSketch: a MinHash variant with one-byte registers.

Based on Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog" (2021). For every register, each element
draws an exponentially distributed value, and the register stores the minimum, quantized to a power of ``BASE``. The
probability that two sets match in a register is at least their Jaccard similarity, and the sketch of a union is the
element-wise maximum of the registers.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from clickflow.llm.arrays import (
    mix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)
from clickflow.llm.words import split_words

NUM_REGISTERS = 256
BASE = 1.1

# At this rate, a register's 256 values cover set cardinalities from one to about a hundred million.
_RATE = 20.0
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SET_BATCH_SIZE = 128
_BISECTION_STEPS = 20


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes, along with the offsets of the sets.

    ASCII letters are lowercased. A text with fewer than ``shingle_size`` words yields one shingle, or none if it has no
    words.
    """
    vocabulary, codes, offsets = split_words(pc.ascii_lower(texts))
    word_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )[codes]
    lengths = np.diff(offsets)
    padding = np.where(lengths > 0, np.maximum(shingle_size - lengths, 0), 0)
    hashes = np.insert(hashes, offsets[1:].repeat(padding), 0)
    lengths = lengths + padding
    shingles = hashes
    for shift in range(1, shingle_size):
        shingles = mix64(shingles + _GOLDEN_GAMMA) + np.roll(hashes, -shift)
    counts = np.maximum(lengths - shingle_size + 1, 0)
    shingles = shingles[concat_ranges(lengths_to_offsets(lengths)[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first_occurrence = shingles != np.roll(shingles, 1)
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return (
        shingles[is_first_occurrence],
        lengths_to_offsets(is_first_occurrence)[offsets],
    )


def build_sketches(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a matrix of sketches, with one row of registers per set."""
    registers = np.zeros((len(offsets) - 1, NUM_REGISTERS), np.uint8)
    for start in range(0, len(registers), _SET_BATCH_SIZE):
        batch_offsets = offsets[start : start + _SET_BATCH_SIZE + 1]
        minima = _compute_register_minima(
            elements[batch_offsets[0] : batch_offsets[-1]], np.diff(batch_offsets)
        )
        registers[start : start + _SET_BATCH_SIZE] = np.clip(
            np.floor(1 - np.log(minima) / np.log(BASE)), 0, 255
        )
    return registers


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sketched sets."""
    return np.maximum(left, right)


def choose_lsh_bands(threshold: float, max_miss_rate: float) -> tuple[int, int]:
    """Return the number of LSH bands and the registers per band.

    Picks the widest bands whose false-negative rate at ``threshold`` is at most ``max_miss_rate``.
    """
    widths = [
        width
        for width in range(1, 33)
        if (1 - threshold**width) ** (NUM_REGISTERS // width) <= max_miss_rate
    ]
    return NUM_REGISTERS // max(widths, default=1), max(widths, default=1)


def estimate_jaccard(
    left: np.ndarray,
    right: np.ndarray,
    left_size: np.ndarray,
    right_size: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sketch pair's maximum-likelihood Jaccard estimate and its log-likelihood ratio against the threshold.

    The likelihood uses the counts of greater, smaller and equal registers, and the sizes of both sets. The ratio is 0
    where the estimate reaches the threshold, and infinite where the sizes alone rule that out.
    """
    n_greater = (left > right).sum(axis=1)
    n_smaller = (left < right).sum(axis=1)
    left_frac = left_size / (left_size + right_size)
    max_similarity = np.minimum(left_size, right_size) / np.maximum(
        left_size, right_size
    )

    def log_likelihood(similarity: np.ndarray) -> np.ndarray:
        left_only = left_frac - (1 - left_frac) * similarity
        right_only = 1 - left_frac - left_frac * similarity
        p_greater, p_smaller = (
            -np.log1p(-frac * (BASE - 1) / BASE) / np.log(BASE)
            for frac in (left_only, right_only)
        )
        log_p = np.log(
            np.maximum([p_greater, p_smaller, 1 - p_greater - p_smaller], 1e-300)
        )
        return (
            n_greater * log_p[0]
            + n_smaller * log_p[1]
            + (NUM_REGISTERS - n_greater - n_smaller) * log_p[2]
        )

    low, high = np.zeros(len(left)), max_similarity
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        is_increasing = log_likelihood(middle + 1e-9) > log_likelihood(middle)
        low = np.where(is_increasing, middle, low)
        high = np.where(is_increasing, high, middle)
    log_ratio = log_likelihood(low) - log_likelihood(np.maximum(low, threshold))
    return low, np.where(max_similarity < threshold - 1e-9, np.inf, log_ratio)


def _compute_register_minima(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute the minimum value drawn for each register of each set.

    An element's values are the arrival times of a Poisson process, each assigned to a random register. They are
    generated in ascending order, so an element can stop early once it exceeds all of its set's register minima.
    Most stop after a few draws, which makes the cost nearly independent of the number of registers.
    """
    minima = np.full((len(sizes), NUM_REGISTERS), np.inf)
    set_ids = lengths_to_row_indices(sizes)
    last_values = np.zeros(len(elements))
    n_draws = 0
    while len(elements):
        steps = np.arange(n_draws + 1, n_draws + n_draws // 2 + 2, dtype=np.uint64)
        bits = mix64(elements + steps[:, None] * _GOLDEN_GAMMA).view(np.int64)
        values = np.log(((bits >> 12) + (2**51 + 0.5)) / 2**52) / (
            -_RATE * NUM_REGISTERS
        )
        values[0] += last_values
        np.cumsum(values, axis=0, out=values)
        np.minimum.at(
            minima.ravel(),
            (set_ids * NUM_REGISTERS + (bits & NUM_REGISTERS - 1)).ravel(),
            values.ravel(),
        )
        is_active = values[-1] < minima.max(axis=1)[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        last_values = values[-1][is_active]
        n_draws = int(steps[-1])
    return minima
