"""Weighted word shingling and DartMinHash signatures (Christiani, 2020).

Each element seeds a unit-rate Poisson process of points ("darts") in the weight-rank plane. A dart hits
a weighted set if it falls below its element's weight. Each dart is hashed to one signature coordinate,
which stores the minimum rank among its hits. Two sets match in a coordinate with probability equal to
their weighted Jaccard similarity, and filling k coordinates takes only about k ln k darts.
"""

import math

import numpy as np
import xxhash

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
# Poisson(1) CDF scaled to the uint64 range: a cell whose hash exceeds n of these bounds has n darts.
_POISSON_BOUNDS = (
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(16)]) * 2.0**64
).astype(np.uint64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one SplitMix64 step, mapping unsigned 64-bit integers to pseudo-random values."""
    values = values + _GOLDEN_GAMMA
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_shingles(text: str, shingle_size: int) -> np.ndarray:
    """Return sorted hashes of all lowercased word shingles, with duplicates. Short text is padded to one shingle."""
    words = text.lower().encode().split()
    words += [b""] * (shingle_size - len(words))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    num_shingles = len(words) - shingle_size + 1
    shingle_hashes = word_hashes[:num_shingles]
    for offset in range(1, shingle_size):
        shingle_hashes = (
            shingle_hashes * _GOLDEN_GAMMA + word_hashes[offset : offset + num_shingles]
        )
    return np.sort(splitmix64(shingle_hashes))


def hash_occurrences(sorted_shingles: np.ndarray) -> np.ndarray:
    """Return a distinct hash per shingle occurrence, so that unweighted Jaccard similarity equals weighted Jaccard."""
    occurrence_idx = np.arange(len(sorted_shingles)) - np.searchsorted(
        sorted_shingles, sorted_shingles
    )
    return sorted_shingles + occurrence_idx.astype(np.uint64) * _GOLDEN_GAMMA


def compute_signature(
    elements: np.ndarray, weights: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return the minimum hit rank for each signature coordinate. Weights should be about 1 or more, e.g. counts.

    Each element's weight axis is split into regions of width 1, 2, 4 and so on, so its cost is logarithmic
    in its weight. Each region is split along the rank axis into unit-area cells. Cells are scanned up to
    a rank limit that fills most signatures, and the limit is raised until every coordinate is filled.
    """
    element_idx, level = _expand_counts(np.ceil(np.log2(weights + 1)).astype(np.int64))
    region_hashes = splitmix64(elements[element_idx] + level.astype(np.uint64))
    width = np.exp2(level)
    covered_fraction = (weights[element_idx] + 1 - width) / width

    min_ranks = np.full(num_hashes, np.inf)
    visited_cells = np.zeros(len(region_hashes), np.int64)
    step = num_hashes / weights.sum()
    rank_limit = step * (math.log(num_hashes) + 1)
    while True:
        required_cells = np.ceil(rank_limit * width).astype(np.int64)
        region_idx, row = _expand_counts(required_cells - visited_cells)
        row += visited_cells[region_idx]
        cell_hashes = splitmix64(region_hashes[region_idx] + row.astype(np.uint64))
        cell_idx, dart_idx = _expand_counts(
            np.searchsorted(_POISSON_BOUNDS, cell_hashes)
        )
        dart_hashes = splitmix64(cell_hashes[cell_idx] + dart_idx.astype(np.uint64))
        region_idx = region_idx[cell_idx]
        rank = (row[cell_idx] + (dart_hashes >> 11) * 2.0**-53) / width[region_idx]
        random_bits = splitmix64(dart_hashes)
        rank[(random_bits >> 32) * 2.0**-32 >= covered_fraction[region_idx]] = np.inf
        np.minimum.at(
            min_ranks,
            ((random_bits & 0xFFFFFFFF) * num_hashes >> 32).astype(np.int64),
            rank,
        )
        if min_ranks.max() <= rank_limit:
            return min_ranks
        visited_cells = required_cells
        rank_limit = rank_limit + 2 * step


def band_keys(signature: np.ndarray, num_bands: int) -> np.ndarray:
    """Split a signature into `num_bands` equal LSH bands and hash each to a signed 64-bit key."""
    hashes = splitmix64(
        signature.view(np.uint64)
        + np.arange(len(signature), dtype=np.uint64) * _GOLDEN_GAMMA
    )
    return hashes.reshape(num_bands, -1).sum(axis=1).view(np.int64)


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index repeated `counts[index]` times, and the zero-based offset of each repetition."""
    index = np.repeat(np.arange(len(counts)), counts)
    return index, np.arange(len(index)) - (np.cumsum(counts) - counts)[index]
