"""Weighted shingling, ProbMinHash signatures (Ertl, 2020) and exact probability Jaccard similarity.

Probability Jaccard similarity (Moulton and Jiang, 2018) compares two texts by the relative frequencies
of their shingles. It equals ordinary Jaccard similarity when neither text has a repeated shingle.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from crewbrief.llm.batches import counts_to_offsets, positions_within_groups
from crewbrief.llm.words import split_words

# The increment and the multipliers of the SplitMix64 generator.
_STEP, _FIRST_MIX, _SECOND_MIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_REGISTER_BITS = 24


class ShingleBags(NamedTuple):
    """Distinct shingle hashes and their counts for a batch of texts, sorted by hash within each text."""

    offsets: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each shingle belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)


def _mix_hash(bits: np.ndarray) -> np.ndarray:
    bits = (bits ^ (bits >> 30)) * _FIRST_MIX
    bits = (bits ^ (bits >> 27)) * _SECOND_MIX
    return bits ^ (bits >> 31)


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> ShingleBags:
    """Hash and count shingles of ``shingle_size`` lower-cased words. A shorter text with any words is one shingle."""
    terms, term_ids, word_counts = split_words(pc.utf8_lower(texts))
    term_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, terms.cast(pa.binary()).to_pylist()), np.uint64
    )
    # Zero-pad each text so that shingles never cross a text boundary.
    text_offsets = counts_to_offsets(word_counts + shingle_size)
    word_hashes = np.zeros(text_offsets[-1] + shingle_size, np.uint64)
    word_hashes[
        np.repeat(text_offsets[:-1], word_counts) + positions_within_groups(word_counts)
    ] = term_hashes[term_ids]
    rolling_hashes = np.zeros(text_offsets[-1], np.uint64)
    for shift in range(shingle_size):
        rolling_hashes = (
            rolling_hashes * _STEP + word_hashes[shift : shift - shingle_size]
        )

    n_shingles = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    shingles = rolling_hashes[
        np.repeat(text_offsets[:-1], n_shingles) + positions_within_groups(n_shingles)
    ]
    offsets = counts_to_offsets(n_shingles)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_run_start = np.ones(len(shingles) + 1, bool)
    is_run_start[1:-1] = shingles[1:] != shingles[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return ShingleBags(
        np.searchsorted(run_starts, offsets),
        shingles[run_starts[:-1]],
        np.diff(run_starts),
    )


def compute_signatures(bags: ShingleBags, n_registers: int) -> np.ndarray:
    """Return one signature per text. A register's collision probability is the probability Jaccard similarity.

    Each shingle seeds a Poisson process with its weight as the rate. Each arrival is assigned to a random
    register, which stores the shingle with the earliest arrival. A shingle is dropped once its arrival
    time reaches the maximum over its text's registers, which usually happens on the first arrival.
    """
    min_times = np.full((len(bags.sizes), n_registers), np.inf)
    signatures = np.zeros(min_times.shape, np.uint64)
    text_ids = bags.owners
    shingles = bags.shingles
    weights = bags.weights
    last_times, n_drawn = np.zeros(len(shingles)), 0
    while len(shingles):
        # Double the number of arrivals each iteration so that even a single-shingle text finishes quickly.
        draws = np.arange(n_drawn + 1, max(2 * n_drawn, 1) + 1, dtype=np.uint64)
        bits = _mix_hash(shingles[:, None] + draws * _STEP)
        uniform = ((bits >> _REGISTER_BITS).view(np.int64) + 0.5) * 2.0 ** (
            _REGISTER_BITS - 64
        )
        times = (
            last_times[:, None] - np.cumsum(np.log(uniform), axis=1) / weights[:, None]
        )
        registers = (
            bits.view(np.int64) & (1 << _REGISTER_BITS) - 1
        ) * n_registers >> _REGISTER_BITS
        flat_indices = (text_ids[:, None] * n_registers + registers).ravel()
        np.minimum.at(min_times.ravel(), flat_indices, times.ravel())
        min_indices = np.flatnonzero(min_times.ravel()[flat_indices] == times.ravel())
        signatures.ravel()[flat_indices[min_indices]] = shingles[
            min_indices // len(draws)
        ]
        active = np.flatnonzero(times[:, -1] < min_times.max(axis=1)[text_ids])
        text_ids = text_ids[active]
        shingles = shingles[active]
        weights = weights[active]
        last_times = times[active, -1]
        n_drawn += len(draws)
    return signatures


def compute_band_keys(
    bags: ShingleBags, n_bands: int, rows_per_band: int
) -> np.ndarray:
    """Return one row of LSH keys per text. Each key hashes a band's index and its ``rows_per_band`` registers."""
    bands = compute_signatures(bags, n_bands * rows_per_band).reshape(
        -1, n_bands, rows_per_band
    )
    keys = np.arange(n_bands, dtype=np.uint64)
    for row in range(rows_per_band):
        keys = _mix_hash(keys + bands[:, :, row])
    return keys.view(np.int64)


def probability_jaccard(bags: ShingleBags, left_id: int, right_id: int) -> float:
    """Return the exact similarity: the sum, over shared shingles i, of 1 / sum over all j of max(x_j / x_i, y_j / y_i).

    After sorting by x / y, the maximum is the y term before i and the x term from i onwards, so two
    cumulative sums give every denominator.
    """
    left, right = (
        slice(*bags.offsets[text_id : text_id + 2]) for text_id in (left_id, right_id)
    )
    _, left_indices, right_indices = np.intersect1d(
        bags.shingles[left], bags.shingles[right], True, return_indices=True
    )
    x = bags.weights[left][left_indices]
    y = bags.weights[right][right_indices]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_suffix_sum = bags.weights[left].sum() - (np.cumsum(x) - x)
    y_prefix_sum = bags.weights[right].sum() - y.sum() + (np.cumsum(y) - y)
    return float((1 / (x_suffix_sum / x + y_prefix_sum / y)).sum())
