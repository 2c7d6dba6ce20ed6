"""HyperMinHash sketches (Yu and Weber, 2017): the minimum hash of each bucket, in a floating-point encoding.

Each 16-bit register stores the leading-zero count plus one in its high bits, and the ten bits after the leading
one in its low bits. An empty bucket has register value 0.
"""

import math

import numpy as np

from sigmaloom.llm.hashing import GOLDEN_GAMMA, mix64
from sigmaloom.llm.ragged import Ragged

_BUCKET_BITS = 8
NUM_BUCKETS = 2**_BUCKET_BITS
MANTISSA_BITS = 10

# Number of hash bits that a double can represent exactly.
_FLOAT_BITS = 53


def build_sketches(hash_sets: Ragged) -> np.ndarray:
    """Build one row of registers per set of uint64 hashes. Each set must be sorted in ascending order."""
    min_hashes = hash_sets.where(
        hash_sets.holding(hash_sets.values >> (64 - _BUCKET_BITS)).run_starts()
    )
    hash_suffixes = min_hashes.values << _BUCKET_BITS >> (64 - _FLOAT_BITS)
    fraction, exponent = np.frexp(np.maximum(hash_suffixes, 1).astype(np.float64))
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
    registers = np.zeros((len(hash_sets), NUM_BUCKETS), np.uint16)
    buckets = min_hashes.values >> (64 - _BUCKET_BITS)
    registers[min_hashes.owners(), buckets] = (
        _FLOAT_BITS - exponent + 1
    ) << MANTISSA_BITS | mantissa
    return registers


def choose_band_width(threshold: float, miss_rate: float) -> int:
    """Return the widest LSH band, in registers, whose false negative rate at `threshold` is at most `miss_rate`."""
    widths = (
        width
        for width in range(1, 33)
        if (1 - threshold**width) ** (NUM_BUCKETS // width) <= miss_rate
    )
    return max(widths, default=1)


def compute_band_keys(registers: np.ndarray, band_width: int) -> np.ndarray:
    """Compute one hash per LSH band of `band_width` registers for each sketch. Sketches must be non-empty.

    Sketches are densified first: each empty bucket copies the first non-empty bucket in its own probe order. That
    order is the same for all sets, so registers match as often for short texts as for equally similar long ones.
    """
    # Rows are source buckets and columns are target buckets. The high byte is the probe rank, 0 for the bucket itself.
    pair_hashes = mix64(np.arange(NUM_BUCKETS**2, dtype=np.uint64)).reshape(
        NUM_BUCKETS, NUM_BUCKETS
    )
    np.fill_diagonal(pair_hashes, 0)
    probes = (
        pair_hashes.argsort(axis=0).argsort(axis=0) << _BUCKET_BITS
        | np.arange(NUM_BUCKETS)[:, None]
    ).astype(np.uint16)
    densified = registers.copy()
    for row in np.flatnonzero(~registers.all(axis=1)):
        densified[row] = registers[
            row, probes[registers[row] > 0].min(axis=0) % NUM_BUCKETS
        ]

    num_bands = NUM_BUCKETS // band_width
    keys = np.tile(mix64(np.arange(num_bands, dtype=np.uint64)), (len(densified), 1))
    for i in range(band_width):
        keys = (keys ^ densified[:, i * num_bands : (i + 1) * num_bands]) * GOLDEN_GAMMA
    return mix64(keys)


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Estimate one set's Jaccard similarity to each other set from matching registers, corrected for collisions."""
    num_nonempty = np.count_nonzero(other_registers | registers, axis=1)
    num_matches = num_nonempty - np.count_nonzero(other_registers != registers, axis=1)
    collisions = expected_collisions(size, other_sizes)
    return np.clip((num_matches - collisions) / (num_nonempty - collisions), 0, 1)


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of matching registers between disjoint sets of the given sizes.

    A bucket's minimum hash is approximately exponentially distributed, with rate set size / NUM_BUCKETS. Two such
    hashes between 2^-(z+1) and 2^-z collide if they fall in the same one of 2^MANTISSA_BITS equal-width bins.
    """
    rate = size / NUM_BUCKETS
    other_rates = other_sizes / NUM_BUCKETS
    interval_bounds = 0.5 ** np.arange(
        math.ceil(math.log2(size + other_sizes.max())) + 4
    )
    interval_probs = np.diff(
        np.exp(-np.outer(rate + other_rates, interval_bounds)), axis=1
    )
    bin_widths = interval_bounds[1:] / 2**MANTISSA_BITS
    return (
        NUM_BUCKETS
        * rate
        * other_rates
        / (rate + other_rates)
        * (interval_probs @ bin_widths)
    )


def estimate_margin(threshold: float, num_std_devs: float = 5.5) -> float:
    """Return how far the similarity of a pair at `threshold` may be underestimated, at `num_std_devs` sigma."""
    return (
        num_std_devs * math.sqrt(threshold * (1 - threshold) / NUM_BUCKETS)
        + 1 / NUM_BUCKETS
    )
