"""Three-wise binary fuse filter (Graf and Lemire, 2022) for a static set of 64-bit keys, at about 9 bits per key.

Each key hashes to one cell in each of three consecutive segments. Cells are assigned so that those three XOR to
the key's 8-bit fingerprint. There are no false negatives, and the false positive rate is 1/256.
"""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

from sigmaloom.llm.hashing import mix64


@dataclass(frozen=True)
class BinaryFuseFilter:
    seed: int
    segment_length: int
    cells: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "BinaryFuseFilter":
        """Build a filter from uint64 `keys`, which may contain duplicates. The first seed almost always succeeds."""
        keys = np.unique(keys)
        size = max(len(keys), 2)
        # Segment length and space overhead follow the paper's three-wise construction.
        segment_length = 2 ** min(math.floor(math.log(size, 3.33) + 2.25), 18)
        overhead = max(1.125, 0.875 + 0.25 * math.log(1e6, size))
        num_segments = max(math.ceil(size * overhead / segment_length), 3)
        candidates = (
            cls(seed, segment_length, np.zeros(num_segments * segment_length, np.uint8))
            for seed in count()
        )
        return next(candidate for candidate in candidates if candidate._fill(keys))

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        cell_indices, fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.cells[cell_indices]) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys' cell indices, with shape `(3, len(keys))`, and their fingerprints."""
        hashes = mix64(keys + np.uint64(self.seed))
        first_segment = hashes % (len(self.cells) // self.segment_length - 2)
        remixed = mix64(hashes)
        cell_indices = [
            (first_segment + i) * self.segment_length
            + (remixed >> 18 * i) % self.segment_length
            for i in range(3)
        ]
        return np.array(cell_indices, np.int64), (remixed >> 56).astype(np.uint8)

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton cells in rounds, then assign the cells in reverse. Return False if peeling fails."""
        cell_indices, fingerprints = self._locate(keys)
        key_counts = np.bincount(cell_indices.ravel(), minlength=len(self.cells))
        key_index_sums = np.zeros(len(self.cells), np.int64)
        np.add.at(
            key_index_sums, cell_indices.ravel(), np.tile(np.arange(len(keys)), 3)
        )
        rounds = []
        singletons = np.flatnonzero(key_counts == 1)
        while len(singletons):
            peeled, first_indices = np.unique(
                key_index_sums[singletons], return_index=True
            )
            rounds.append((peeled, singletons[first_indices]))
            affected_cells = cell_indices[:, peeled].ravel()
            np.subtract.at(key_counts, affected_cells, 1)
            np.subtract.at(key_index_sums, affected_cells, np.tile(peeled, 3))
            singletons = affected_cells[key_counts[affected_cells] == 1]
        if key_counts.any():
            return False
        for peeled, target_cells in reversed(rounds):
            self.cells[target_cells] = fingerprints[peeled] ^ np.bitwise_xor.reduce(
                self.cells[cell_indices[:, peeled]]
            )
        return True
