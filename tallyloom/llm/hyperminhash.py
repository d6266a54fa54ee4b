"""HyperMinHash: MinHash with every minimum stored as a 16-bit floating-point number.

A set's hashes are partitioned into buckets. Each bucket's *register* encodes its minimum hash as
the leading zero count and the ten bits after the first set bit, or 0 if the bucket is empty. Based
on Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017.
"""

from dataclasses import dataclass
from functools import cached_property
from math import ceil, floor, log

import numpy as np

from tallyloom.llm.buffers import mix_hashes

MANTISSA_BITS = 10
HASH_BITS = 53

# Target per-band collision probability for a pair at the threshold. Determines the LSH band size.
BAND_AGREEMENT = 0.25
MAX_BAND_REGISTERS = 16


@dataclass(frozen=True)
class HyperMinHashSketcher:
    """Builds sketches sized to find pairs with a Jaccard similarity of at least ``threshold``.

    LSH banding and the similarity estimate each have a false negative rate of about
    ``miss_probability`` for pairs exactly at the threshold, and much lower for more similar pairs.
    """

    threshold: float
    miss_probability: float = 1e-7

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError("threshold and miss_probability must lie between 0 and 1")

    @property
    def band_registers(self) -> int:
        return max(
            min(floor(log(BAND_AGREEMENT, self.threshold)), MAX_BAND_REGISTERS), 1
        )

    @property
    def bands(self) -> int:
        return ceil(log(self.miss_probability, 1 - self.threshold**self.band_registers))

    @property
    def buckets(self) -> int:
        return self.bands * self.band_registers

    def registers(self, hash_sets: list[np.ndarray]) -> np.ndarray:
        """Return a row of registers per set of 64-bit hashes. Larger values mean smaller hashes."""
        hashes = np.concatenate(hash_sets)
        bucket_idx = ((hashes >> 32) * np.uint64(self.buckets) >> 32).view(np.int64)
        fraction, bit_length = np.frexp(
            (mix_hashes(hashes) >> 64 - HASH_BITS | 1).astype(np.float64)
        )
        mantissa = (fraction * (2 << MANTISSA_BITS)).astype(np.int32) - (
            1 << MANTISSA_BITS
        )
        leading_zeros = HASH_BITS - bit_length
        values = ((leading_zeros + 2 << MANTISSA_BITS) - 1 - mantissa).astype(np.uint16)

        registers = np.zeros(len(hash_sets) * self.buckets, np.uint16)
        row_offsets = np.repeat(
            np.arange(len(hash_sets)) * self.buckets,
            [len(hash_set) for hash_set in hash_sets],
        )
        np.maximum.at(registers, row_offsets + bucket_idx, values)
        return registers.reshape(len(hash_sets), self.buckets)

    def band_keys(self, registers: np.ndarray) -> np.ndarray:
        """Densify each sketch and hash its LSH bands.

        Small sets would otherwise collide on their empty registers. Each empty register copies the
        first non-empty one in its own probe sequence, giving it the same collision probability as
        any other register (Shrivastava, "Optimal Densification for Fast and Accurate Minwise
        Hashing", 2017).
        """
        densified, (row_idx, bucket_idx) = registers.astype(np.uint64), np.nonzero(
            registers == 0
        )
        for source_buckets in self._lenders:
            if not len(row_idx):
                break
            source_values = registers[row_idx, source_buckets[bucket_idx]]
            densified[row_idx, bucket_idx] = source_values
            row_idx = row_idx[source_values == 0]
            bucket_idx = bucket_idx[source_values == 0]
        weighted = densified * (
            mix_hashes(np.arange(1, self.buckets + 1, dtype=np.uint64)) | 1
        )
        return mix_hashes(
            weighted.reshape(-1, self.bands, self.band_registers).sum(axis=2)
        )

    def estimate(
        self,
        sketch: np.ndarray,
        size: int,
        other_sketches: np.ndarray,
        other_sizes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a set's estimated Jaccard similarity to others and the register count behind each.

        Different minima can have the same 16-bit encoding, so the expected number of random
        collisions for sets of these sizes is subtracted.
        """
        is_nonempty = sketch != 0
        num_matches = ((other_sketches == sketch) & is_nonempty).sum(
            axis=1, dtype=np.int32
        )
        num_nonempty = ((other_sketches != 0) | is_nonempty).sum(axis=1, dtype=np.int32)
        corrected_matches = num_matches - self.chance_agreements(size, other_sizes)
        return corrected_matches / np.maximum(num_nonempty, 1), num_nonempty

    def may_link(
        self,
        sketch: np.ndarray,
        size: int,
        other_sketches: np.ndarray,
        other_sizes: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the pairs that could meet the threshold under the Chernoff bound."""
        similarity, num_nonempty = self.estimate(
            sketch, size, other_sketches, other_sizes
        )
        observed = similarity.clip(1e-12, self.threshold)
        expected = self.threshold
        kl_divergence = observed * np.log(observed / expected) + (
            1 - observed
        ) * np.log((1 - observed) / (1 - expected))
        return num_nonempty * kl_divergence <= -log(self.miss_probability)

    def chance_agreements(self, size: int, other_sizes: np.ndarray) -> np.ndarray:
        """Return the expected number of register collisions between disjoint sets of these sizes.

        A bucket's minimum is approximately exponentially distributed. For each leading zero count,
        the joint density of both minima at the same value is multiplied by the mantissa resolution.
        """
        bin_edges = 0.5 ** np.arange(HASH_BITS + 1)
        survival_probs = np.exp(
            -np.outer((size + other_sizes) / self.buckets, bin_edges)
        )
        collision_factor = (
            np.diff(survival_probs, axis=1) @ bin_edges[1:] / (1 << MANTISSA_BITS)
        )
        return collision_factor * size * other_sizes / np.maximum(size + other_sizes, 1)

    @cached_property
    def _lenders(self) -> np.ndarray:
        sort_keys = mix_hashes(np.arange(self.buckets**2, dtype=np.uint64))
        return sort_keys.reshape(self.buckets, self.buckets).argsort(axis=0)
