"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006): sufficiently similar sets always share a signature.

Within a band of set sizes, a Jaccard threshold bounds the Hamming distance k between two sets. The feature
domain is split into more than k / 2 partitions, so at least one partition has at most one difference. Each
partition is split into three parts, and every subset of two parts yields a signature: the hash of the set's
features in those parts. The subset that excludes the difference is identical for both sets.

Extra partitions make larger sets share several signatures, so that some can be pruned later.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from fractions import Fraction

import numpy as np

from farelake.llm.batches import mix_hash64

_NUM_PARTS = 3
# Allocate more than the minimum number of partitions to compensate for those a set leaves nearly empty.
_SLACK_FACTOR = 1.125
_DIFFERENCES_PER_EXTRA_SIGNATURE = 6


class PartEnum:
    def __init__(self, similarity: Fraction):
        if not 0 < similarity <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")
        self._numerator, self._denominator = similarity.as_integer_ratio()
        # A band spans two steps of the size filter, so only about half of the sets also fall into the next band.
        self._band_ends = [1]
        while self._band_ends[-1] < 2**40:
            self._band_ends.append(
                math.floor(
                    (self._band_ends[-1] + 1) * max(similarity**-2, Fraction(5, 4))
                )
            )

    def signatures(self, features: np.ndarray) -> np.ndarray:
        """Return signatures for a set of sorted, uniformly distributed hashes. Pairs match in the larger set's band."""
        if not len(features):
            return features
        max_match_size = len(features) * self._denominator // self._numerator
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(features)])
        first_band, last_band = (
            bisect_left(self._band_ends, size)
            for size in (len(features), max_match_size)
        )
        band_ends = self._band_ends[first_band : last_band + 1]
        return np.concatenate(
            [
                self._in_band(features, prefix_sums, end, min(end, max_match_size))
                for end in band_ends
            ]
        )

    def expendable(self, size: int) -> int:
        """Return how many of a set's signatures can be pruned while it still shares one with every similar set."""
        band_end = self._band_ends[bisect_left(self._band_ends, size)]
        return (
            self._most_differences(band_end, band_end)
            // _DIFFERENCES_PER_EXTRA_SIGNATURE
        )

    def _most_differences(self, size: int, other_size: int) -> int:
        return (
            (size + other_size)
            * (self._denominator - self._numerator)
            // (self._denominator + self._numerator)
        )

    def _in_band(
        self,
        features: np.ndarray,
        prefix_sums: np.ndarray,
        band_end: int,
        max_match_size: int,
    ) -> np.ndarray:
        """Return one band's signatures, using only the partitions this set needs and skipping empty subsets if possible.

        Unrelated sets collide on empty subsets, which would make the candidate count quadratic in the corpus size.
        Changing all non-empty subsets of a partition takes two differences if two parts are occupied, and one if
        only one part is. Partitions are added until they tolerate more differences than a matching set can have.
        Each additional tolerated difference guarantees one more shared signature.
        """
        num_extra = self.expendable(band_end)
        num_partitions = (
            int(
                (self._most_differences(band_end, band_end) + num_extra + 1)
                / 2
                * _SLACK_FACTOR
            )
            + 1
        )
        lower_bounds = np.arange(
            num_partitions * _NUM_PARTS, dtype=np.uint64
        ) * np.uint64(2**64 // (num_partitions * _NUM_PARTS))
        offsets = np.concatenate([features.searchsorted(lower_bounds), [len(features)]])
        counts = (offsets[1:] - offsets[:-1]).reshape(-1, _NUM_PARTS)
        part_sums = (prefix_sums[offsets[1:]] - prefix_sums[offsets[:-1]]).reshape(
            -1, _NUM_PARTS
        )
        salts = mix_hash64(lower_bounds + np.uint64(band_end)).reshape(-1, _NUM_PARTS)
        subset_hashes = mix_hash64(
            part_sums.sum(axis=1, keepdims=True) - part_sums + salts
        )

        tolerance = np.minimum((counts > 0).sum(axis=1), 2).cumsum()
        num_required = (
            tolerance.searchsorted(
                self._most_differences(len(features), max_match_size) + num_extra,
                "right",
            )
            + 1
        )
        if num_required > num_partitions:
            return subset_hashes.ravel()
        return subset_hashes[:num_required][
            (counts.sum(axis=1, keepdims=True) > counts)[:num_required]
        ]
