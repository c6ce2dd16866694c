"""Suffix sorting by mergesort with logarithmic-time comparisons.

Prefix sums of a polynomial hash compare any two substrings in constant time, so a binary search finds the longest
common prefix (LCP) of two suffixes, and the next byte determines their order. Hashes can collide, so the final order is
verified against the raw bytes.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from typetrail.llm.arrays import HASH_MULTIPLIER, offsets_to_parent_indices


class Suffixes:
    """The suffixes of ``data`` that begin at ``starts``, truncated to ``lengths``."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        base: np.uint64 = HASH_MULTIPLIER,
    ):
        self.starts = starts
        self.lengths = lengths
        self.longest = int(lengths.max(initial=0))
        self.data = np.concatenate([data, np.zeros(self.longest + 1, np.uint8)])
        self.powers = np.full(len(data) + 1, base, np.uint64)
        np.cumprod(self.powers, out=self.powers)
        self.prefix_hashes = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self.powers[:-1], out=self.prefix_hashes[1:])

    def sort(self, bucket_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort the suffixes within each bucket and return the suffix array and each entry's LCP with its predecessor.

        The first entry of a bucket has an LCP of -1. Falls back to sorting the raw bytes if a hash collision produced
        the wrong order.
        """
        bucket_ids = offsets_to_parent_indices(bucket_offsets)
        order = self._mergesort(
            bucket_offsets[bucket_ids], bucket_offsets[bucket_ids + 1]
        )
        lcp, is_sorted = self._compare_neighbours(order, bucket_ids)
        if not is_sorted:
            suffix_bytes = [
                self.data[start : start + length].tobytes()
                for start, length in zip(self.starts, self.lengths)
            ]
            order = np.array(
                sorted(order, key=lambda i: (bucket_ids[i], suffix_bytes[i]))
            )
            lcp, _ = self._compare_neighbours(order, bucket_ids)
        return order, lcp

    def common_extensions(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair of suffixes, comparing prefixes by hash."""
        a = self.starts[left]
        b = self.starts[right]
        limit = np.minimum(self.lengths[left], self.lengths[right])
        hashes = self.prefix_hashes
        scale_a = self.powers[a]
        scale_b = self.powers[b]
        prefix_a = hashes[a]
        prefix_b = hashes[b]
        lcp = np.zeros_like(limit)
        for bit in reversed(range(self.longest.bit_length())):
            candidate = np.minimum(lcp + 2**bit, limit)
            # A substring's hash is scaled by the power at its start, so cross-multiply to make the hashes comparable.
            is_match = (hashes[a + candidate] - prefix_a) * scale_b == (
                hashes[b + candidate] - prefix_b
            ) * scale_a
            lcp = np.where(is_match, candidate, lcp)
        return lcp

    def _byte(self, suffixes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte at the given offset in each suffix, or -1 past the end of the suffix."""
        return np.where(
            offsets < self.lengths[suffixes],
            self.data[self.starts[suffixes] + offsets],
            np.int16(-1),
        )

    def _mergesort(
        self, bucket_start: np.ndarray, bucket_end: np.ndarray
    ) -> np.ndarray:
        """Run a bottom-up mergesort on all buckets at once, merging runs by each element's rank in the other run."""
        order, width = np.arange(len(self.starts)), 1
        while len(positions := np.flatnonzero(bucket_end - bucket_start > width)):
            start = positions - (positions - bucket_start[positions]) % (2 * width)
            middle, end = (
                np.minimum(start + n_runs * width, bucket_end[positions])
                for n_runs in (1, 2)
            )
            in_right_run = positions >= middle
            low = np.where(in_right_run, start, middle)
            high = np.where(in_right_run, middle, end)
            while len(active := np.flatnonzero(low < high)):
                probe = (low[active] + high[active]) // 2
                current = order[positions[active]]
                other = order[probe]
                lcp = self.common_extensions(current, other)
                sorts_after = self._byte(current, lcp) + in_right_run[
                    active
                ] > self._byte(other, lcp)
                low[active[sorts_after]], high[active[~sorts_after]] = (
                    probe[sorts_after] + 1,
                    probe[~sorts_after],
                )
            order[positions] = order[
                positions[np.argsort(positions + low - middle, kind="stable")]
            ]
            width *= 2
        return order

    def _compare_neighbours(
        self, order: np.ndarray, bucket_ids: np.ndarray
    ) -> tuple[np.ndarray, bool]:
        """Compare adjacent suffixes byte by byte and return the LCP array and whether every bucket is sorted."""
        suffix_bytes = sliding_window_view(self.data, self.longest + 1)[
            self.starts[order]
        ]
        mismatches = suffix_bytes[1:] != suffix_bytes[:-1]
        mismatches[:, -1] = True
        previous = order[:-1]
        current = order[1:]
        same_bucket = bucket_ids[1:] == bucket_ids[:-1]
        lcp = np.minimum(
            mismatches.argmax(axis=1),
            np.minimum(self.lengths[previous], self.lengths[current]),
        )
        out_of_order = same_bucket & (
            self._byte(previous, lcp) > self._byte(current, lcp)
        )
        return np.append(-1, np.where(same_bucket, lcp, -1)), not out_of_order.any()
