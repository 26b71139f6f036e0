"""Suffix sorting for a single text shard, using polynomial hash comparisons."""

from itertools import count
from typing import NamedTuple

import numpy as np

HASH_PRIME = 2**31 - 1


class SortedSuffixes(NamedTuple):
    """Distinct suffixes sorted within each bucket (`order`), duplicates (`twins`) and their matches (`partners`)."""

    order: np.ndarray
    buckets: np.ndarray
    twins: np.ndarray
    partners: np.ndarray


class PrefixHashes:
    """Polynomial hashes of all prefixes of `data`, for constant-time substring equality checks."""

    def __init__(self, data: np.ndarray, base: int, prime: int):
        self.data, self.prime = data, prime
        self.powers = np.ones(1, np.int64)
        while (n_powers := len(self.powers)) < len(data):
            next_powers = self.powers[: len(data) - n_powers] * pow(
                base, n_powers, prime
            )
            self.powers = np.concatenate([self.powers, self._reduce(next_powers)])
        self.prefix = np.zeros(len(data) + 1, np.int32)
        self.prefix[1:] = self._reduce(np.cumsum(self._reduce(data * self.powers)))

    def common_extension(
        self, left: np.ndarray, right: np.ndarray, depth: int
    ) -> np.ndarray:
        """Find each suffix pair's longest common prefix (LCP) length, up to `depth`, by binary search on hashes."""
        lengths = np.full(len(left), depth)
        mismatches = np.flatnonzero(~self._comparison(left, right)(depth))
        prefixes_match = self._comparison(left[mismatches], right[mismatches])
        lcp = np.zeros(len(mismatches), np.int64)
        for bit in reversed(range((depth - 1).bit_length())):
            candidate_lcp = np.minimum(lcp + (1 << bit), depth - 1)
            lcp = np.where(prefixes_match(candidate_lcp), candidate_lcp, lcp)
        lengths[mismatches] = lcp
        return lengths

    def compare(self, left: np.ndarray, right: np.ndarray, depth: int) -> np.ndarray:
        """Compare suffix pairs: negative if the left sorts first, zero if equal, positive if the right sorts first."""
        offset = np.minimum(self.common_extension(left, right, depth), depth - 1)
        return self.data[left + offset].astype(np.int16) - self.data[right + offset]

    def _comparison(self, left: np.ndarray, right: np.ndarray):
        # A substring's hash includes a factor of base**start, so multiply each side by the other's factor.
        left_scale = self.powers[right]
        right_scale = self.powers[left]
        start_diff = self.prefix[left] * left_scale - self.prefix[right] * right_scale

        def prefixes_match(length: np.ndarray | int) -> np.ndarray:
            end_diff = (
                self.prefix[left + length] * left_scale
                - self.prefix[right + length] * right_scale
            )
            return self._reduce(end_diff - start_diff) == 0

        return prefixes_match

    def _reduce(self, values: np.ndarray) -> np.ndarray:
        # In NumPy, floor division by a constant is several times faster than modulo.
        return values - values // self.prime * self.prime


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    buckets: np.ndarray,
    depth: int,
    prime: int = HASH_PRIME,
) -> SortedSuffixes:
    """Mergesort the suffixes at `starts` by their first `depth` bytes, within runs of equal `buckets`.

    The result is verified against the raw bytes. If a hash collision corrupted it, the sort retries with a new base.
    """
    for attempt in count():
        hashes = PrefixHashes(
            data, int(np.random.default_rng(attempt).integers(2, prime)), prime
        )
        result = _mergesort(hashes, starts, buckets, depth)
        if _holds_on_bytes(hashes, result, depth):
            return result


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def _mergesort(
    hashes: PrefixHashes, order: np.ndarray, buckets: np.ndarray, depth: int
) -> SortedSuffixes:
    """Mergesort all buckets at once, bottom-up. Duplicates are removed as they are found, so they add little cost."""
    starts = find_run_starts(buckets)
    run_ids = np.arange(len(order)) - np.repeat(
        starts, np.diff(starts, append=len(order))
    )
    parts = []
    while True:
        is_right = (run_ids & 1).astype(bool)
        right = np.flatnonzero(is_right)
        starts = find_run_starts(buckets, run_ids)
        run_start = np.repeat(starts, np.diff(starts, append=len(order)))
        left_end = run_start[right]
        positions, is_match = _binary_search(
            hashes, order, order[right], run_start[left_end - 1], left_end, depth
        )
        duplicates = order[right[is_match]]
        matches = order[positions[is_match]]

        left_ranks = np.cumsum(~is_right) - ~is_right
        merged = np.insert(
            np.flatnonzero(~is_right),
            left_ranks[positions[~is_match]],
            right[~is_match],
        )
        order = order[merged]
        buckets = buckets[merged]
        run_ids = run_ids[merged] >> 1

        starts = find_run_starts(buckets)
        sizes = np.diff(starts, append=len(order))
        done = np.repeat(run_ids[starts + sizes - 1] == 0, sizes)
        parts.append((order[done], buckets[done], duplicates, matches))
        if done.all():
            return SortedSuffixes(*map(np.concatenate, zip(*parts)))
        order = order[~done]
        buckets = buckets[~done]
        run_ids = run_ids[~done]


def _binary_search(
    hashes: PrefixHashes,
    order: np.ndarray,
    targets: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    depth: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each target's insertion point in its sorted run `order[low:high]`, and whether the suffix there matches."""
    positions = np.empty_like(low)
    is_match = np.zeros(len(targets), bool)
    active = np.arange(len(targets))
    while len(active):
        middle = (low + high) >> 1
        sign = hashes.compare(targets[active], order[middle], depth)
        low = np.where(sign < 0, low, middle + (sign > 0))
        high = np.where(sign > 0, high, middle)
        positions[active], is_match[active] = low, sign == 0
        unresolved = low < high
        active = active[unresolved]
        low = low[unresolved]
        high = high[unresolved]
    return positions, is_match


def _holds_on_bytes(hashes: PrefixHashes, result: SortedSuffixes, depth: int) -> bool:
    """Check that duplicate pairs are equal and adjacent suffixes strictly ascend, which proves the sort correct."""
    data = hashes.data
    pair_indices = np.flatnonzero(result.buckets[1:] == result.buckets[:-1])
    lower = result.order[pair_indices]
    upper = result.order[pair_indices + 1]
    lcp = np.minimum(hashes.common_extension(lower, upper, depth), depth - 1)
    if (data[lower + lcp] >= data[upper + lcp]).any():
        return False
    text = data.tobytes()
    full_lengths = np.full(len(result.twins), depth)
    return _ranges_equal(text, lower, upper, lcp) and _ranges_equal(
        text, result.twins, result.partners, full_lengths
    )


def _ranges_equal(
    text: bytes, left: np.ndarray, right: np.ndarray, lengths: np.ndarray
) -> bool:
    """Check that every pair of byte ranges is equal. Pairs at consecutive offsets are merged into one comparison."""
    pair_indices = np.flatnonzero(lengths)
    pair_indices = np.sort(left[pair_indices] << 32 | pair_indices) & 0xFFFFFFFF
    left, shifts, lengths = (
        left[pair_indices],
        right[pair_indices] - left[pair_indices],
        lengths[pair_indices],
    )
    run_starts = find_run_starts(left - np.arange(len(left)), shifts)
    ends = np.maximum.reduceat(left + lengths, run_starts)
    ranges = zip(left[run_starts].tolist(), ends.tolist(), shifts[run_starts].tolist())
    return all(
        text[start:end] == text[start + shift : end + shift]
        for start, end, shift in ranges
    )
