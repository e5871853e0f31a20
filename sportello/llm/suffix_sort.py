"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

A difference cover is a set of residues such that any two positions can be shifted into it by the
same small offset. The suffixes at the covered positions (the sample) are ranked first. The suffix
array is then built one bucket at a time, sorting by leading bytes and breaking ties with a sample
rank lookup instead of scanning further. Only the sample and one bucket are ever being sorted.
"""

from collections.abc import Iterator

import numpy as np

from sportello.llm.arrays import (
    sliding_number_view,
    lengths_to_offsets,
    run_start_mask,
    chunk_row_ranges,
)

# The smallest difference covers modulo 8, 16 and 32.
DIFFERENCE_COVERS = {8: (0, 1, 2, 4), 16: (0, 1, 2, 5, 8), 32: (0, 1, 2, 3, 7, 11, 19)}
WORD_BYTES = 8
MIN_DEPTH = 2 * min(DIFFERENCE_COVERS)


class SuffixSorter:
    """Sorts suffixes of `text` by their first `depth` bytes."""

    def __init__(self, text: np.ndarray, depth: int):
        self._period = period = max(
            modulus for modulus in DIFFERENCE_COVERS if 2 * modulus <= depth
        )
        self._words = sliding_number_view(text, ">u8", padding=period)
        in_cover = np.isin(np.arange(2 * period) % period, DIFFERENCE_COVERS[period])
        cover_windows = np.lib.stride_tricks.sliding_window_view(in_cover, period)[
            :period
        ]
        # For each pair of residues, the smallest shift that puts both in the cover.
        self._shifts = (cover_windows[:, None] & cover_windows[None, :]).argmax(axis=2)
        # Ranks must not depend on bytes past `depth` for any shift. The tail is compared directly.
        rank_depth = (depth - period + 1) // period * period
        self._tail = [
            min(offset, depth - WORD_BYTES)
            for offset in range(rank_depth, depth, WORD_BYTES)
        ]
        sample = np.flatnonzero(np.resize(in_cover, len(text)))
        self._ranks = self._sample_ranks(sample, rank_depth, len(text) + depth)

    def _sample_ranks(self, sample: np.ndarray, depth: int, size: int) -> np.ndarray:
        """Rank the sample by prefix doubling; shifting by whole periods stays within the sample."""
        order, group_starts = self._by_first_period(sample)
        ranks = np.zeros(size, np.int32)
        prefix_length = self._period
        ranks[order] = np.cumsum(group_starts)
        while prefix_length < depth:
            step = min(prefix_length, depth - prefix_length)
            _refine_groups(order, group_starts, ranks[order + step])
            ranks[order] = np.cumsum(group_starts)
            prefix_length += step
        return ranks

    def _by_first_period(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = suffixes[np.argsort(self._words[suffixes])]
        group_starts = run_start_mask(self._words[order])
        for offset in range(WORD_BYTES, self._period, WORD_BYTES):
            _refine_groups(order, group_starts, self._words[order + offset])
        return order, group_starts

    def _compare(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes that match in their first period, returning -1, 0 or 1 each."""
        shift = self._shifts[a % self._period, b % self._period]
        signs = np.sign(self._ranks[a + shift] - self._ranks[b + shift])
        for offset in self._tail:
            tied = np.flatnonzero(signs == 0)
            left = self._words[a[tied] + offset]
            right = self._words[b[tied] + offset]
            signs[tied] = (left > right).astype(np.int8) - (left < right)
        return signs

    def _break_ties(self, order: np.ndarray, group_starts: np.ndarray) -> None:
        """Run three-way quicksort on all tied groups at once, pivoting on their middle elements."""
        unresolved = np.flatnonzero(is_tied(group_starts))
        while len(unresolved):
            suffixes = order[unresolved]
            tied_starts = group_starts[unresolved]
            offsets = np.append(np.flatnonzero(tied_starts), len(suffixes))
            pivots = np.repeat(
                suffixes[(offsets[:-1] + offsets[1:]) // 2], np.diff(offsets)
            )
            signs = self._compare(suffixes, pivots)
            _refine_groups(suffixes, tied_starts, signs)
            order[unresolved], group_starts[unresolved] = suffixes, tied_starts
            unresolved = unresolved[(signs != 0) & is_tied(tied_starts)]

    def buckets(
        self, suffixes: np.ndarray, bucket_size: int = 1 << 16
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield `suffixes`, each at least `depth` bytes long, as sorted buckets in ascending order.

        Each bucket is paired with a mask of the suffixes that differ from their predecessor.
        """
        prefixes = (self._words[suffixes] >> 48).astype(np.uint16)
        presorted = suffixes[np.argsort(prefixes, kind="stable")]
        offsets = lengths_to_offsets(np.bincount(prefixes))
        for start, end in chunk_row_ranges(offsets, bucket_size):
            order, group_starts = self._by_first_period(
                presorted[offsets[start] : offsets[end]]
            )
            self._break_ties(order, group_starts)
            yield order, group_starts


def is_tied(group_starts: np.ndarray) -> np.ndarray:
    """Return a mask of the elements in groups of two or more, given a mask of group starts."""
    return ~(group_starts & np.roll(group_starts, -1))


def _refine_groups(
    order: np.ndarray, group_starts: np.ndarray, keys: np.ndarray
) -> None:
    """Sort and split groups by `keys` in place, skipping groups whose keys are all equal."""
    group_ids = np.cumsum(group_starts)
    needs_split = np.zeros(len(order) + 1, bool)
    needs_split[group_ids[run_start_mask(keys) & ~group_starts]] = True
    indices = np.flatnonzero(needs_split[group_ids])
    sorted_indices = indices[np.lexsort((keys[indices], group_ids[indices]))]
    order[indices], keys[indices] = order[sorted_indices], keys[sorted_indices]
    group_starts[indices] |= run_start_mask(keys[indices])
