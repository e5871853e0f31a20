"""Canonical, length-limited Huffman codes over ragged arrays of symbols."""

import numpy as np

from sportello.llm.arrays import sliding_number_view, lengths_to_offsets, run_offsets

# A code must fit in four bytes regardless of its bit offset within the first byte.
MAX_CODE_BITS = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths up to `max_bits` using package-merge. Unused symbols get 0."""
    used_symbols = np.flatnonzero(counts)
    if not 0 < max_bits <= MAX_CODE_BITS or len(used_symbols) > 1 << max_bits:
        raise ValueError(
            f"no code of at most {max_bits} bits for {len(used_symbols)} symbols"
        )
    symbols_by_count = used_symbols[np.argsort(counts[used_symbols], kind="stable")]
    leaf_weights = counts[symbols_by_count]
    weights = counts[:0]
    leaf_masks = []
    for _ in range(max_bits):
        weights = np.concatenate([leaf_weights, weights[:-1:2] + weights[1::2]])
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        leaf_masks.append(order < len(leaf_weights))
    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(leaf_weights) - 2, 1)
    for is_leaf in reversed(leaf_masks):
        num_leaves = np.count_nonzero(is_leaf[:num_selected])
        lengths[symbols_by_count[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code built from `lengths`, with codes ordered by length, then symbol."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self._bits = int(lengths.max(initial=1))
        used_symbols = np.flatnonzero(lengths)
        sorted_symbols = used_symbols[np.argsort(lengths[used_symbols], kind="stable")]
        # An n-bit code fills every lookup table entry whose index has that n-bit prefix.
        entry_counts = 1 << (self._bits - lengths[sorted_symbols].astype(np.int64))
        self._table = np.repeat(sorted_symbols.astype("<u4"), entry_counts)
        self._codes = np.zeros(len(lengths), np.uint64)
        self._codes[sorted_symbols] = lengths_to_offsets(entry_counts)[:-1].astype(
            np.uint64
        ) << (64 - self._bits)

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode byte-aligned rows. Return the bytes, row byte offsets and symbol bit offsets."""
        symbols = symbols.astype(np.intp)
        unpadded_bit_offsets = lengths_to_offsets(self.lengths[symbols])
        byte_offsets = lengths_to_offsets(
            (np.diff(unpadded_bit_offsets[offsets]) + 7) >> 3
        )
        padding = (8 * byte_offsets - unpadded_bit_offsets[offsets])[:-1]
        bit_offsets = unpadded_bit_offsets[:-1] + np.repeat(padding, np.diff(offsets))

        # Pack the codes that start in the same 32-bit word. They may overflow into the next word.
        group_starts = run_offsets(bit_offsets >> 5)[:-1]
        shifted_codes = self._codes[symbols] >> (bit_offsets & 31).view(np.uint64)
        packed = np.bitwise_or.reduceat(shifted_codes, group_starts)
        word_indices = bit_offsets[group_starts] >> 5
        words = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        words[word_indices] = packed >> 32
        words[word_indices + 1] |= packed.astype(np.uint32)
        return (
            words.astype(">u4").view(np.uint8)[: byte_offsets[-1]],
            byte_offsets,
            bit_offsets,
        )

    def decode(
        self, data: np.ndarray, block_starts: np.ndarray, block_sizes: np.ndarray
    ) -> np.ndarray:
        """Decode blocks of `block_sizes` symbols starting at the bit offsets `block_starts`.

        Blocks are independent, so each step decodes the next symbol of every block in one lookup.
        """
        offsets = lengths_to_offsets(block_sizes)
        longest_first = np.argsort(-block_sizes, kind="stable")
        bit_offsets = block_starts[longest_first]
        output_offsets = offsets[longest_first]
        active_block_counts = (
            len(block_sizes) - np.cumsum(np.bincount(block_sizes))[:-1]
        )
        words = sliding_number_view(data, ">u4")
        symbols = np.empty(offsets[-1], "<u4")
        for step, num_active in enumerate(active_block_counts):
            cursors = bit_offsets[:num_active]
            lookahead = words[cursors >> 3] >> (32 - self._bits - (cursors & 7)) & (
                (1 << self._bits) - 1
            )
            symbols[output_offsets[:num_active] + step] = decoded = self._table[
                lookahead
            ]
            cursors += self.lengths[decoded]
        return symbols
