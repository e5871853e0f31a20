"""Hashed word and character n-gram features for text classifiers, computed per batch.

Text is lowercased. Only Unicode letters and marks form words; all other characters are separators.
"""

from collections.abc import Sequence
from unicodedata import category

import numpy as np
import pyarrow as pa

from sportello.llm.arrays import (
    find_true_runs,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_offsets,
    run_start_mask,
    splitmix64,
)

# Feature extraction uses about 50 bytes of working memory per character.
TEXT_BATCH_BYTES = 1 << 18
WORD_HASH_BITS = 40
# The low four bits of a hash store the stem length, or this tag for a whole word.
WHOLE_WORD_TAG = 15
NGRAM_HASH_BITS = 15
GOLDEN_RATIO = np.uint32(0x9E3779B1)


def _normalize_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased code points and per-text offsets.

    Separators map to 0, and each text is padded with a 0 on both sides.
    """
    padded = [f" {text} " for text in texts.fill_null("").to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
        np.intp
    )
    lookup = np.bincount(code_points).astype(np.uint32)
    for code in np.flatnonzero(lookup):
        lookup[code] = (
            ord(chr(code).lower()[0]) if category(chr(code))[0] in "LM" else 0
        )
    return lookup[code_points], lengths_to_offsets([len(text) for text in padded])


def hash_distinct_words(
    texts: pa.Array, stems: Sequence[int] = (), repeats: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct words, with per-text offsets.

    For each length in `stems`, longer words also emit their prefix of that length as a feature.
    With `repeats`, the second occurrence of a word or stem emits an extra feature. Use
    `stem_lengths` to distinguish stems from whole words; this requires stems under 15 letters.
    """
    code_points, offsets = _normalize_code_points(texts)
    is_letter = code_points > 0
    starts, ends = find_true_runs(is_letter)
    lengths = ends - starts
    bounds = lengths_to_offsets(ends - starts)
    multipliers = splitmix64(np.arange(1, lengths.max(initial=0) + 1, dtype=np.uint64))
    terms = (
        code_points[is_letter]
        * multipliers[concat_ranges(np.zeros_like(starts), lengths)]
    )
    prefix_sums = lengths_to_offsets(terms.view(np.int64))
    row_keys = owners(np.diff(np.searchsorted(starts, offsets))) << WORD_HASH_BITS

    def mix_and_tag(hashes: np.ndarray, tag: int) -> np.ndarray:
        mixed = (splitmix64(hashes.view(np.uint64)) >> (64 - WORD_HASH_BITS)).view(
            np.int64
        )
        return mixed & ~WHOLE_WORD_TAG | tag

    keys = [row_keys | mix_and_tag(np.diff(prefix_sums[bounds]), WHOLE_WORD_TAG)]
    for stem_len in stems:
        stem_starts = bounds[:-1][lengths > stem_len]
        keys.append(
            row_keys[lengths > stem_len]
            | mix_and_tag(
                prefix_sums[stem_starts + stem_len] - prefix_sums[stem_starts], stem_len
            )
        )
    keys = np.sort(np.concatenate(keys))
    is_first = run_start_mask(keys)
    if repeats:
        repeated_keys = keys[~is_first & np.roll(is_first, 1)]
        keys = np.sort(
            np.append(
                keys[is_first],
                repeated_keys ^ ((1 << WORD_HASH_BITS) - 1 - WHOLE_WORD_TAG),
            )
        )
        is_first = run_start_mask(keys)
    keys = keys[is_first]
    bounds = np.searchsorted(keys, np.arange(len(texts) + 1) << WORD_HASH_BITS)
    return keys & ((1 << WORD_HASH_BITS) - 1), bounds


def stem_lengths(hashes: np.ndarray) -> np.ndarray:
    """Return the stem length, or `WHOLE_WORD_TAG`, for each hash from `hash_distinct_words`."""
    return hashes & WHOLE_WORD_TAG


def count_ngrams(
    texts: pa.Array, longest: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed n-grams of 1 to `longest` characters, their counts and per-text offsets.

    N-grams never span multiple words, but may include a word's leading or trailing separator.
    """
    code_points, offsets = _normalize_code_points(texts)
    key_dtype = np.min_scalar_type(max(len(texts), 2) << NGRAM_HASH_BITS)
    row_keys = np.arange(len(texts) + 1, dtype=key_dtype) << NGRAM_HASH_BITS
    char_row_keys = np.repeat(row_keys[:-1], np.diff(offsets))
    is_letter = code_points > 0
    hashes = np.ones(len(code_points) + 1, np.uint32)
    keys = []
    for last_pos in range(longest):
        hashes = (
            (hashes ^ (hashes >> 15))[:-1] + code_points[last_pos:]
        ) * GOLDEN_RATIO
        if last_pos < 2:
            in_word = is_letter[: len(hashes)] | is_letter[last_pos:]
        else:
            in_word = is_letter[last_pos - 1 : -1] & (
                in_word[:-1] if last_pos > 2 else True
            )
        keys.append(
            (char_row_keys[: len(hashes)] | hashes >> (32 - NGRAM_HASH_BITS))[in_word]
        )
    keys = np.sort(np.concatenate(keys))
    run_bounds = run_offsets(keys)
    keys = keys[run_bounds[:-1]]
    features = (keys & ((1 << NGRAM_HASH_BITS) - 1)).astype(np.int32)
    return features, np.diff(run_bounds), np.searchsorted(keys, row_keys)
