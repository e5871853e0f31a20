import re
from collections import Counter
from hashlib import sha256
from itertools import compress

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sportello.llm.repeats import remove_repeats, run_repeat_removal
from sportello.llm.suffix_sort import DIFFERENCE_COVERS, SuffixSorter
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    load_sample_rows,
)
from tests.support import assert_same_rows, collect_rows, get_sample_data_path

UNITS = [b"a", b"ab", b"\0", b"\xffa", b"abc"]


def brute_force_remove_repeats(rows: list[tuple], min_bytes: int = 200) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    windows = [
        [
            text[offset : offset + min_bytes]
            for offset in range(len(text) - min_bytes + 1)
        ]
        for text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    result = []
    for (doc_id, _), text, doc_windows in zip(rows, texts, windows):
        keep_mask = bytearray([1] * len(text))
        for offset in (
            offset for offset, window in enumerate(doc_windows) if counts[window] > 1
        ):
            keep_mask[offset : offset + min_bytes] = bytes(min_bytes)
        spans = [match.span() for match in re.finditer(b"\0+", keep_mask)]
        result.append((doc_id, len(text), spans, bytes(compress(text, keep_mask))))
    return result


def collect_repeat_removal_results(spark, rows: list[tuple], **options) -> list[tuple]:
    result = remove_repeats(documents(spark, rows), **options).collect()
    return [
        (*row[:2], [tuple(span) for span in row.spans], bytes(row.kept))
        for row in result
    ]


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    assert {
        (a - b) % period
        for a in DIFFERENCE_COVERS[period]
        for b in DIFFERENCE_COVERS[period]
    } == set(range(period))


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.tuples(st.sampled_from(UNITS), st.integers(1, 90))),
    st.sampled_from([16, 21, 32, 63, 64, 95, 200]),
)
def test_concatenated_buckets_form_suffix_array(runs, depth):
    text = b"".join(unit * repeat_count for unit, repeat_count in runs) + b"z" * depth
    suffixes = np.arange(len(text) - depth + 1)
    buckets = SuffixSorter(np.frombuffer(text, np.uint8), depth).buckets(
        suffixes, bucket_size=40
    )
    suffix_array, is_group_start = map(np.concatenate, zip(*buckets))
    prefixes = [text[offset : offset + depth] for offset in suffix_array]
    assert sorted(suffix_array) == list(suffixes) and prefixes == sorted(prefixes)
    assert is_group_start.tolist() == [
        a != b for a, b in zip([None, *prefixes], prefixes)
    ]


def test_sample_data_matches_brute_force(spark):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_remove_repeats(
            load_sample_rows("documents", "doc_id", "text")
        )
    ]
    assert_same_rows(
        collect_rows(run_repeat_removal(spark, get_sample_data_path("sf0.001"))),
        expected,
    )


def test_handles_boundaries_overlaps_and_edge_case_rows(spark):
    at_threshold = generate_text(11, 50)[:200]
    below_threshold = generate_text(12, 50)[:199]
    split_text = generate_text(13, 80)[:300]
    long_text = generate_text(14, 30_000)
    texts = [
        f"A{at_threshold}B{below_threshold}C",
        f"D{below_threshold}E{at_threshold}",
        split_text[:150],
        split_text[150:],
        split_text,
        "x" * 200,
        "y" * 201,
        "<" + "abc" * 30_000 + ">",
        f"é{generate_text(15, 60)}é",
        f"ĩ{generate_text(15, 60)}è",
        long_text,
        long_text[65_400:65_700],
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(100)]
    expected = brute_force_remove_repeats(rows)
    spans = [row[2] for row in expected]
    assert spans[:7] == [[(1, 201)], [(201, 401)], [], [], [], [], [(0, 201)]]
    assert_same_rows(collect_repeat_removal_results(spark, rows), expected)


def test_skewed_buckets_are_split_and_merged_correctly(cluster_spark):
    line = generate_text(21, 30)[:120]
    passage = generate_text(22, 60)
    texts = [
        f"{generate_text(100 + n % 90, 12)} {line} {generate_text(200 + n % 90, 12)} {n}"
        for n in range(100)
    ]
    texts += [
        f"{generate_text(3000 + n, 20)} {passage} {generate_text(4000 + n, 20)}"
        for n in range(100)
    ]
    rows = list(enumerate(texts))
    assert_same_rows(
        collect_repeat_removal_results(cluster_spark, rows, block_bytes=2000),
        brute_force_remove_repeats(rows),
    )


def test_supports_smaller_min_bytes(spark):
    rows = [(n, generate_text(n, 300, letters="ab")) for n in range(30)]
    assert_same_rows(
        collect_repeat_removal_results(spark, rows, min_bytes=18),
        brute_force_remove_repeats(rows, 18),
    )


def test_repeat_removal_handles_empty_input(spark):
    assert collect_repeat_removal_results(spark, []) == []
