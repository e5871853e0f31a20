import re
from itertools import combinations
from random import Random

import pytest
import xxhash

from sportello.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    link_fingerprints,
    run_simhash_groups,
    cluster_by_simhash,
)
from sportello.llm.tables import ROW_KEY_COLUMNS
from tests.llm.corpus import (
    documents,
    get_component_min_ids,
    make_edge_case_rows,
    generate_text,
    load_sample_rows,
)
from tests.support import assert_same_rows, collect_rows, get_sample_data_path


def compute_reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_pairs_within_hamming_distance(
    fingerprints: list[int], radius: int
) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(fingerprints), 2)
    return [
        (i, j) for (i, a), (j, b) in pairs if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def brute_force_cluster(rows: list[tuple]) -> list[tuple]:
    ids = [row[0] for row in rows]
    fingerprints = [compute_reference_fingerprint(row[1]) for row in rows]
    cluster_ids = get_component_min_ids(
        ids, find_pairs_within_hamming_distance(fingerprints, 2)
    )
    return list(
        zip(ids, (f"{fingerprint:016x}" for fingerprint in fingerprints), cluster_ids)
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_flips_within_radius(radius):
    masks = build_covering_masks(radius)
    refined_masks = build_covering_masks(radius, masks[0])
    for bits in combinations(range(64), radius):
        flipped = sum(1 << bit for bit in bits)
        assert any(not mask & flipped for mask in masks)
        assert masks[0] & flipped or any(not mask & flipped for mask in refined_masks)


def test_splitting_oversized_buckets_preserves_connected_components(cluster_spark):
    rng = Random(3)
    flip_masks = [sum(1 << bit for bit in rng.sample(range(63), 3)) for _ in range(500)]
    nodes = sorted({-123456789 ^ mask for mask in flip_masks})
    nodes_df = cluster_spark.createDataFrame([(node,) for node in nodes], "node long")
    edges = link_fingerprints(nodes_df, radius=2, max_bucket=6).collect()
    index_pairs = [(nodes.index(a), nodes.index(b)) for a, b in edges]
    expected = get_component_min_ids(
        nodes, find_pairs_within_hamming_distance(nodes, 2)
    )
    assert 10 < len(set(expected)) < 400
    assert get_component_min_ids(nodes, index_pairs) == expected


def test_sample_data_matches_brute_force(spark):
    result = run_simhash_groups(spark, get_sample_data_path("sf0.001"))
    assert_same_rows(
        collect_rows(result),
        brute_force_cluster(load_sample_rows("documents", "doc_id", "text")),
    )


def test_edge_cases_and_long_texts_match_brute_force(spark):
    long_text = generate_text(5, 70_000)
    rows = [
        *make_edge_case_rows(0),
        (200, long_text),
        (201, long_text + " more"),
        (202, "two\x0bwords"),
        (203, "É x"),
    ]
    result = cluster_by_simhash(documents(spark, rows)).drop(*ROW_KEY_COLUMNS)
    assert_same_rows(collect_rows(result), brute_force_cluster(rows))


def test_deduplication_keeps_one_unchanged_row_per_cluster(spark):
    text = generate_text(1, 2000)
    other_text = generate_text(2, 50)
    expected_rows = [(3, text), (5, None), (7, other_text), (None, "alone")]
    duplicate_rows = [
        (4, text.upper()),
        (9, text + " end"),
        (None, text),
        (6, " "),
        (7, other_text),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, duplicate_rows + expected_rows)
    )
    assert_same_rows(
        collect_rows(deduplicated_df), collect_rows(documents(spark, expected_rows))
    )


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
