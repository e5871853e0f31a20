from math import inf, nan, sqrt

import numpy as np
import pyarrow as pa

from sportello.llm.embeddings import (
    calibrate_search,
    count_collisions,
    cluster_embeddings,
    run_embedding_groups,
    compute_projection_windows,
)
from tests.llm.corpus import create_dataframe, get_component_min_ids, load_sample_rows
from tests.support import assert_same_rows, collect_rows, get_sample_data_path

VECTOR_SCHEMA = {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    noise = rng.standard_normal(vectors.shape)
    orthogonal = units(noise - vectors * (noise * vectors).sum(axis=1, keepdims=True))
    return cosine * vectors + sqrt(1 - cosine**2) * orthogonal


def brute_force_deduplicate(vectors: np.ndarray) -> list[tuple]:
    adjacency = units(vectors) @ units(vectors).T >= 0.9
    min_ids = get_component_min_ids(range(len(vectors)), zip(*np.nonzero(adjacency)))
    return [
        (n, int(adjacency[n].sum()) - 1, min_ids[n], min_ids[n] == n)
        for n in range(len(vectors))
    ]


def test_collisions_count_projections_within_half_window():
    projections = np.random.default_rng(0).standard_normal((9, 50))
    counts = count_collisions(
        *compute_projection_windows(projections, 0.4), slice(5, 20), slice(0, 50)
    )
    distances = np.abs(projections[:, 5:20, None] - projections[:, None, :])
    assert np.array_equal(counts, (distances <= 0.4).sum(axis=0))


def test_calibration_scales_cells_and_layouts_with_table_size():
    small, large = (
        calibrate_search(num_vectors, 0.9, 0.995, 40, 1024)
        for num_vectors in (1000, 10**6)
    )
    assert (small.cell_bits, small.layouts, large.cell_bits, large.layouts) == (
        0,
        1,
        10,
        23,
    )
    assert small.collisions == large.collisions == 33


def test_meets_recall_near_threshold_without_false_positives(spark):
    rng = np.random.default_rng(1)
    anchors = units(rng.standard_normal((1500, 64)))
    neighbors = [
        make_vectors_at_cosine(rng, anchors[:1000], 0.9001),
        make_vectors_at_cosine(rng, anchors[1000:], 0.8999),
    ]
    rows = enumerate(np.vstack([anchors, *neighbors]).tolist())
    result = cluster_embeddings(
        create_dataframe(spark, VECTOR_SCHEMA, rows), cell_size=100
    )
    link_counts = dict(result.select("vec_id", "n_links").collect())
    assert sum(link_counts[n] == 1 for n in range(1000)) >= 985
    assert max(link_counts.values()) == 1 and not any(
        link_counts[n] for n in range(1000, 1500)
    )


def test_skewed_clusters_match_brute_force(cluster_spark):
    rng = np.random.default_rng(2)
    tight_center, loose_center, duplicate = units(rng.standard_normal((3, 1, 24)))
    vectors = np.vstack(
        [
            make_vectors_at_cosine(rng, tight_center.repeat(200, axis=0), 0.995),
            make_vectors_at_cosine(rng, tight_center.repeat(30, axis=0), 0.91),
            make_vectors_at_cosine(rng, loose_center.repeat(150, axis=0), 0.95),
            duplicate.repeat(70, axis=0),
            3 * make_vectors_at_cosine(rng, duplicate, 0.95),
            rng.standard_normal((100, 24)),
        ]
    )
    embeddings = create_dataframe(
        cluster_spark, VECTOR_SCHEMA, enumerate(vectors.tolist())
    )
    result = cluster_embeddings(embeddings, recall=1 - 1e-7, cell_size=24)
    assert_same_rows(collect_rows(result), brute_force_deduplicate(vectors))


def test_sample_matches_brute_force(spark):
    rows = sorted(load_sample_rows("embeddings", "vec_id", "embedding"))
    vectors = np.array([vector for _, vector in rows])
    result = run_embedding_groups(spark, get_sample_data_path("sf0.001"))
    assert_same_rows(collect_rows(result), brute_force_deduplicate(vectors))


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [1.0, inf]] * 2
    rows = [
        (20, [1e300, 0.0]),
        (21, [1e-300, 0.0]),
        (21, [1e-300, 0.0]),
        (None, [2.0, 0.1]),
    ]
    rows += [(22, [1.0, 0.0, 0.0]), (None, [0.0, -1.0]), *enumerate(invalid_vectors)]
    expected = [
        (20, 3, 20, True),
        (21, 3, 20, False),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    expected += [
        (22, 0, 22, True),
        (None, 0, None, True),
        *((n, 0, n, True) for n in range(12)),
    ]
    assert_same_rows(
        collect_rows(cluster_embeddings(create_dataframe(spark, VECTOR_SCHEMA, rows))),
        expected,
    )


def test_empty_input_returns_no_clusters(spark):
    assert (
        cluster_embeddings(create_dataframe(spark, VECTOR_SCHEMA, [])).collect() == []
    )
