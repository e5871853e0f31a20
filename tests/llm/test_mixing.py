from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from sportello.llm.mixing import (
    flight_phase,
    landing_phase,
    mix_sources,
    plan_mix,
    assign_cyclic_weights,
    run_source_mix,
)
from tests.llm.corpus import documents, make_edge_case_rows, load_sample_rows
from tests.support import collect_rows, get_sample_data_path


def words(text: str | None) -> int:
    return len((text or "").encode().split())


def compute_redistributed_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        tokens_per_weight = remaining_budget / sum(
            weights[source] for source in sizes.keys() - capped
        )
        targets = {
            source: tokens_per_weight * weights[source] for source in sizes
        } | capped
        newly_capped = {
            source: 2 * size
            for source, size in sizes.items()
            if targets[source] > 2 * size
        }
        if not newly_capped:
            return targets
        capped |= newly_capped


@pytest.mark.parametrize(
    "sizes", [[900, 40, 30, 22, 9, 5, 1, 0], [7] * 8, [50] + [3] * 7]
)
def test_flight_phase_preserves_totals_and_inclusion_probabilities(sizes):
    sizes, probabilities = np.array(sizes, float), np.linspace(0.15, 0.85, 8)
    samples = np.array(
        [
            flight_phase(probabilities, sizes, np.random.default_rng(seed))
            for seed in range(1500)
        ]
    )
    assert np.count_nonzero(samples % 1, axis=1).max() <= 2
    assert samples @ sizes == pytest.approx(probabilities @ sizes)
    assert samples.sum(axis=1) == pytest.approx(probabilities.sum())
    assert samples.mean(axis=0) == pytest.approx(probabilities, abs=0.045)


def test_landing_phase_minimizes_token_count_error():
    assert landing_phase(np.array([1, 0.4, 0.3]), np.array([99.0, 10, 6])).tolist() == [
        1,
        0,
        1,
    ]


def test_sample_data_mix_meets_redistributed_targets(spark):
    rows = load_sample_rows("documents", "doc_id", "text", "source", scale="sf0.01")
    result = {
        row.doc_id: row
        for row in run_source_mix(spark, get_sample_data_path("sf0.01")).collect()
    }
    sizes, sampled_tokens = Counter(), Counter()
    for doc_id, text, source in rows:
        sizes[source] += words(text)
        sampled_tokens[source] += result[doc_id].taken
    targets = compute_redistributed_targets(sizes)
    assert len(result) == len(rows)
    for doc_id, text, source in rows:
        assert result[doc_id][1:4] == (
            words(text),
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert result[doc_id].taken in (0, words(text), 2 * words(text))
    assert sampled_tokens == pytest.approx(targets, rel=0.02)


def test_skewed_source_plan_is_balanced_across_blocks_and_deterministic(cluster_spark):
    rng = Random(1)
    sources = ["hot"] * 500 + ["Zed"] * 40 + [None] * 60 + ["é"] * 80
    rows = [
        (n, "w " * int(rng.lognormvariate(3, 1)), None, s)
        for n, s in enumerate(sources)
    ]
    corpus = documents(cluster_spark, [*rows, (1000, None, None, "void")])
    weights = assign_cyclic_weights(corpus)
    assert dict(weights.collect()) == {"Zed": 5, "hot": 2, "void": 1, "é": 5, None: 2}
    plan = plan_mix(corpus, weights, block_documents=24).collect()
    hot_key_rows = [row for row in plan if row.doc_id < 500]
    sampling_rate = hot_key_rows[0].target / hot_key_rows[0].source_size
    assert sum(row.copies * row.size for row in hot_key_rows) == pytest.approx(
        hot_key_rows[0].target, abs=25
    )
    assert sum(row.copies for row in hot_key_rows) == pytest.approx(
        500 * sampling_rate, abs=2
    )
    assert {row.copies for row in hot_key_rows} == {1, 2}
    assert set(
        plan_mix(corpus.repartition(3), weights, block_documents=24).collect()
    ) == set(plan)


def test_mix_upsamples_whole_rows_including_edge_cases(spark):
    corpus = documents(
        spark,
        [*make_edge_case_rows(0), (500, "w " * 200_000), (501, "left out", None, "s")],
    )
    weights = spark.createDataFrame([(None, 1.0)], "source string, weight double")
    mixed_df = mix_sources(corpus, weights, budget=3)
    assert mixed_df.columns == corpus.columns
    expected = defaultdict(int)
    for row in collect_rows(corpus.filter("source is null")):
        expected[row] += 2
    assert Counter(collect_rows(mixed_df)) == expected


def test_heavily_duplicated_row_is_upsampled_across_partitions(spark, tmp_path):
    corpus = documents(spark, [(7, "one two")] * 40_000 + [(8, "three four")] * 2)
    mixed_df = mix_sources(corpus, assign_cyclic_weights(corpus))
    partition_counts = (
        mixed_df.groupBy("doc_id", spark_partition_id()).count().collect()
    )
    hot_key_counts = [
        row_count for doc_id, _, row_count in partition_counts if doc_id == 7
    ]
    assert sum(hot_key_counts) == 60_000 and max(hot_key_counts) < 30_000
    assert [row_count for doc_id, _, row_count in partition_counts if doc_id == 8] == [
        3
    ]

    corpus.write.parquet(str(tmp_path / "documents.parquet"))
    report_df = run_source_mix(spark, str(tmp_path)).groupBy("doc_id", "taken").count()
    assert sorted(collect_rows(report_df)) == [
        (7, 2, 20_000),
        (7, 4, 20_000),
        (8, 2, 1),
        (8, 4, 1),
    ]


def test_mix_handles_empty_input(spark):
    corpus = documents(spark, [])
    assert mix_sources(corpus, assign_cyclic_weights(corpus)).collect() == []
