"""Test the skew-resistant operators against plain joins, windows and brute-force results."""

from math import ceil
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    floor,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from sportello.operators import joins
from sportello.operators.components import connected_components
from sportello.operators.joins import lookup_join
from sportello.operators.ordered import (
    RunningAggregate,
    with_running_aggregates,
    exact_percentiles,
)
from sportello.session import clone_session
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def create_skewed_fact_df(session, tasks: int = 32):
    """Create 30,000 rows: a third are duplicates with key 7 and a sixth have a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 7).when(row_id % 6 != 1, row_id % 1100)
    value = when(row_id % 3 != 0, row_id)
    return (
        session.range(0, 30_000, numPartitions=tasks)
        .select(key, value)
        .toDF("key", "value")
    )


def create_dimension_df(session):
    return session.range(1000).select(col("id").cast("int").alias("key"), -col("id"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(cluster_spark, how):
    fact_df = create_skewed_fact_df(cluster_spark)
    dim_df = create_dimension_df(cluster_spark)
    joined_df = lookup_join(fact_df, dim_df, ["key"], how)
    assert "_salt" in get_physical_plan(
        joined_df
    ) and "Broadcast" not in get_physical_plan(joined_df)
    assert_same_rows(
        collect_rows(joined_df), collect_rows(fact_df.join(dim_df, ["key"], how))
    )


@pytest.mark.parametrize("hot_rows", ["copies in many tasks", "distinct in one task"])
def test_salted_lookup_distributes_hot_keys_across_partitions(cluster_spark, hot_rows):
    spark_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    session = clone_session(cluster_spark, spark_conf)
    fact_df = create_skewed_fact_df(session)
    if hot_rows == "distinct in one task":
        fact_df = create_skewed_fact_df(session, tasks=1).withColumn(
            "value", monotonically_increasing_id()
        )
    joined_df = lookup_join(fact_df, create_dimension_df(session), ["key"], "left")
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 3_000


def test_salted_partitioning_is_deterministic_on_task_retry(cluster_spark):
    session = clone_session(cluster_spark, {"spark.sql.adaptive.enabled": "false"})

    def get_partition_assignments(sort_order) -> list[tuple]:
        fact_df = create_skewed_fact_df(session).sortWithinPartitions(sort_order)
        joined_df = lookup_join(fact_df, create_dimension_df(session), ["key"], "left")
        return collect_rows(joined_df.withColumn("task", spark_partition_id()))

    assert_same_rows(
        get_partition_assignments(asc("value")),
        get_partition_assignments(desc("value")),
    )


def test_lookup_broadcasts_only_within_threshold(spark):
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"})
    large_dim_df = session.range(100_000).toDF("key")
    assert "Broadcast" in get_physical_plan(
        lookup_join(
            create_skewed_fact_df(session), create_dimension_df(session), ["key"]
        )
    )
    assert "Broadcast" not in get_physical_plan(
        lookup_join(create_skewed_fact_df(session), large_dim_df, ["key"], "left")
    )


def test_running_aggregates_match_plain_window(spark):
    rng = Random(1)
    keys = rng.choices(["a", "a", "b", None], k=400)
    values = rng.choices([None, 1, 5], k=400)
    rows = list(zip(keys, range(400), values))
    df = spark.createDataFrame(rows, "key string, at long, value long")
    value = col("value")
    result_df = with_running_aggregates(
        df,
        ["key"],
        "at",
        floor(col("at") / 17),
        earlier=RunningAggregate(F.sum, value),
        later=RunningAggregate(F.min, value + col("at"), after=True),
    )
    window = Window.partitionBy("key").orderBy("at")
    expected_df = df.select(
        "*",
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.min(value + col("at")).over(window.rowsBetween(1, Window.unboundedFollowing)),
    )
    assert_same_rows(collect_rows(result_df), collect_rows(expected_df))


def test_exact_percentiles_match_nearest_rank(spark):
    rng = Random(2)
    groups = {
        None: [int(rng.paretovariate(0.4)) - 1 for _ in range(1000)],
        "single": [3],
        "tied": [5] * 99 + [6],
    }
    df = spark.createDataFrame(
        [(key, value) for key, values in groups.items() for value in values],
        "key string, x long",
    )
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    expected = [
        (
            key,
            len(xs),
            *(sorted(xs)[ceil(len(xs) * p / 100) - 1] for p in percentiles.values()),
        )
        for key, xs in groups.items()
    ]
    assert_same_rows(
        collect_rows(exact_percentiles(df, ["key"], "x", percentiles)), expected
    )


def test_connected_components_handles_chains_stars_and_cycles(spark):
    chain = [(node, node + 1) for node in range(200)]
    star = [(1000, leaf) for leaf in range(1001, 1100)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2002, 2000), (2001, 2001)]
    components_df = connected_components(
        spark.createDataFrame(chain + star + cycle, "a long, b long")
    )
    summary_df = components_df.groupBy("component").agg(
        F.min("node"), F.max("node"), count("*")
    )
    assert sorted(row[1:] for row in summary_df.collect()) == [
        (0, 200, 201),
        (1000, 1099, 100),
        (2000, 2002, 3),
    ]


@pytest.mark.parametrize("listed", [0, 10])
@pytest.mark.parametrize("wanted", [[], [None], [2, 2, 7], [9, None, 1]])
def test_value_filter_returns_same_rows_with_in_list_or_join(
    spark, monkeypatch, listed, wanted
):
    monkeypatch.setattr(joins, "MAX_LISTED_VALUES", listed)
    rows = list(enumerate([1, 2, 2, 5, 7, None]))
    source_df = spark.createDataFrame(rows, "place long, key long")
    matched_df = joins.filter_by_matching_values(
        source_df, spark.createDataFrame(zip(wanted), "key long"), "key"
    )
    assert_same_rows(
        collect_rows(matched_df), [row for row in rows if row[1] in wanted]
    )
