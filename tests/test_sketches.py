"""Test that sketch estimates match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, lit, when

from sportello.clock import EXTRACT_DATE
from sportello.sketches import reach, volumes
from tests.support import run_query, get_sample_data_path


@pytest.fixture(params=["sample", "awkward"])
def bank(request, spark, cluster_spark, awkward):
    return (
        (spark, get_sample_data_path("sf0.1"))
        if request.param == "sample"
        else (cluster_spark, awkward)
    )


def test_active_customer_estimates_are_within_five_percent(bank):
    exact_counts = run_query(
        bank[1],
        """
        SELECT level, date_trunc(unit, data_operazione)::DATE, segmento,
               count(*), count(DISTINCT cliente_id)
        FROM movimenti m JOIN conti USING (conto_id) JOIN clienti USING (cliente_id),
             (VALUES ('MESE', 'month'), ('TRIMESTRE', 'quarter'), ('ANNO', 'year')) p(level, unit)
        WHERE m.stato = 'COMPLETATO' AND data_operazione IS NOT NULL
        GROUP BY ALL
        """,
    )
    estimates = {
        row[:3]: row[3:] for row in reach.run_approx_active_customers(*bank).collect()
    }
    assert estimates == {
        row[:3]: (row[3], pytest.approx(row[4], rel=0.05)) for row in exact_counts
    }


def test_channel_overlap_error_is_within_five_percent_of_union(bank):
    channel_customers = run_query(
        bank[1],
        """
        SELECT canale, list(DISTINCT cliente_id) FROM movimenti m JOIN conti USING (conto_id)
        WHERE m.stato = 'COMPLETATO' AND data_operazione >= '2023-08-30' AND cliente_id IS NOT NULL
        GROUP BY canale
        """,
    )
    channel_pairs = reach.run_approx_channel_overlap(*bank).collect()
    assert len(channel_pairs) == 10
    for channel_a, channel_b, union_size, intersection_size in channel_pairs:
        a = set(dict(channel_customers)[channel_a])
        b = set(dict(channel_customers)[channel_b])
        assert (union_size, intersection_size) == pytest.approx(
            (len(a | b), len(a & b)), abs=0.05 * len(a | b)
        )


def test_channel_overlap_is_accurate_beyond_sketch_capacity(spark):
    accounts_df = spark.range(150_000).selectExpr("id AS conto_id", "id AS cliente_id")
    app_df = spark.range(100_000).selectExpr("id AS conto_id", "'APP' AS canale")
    atm_df = spark.range(50_000, 150_000).selectExpr(
        "id AS conto_id", "'ATM' AS canale"
    )
    transactions_df = app_df.union(atm_df).withColumns(
        {"stato": lit("COMPLETATO"), "data_operazione": lit(EXTRACT_DATE)}
    )
    channel_pairs = reach.approx_channel_overlap(
        transactions_df, accounts_df, EXTRACT_DATE
    ).collect()
    estimates = {row[:2]: row[2:] for row in channel_pairs}
    assert estimates["APP", "ATM"] == pytest.approx((150_000, 50_000), rel=0.05)
    assert estimates["POS", "WEB"] == (0, 0)


def test_debit_quantiles_are_observed_values_within_rank_error(bank):
    groups = run_query(
        bank[1],
        """
        SELECT date_trunc('month', data_operazione)::DATE, canale, list_sort(list(-importo))
        FROM movimenti WHERE stato = 'COMPLETATO' AND importo < 0 AND data_operazione IS NOT NULL
        GROUP BY ALL
        """,
    )
    estimates = {
        row[:2]: row for row in volumes.run_approx_debit_quantiles(*bank).collect()
    }
    assert len(estimates) == len(groups)
    for month, channel, debits in groups:
        row, n = estimates[month, channel], len(debits)
        assert row.num_spese == n and row.p50 <= row.p90 <= row.p99
        for name, quantile in volumes.QUANTILES.items():
            lower_rank = bisect_left(debits, row[name])
            upper_rank = bisect_right(debits, row[name])
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (quantile + 0.005) * n + 1
                and upper_rank >= (quantile - 0.005) * n - 1
            )


def test_heavy_hitters_include_all_frequent_accounts_and_exclude_infrequent(bank):
    exact_counts = run_query(
        bank[1],
        """
        SELECT canale, conto_id, count(*), sum(count(*)) OVER (PARTITION BY canale) FROM movimenti
        WHERE conto_id IS NOT NULL AND canale IN ('APP', 'WEB', 'POS', 'ATM', 'FILIALE')
        GROUP BY canale, conto_id
        """,
    )
    heavy_hitters = {
        row[:2]: row[2:] for row in volumes.run_approx_heavy_accounts(*bank).collect()
    }
    assert heavy_hitters.keys() <= {row[:2] for row in exact_counts}
    for channel, account_id, row_count, total in exact_counts:
        if (channel, account_id) in heavy_hitters:
            assert row_count >= total / 2000
            assert heavy_hitters[channel, account_id] == (
                total,
                pytest.approx(row_count, abs=total / 2000),
            )
        else:
            assert row_count < total / 1000


def test_heavy_hitters_are_accurate_beyond_sketch_capacity(spark):
    row_id = col("id")
    account_id = (
        when(row_id % 1000 == 1, -1).when(row_id % 2500 == 2, -2).otherwise(row_id)
    )
    transactions_df = (
        spark.range(1_000_000).select(account_id, lit("POS")).toDF("conto_id", "canale")
    )
    (heavy_hitter,) = volumes.approx_heavy_accounts(transactions_df).collect()
    assert heavy_hitter == ("POS", -1, 1_000_000, pytest.approx(1000, abs=250))
