"""Test that each data quality check detects the defects it targets."""

from datetime import date, datetime, timedelta, timezone
from operator import ne

import pytest
from pyspark.sql.functions import col, when

from sportello.clock import EXTRACT_DATE
from sportello.definitions import load_sql_definitions
from sportello.marts.flows import enriched_transactions, monthly_segment_flows
from sportello.plans.rebuild import FLOW_MART, Settings, rebuild
from sportello.quality.audits import run_code_variant_audit
from sportello.quality.comparison import run_customer_360_rule_impact, table_diff
from sportello.quality.deliveries import run_daily_volume_alerts
from sportello.quality.duplicates import run_duplicate_customer_clusters
from sportello.quality.reconciliation import (
    UnbalancedError,
    flow_reconciliation,
    require_balance,
    run_flow_reconciliation,
)
from sportello.sources.raw import RawLayer
from tests.awkward_bank import generate_edge_case_tables
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    run_query,
    collect_rows,
    write_bank,
)


def test_reconciliation_reports_mismatched_months(spark, awkward):
    raw = RawLayer(spark, awkward)
    inputs = raw.transactions, raw.accounts, raw.customers
    mart_df = monthly_segment_flows(
        enriched_transactions(*inputs), datetime.now(timezone.utc)
    )
    inflated_flow = col("flusso_netto") + when(col("mese") == 5, 1).otherwise(0)
    corrupted_df = mart_df.filter(~col("mese").eqNullSafe(3)).withColumn(
        "flusso_netto", inflated_flow
    )
    with pytest.raises(UnbalancedError, match=r"\[3, 5\]"):
        require_balance(flow_reconciliation(*inputs, corrupted_df))


def test_reconciliation_supports_year_month_grain(spark, awkward, warehouse):
    settings = Settings(EXTRACT_DATE, grain="year_month")
    rebuild(RawLayer(spark, awkward), warehouse, settings, [FLOW_MART])
    original_paths = warehouse.paths(FLOW_MART)
    reconciliation_df = run_flow_reconciliation(spark, awkward, warehouse.root)
    assert_matches_definition(reconciliation_df, "flow_reconciliation", awkward)
    assert warehouse.paths(FLOW_MART) == original_paths


def test_duplicate_clusters_link_transitively_and_ignore_placeholders(spark, tmp_path):
    # Synthetic customers and email addresses.
    person = dict(nome="Èva", cognome="Prova", data_nascita="1990-01-01")
    linked_records = [
        dict(cliente_id=3, email="eva@example.com", aum=1),
        dict(cliente_id=2, email=" EVA@example.com", **person),
        dict(cliente_id=1, email="", aum=2, **{**person, "nome": "èva "}),
    ]
    at_limit = [dict(cliente_id=100 + n, email="family@example.com") for n in range(20)]
    over_limit = [dict(cliente_id=200 + n, email="none@example.com") for n in range(21)]
    blank_record = dict(cliente_id=4, email="")
    source = write_bank(
        tmp_path, clienti=[*linked_records, blank_record, *at_limit, *over_limit]
    )

    clusters = {
        row[0]: row[1:]
        for row in run_duplicate_customer_clusters(spark, source).collect()
    }
    assert clusters[1] == clusters[2] == clusters[3] == (1, 3, 3)
    assert clusters[4] == (4, 1, None)
    assert clusters[119] == (100, 20, None)
    assert clusters[220] == (220, 1, None)


def test_table_diff_counts_missing_rows_and_changed_values(spark):
    schema = "id long, same string, changed long"
    old_df = spark.createDataFrame(
        [(1, "a", 1), (2, None, None), (3, "c", 3), (4, "d", 4)], schema
    )
    new_df = spark.createDataFrame(
        [(2, None, 2), (3, "c", 0), (4, "d", 4), (5, "e", 5)], schema
    )
    assert collect_rows(table_diff(old_df, new_df, "id")) == [
        ("id", 5, 2, 1),
        ("same", 3, 0, None),
        ("changed", 3, 2, 2),
    ]


def test_rule_impact_matches_row_by_row_comparison(cluster_spark, awkward, tmp_path):
    tables = generate_edge_case_tables()
    tables["movimenti"] = [
        row for row in tables["movimenti"] if row["stato"] == "COMPLETATO"
    ]
    old_rows, new_rows = (
        sorted(run_query(source, load_sql_definitions()["customer_360_rebuild"]))
        for source in (awkward, write_bank(tmp_path, **tables))
    )
    expected = [
        sum(map(ne, before, after))
        for before, after in zip(zip(*old_rows), zip(*new_rows))
    ]
    impact = run_customer_360_rule_impact(cluster_spark, awkward).collect()
    assert [row.num_diverse for row in impact] == expected and any(expected)


def test_missing_and_duplicate_deliveries_trigger_volume_alerts(spark, tmp_path):
    days = [EXTRACT_DATE - timedelta(days=offset) for offset in range(70)]
    row_counts = dict.fromkeys(days, 40) | {days[0]: 0, days[3]: 90, days[5]: 30}
    rows = [
        dict(canale="POS", registrato_il=day)
        for day in days
        for _ in range(row_counts[day])
    ]
    report_df = run_daily_volume_alerts(spark, write_bank(tmp_path, movimenti=rows))
    alerts_df = report_df.filter("verdetto <> 'OK'").select("giorno", "verdetto")
    assert dict(alerts_df.collect()) == {days[0]: "LOW", days[3]: "HIGH"}


def test_volume_alerts_cover_all_channels_and_baseline_system_by_day_of_month(
    spark, tmp_path
):
    days = [EXTRACT_DATE - timedelta(days=offset) for offset in range(130)]
    phone_gap_date = date(2024, 8, 20)
    payroll_gap_date = date(2024, 8, 27)
    events = [("TELEFONO", day) for day in days if day != phone_gap_date] * 20
    events += [(" telefono", day) for day in days if day != phone_gap_date] * 5
    events += [
        ("SISTEMA", day) for day in days if day.day == 27 and day != payroll_gap_date
    ] * 60
    events += [(None, days[9]), ("", days[9]), ("FAX", days[0])]
    rows = [dict(canale=channel, registrato_il=day) for channel, day in events]
    row_after_cutoff = dict(canale="FAX", registrato_il="2024-08-31")
    source = write_bank(tmp_path, movimenti=[*rows, row_after_cutoff])
    report = collect_rows(run_daily_volume_alerts(spark, source))
    assert sum(row[2] for row in report) == len(rows)
    assert (days[9], None, 2, None, None) in report
    assert_same_rows(
        [row for row in report if row[4] in ("LOW", "HIGH")],
        [
            (phone_gap_date, "TELEFONO", 0, 25.0, "LOW"),
            (payroll_gap_date, "SISTEMA", 0, 60.0, "LOW"),
        ],
    )


def test_code_audit_reports_variants_when_canonical_form_is_absent(spark, tmp_path):
    statuses = ["completato", "completato", "COMPLETATO ", "STORNATO", "Stornato", None]
    source = write_bank(tmp_path, movimenti=[dict(stato=status) for status in statuses])
    expected = [
        ("movimenti", "stato", "completato", 2, "COMPLETATO", 0),
        ("movimenti", "stato", "COMPLETATO ", 1, "COMPLETATO", 0),
        ("movimenti", "stato", "Stornato", 1, "STORNATO", 1),
    ]
    assert_same_rows(collect_rows(run_code_variant_audit(spark, source)), expected)
