"""Tests for refreshes and backfills: incremental runs, idempotency and failure recovery."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import collect_set

from sportello.clock import EXTRACT_DATE
from sportello.definitions import load_sql_definitions
from sportello.jobs import discover_jobs
from sportello.marts.customers import customer_transaction_kpis
from sportello.operators.owners import filter_accounts_with_owner
from sportello.plans import backfill, customer_refresh, monthly_refresh, roll_forward
from sportello.plans.rebuild import (
    CUSTOMER_MART,
    Settings,
    rebuild,
    run_customer_360_rebuild,
)
from sportello.sources.customer_table import CustomerTable
from sportello.sources.raw import RawLayer
from sportello.sources.schemas import CUSTOMERS_SCHEMA
from tests.awkward_bank import generate_edge_case_tables
from tests.support import (
    create_arrow_table,
    assert_matches_definition,
    assert_same_rows,
    append_raw_files,
    run_query,
    collect_rows,
    get_sample_data_path,
    stopped_at_commit,
    write_bank,
)

FULL_REFRESH_QUERIES = {
    "customer_360_incremental_refresh": "{customer_360_incremental_refresh}",
    "monthly_flows_incremental_refresh": """
        SELECT * EXCLUDE (num_nuovi) FROM ({monthly_flows_incremental_refresh})
    """,
    "customer_window_roll_forward": """
        SELECT cliente_id, num_movimenti_12m, tot_entrate_12m, tot_uscite_12m, data_ultimo_movimento
        FROM ({customer_transaction_kpis}) WHERE cliente_id IS NOT NULL
    """,
}


def create_small_bank(spark, folder, *payments: tuple[int, str, str]) -> RawLayer:
    """Create two single-account customers. Payments are (account ID, date, recorded date)."""
    source = write_bank(
        folder,
        clienti=[{"cliente_id": customer_id} for customer_id in (1, 2)],
        conti=[
            {"conto_id": customer_id, "cliente_id": customer_id}
            for customer_id in (1, 2)
        ],
        movimenti=[
            dict(
                conto_id=account_id,
                data_operazione=day,
                registrato_il=recorded_at,
                stato="COMPLETATO",
            )
            for account_id, day, recorded_at in payments
        ],
    )
    return RawLayer(spark, source)


def test_monthly_refresh_rewrites_only_affected_partitions(spark, warehouse, tmp_path):
    raw = create_small_bank(
        spark,
        tmp_path,
        (1, "2024-01-10", "2024-01-10"),
        (1, "2024-02-10", "2024-02-10"),
        (1, "2024-02-20", "2024-08-01"),
    )
    monthly_refresh.refresh_monthly_flows(raw, warehouse, until=datetime(2024, 3, 1))
    january_paths = warehouse.paths(monthly_refresh.MONTHLY_FLOWS, [202401])
    monthly_refresh.refresh_monthly_flows(raw, warehouse)

    assert warehouse.paths(monthly_refresh.MONTHLY_FLOWS, [202401]) == january_paths
    february = warehouse.read(monthly_refresh.MONTHLY_FLOWS, [202402]).first()
    assert (
        february.num_movimenti,
        february.num_clienti_attivi,
        february.num_nuovi,
    ) == (2, 1, 1)


def test_monthly_refresh_recovers_from_failure_between_table_commits(
    spark, awkward, warehouse
):
    raw = RawLayer(spark, awkward)
    monthly_refresh.refresh_monthly_flows(raw, warehouse, until=datetime(2024, 7, 15))
    with stopped_at_commit(monthly_refresh.MONTHLY_FLOWS):
        monthly_refresh.refresh_monthly_flows(
            raw, warehouse, until=datetime(2024, 8, 24)
        )
    for _ in range(2):
        monthly_refresh.refresh_monthly_flows(raw, warehouse)
        flows_df = warehouse.read(monthly_refresh.MONTHLY_FLOWS)
        assert_matches_definition(
            flows_df, "monthly_flows_incremental_refresh", awkward
        )


def test_incremental_roll_forward_matches_full_refresh(spark, awkward, warehouse):
    raw = RawLayer(spark, awkward)
    window_table = CustomerTable(warehouse, roll_forward.WINDOW_TABLE)
    roll_forward.build_window(raw, warehouse, date(2023, 1, 31), datetime(2023, 2, 1))
    first_changes_df = roll_forward.roll_forward(
        raw, warehouse, date(2024, 2, 29), datetime(2024, 3, 1)
    )
    assert {row.azione for row in first_changes_df.collect()} == {
        "INSERT",
        "UPDATE",
        "DELETE",
    }
    with stopped_at_commit(roll_forward.WINDOW_TABLE):
        roll_forward.roll_forward(raw, warehouse, EXTRACT_DATE)
    changes_df = roll_forward.roll_forward(raw, warehouse, EXTRACT_DATE)

    full_refresh_df = customer_transaction_kpis(
        raw.transactions, filter_accounts_with_owner(raw.accounts), EXTRACT_DATE
    )
    expected = collect_rows(full_refresh_df.select(window_table.read().columns))
    assert_same_rows(collect_rows(window_table.read()), expected)
    roll_forward.apply_changes(window_table, changes_df, {})
    assert_same_rows(collect_rows(window_table.read()), expected)
    rerun_changes_df = roll_forward.roll_forward(raw, warehouse, EXTRACT_DATE)
    assert_same_rows(collect_rows(rerun_changes_df), collect_rows(changes_df))
    with pytest.raises(ValueError, match="cannot roll back"):
        roll_forward.roll_forward(raw, warehouse, date(2024, 1, 1))


def test_refresh_after_rebuild_matches_full_rebuild(
    spark, awkward, warehouse, tmp_path
):
    tables = generate_edge_case_tables()
    incremental_tables = (
        "clienti",
        "conti",
        "movimenti",
        "reclami",
        "clienti_variazioni",
    )
    source = append_raw_files(
        tmp_path, **tables | {table: tables[table][::2] for table in incremental_tables}
    )
    run_customer_360_rebuild(spark, source, warehouse.root, database="refreshed")
    (rebuild_path,) = warehouse.paths(CUSTOMER_MART)

    raw = RawLayer(
        spark,
        append_raw_files(
            tmp_path, **{table: tables[table][1::2] for table in incremental_tables}
        ),
    )
    with stopped_at_commit(CUSTOMER_MART):
        customer_refresh.refresh_customer_360(raw, warehouse)
    customer_refresh.run_customer_360_incremental_refresh(spark, source, warehouse.root)
    paths = warehouse.paths(CUSTOMER_MART)
    customer_refresh.refresh_customer_360(raw, warehouse)
    assert warehouse.paths(CUSTOMER_MART) == paths and rebuild_path in paths

    merged_rows = run_query(awkward, load_sql_definitions()["customer_change_merge"])
    customers = [dict(zip(CUSTOMERS_SCHEMA, row)) for row in merged_rows]
    current_source = write_bank(
        tmp_path / "current", **{**tables, "clienti": customers}
    )
    for table, definition in [
        (CUSTOMER_MART, "customer_360_rebuild"),
        ("stg_cliente_movimenti", "customer_transaction_kpis"),
    ]:
        assert_matches_definition(
            spark.table(f"refreshed.{table}"), definition, current_source
        )


def test_customer_refresh_skips_unchanged_customers(spark, warehouse, tmp_path):
    old_payment = (1, "2024-05-01", "2024-05-01")
    new_payment = (2, "2024-08-29", "2024-08-29")
    raw = create_small_bank(spark, tmp_path, old_payment, new_payment)
    rebuild(
        raw,
        warehouse,
        Settings(EXTRACT_DATE),
        [CUSTOMER_MART],
        until=datetime(2024, 8, 1),
    )
    loaded_at_before = dict(
        warehouse.read(CUSTOMER_MART).select("cliente_id", "etl_loaded_at").collect()
    )
    customer_refresh.refresh_customer_360(raw, warehouse)
    loaded_at_after = dict(
        warehouse.read(CUSTOMER_MART).select("cliente_id", "etl_loaded_at").collect()
    )
    assert (
        loaded_at_after[1] == loaded_at_before[1]
        and loaded_at_after[2] > loaded_at_before[2]
    )


@pytest.mark.parametrize("name", FULL_REFRESH_QUERIES)
def test_refresh_handles_late_rows_and_overwritten_files(
    spark, warehouse, tmp_path, name
):
    def read_sample(table: str) -> list[dict]:
        return pq.read_table(
            f"{get_sample_data_path('sf0.001')}/{table}.parquet"
        ).to_pylist()

    def run_and_compare() -> None:
        result_df = discover_jobs()[name](spark, str(tmp_path), warehouse.root)
        actual_df = (
            warehouse.read(roll_forward.WINDOW_TABLE) if "window" in name else result_df
        )
        full_refresh_sql = FULL_REFRESH_QUERIES[name].format(**load_sql_definitions())
        assert_same_rows(
            collect_rows(actual_df.drop("num_nuovi")),
            run_query(str(tmp_path), full_refresh_sql),
        )

    # The first file ends well before every job's initial load cutoff. The second contains rows
    # with tied timestamps, late-arriving rows with much older timestamps, and the remaining rows.
    rows = read_sample("movimenti")
    other_tables = ("clienti", "conti", "reclami", "pacchetti")
    append_raw_files(
        tmp_path,
        movimenti=rows[:5000:2],
        **{table: read_sample(table) for table in other_tables},
    )
    run_and_compare()
    append_raw_files(tmp_path, movimenti=rows[1:5000:2] + rows[4990:])
    run_and_compare()
    # An overwritten file, here with fewer rows, must not be treated as an append.
    pq.write_table(
        create_arrow_table("movimenti", rows[6000:]),
        tmp_path / "movimenti.parquet/1.parquet",
    )
    run_and_compare()


def test_backfill_fills_missing_snapshots_and_recomputes_on_request(
    spark, awkward, warehouse
):
    raw = RawLayer(spark, awkward)
    january = date(2024, 1, 31)
    february = date(2024, 2, 29)
    with stopped_at_commit(backfill.SNAPSHOTS_TABLE, after=1):
        backfill.backfill_engagement(
            raw, warehouse, [january, february], months_per_pass=1
        )
    snapshot_dates = (
        warehouse.read(backfill.SNAPSHOTS_TABLE)
        .agg(collect_set("data_snapshot"))
        .first()[0]
    )
    assert snapshot_dates == [january]
    january_paths = warehouse.paths(backfill.SNAPSHOTS_TABLE)

    backfill.run_engagement_month_end_backfill(spark, awkward, warehouse.root)
    assert backfill.backfill_engagement(raw, warehouse, [february]) == []
    assert backfill.backfill_engagement(raw, warehouse, [february], redo=True) == [
        february
    ]
    assert warehouse.paths(backfill.SNAPSHOTS_TABLE, [202401]) == january_paths
    snapshots_df = warehouse.read(backfill.SNAPSHOTS_TABLE)
    assert_matches_definition(snapshots_df, "engagement_month_end_backfill", awkward)
