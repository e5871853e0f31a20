"""Test rerunning, interrupting and resuming the full rebuild."""

from datetime import date

import pytest

from sportello.clock import EXTRACT_DATE
from sportello.marts.reports import run_top_customers_by_aum
from sportello.plans.rebuild import (
    CUSTOMER_MART,
    PACKAGE_MART,
    Settings,
    rebuild,
    run_customer_layer_row_counts,
    run_package_performance_rebuild,
)
from sportello.sources.raw import RawLayer
from tests.support import assert_same_rows, collect_rows, stopped_at_commit

SETTINGS = Settings(EXTRACT_DATE)


def test_rerun_produces_same_rows_with_later_load_timestamp(spark, awkward, warehouse):
    first_run_df = run_package_performance_rebuild(spark, awkward, warehouse.root)
    second_run_df = run_package_performance_rebuild(spark, awkward, warehouse.root)
    assert_same_rows(collect_rows(second_run_df), collect_rows(first_run_df))
    assert second_run_df.first().etl_loaded_at > first_run_df.first().etl_loaded_at


def test_mart_is_not_built_until_staging_tables_are_committed(
    spark, awkward, warehouse
):
    raw = RawLayer(spark, awkward)
    with stopped_at_commit("stg_pacchetto_reclami"):
        rebuild(raw, warehouse, SETTINGS, [PACKAGE_MART], "nightly")
    assert warehouse.exists("stg_pacchetto_clienti") and not warehouse.exists(
        PACKAGE_MART
    )


def test_resuming_with_different_date_is_rejected(spark, awkward, warehouse):
    raw = RawLayer(spark, awkward)
    rebuild(raw, warehouse, SETTINGS, ["stg_cliente_conti"], "nightly")
    with pytest.raises(ValueError, match="was started with other settings.*2024-08-30"):
        rebuild(raw, warehouse, Settings(date(2024, 8, 31)), run_id="nightly")
