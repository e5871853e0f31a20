"""Additive cash flow aggregates per period and segment, for incremental refreshes and streaming.

Distinct customer counts are not additive across loads. The ledger therefore stores one entry per
load, period, segment and customer, and only a customer's first entry in each period and segment
counts as an active customer.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, count_if, lit

from sportello.functions.aggregates import (
    sum_inflows,
    alias_columns,
    net_flow,
    sum_outflows,
    merge_partial_sums,
)
from sportello.functions.predicates import is_digital
from sportello.operators.frames import union_by_name
from sportello.operators.joins import semi_join, filter_by_matching_values
from sportello.operators.owners import get_account_owners, with_customer
from sportello.operators.tasks import group_by_high_cardinality


def build_ledger_entries(
    completed_transactions: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    period_col: str,
    ledger: DataFrame | None,
) -> DataFrame:
    """Build entries for new completed transactions, given the existing `ledger` for their periods."""
    group_keys = [period_col, "segmento", "cliente_id"]
    flow_aggs = {
        "tot_entrate": sum_inflows(),
        "tot_uscite": sum_outflows(),
        "flusso_netto": net_flow(),
        "num_digitali": count_if("is_digital"),
    }
    new_transactions = completed_transactions.select(
        "conto_id", "importo", period_col, is_digital().alias("is_digital")
    )
    df = with_customer(new_transactions, accounts, customers, "segmento").withColumn(
        "is_new", lit(True)
    )
    if ledger is not None:
        first_entries = filter_by_matching_values(
            ledger.filter(col("num_clienti_attivi") == 1), new_transactions, period_col
        )
        first_entries = semi_join(
            first_entries,
            get_account_owners(new_transactions, accounts),
            ["cliente_id"],
        )
        # Union in marker rows for customers already counted, to avoid a join after aggregation.
        df = union_by_name(
            [df, first_entries.select(*group_keys, lit(False).alias("is_new"))]
        )
    entries = group_by_high_cardinality(df, *group_keys).agg(
        count_if("is_new").alias("num_movimenti"),
        bool_and("is_new").cast("long").alias("num_clienti_attivi"),
        *alias_columns(flow_aggs),
    )
    return entries.filter(col("num_movimenti") > 0)


def aggregate_segment_totals(
    partial_totals: Iterable[DataFrame], period_col: str
) -> DataFrame:
    """Sum ledger entries, previously computed totals or both by period and segment."""
    group_keys = [period_col, "segmento"]
    df = union_by_name(partial_totals)
    return df.groupBy(*group_keys).agg(
        *merge_partial_sums(df, df.drop("cliente_id", *group_keys).columns)
    )
