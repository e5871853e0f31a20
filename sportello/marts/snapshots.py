"""Point-in-time snapshots of customer activity and engagement."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, when

from sportello.clock import add_months
from sportello.functions.aggregates import coalesce_zero, sum_amount
from sportello.functions.rules import engagement_status
from sportello.operators.frames import explode_records
from sportello.operators.owners import aggregate_by_customer


def with_trailing_activity(
    customers: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    snapshot_dates: Sequence[date],
) -> DataFrame:
    """Add each customer's trailing 12-month activity per snapshot date; see `get_snapshot_columns`.

    Overlapping windows are aggregated as separate columns in one pass, so no rows are duplicated.
    """
    transaction_date = col("data_operazione")
    sums, maxima = {}, {}
    for as_of in snapshot_dates:
        in_window = transaction_date.between(add_months(as_of, -12), as_of)
        sums[f"rows_{as_of:%Y%m%d}"] = count_if(in_window)
        sums[f"net_{as_of:%Y%m%d}"] = sum_amount(when(in_window, col("importo")))
        maxima[f"latest_{as_of:%Y%m%d}"] = F.max(when(in_window, transaction_date))
    transactions_in_range = transactions.filter(
        transaction_date.between(
            add_months(min(snapshot_dates), -12), max(snapshot_dates)
        )
    )
    return customers.join(
        aggregate_by_customer(transactions_in_range, accounts, sums, maxima),
        "cliente_id",
        "left",
    )


def get_snapshot_columns(as_of: date) -> dict[str, Column]:
    """Return the metric columns for one of the dates passed to `with_trailing_activity`."""
    transaction_count, net_amount, latest_date = (
        col(f"{name}_{as_of:%Y%m%d}") for name in ("rows", "net", "latest")
    )
    return {
        "num_movimenti_12m": coalesce_zero(transaction_count),
        "saldo_netto_12m": net_amount,
        "data_ultimo_movimento": latest_date,
        "engagement_status": engagement_status(latest_date, transaction_count, as_of),
    }


def engagement_snapshots(
    customers: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    snapshot_dates: Sequence[date],
) -> DataFrame:
    """Return one row per snapshot date and customer who had joined by then or has no opening date."""
    snapshots = explode_records(
        {
            "data_snapshot": as_of,
            "cliente_id": col("cliente_id"),
            **get_snapshot_columns(as_of),
        }
        for as_of in snapshot_dates
    )
    return (
        with_trailing_activity(customers, accounts, transactions, snapshot_dates)
        .select(snapshots, "data_apertura")
        .filter(
            isnull("data_apertura") | (col("data_apertura") <= col("data_snapshot"))
        )
        .drop("data_apertura")
    )
