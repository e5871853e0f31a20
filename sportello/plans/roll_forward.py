"""Incrementally update trailing 12-month customer measures without rescanning the full year."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, lit, struct, when

from sportello.clock import EXTRACT_DATE, add_months, start_of_next_day
from sportello.functions.aggregates import coalesce_zero, sum_if
from sportello.functions.dates import in_trailing_months
from sportello.functions.rules import first_match
from sportello.operators.owners import aggregate_by_customer, filter_accounts_with_owner
from sportello.sources.arrivals import Arrivals
from sportello.sources.customer_table import CustomerTable
from sportello.sources.raw import RawLayer
from sportello.sources.warehouse import Warehouse

WINDOW_TABLE = "stg_cliente_finestra_12m"
WINDOW_CHANGES_TABLE = "stg_cliente_finestra_12m_variazioni"

ADDITIVE_MEASURES = ("num_movimenti_12m", "tot_entrate_12m", "tot_uscite_12m")
LAST_TRANSACTION_DATE_COLUMN = "data_ultimo_movimento"


def build_window(
    raw: RawLayer, warehouse: Warehouse, as_of: date, until: datetime
) -> None:
    """Compute and write the measures for `as_of` from transactions recorded before `until`."""
    transactions = Arrivals.now(raw, "movimenti", until)
    accounts = Arrivals.now(raw, "conti")
    measures = _compute_customer_deltas(
        _transactions_entering_window(transactions.rows(), as_of), accounts.rows()
    )
    warehouse.replace(
        WINDOW_TABLE,
        measures,
        notes=_position(warehouse, as_of, transactions, accounts),
    )


def roll_forward(
    raw: RawLayer, warehouse: Warehouse, as_of: date, until: datetime | None = None
) -> DataFrame:
    """Advance the stored measures to `as_of` and return the published change records.

    Only transactions that arrived or expired since the last run are aggregated. Falls back to a
    full recompute if the accounts changed or a transaction file was modified or deleted.
    """
    window_table = CustomerTable(warehouse, WINDOW_TABLE)
    metadata = window_table.notes()
    previous_as_of = date.fromisoformat(metadata["as_of"])
    if as_of < previous_as_of:
        raise ValueError(
            f"the window stands at {previous_as_of} and cannot roll back to {as_of}"
        )
    processed = Arrivals.load(raw, "movimenti", warehouse, metadata.get("read"))
    current = Arrivals.now(raw, "movimenti", until)
    accounts = Arrivals.now(raw, "conti")
    checkpoint = _position(warehouse, as_of, current, accounts)
    if metadata == checkpoint == warehouse.notes(WINDOW_CHANGES_TABLE):
        return warehouse.read(WINDOW_CHANGES_TABLE)

    if (
        current.extends(processed)
        and metadata.get("accounts") == checkpoint["accounts"]
    ):
        in_window = in_trailing_months("data_operazione", as_of)
        expired = (
            _transactions_entering_window(processed.rows(), previous_as_of)
            .filter(~in_window)
            .withColumn("sign", lit(-1))
        )
        signed_transactions = _transactions_entering_window(
            current.since(processed), as_of
        ).unionByName(expired)
        comparison = _apply_deltas(
            window_table.read(),
            _compute_customer_deltas(signed_transactions, accounts.rows()),
        )
    else:
        recomputed = _pack_measures(
            _compute_customer_deltas(
                _transactions_entering_window(current.rows(), as_of), accounts.rows()
            ),
            "new",
        )
        comparison = recomputed.join(
            _pack_measures(window_table.read(), "old"), "cliente_id", "full"
        )
    changes = warehouse.replace(
        WINDOW_CHANGES_TABLE, _build_change_records(comparison), notes=checkpoint
    )
    apply_changes(window_table, changes, checkpoint)
    return changes


def _position(
    warehouse: Warehouse, as_of: date, transactions: Arrivals, accounts: Arrivals
) -> dict[str, str]:
    snapshot_ids = {
        "read": transactions.save(warehouse),
        "accounts": accounts.save(warehouse),
    }
    return {"as_of": str(as_of), **snapshot_ids}


def _transactions_entering_window(transactions: DataFrame, as_of: date) -> DataFrame:
    recent = transactions.filter(in_trailing_months("data_operazione", as_of))
    return recent.withColumn("sign", lit(1))


def apply_changes(
    window_table: CustomerTable, changes: DataFrame, checkpoint: dict[str, str]
) -> None:
    """Merge published change records. Idempotent because they hold new values, not deltas."""
    upserts = changes.filter(col("azione") != "DELETE").drop("azione")
    window_table.merge(changes.select("cliente_id"), upserts, checkpoint)


def _compute_customer_deltas(
    signed_transactions: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Compute per-customer deltas from rows entering (``sign`` 1) or leaving (-1) the window."""
    amount, sign = col("importo"), col("sign")
    signed_amount = when(sign > 0, amount).otherwise(-amount)
    return aggregate_by_customer(
        signed_transactions,
        filter_accounts_with_owner(accounts),
        sums={
            "num_movimenti_12m": F.sum(sign),
            "tot_entrate_12m": sum_if(amount > 0, signed_amount),
            "tot_uscite_12m": sum_if(amount < 0, signed_amount),
        },
        maxima={
            LAST_TRANSACTION_DATE_COLUMN: F.max(when(sign > 0, col("data_operazione")))
        },
    )


def _pack_measures(measures: DataFrame, alias: str) -> DataFrame:
    return measures.select(
        "cliente_id",
        struct(*ADDITIVE_MEASURES, LAST_TRANSACTION_DATE_COLUMN).alias(alias),
    )


def _apply_deltas(stored: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return the ``old`` and ``new`` measures for each customer in `deltas`."""
    dtypes = dict(stored.dtypes)
    sums = [
        (coalesce_zero(f"old.{name}") + col(name)).cast(dtypes[name]).alias(name)
        for name in ADDITIVE_MEASURES
    ]
    # The oldest rows expire first, so the stored last date stays valid while any old row remains.
    last_date = greatest(
        f"old.{LAST_TRANSACTION_DATE_COLUMN}", LAST_TRANSACTION_DATE_COLUMN
    ).alias(LAST_TRANSACTION_DATE_COLUMN)
    return (
        deltas.join(_pack_measures(stored, "old"), "cliente_id", "left")
        .withColumn("new", struct(*sums, last_date))
        .withColumn("new", when(col("new.num_movimenti_12m") > 0, col("new")))
    )


def _build_change_records(comparison: DataFrame) -> DataFrame:
    """Diff the ``old`` and ``new`` measures into insert, update and delete records."""
    action = first_match({"INSERT": isnull("old"), "DELETE": isnull("new")}, "UPDATE")
    changed = comparison.filter(~col("new").eqNullSafe(col("old")))
    return changed.select("cliente_id", action.alias("azione"), "new.*")


def run_customer_window_roll_forward(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = EXTRACT_DATE,
) -> DataFrame:
    """Advance the stored 12-month measures and return the customers whose measures changed.

    If the window table does not exist, it is first initialized as of one month earlier.
    """
    raw = RawLayer(spark, source)
    warehouse = Warehouse(spark, target)
    if not warehouse.exists(WINDOW_TABLE):
        previous_as_of = add_months(as_of, -1)
        build_window(raw, warehouse, previous_as_of, start_of_next_day(previous_as_of))
    return roll_forward(raw, warehouse, as_of)
