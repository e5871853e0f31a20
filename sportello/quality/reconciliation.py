"""Reconcile the marts with the raw transactions and account for excluded rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, month, when

from sportello.functions import predicates as P
from sportello.functions.aggregates import coalesce_zero, sum_amount, sum_amount_or_zero
from sportello.operators.frames import union_by_name
from sportello.operators.joins import lookup_join, with_size_stats
from sportello.operators.owners import filter_by_customers
from sportello.plans.rebuild import FLOW_MART, run_monthly_segment_flows_rebuild
from sportello.sources.raw import RawLayer
from sportello.sources.warehouse import Warehouse

ORPHANS = "qa_movimenti_orfani"
RECONCILIATION = "qa_quadratura"


class UnbalancedError(RuntimeError):
    """Raised when the monthly mart does not reconcile with the raw transactions."""


def find_orphan_transactions(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return transactions that cannot be joined to a customer, each with a reason code.

    Invalid references are first identified among the distinct account IDs. There are normally few,
    so joining them back does not shuffle the transactions.
    """
    referenced_ids = transactions.select("conto_id").dropna().distinct()
    unknown_accounts = referenced_ids.join(accounts, "conto_id", "left_anti")
    orphan_accounts = lookup_join(
        accounts, customers.select("cliente_id"), ["cliente_id"], "left_anti"
    )
    owner_reason = when(isnull("cliente_id"), "NO_OWNER").otherwise("UNKNOWN_OWNER")
    invalid_accounts = union_by_name(
        [
            unknown_accounts.withColumn("motivo", lit("UNKNOWN_ACCOUNT")),
            orphan_accounts.select(
                "conto_id", "cliente_id", owner_reason.alias("motivo")
            ),
        ]
    )
    reason = when(isnull("conto_id"), "NO_ACCOUNT_ID").otherwise(col("motivo"))
    return (
        lookup_join(
            transactions, with_size_stats(invalid_accounts), ["conto_id"], "left"
        )
        .filter(reason.isNotNull())
        .select(
            "movimento_id",
            "conto_id",
            "cliente_id",
            "data_operazione",
            "importo",
            "stato",
            "registrato_il",
            reason.alias("motivo"),
        )
    )


def flow_reconciliation(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame, mart: DataFrame
) -> DataFrame:
    """Reconcile raw counts and amounts with non-completed, orphan and mart totals by month number."""
    account_totals = transactions.groupBy(
        "conto_id",
        month("data_operazione").cast("long").alias("mese"),
        P.is_completed().eqNullSafe(True).alias("completed"),
    ).agg(count("*").alias("rows"), sum_amount("importo").alias("amount"))
    valid_accounts = filter_by_customers(accounts, customers).select(
        "conto_id", lit(True).alias("reachable")
    )
    raw_totals = account_totals.join(valid_accounts, "conto_id", "left").withColumn(
        "raw", lit(True)
    )
    month_is_date = dict(mart.dtypes)["mese"] == "date"
    mart_totals = mart.select(
        month("mese").alias("mese") if month_is_date else "mese",
        col("num_movimenti").alias("rows"),
        col("flusso_netto").alias("amount"),
        lit(False).alias("raw"),
    )
    categories = {
        "grezzi": col("raw"),
        "non_completati": ~col("completed"),
        "orfani": col("completed") & isnull("reachable"),
        "mart": ~col("raw"),
    }
    agg_exprs = []
    for category, condition in categories.items():
        agg_exprs.append(
            coalesce_zero(F.sum(when(condition, col("rows")))).alias(f"num_{category}")
        )
        agg_exprs.append(
            sum_amount_or_zero(when(condition, col("amount"))).alias(f"tot_{category}")
        )
    monthly_totals = (
        union_by_name([raw_totals, mart_totals]).groupBy("mese").agg(*agg_exprs)
    )
    return monthly_totals.withColumn(
        "quadra", _is_balanced("num") & _is_balanced("tot")
    )


def _is_balanced(prefix: str) -> Column:
    subtotals = [
        col(f"{prefix}_{category}") for category in ("non_completati", "orfani", "mart")
    ]
    return col(f"{prefix}_grezzi") == sum(subtotals)


def require_balance(reconciliation: DataFrame) -> None:
    """Raise if any month does not balance. Collecting is safe, as there are at most 13 rows."""
    if unbalanced := reconciliation.filter(~col("quadra")).orderBy("mese").collect():
        raise UnbalancedError(
            f"months that do not balance: {[row.mese for row in unbalanced]}"
        )


def run_orphan_transaction_quarantine(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Quarantine transactions that the marts drop because they have no matching customer."""
    raw = RawLayer(spark, source)
    orphans = find_orphan_transactions(raw.transactions, raw.accounts, raw.customers)
    return Warehouse(spark, target).replace(ORPHANS, orphans)


def run_flow_reconciliation(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Verify that all raw rows and amounts are in the monthly mart or excluded for a known reason.

    Checks the mart stored in the warehouse, building it first if it does not exist.
    """
    raw = RawLayer(spark, source)
    warehouse = Warehouse(spark, target)
    if not warehouse.exists(FLOW_MART):
        run_monthly_segment_flows_rebuild(spark, source, warehouse.root)
    mart = warehouse.read(FLOW_MART)
    reconciliation = flow_reconciliation(
        raw.transactions, raw.accounts, raw.customers, mart
    )
    # Write before validating so the results of a failed run can be inspected.
    stored = warehouse.replace(RECONCILIATION, reconciliation)
    require_balance(stored)
    return stored
