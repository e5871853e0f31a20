"""Validate keys, referential integrity, dates, amount signs and codes before a rebuild."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull, lit

from sportello import codes
from sportello.clock import EXTRACT_DATE
from sportello.functions import predicates as P
from sportello.functions.aggregates import alias_columns
from sportello.operators.frames import explode_records, union_by_name
from sportello.operators.joins import lookup_join
from sportello.session import execute_in_parallel
from sportello.sources.raw import RawLayer
from sportello.sources.schemas import EXTRACT_TABLES
from sportello.sources.warehouse import Warehouse

QUALITY_REPORT = "qa_regole"


def raw_quality_report(
    customers: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    complaints: DataFrame,
    packages: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return the row count and violation count for each table and rule."""
    owners = customers.select(
        "cliente_id", _join_match_marker(), P.is_closed().alias("owner_closed")
    )
    return union_by_name(
        [
            _validate_customers(customers, packages),
            _validate_accounts(accounts, owners),
            _count_duplicate_ids("movimenti", transactions, "movimento_id"),
            _validate_transactions(transactions, accounts, as_of),
            _count_duplicate_ids("reclami", complaints, "reclamo_id"),
            _validate_complaints(complaints, owners),
        ]
    )


def _validate_customers(customers: DataFrame, packages: DataFrame) -> DataFrame:
    rules = {
        "UNKNOWN_PACKAGE": col("pacchetto_id").isNotNull() & isnull("found"),
        "BORN_AFTER_OPENING": col("data_nascita") > col("data_apertura"),
    }
    package_lookup = packages.select("pacchetto_id", _join_match_marker())
    return _count_violations(
        "clienti",
        lookup_join(customers, package_lookup, ["pacchetto_id"], "left"),
        rules,
    )


def _validate_accounts(accounts: DataFrame, owners: DataFrame) -> DataFrame:
    rules = {
        "NO_CUSTOMER": isnull("found"),
        "ACTIVE_OF_CLOSED": (col("stato") == codes.ACTIVE) & col("owner_closed"),
    }
    return _count_violations(
        "conti", lookup_join(accounts, owners, ["cliente_id"], "left"), rules
    )


def _validate_transactions(
    transactions: DataFrame, accounts: DataFrame, as_of: date
) -> DataFrame:
    txn_date = col("data_operazione")
    txn_type = col("tipo_operazione")
    amount = col("importo")
    is_positive_debit = txn_type.isin(codes.WITHDRAWAL, codes.TRANSFER_OUT) & (
        amount > 0
    )
    is_negative_credit = txn_type.isin(codes.SALARY, codes.TRANSFER_IN) & (amount < 0)
    rules = {
        "NO_ACCOUNT": isnull("found"),
        "MISSING_VALUE": txn_date.isNull() | amount.isNull() | isnull("stato"),
        "FUTURE_DATE": txn_date > as_of,
        "BEFORE_OPENING": txn_date < col("data_apertura"),
        "WRONG_SIGN": is_positive_debit | is_negative_credit,
    }
    account_lookup = accounts.select("conto_id", "data_apertura", _join_match_marker())
    return _count_violations(
        "movimenti",
        lookup_join(transactions, account_lookup, ["conto_id"], "left"),
        rules,
    )


def _validate_complaints(complaints: DataFrame, owners: DataFrame) -> DataFrame:
    rules = {
        "NO_CUSTOMER": isnull("found"),
        "SCORE_RANGE": ~col("soddisfazione").between(1, 5),
        "ACCEPTED_NOT_CLOSED": P.is_accepted() & ~col("stato").eqNullSafe(codes.CLOSED),
    }
    return _count_violations(
        "reclami", lookup_join(complaints, owners, ["cliente_id"], "left"), rules
    )


def _join_match_marker() -> Column:
    """Return a marker column that is null only for unmatched rows after a left join."""
    return lit(True).alias("found")


def _count_duplicate_ids(table: str, df: DataFrame, key: str) -> DataFrame:
    return _build_report(table, df, {"REPEATED_ID": count("*") - count_distinct(key)})


def _count_violations(
    table: str, df: DataFrame, rules: Mapping[str, Column]
) -> DataFrame:
    return _build_report(
        table,
        df,
        {rule: count_if(is_violation) for rule, is_violation in rules.items()},
    )


def _build_report(table: str, df: DataFrame, counts: Mapping[str, Column]) -> DataFrame:
    """Evaluate all `counts` in one pass and return one report row per rule."""
    return df.agg(count("*").alias("rows"), *alias_columns(counts)).select(
        explode_records(
            dict(
                tabella=table,
                regola=rule,
                num_righe=col("rows"),
                num_violazioni=col(rule),
            )
            for rule in counts
        )
    )


def run_raw_quality_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = EXTRACT_DATE,
) -> DataFrame:
    """Validate the raw table schemas and write the violation count for each quality rule."""
    raw = RawLayer(spark, source)
    execute_in_parallel(spark, raw.check_schema, EXTRACT_TABLES)
    report = raw_quality_report(
        raw.customers,
        raw.accounts,
        raw.transactions,
        raw.complaints,
        raw.packages,
        as_of,
    )
    return Warehouse(spark, target).replace(QUALITY_REPORT, report)
