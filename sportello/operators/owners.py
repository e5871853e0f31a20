"""Joins and aggregations from transactions to customers, which are linked only through accounts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from sportello.functions.aggregates import alias_columns, merge_partial_sums
from sportello.functions.dates import truncate_to_month
from sportello.operators.joins import (
    SKEW_SAMPLE_FRACTION,
    fits_broadcast,
    lookup_join,
    salt_hot_keys,
    semi_join,
)
from sportello.operators.labels import (
    TRANSACTION_LABEL_COLUMNS,
    apply_with_dictionary_encoding,
)
from sportello.operators.samples import Sample
from sportello.operators.tasks import (
    exceeds_default_partitions,
    repartition_if_large,
    estimate_num_tasks,
)


def filter_accounts_with_owner(accounts: DataFrame) -> DataFrame:
    """Return the accounts with a non-null ``cliente_id``."""
    return accounts.filter(col("cliente_id").isNotNull())


def filter_by_customers(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the rows of `df` whose ``cliente_id`` occurs in `customers`."""
    return lookup_join(df, customers.select("cliente_id"), ["cliente_id"], "left_semi")


def get_account_owners(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the ``cliente_id``, possibly null, of each account referenced by `transactions`."""
    return semi_join(accounts, transactions, ["conto_id"]).select("cliente_id")


def sample_transactions(transactions: DataFrame) -> Sample | None:
    """Return a reusable sample for `with_customer` and `aggregate_by_customer`.

    Return None if the table is small.
    """
    if not exceeds_default_partitions(transactions):
        return None
    return Sample(
        transactions.select("conto_id", *TRANSACTION_LABEL_COLUMNS),
        SKEW_SAMPLE_FRACTION,
    )


def with_owner(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the account's ``cliente_id`` to each transaction, dropping those on unknown accounts."""
    return lookup_join(
        transactions, _select_account_owners(accounts), ["conto_id"], narrow=True
    )


def with_customer(
    transactions: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    *profile_cols: str,
    sample: Sample | None = None,
) -> DataFrame:
    """Add ``cliente_id`` and `profile_cols` to transactions, dropping those of unknown customers."""
    owners = _select_account_owners(accounts)
    profiles = customers.select("cliente_id", *profile_cols)
    if fits_broadcast(owners):
        return lookup_join(
            with_owner(transactions, accounts), profiles, ["cliente_id"], narrow=True
        )
    # Join the two smaller tables first so the transactions are shuffled once instead of twice.
    account_profiles = lookup_join(owners, profiles, ["cliente_id"])
    return lookup_join(
        transactions, account_profiles, ["conto_id"], narrow=True, sample=sample
    )


def aggregate_by_customer(
    transactions: DataFrame,
    accounts: DataFrame,
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column] | None = None,
    by: Sequence[str] = (),
    sample: Sample | None = None,
) -> DataFrame:
    """Aggregate the transactions on `accounts` per ``cliente_id`` and the columns in `by`.

    `sums` are aggregates that are additive across a customer's accounts, such as counts and totals;
    `maxima` are merged with max. When `accounts` is too large to broadcast, transactions are
    pre-aggregated before the join, so even a hot account has only one row per value of `by`.
    A large input has nearly as many such groups per split as rows, so it is first repartitioned
    by account, with hot accounts salted.
    """
    maxima = maxima or {}
    owners = _select_account_owners(accounts)
    is_high_cardinality = bool(by) and exceeds_default_partitions(transactions)
    if fits_broadcast(owners) and not is_high_cardinality:
        joined = transactions.join(broadcast(owners), "conto_id")
        return joined.groupBy("cliente_id", *by).agg(
            *alias_columns(sums), *alias_columns(maxima)
        )
    join_keys = ["conto_id"]
    if is_high_cardinality:
        num_tasks = estimate_num_tasks(transactions)
        salted, owners, join_keys = salt_hot_keys(
            transactions, owners, join_keys, num_tasks, sample
        )
        label_cols = [
            name for name in TRANSACTION_LABEL_COLUMNS if name in salted.columns
        ]
        transactions = apply_with_dictionary_encoding(
            salted, label_cols, lambda df: repartition_if_large(df, *join_keys), sample
        )
    per_account = transactions.groupBy(*join_keys, *by).agg(
        *alias_columns(sums), *alias_columns(maxima)
    )
    joined = per_account.join(owners, join_keys)
    return (
        (repartition_if_large(joined, "cliente_id") if is_high_cardinality else joined)
        .groupBy("cliente_id", *by)
        .agg(
            *merge_partial_sums(per_account, sums),
            *(F.max(name).alias(name) for name in maxima),
        )
    )


def aggregate_by_segment_and_month(
    transactions: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    sums: Mapping[str, Column],
    distinct: Mapping[str, Column] | None = None,
    exact: bool = False,
) -> DataFrame:
    """Aggregate the transactions of known customers per ``segmento`` and calendar month ``mese``.

    `sums` are as in `aggregate_by_customer`; `distinct` are distinct aggregates of ``cliente_id``.
    `exact` ones hold every ID in memory, so large inputs are first repartitioned by ID and month.
    """
    with_month = transactions.withColumn("mese", truncate_to_month("data_operazione"))
    joined = with_customer(with_month, accounts, customers, "segmento")
    if exact:
        joined = repartition_if_large(joined, "cliente_id", "mese")
    return joined.groupBy("segmento", "mese").agg(
        *alias_columns(sums), *alias_columns(distinct or {})
    )


def _select_account_owners(accounts: DataFrame) -> DataFrame:
    return accounts.select("conto_id", "cliente_id")
