"""Payment analytics: recurring debits, outlier detection and internal transfer netting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    lag,
    least,
    lit,
)

from sportello import codes
from sportello.clock import EXTRACT_DATE
from sportello.functions import predicates as P
from sportello.functions.aggregates import (
    sum_inflows,
    cast_money,
    sum_outflows,
    safe_divide,
    sum_amount,
)
from sportello.functions.dates import in_trailing_months
from sportello.operators.joins import lookup_join, with_size_stats
from sportello.operators.owners import (
    aggregate_by_customer,
    filter_accounts_with_owner,
    with_owner,
)
from sportello.operators.tasks import repartition_if_large
from sportello.operators.timeline import DayRange, with_range_sums
from sportello.sources.raw import RawLayer

# Minimum and maximum days between two payments for the interval to count as monthly.
MONTHLY_GAP_DAYS_RANGE = (26, 35)


def recurring_payments(
    transactions: DataFrame,
    as_of: date,
    min_payments: int = 4,
    min_monthly_share: float = 0.75,
) -> DataFrame:
    """Find debits with the same account, type and amount that mostly recur at monthly intervals."""
    series_keys = ["conto_id", "tipo_operazione", "importo"]
    txn_date = col("data_operazione")
    previous_date = lag(txn_date).over(
        Window.partitionBy(*series_keys).orderBy(txn_date)
    )
    payment_count = col("num_pagamenti")
    monthly_gap_count = col("num_intervalli_mensili")
    debits = transactions.filter(
        P.is_spend() & isnotnull("conto_id") & (txn_date <= as_of)
    )
    payment_dates = repartition_if_large(
        debits.select(*series_keys, txn_date), *series_keys, "data_operazione"
    ).distinct()
    return (
        repartition_if_large(payment_dates, *series_keys)
        .withColumn("gap", datediff(txn_date, previous_date))
        .groupBy(*series_keys)
        .agg(
            count("*").alias("num_pagamenti"),
            count_if(col("gap").between(*MONTHLY_GAP_DAYS_RANGE)).alias(
                "num_intervalli_mensili"
            ),
            F.min(txn_date).alias("data_primo"),
            F.max(txn_date).alias("data_ultimo"),
            (
                datediff(lit(as_of), F.max(txn_date)) <= max(MONTHLY_GAP_DAYS_RANGE)
            ).alias("in_corso"),
        )
        .filter(
            (payment_count >= min_payments)
            & (monthly_gap_count >= min_monthly_share * (payment_count - 1))
        )
    )


def unusual_debits(
    transactions: DataFrame,
    lookback_days: int = 90,
    min_prior_debits: int = 10,
    factor: int = 10,
) -> DataFrame:
    """Find debits exceeding `factor` times the account's mean debit over the lookback window.

    Rolling sums run over daily aggregates rather than individual rows. Only the few days whose
    largest debit is an outlier are joined back to the transactions.
    """
    keys = ["conto_id", "data_operazione"]
    debits = transactions.filter(
        P.is_spend() & P.has_transaction_date() & isnotnull("conto_id")
    )
    daily_stats = debits.groupBy(*keys).agg(
        count("*").alias("rows"),
        sum_amount(-col("importo")).alias("spend"),
        F.min("importo").alias("importo"),
    )
    rolling_stats = with_range_sums(
        daily_stats,
        "conto_id",
        "data_operazione",
        num_precedenti=DayRange("rows", -lookback_days, -1),
        earlier_spend=DayRange("spend", -lookback_days, -1),
    )
    prior_count = col("num_precedenti")
    is_outlier = -col("importo") * prior_count > col("earlier_spend") * factor
    outlier_days = rolling_stats.filter((prior_count >= min_prior_debits) & is_outlier)
    return (
        lookup_join(
            debits,
            with_size_stats(outlier_days.select(*keys, prior_count, "earlier_spend")),
            keys,
        )
        .filter(is_outlier)
        .select(
            "movimento_id",
            *keys,
            "importo",
            prior_count,
            safe_divide("earlier_spend", prior_count).alias("spesa_media"),
        )
    )


def net_internal_transfers(
    transactions: DataFrame, accounts: DataFrame, as_of: date
) -> DataFrame:
    """Compute each customer's trailing 12-month internal transfers and the flows net of them.

    An outgoing transfer matches an incoming one with the same date and absolute amount on another
    of the customer's accounts. The maximum number of pairs is derived from counts alone: it is the
    minimum of the outgoing rows, the incoming rows and the rows outside the account with the most
    transfers, since each pair needs one of each.
    """
    recent = transactions.filter(
        P.is_completed() & in_trailing_months("data_operazione", as_of)
    )
    txn_type = col("tipo_operazione")
    amount = col("importo")
    is_sent = (txn_type == codes.TRANSFER_OUT) & (amount < 0)
    is_received = (txn_type == codes.TRANSFER_IN) & (amount > 0)
    match_keys = ["cliente_id", "data_operazione", "size"]
    transfer_count = col("sent") + col("received")
    pair_count = least(
        F.sum("sent"), F.sum("received"), F.sum(transfer_count) - F.max(transfer_count)
    )
    internal_transfers = (
        with_owner(
            recent.filter(is_sent | is_received), filter_accounts_with_owner(accounts)
        )
        .withColumn("size", F.abs(amount))
        .groupBy(*match_keys, "conto_id")
        .agg(count_if(is_sent).alias("sent"), count_if(is_received).alias("received"))
        .groupBy(*match_keys)
        .agg(pair_count.alias("pairs"))
        .filter(col("pairs") > 0)
        .groupBy("cliente_id")
        .agg(
            F.sum("pairs").alias("num_giroconti"),
            sum_amount(col("size") * col("pairs")).alias("tot_giroconti"),
        )
    )
    gross_flows = aggregate_by_customer(
        recent,
        filter_accounts_with_owner(accounts),
        {"credits": sum_inflows(), "debits": sum_outflows()},
    )
    return internal_transfers.join(gross_flows, "cliente_id").select(
        *internal_transfers.columns,
        cast_money(col("credits") - col("tot_giroconti")).alias("tot_entrate_nette"),
        cast_money(col("debits") + col("tot_giroconti")).alias("tot_uscite_nette"),
    )


def run_recurring_payments(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Detect rent, subscriptions and other fixed monthly debits on each account."""
    return recurring_payments(RawLayer(spark, source).transactions, as_of)


def run_unusual_debits(spark: SparkSession, source: str) -> DataFrame:
    """Detect debits far larger than the account's recent average."""
    return unusual_debits(RawLayer(spark, source).transactions)


def run_own_transfer_netting(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Compute inflows and outflows net of transfers between a customer's own accounts."""
    raw = RawLayer(spark, source)
    return net_internal_transfers(raw.transactions, raw.accounts, as_of)
