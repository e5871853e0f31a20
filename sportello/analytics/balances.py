"""Historical account balances, reconstructed from current balances and completed transactions."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    date_add,
    desc,
    explode,
    isnotnull,
    lag,
    least,
    lit,
    max_by,
    unix_date,
    when,
)

from sportello.clock import EXTRACT_DATE, add_months, last_month_end, month_start
from sportello.functions.aggregates import (
    cast_money,
    coalesce_zero,
    safe_divide,
    sum_amount,
)
from sportello.functions.dates import days_between, truncate_to_month
from sportello.functions.predicates import is_completed
from sportello.operators.frames import union_by_name
from sportello.operators.tasks import group_by_high_cardinality, repartition_if_large
from sportello.sources.raw import RawLayer


def build_balance_intervals(
    accounts: DataFrame,
    transactions: DataFrame,
    boundaries: Sequence[date],
    last_day: date,
    as_of: date,
) -> DataFrame:
    """Build intervals of constant closing ``balance`` that start on ``day`` and last ``days`` days.

    Intervals cover the earliest date in `boundaries` through `last_day` and never cross a boundary.
    Each account has one interval per boundary or active day, regardless of transaction volume.
    """
    first_day = min(boundaries)
    end_exclusive = last_day + timedelta(days=1)
    day = col("data_operazione")
    later_txns = transactions.filter(
        is_completed() & (day > first_day) & (day <= as_of)
    )
    daily_net = (
        group_by_high_cardinality(later_txns, "conto_id", "data_operazione")
        .agg(sum_amount("importo").alias("net"))
        .select("conto_id", least(day, lit(end_exclusive)).alias("day"), "net")
    )
    accounts_with_balance = accounts.filter(isnotnull("saldo"))
    boundary_rows = accounts_with_balance.select(
        "conto_id", explode(lit(list(boundaries))).alias("day")
    )
    sizing_inputs = [transactions, *[accounts] * len(boundaries)]

    # Latest day first. A boundary sorts before same-day transactions, which get an empty interval.
    desc_window = Window.partitionBy("conto_id").orderBy(
        desc("day"), asc_nulls_first("net")
    )
    later_net = F.sum("net").over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    next_day = coalesce(lag("day").over(desc_window), lit(end_exclusive))
    return (
        repartition_if_large(
            union_by_name([daily_net, boundary_rows]),
            "conto_id",
            sized_by=sizing_inputs,
        )
        .withColumns({"later_net": later_net, "days": days_between(next_day, "day")})
        .filter(col("days") > 0)
        .join(accounts_with_balance, "conto_id")
        .withColumn("balance", cast_money(col("saldo") - coalesce_zero("later_net")))
        .select(*accounts.columns, "day", "days", "balance")
    )


def account_monthly_balances(
    accounts: DataFrame, transactions: DataFrame, as_of: date, months: int = 12
) -> DataFrame:
    """Compute month-end, minimum and average daily balance per account for the last full months."""
    last_day = last_month_end(as_of)
    month_starts = [month_start(last_day, -offset) for offset in range(months)]
    balance, days = col("balance"), col("days")
    return (
        build_balance_intervals(accounts, transactions, month_starts, last_day, as_of)
        .groupBy("conto_id", truncate_to_month("day").alias("mese"))
        .agg(
            max_by(balance, "day").alias("saldo_fine_mese"),
            F.min(balance).alias("saldo_minimo"),
            safe_divide(F.sum(balance * days), F.sum(days)).alias("giacenza_media"),
            F.sum(when(balance < 0, days).otherwise(0)).alias("giorni_in_rosso"),
        )
    )


def overdraft_episodes(
    accounts: DataFrame, transactions: DataFrame, as_of: date
) -> DataFrame:
    """Find runs of consecutive days with an over-limit closing balance in the trailing year."""
    intervals = build_balance_intervals(
        accounts, transactions, [add_months(as_of, -12)], as_of, as_of
    )
    over_limit = intervals.withColumn(
        "excess", cast_money(-col("balance") - coalesce_zero("fido_accordato"))
    ).filter(col("excess") > 0)

    # Gaps and islands: end date minus cumulative over-limit days is constant within an episode.
    cumulative_days = F.sum("days").over(Window.partitionBy("conto_id").orderBy("day"))
    interval_end = date_add("day", (col("days") - 1).cast("int"))
    return (
        over_limit.withColumn("episode", unix_date(interval_end) - cumulative_days)
        .groupBy("conto_id", "cliente_id", "episode")
        .agg(
            F.min("day").alias("data_inizio"),
            F.max(interval_end).alias("data_fine"),
            F.sum("days").alias("num_giorni"),
            F.max("excess").alias("sconfino_massimo"),
            (F.max(interval_end) == as_of).alias("in_corso"),
        )
        .drop("episode")
    )


def run_account_monthly_balances(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Report each account's month-end, minimum and average balance for the last 12 full months."""
    raw = RawLayer(spark, source)
    return account_monthly_balances(raw.accounts, raw.transactions, as_of)


def run_overdraft_episodes(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Report the periods in which an account exceeded its agreed overdraft limit."""
    raw = RawLayer(spark, source)
    return overdraft_episodes(raw.accounts, raw.transactions, as_of)
