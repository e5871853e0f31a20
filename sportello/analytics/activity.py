"""Customer activity reports: engagement, retention, channel migration and active customers."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    greatest,
    least,
    lit,
    nullif,
    sequence,
    when,
)

from sportello import codes
from sportello.clock import EXTRACT_DATE, add_months, month_end, month_start
from sportello.functions import predicates as P
from sportello.functions.aggregates import (
    alias_columns,
    coalesce_zero,
    safe_divide,
    sum_amount,
    fill_nulls_with_zero,
)
from sportello.functions.dates import (
    explode_months,
    month_boundaries,
    truncate_to_month,
    in_trailing_months,
)
from sportello.functions.rules import engagement_status, first_match
from sportello.operators.frames import explode_records, union_by_name
from sportello.operators.owners import aggregate_by_customer, with_owner
from sportello.sources.raw import RawLayer

# Rolling active customer counts: output column -> (lookback days, activity type).
ROLLING_WINDOWS = {
    "attivi_1g": (1, "any"),
    "attivi_7g": (7, "any"),
    "attivi_30g": (30, "any"),
    "digitali_30g": (30, "digital"),
}


def completed_only_engagement(
    customers: DataFrame, accounts: DataFrame, transactions: DataFrame, as_of: date
) -> DataFrame:
    """Compare engagement from all transactions, as in the mart, with completed-only engagement."""
    is_completed = P.is_completed()
    activity = aggregate_by_customer(
        transactions.filter(in_trailing_months("data_operazione", as_of)),
        accounts,
        sums={
            "num_movimenti_12m": F.count("*"),
            "saldo_netto_12m": sum_amount("importo"),
            "num_completati_12m": count_if(is_completed),
            "saldo_completato_12m": sum_amount(when(is_completed, col("importo"))),
        },
        maxima={
            "latest": F.max("data_operazione"),
            "latest_completed": F.max(when(is_completed, col("data_operazione"))),
        },
    )
    overall_engagement = engagement_status(
        col("latest"), col("num_movimenti_12m"), as_of
    )
    completed_engagement = engagement_status(
        col("latest_completed"), col("num_completati_12m"), as_of
    )
    return customers.join(activity, "cliente_id", "left").select(
        "cliente_id",
        *fill_nulls_with_zero("num_movimenti_12m"),
        "saldo_netto_12m",
        overall_engagement.alias("engagement_status"),
        *fill_nulls_with_zero("num_completati_12m"),
        "saldo_completato_12m",
        completed_engagement.alias("engagement_completato"),
    )


def cohort_activity_retention(
    customers: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    first_cohort: date,
    as_of: date,
) -> DataFrame:
    """Compute the share of each monthly signup cohort that is active in each month since signup."""
    date_range = month_start(first_cohort), month_end(as_of)
    cohort_members = customers.filter(col("data_apertura").between(*date_range)).select(
        "cliente_id", truncate_to_month("data_apertura").alias("coorte")
    )
    completed_txns = transactions.filter(
        P.is_completed() & col("data_operazione").between(*date_range)
    )
    active_months = aggregate_by_customer(
        completed_txns.withColumn("mese", truncate_to_month("data_operazione")),
        accounts,
        sums={"rows": F.count("*")},
        by=["mese"],
    )
    active_counts = (
        active_months.join(cohort_members, "cliente_id")
        .groupBy("coorte", "mese")
        .agg(F.count("*").alias("num_attivi"))
    )
    return (
        cohort_members.groupBy("coorte")
        .agg(F.count("*").alias("num_clienti"))
        .withColumn("mese", explode_months(col("coorte"), lit(month_start(as_of))))
        .join(active_counts, ["coorte", "mese"], "left")
        .select(
            "coorte",
            month_boundaries("mese", "coorte").alias("mesi_trascorsi"),
            "num_clienti",
            *fill_nulls_with_zero("num_attivi"),
            safe_divide(coalesce_zero("num_attivi"), "num_clienti").alias(
                "tasso_attivita"
            ),
        )
    )


def main_channel_migration(
    customers: DataFrame, accounts: DataFrame, transactions: DataFrame, as_of: date
) -> DataFrame:
    """Count customers per segment by most used channel in the trailing year and the year before."""
    is_recent = in_trailing_months("data_operazione", as_of)
    periods = {"canale_prima": ~is_recent, "canale_dopo": is_recent}
    channels = sorted(codes.CHANNELS)
    in_lookback = col("data_operazione").between(add_months(as_of, -24), as_of)
    channel_usage = aggregate_by_customer(
        transactions.filter(
            P.is_completed() & in_lookback & col("canale").isin(channels)
        ),
        accounts,
        sums={
            f"{period}_{channel}": count_if(in_period & (col("canale") == channel))
            for period, in_period in periods.items()
            for channel in channels
        },
    )

    def get_main_channel(period: str) -> Column:
        counts = {channel: col(f"{period}_{channel}") for channel in channels}
        max_count = nullif(greatest(*counts.values()), lit(0))
        return first_match(
            {channel: count == max_count for channel, count in counts.items()}
        )

    origin_window = Window.partitionBy("segmento", "canale_prima")
    return (
        customers.join(channel_usage, "cliente_id", "left")
        .groupBy(
            "segmento", *(get_main_channel(period).alias(period) for period in periods)
        )
        .agg(F.count("*").alias("num_clienti"))
        .withColumn(
            "quota",
            safe_divide("num_clienti", F.sum("num_clienti").over(origin_window)),
        )
    )


def rolling_active_customers(
    customers: DataFrame, accounts: DataFrame, transactions: DataFrame, as_of: date
) -> DataFrame:
    """Compute exact 1-, 7- and 30-day active customer counts for each day of the trailing year.

    Each active day emits a +1 delta, and a -1 delta when the window expires or the customer is next
    active, whichever comes first. Each count is the running sum of its deltas, which avoids
    exploding an active day into one row per day of the window.
    """
    first_day = add_months(as_of, -12)
    max_days = max(days for days, _ in ROLLING_WINDOWS.values())
    in_lookback = col("data_operazione").between(
        first_day - timedelta(days=max_days - 1), as_of
    )
    intervals = (
        _days_to_next_activity(
            transactions.filter(P.is_completed() & in_lookback), accounts, max_days
        )
        .join(customers.select("cliente_id", "segmento"), "cliente_id")
        .groupBy("segmento", "day", "any", "digital")
        .agg(F.count("*").alias("customers"))
    )
    day, count = col("day"), col("customers")
    deltas = intervals.select(
        "segmento",
        explode_records(
            dict(window=window, giorno=event_day, step=delta)
            for window, (days, gap_col) in ROLLING_WINDOWS.items()
            for event_day, delta in [
                (day, count),
                (date_add(day, least(gap_col, lit(days))), -count),
            ]
        ),
    )
    calendar_day = explode(sequence(lit(first_day), lit(as_of)))
    date_spine = (
        customers.select("segmento").distinct().withColumn("giorno", calendar_day)
    )
    net_deltas = {
        w: F.sum(when(col("window") == w, col("step"))) for w in ROLLING_WINDOWS
    }
    running_window = Window.partitionBy("segmento").orderBy("giorno")
    return (
        union_by_name([deltas, date_spine])
        .groupBy("giorno", "segmento")
        .agg(*alias_columns(net_deltas))
        .withColumns(
            {
                window: coalesce_zero(F.sum(window).over(running_window))
                for window in ROLLING_WINDOWS
            }
        )
        .filter(col("giorno").between(first_day, as_of))
    )


def _days_to_next_activity(
    transactions: DataFrame, accounts: DataFrame, longest: int
) -> DataFrame:
    """Compute the days from each customer's active ``day`` to the next, capped at `longest`.

    ``any`` is the gap to the next active day. ``digital`` is the gap to the next day with digital
    activity, or zero if the current day has none.
    """
    later_days_window = Window.partitionBy("cliente_id").orderBy(desc("day"))
    later_days_window = later_days_window.rowsBetween(Window.unboundedPreceding, -1)

    def compute_gap(active_day: Column) -> Column:
        return least(
            datediff(F.min(active_day).over(later_days_window), "day"), lit(longest)
        )

    is_digital = col("online")
    return (
        with_owner(transactions, accounts)
        .groupBy("cliente_id", col("data_operazione").alias("day"))
        .agg(bool_or(P.is_digital()).alias("online"))
        .select(
            "cliente_id",
            "day",
            compute_gap(col("day")).alias("any"),
            when(is_digital, compute_gap(when(is_digital, col("day"))))
            .otherwise(0)
            .alias("digital"),
        )
    )


def run_completed_only_engagement(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Compare each customer's completed-only engagement and net flow with the mart's values."""
    raw = RawLayer(spark, source)
    return completed_only_engagement(
        raw.customers, raw.accounts, raw.transactions, as_of
    )


def run_cohort_activity_retention(
    spark: SparkSession,
    source: str,
    as_of: date = EXTRACT_DATE,
    first_cohort: date = date(2022, 1, 1),
) -> DataFrame:
    """Report monthly activity retention for each signup cohort."""
    raw = RawLayer(spark, source)
    return cohort_activity_retention(
        raw.customers, raw.accounts, raw.transactions, first_cohort, as_of
    )


def run_main_channel_migration(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Report year-over-year changes in customers' main channel by segment."""
    raw = RawLayer(spark, source)
    return main_channel_migration(raw.customers, raw.accounts, raw.transactions, as_of)


def run_rolling_active_customers(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Count daily, weekly and monthly active customers per day and segment."""
    raw = RawLayer(spark, source)
    return rolling_active_customers(
        raw.customers, raw.accounts, raw.transactions, as_of
    )
