"""Monthly flow reports: gap-filled time series, point-in-time segments and late-arriving data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lag,
    last,
    last_day,
    struct,
    when,
)

from sportello.functions import predicates as P
from sportello.functions.aggregates import (
    sum_inflows,
    cast_money,
    coalesce_zero,
    sum_outflows,
    safe_divide,
    sum_amount,
    sum_amount_or_zero,
)
from sportello.functions.dates import (
    timestamp_to_date,
    days_between,
    explode_months,
    truncate_to_month,
)
from sportello.ingest.change_log import get_latest_changes
from sportello.operators.frames import union_by_name
from sportello.operators.owners import aggregate_by_segment_and_month, with_owner
from sportello.operators.tasks import group_by_high_cardinality, repartition_if_large
from sportello.sources.raw import RawLayer
from sportello.sources.scratch import materialize


def segment_flow_time_series(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build a gap-filled monthly series per segment with cumulative, rolling and YoY metrics."""
    monthly = aggregate_by_segment_and_month(
        transactions.filter(P.is_completed() & P.has_transaction_date()),
        accounts,
        customers,
        sums={
            "num_movimenti": count("*"),
            "tot_entrate": sum_inflows(),
            "tot_uscite": sum_outflows(),
        },
        distinct={"num_clienti_attivi": count_distinct("cliente_id")},
        exact=True,
    )
    observed = materialize(monthly)
    measures = ("num_movimenti", "num_clienti_attivi", "tot_entrate", "tot_uscite")
    first_month, last_month = (
        observed.select(agg("mese")).scalar() for agg in (F.min, F.max)
    )
    date_spine = (
        observed.select(
            "segmento", first_month.alias("first"), last_month.alias("last")
        )
        .distinct()
        .select("segmento", explode_months(col("first"), col("last")).alias("mese"))
    )
    series = (
        union_by_name([observed, date_spine])
        .groupBy("segmento", "mese")
        .agg(*(coalesce_zero(F.max(name)).alias(name) for name in measures))
        .withColumn("flusso_netto", cast_money(col("tot_entrate") + col("tot_uscite")))
    )
    running_window = Window.partitionBy("segmento").orderBy("mese")
    window_3m = running_window.rowsBetween(-2, 0)
    net_flow = F.sum("flusso_netto")
    return series.withColumns(
        {
            "flusso_cumulato": cast_money(net_flow.over(running_window)),
            "flusso_medio_3m": safe_divide(
                net_flow.over(window_3m), count("*").over(window_3m)
            ),
            "rapporto_annuo": safe_divide(
                "num_movimenti", lag("num_movimenti", 12).over(running_window)
            ),
        }
    )


def flows_by_historic_segment(
    transactions: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    changes: DataFrame,
) -> DataFrame:
    """Aggregate monthly flows by each customer's segment as of the transaction date.

    This is an as-of join without fan-out: transactions and logged changes are each reduced to one
    row per customer and day, then unioned, and the last logged segment is forward-filled.
    """
    completed_txns = with_owner(
        transactions.filter(P.is_completed() & P.has_transaction_date()), accounts
    )
    daily_activity = (
        group_by_high_cardinality(completed_txns, "cliente_id", "data_operazione")
        .agg(count("*").alias("rows"), sum_amount("importo").alias("net"))
        .withColumnRenamed("data_operazione", "day")
    )
    upserts = changes.filter(~P.is_deletion()).withColumn(
        "day", timestamp_to_date("variato_il")
    )
    # Wrap the segment in a struct to distinguish a change to null from no change.
    daily_segments = get_latest_changes(upserts, "day").select(
        "cliente_id", "day", struct("segmento").alias("logged")
    )
    customer_window = Window.partitionBy("cliente_id").orderBy("day")
    as_of_segment = when(isnull("logged"), col("today")).otherwise(
        col("logged.segmento")
    )
    customer_months = (
        repartition_if_large(
            union_by_name([daily_activity, daily_segments]), "cliente_id"
        )
        .withColumn("logged", last("logged", ignorenulls=True).over(customer_window))
        .filter(isnotnull("rows"))
        .join(
            customers.select("cliente_id", col("segmento").alias("today")), "cliente_id"
        )
        .groupBy(
            "cliente_id",
            "today",
            truncate_to_month("day").alias("mese"),
            as_of_segment.alias("segmento"),
        )
        .agg(F.sum("rows").alias("rows"), sum_amount("net").alias("net"))
    )
    segment_changed = ~col("segmento").eqNullSafe(col("today"))
    return customer_months.groupBy("mese", "segmento").agg(
        F.sum("rows").alias("num_movimenti"),
        count("*").alias("num_clienti_attivi"),
        sum_amount("net").alias("flusso_netto"),
        F.sum(when(segment_changed, col("rows")).otherwise(0)).alias(
            "num_riattribuiti"
        ),
    )


def late_arrival_profile(transactions: DataFrame) -> DataFrame:
    """Profile the recording delay of completed transactions by month and channel."""
    recorded_date = timestamp_to_date("registrato_il")
    delay_days = days_between(recorded_date, "data_operazione")
    after_month_end = recorded_date > last_day("data_operazione")
    return (
        transactions.filter(P.is_completed() & P.has_transaction_date())
        .groupBy(truncate_to_month("data_operazione").alias("mese"), "canale")
        .agg(
            count_if(delay_days < 0).alias("num_anticipati"),
            count_if(delay_days == 0).alias("num_in_giornata"),
            count_if(delay_days.between(1, 7)).alias("num_entro_7g"),
            count_if(delay_days.between(8, 30)).alias("num_entro_30g"),
            count_if(delay_days > 30).alias("num_oltre_30g"),
            F.max(delay_days).alias("ritardo_massimo"),
            count_if(after_month_end).alias("num_dopo_chiusura"),
            sum_amount_or_zero(when(after_month_end, col("importo"))).alias(
                "flusso_dopo_chiusura"
            ),
        )
    )


def run_segment_flow_time_series(spark: SparkSession, source: str) -> DataFrame:
    """Build a gap-filled monthly series per segment for trend charts."""
    raw = RawLayer(spark, source)
    return segment_flow_time_series(raw.transactions, raw.accounts, raw.customers)


def run_flows_by_historic_segment(spark: SparkSession, source: str) -> DataFrame:
    """Report monthly flows by point-in-time customer segment rather than current segment."""
    raw = RawLayer(spark, source)
    return flows_by_historic_segment(
        raw.transactions, raw.accounts, raw.customers, raw.customer_changes
    )


def run_late_arrival_profile(spark: SparkSession, source: str) -> DataFrame:
    """Report how much data arrives after each month ends, to help choose a refresh window."""
    return late_arrival_profile(RawLayer(spark, source).transactions)
