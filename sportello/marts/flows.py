"""Monthly flows mart per customer segment, and the enriched transactions it is built from."""

from datetime import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from sportello import codes
from sportello.functions import predicates as P
from sportello.functions.aggregates import (
    sum_inflows,
    alias_columns,
    net_flow,
    sum_outflows,
    safe_divide,
    merge_partial_sums,
)
from sportello.functions.dates import truncate_to_month
from sportello.functions.rules import digital_share
from sportello.operators.frames import union_by_name
from sportello.operators.joins import fits_broadcast, lookup_join
from sportello.operators.labels import (
    TRANSACTION_LABEL_COLUMNS,
    apply_with_dictionary_encoding,
)
from sportello.operators.owners import (
    aggregate_by_customer,
    filter_accounts_with_owner,
    with_customer,
)
from sportello.operators.samples import Sample
from sportello.operators.tasks import exceeds_default_partitions
from sportello.sources.raw import RawLayer

TYPE_COUNTS = {
    "num_stipendi": codes.SALARY,
    "num_pag_carta": codes.CARD_PAYMENT,
    "num_bonifici_in": codes.TRANSFER_IN,
    "num_bonifici_out": codes.TRANSFER_OUT,
    "num_prelievi": codes.WITHDRAWAL,
}
CHANNEL_COUNTS = {f"num_ops_{channel.lower()}": channel for channel in codes.CHANNELS}
# Customer columns added to each enriched transaction.
PROFILE_COLUMNS = ("segmento", "regione", "pacchetto_id")

Grain = Literal["month_number", "year_month"]


def enriched_transactions(
    transactions: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    sample: Sample | None = None,
) -> DataFrame:
    """Return known customers' completed transactions with their current segment, region and package."""
    completed = transactions.filter(P.is_completed())

    def enrich(df: DataFrame) -> DataFrame:
        return with_customer(df, accounts, customers, *PROFILE_COLUMNS, sample=sample)

    lookup_tables = (
        accounts.select("conto_id", "cliente_id"),
        customers.select("cliente_id", *PROFILE_COLUMNS),
    )
    if not exceeds_default_partitions(completed) or all(
        map(fits_broadcast, lookup_tables)
    ):
        enriched = enrich(completed)
    else:
        enriched = apply_with_dictionary_encoding(
            completed, TRANSACTION_LABEL_COLUMNS, enrich, sample
        )
    return enriched.select(
        "movimento_id",
        "data_operazione",
        "tipo_operazione",
        "categoria",
        "canale",
        "importo",
        "stato",
        "conto_id",
        "cliente_id",
        *PROFILE_COLUMNS,
    )


def monthly_segment_flows(
    enriched: DataFrame, loaded_at: datetime, grain: Grain = "month_number"
) -> DataFrame:
    """Aggregate volumes, flows, transaction types and channel mix by month and segment.

    By default ``mese`` is the month number, which combines all years into a seasonal profile.
    With the ``year_month`` grain it is the first day of each calendar month.
    """
    totals = _aggregate_by_segment(
        enriched,
        _month_column("data_operazione", grain),
        alias_columns(_flow_aggregates()),
    )
    return _select_mart_columns(totals, loaded_at)


def customer_month_sums(
    transactions: DataFrame, accounts: DataFrame, sample: Sample | None = None
) -> DataFrame:
    """Compute partial sums per customer and calendar month, independent of the customer table."""
    completed = transactions.filter(P.is_completed()).withColumn(
        "mese", truncate_to_month("data_operazione")
    )
    return aggregate_by_customer(
        completed,
        filter_accounts_with_owner(accounts),
        _flow_aggregates(),
        by=["mese"],
        sample=sample,
    )


def monthly_flows_from_sums(
    partial_sums: DataFrame,
    customers: DataFrame,
    loaded_at: datetime,
    grain: Grain = "month_number",
    presegmented_sums: DataFrame | None = None,
) -> DataFrame:
    """Build the flows mart from any number of `customer_month_sums`, without reading transactions.

    `presegmented_sums` holds additional sums for known customers and already includes ``segmento``.
    """
    with_segment = lookup_join(
        partial_sums,
        customers.select("cliente_id", "segmento"),
        ["cliente_id"],
        narrow=True,
    )
    if presegmented_sums is not None:
        with_segment = with_segment.unionByName(presegmented_sums)
    totals = _aggregate_by_segment(
        with_segment,
        _month_column("mese", grain),
        merge_partial_sums(partial_sums, _flow_aggregates()),
    )
    return _select_mart_columns(totals, loaded_at)


def _aggregate_by_segment(
    df: DataFrame, month: Column, sum_exprs: list[Column]
) -> DataFrame:
    """Compute `sum_exprs` and the active customer count per month and segment.

    The distinct count is aggregated separately to avoid shuffling every sum once per customer.
    """
    grouped = df.groupBy(month, "segmento")
    active_count = count_distinct("cliente_id").alias("num_clienti_attivi")
    partial_aggs = union_by_name([grouped.agg(*sum_exprs), grouped.agg(active_count)])
    return partial_aggs.groupBy("mese", "segmento").agg(
        *merge_partial_sums(partial_aggs, partial_aggs.columns[2:])
    )


def _month_column(date_col: str, grain: Grain) -> Column:
    month_by_grain = {
        "month_number": F.month(date_col).cast("long"),
        "year_month": truncate_to_month(date_col),
    }
    return month_by_grain[grain].alias("mese")


def _flow_aggregates() -> dict[str, Column]:
    """Return the mart's additive aggregate expressions, keyed by output column."""
    transaction_type = col("tipo_operazione")
    channel = col("canale")
    return {
        "num_movimenti": count("*"),
        "num_importi": count("importo"),
        "tot_entrate": sum_inflows(),
        "tot_uscite": sum_outflows(),
        "flusso_netto": net_flow(),
        **{
            name: count_if(transaction_type == code)
            for name, code in TYPE_COUNTS.items()
        },
        **{name: count_if(channel == code) for name, code in CHANNEL_COUNTS.items()},
        "num_digitali": count_if(P.is_digital()),
    }


def _select_mart_columns(totals: DataFrame, loaded_at: datetime) -> DataFrame:
    turnover = col("tot_entrate") - col("tot_uscite")
    return totals.select(
        "mese",
        "segmento",
        "num_movimenti",
        "num_clienti_attivi",
        "tot_entrate",
        "tot_uscite",
        "flusso_netto",
        safe_divide("flusso_netto", "num_importi").alias("importo_medio"),
        safe_divide(turnover, "num_importi").alias("valore_assoluto_medio"),
        *TYPE_COUNTS,
        *CHANNEL_COUNTS,
        digital_share("num_digitali", "num_movimenti").alias("pct_digitale"),
        lit(loaded_at).alias("etl_loaded_at"),
    )


def run_enriched_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Enrich completed transactions with the customer's segment, region and package."""
    raw = RawLayer(spark, source)
    return enriched_transactions(raw.transactions, raw.accounts, raw.customers)
