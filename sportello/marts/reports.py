"""Summary reports for inspecting a completed rebuild."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc_nulls_last, lit

from sportello.clock import EXTRACT_DATE
from sportello.marts.customers import CUSTOMER_MART, label_customers
from sportello.operators.frames import union_by_name
from sportello.operators.joins import with_size_stats
from sportello.operators.owners import filter_by_customers
from sportello.sources.raw import RawLayer
from sportello.sources.warehouse import StaleTableError, Warehouse


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the name and row count of each table."""
    return union_by_name(
        table.agg(lit(name).alias("tbl"), count("*").alias("num_righe"))
        for name, table in tables.items()
    )


def top_customers_by_aum(mart: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` customers by AUM from the customer 360 mart, with engagement and risk."""
    return _top_n_by_aum(mart, n).select(
        "cliente_id",
        "nome",
        "cognome",
        "segmento",
        "value_tier",
        "aum",
        "engagement_status",
        "churn_risk_reclami",
        "num_reclami_totali",
    )


def _top_n_by_aum(customers: DataFrame, n: int) -> DataFrame:
    return customers.orderBy(desc_nulls_last("aum"), "cliente_id").limit(n)


def run_top_customers_by_aum(
    spark: SparkSession,
    source: str,
    as_of: date = EXTRACT_DATE,
    n: int = 10,
    target: str | None = None,
) -> DataFrame:
    """Return the top customers by AUM (ten by default) with their engagement and complaint risk.

    If a `target` warehouse is given, only its customer 360 mart is read.
    """
    if target:
        warehouse = Warehouse(spark, target)
        mart = warehouse.read(CUSTOMER_MART)
        build_settings = warehouse.notes(CUSTOMER_MART)["settings"]
        if build_settings["as_of"] != str(as_of):
            raise StaleTableError(
                f"{CUSTOMER_MART} is as of {build_settings['as_of']}, not {as_of}"
            )
        return top_customers_by_aum(mart, n)
    raw = RawLayer(spark, source)
    # Ranking needs only the customer table, so compute labels for just the top n customers.
    profiles = raw.customers.select("cliente_id", "nome", "cognome", "segmento", "aum")
    top_customers = _top_n_by_aum(profiles, n)
    accounts = with_size_stats(filter_by_customers(raw.accounts, top_customers))
    complaints = filter_by_customers(raw.complaints, top_customers)
    labelled = label_customers(
        top_customers, accounts, raw.transactions, complaints, as_of
    )
    return top_customers_by_aum(labelled, n)
