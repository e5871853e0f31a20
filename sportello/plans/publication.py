"""Publish warehouse tables to the catalog so SQL users always see the latest completed build."""

from datetime import date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from sportello.clock import EXTRACT_DATE
from sportello.functions.aggregates import coalesce_zero, sum_amount_or_zero
from sportello.functions.predicates import recorded_before
from sportello.marts.reports import top_customers_by_aum
from sportello.operators.frames import union_by_name
from sportello.operators.owners import sample_transactions
from sportello.plans.rebuild import (
    CUSTOMER_MART,
    FLOW_MART,
    PACKAGE_MART,
    TABLE_SPECS,
    Settings,
    build_tables,
    create_run_metadata,
    rebuild,
)
from sportello.sources.raw import RawLayer
from sportello.sources.schemas import EXTRACT_TABLES
from sportello.sources.scratch import materialize
from sportello.sources.warehouse import Warehouse

# The count and amount columns used for each mart's control totals.
CONTROL_COLUMNS = {
    CUSTOMER_MART: ("num_movimenti_12m", "saldo_netto_12m"),
    FLOW_MART: ("num_movimenti", "flusso_netto"),
    PACKAGE_MART: ("num_reclami", "tot_rimborsi_erogati"),
}


def compute_control_totals(spark: SparkSession, database: str) -> DataFrame:
    """Return the row count and two control totals of each mart currently published in `database`."""
    return union_by_name(
        spark.table(f"{database}.{mart}").agg(
            lit(mart).alias("tbl"),
            count("*").alias("num_righe"),
            coalesce_zero(F.sum(count_column)).alias("conteggio"),
            sum_amount_or_zero(amount_column).alias("totale"),
        )
        for mart, (count_column, amount_column) in CONTROL_COLUMNS.items()
    )


def read_published_top_customers(
    spark: SparkSession, database: str, n: int = 10
) -> DataFrame:
    """Return the top `n` customers by AUM, reading only the published customer 360 mart."""
    return top_customers_by_aum(spark.table(f"{database}.{CUSTOMER_MART}"), n)


def run_warehouse_catalog_publish(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = EXTRACT_DATE,
    database: str | None = None,
    first_edition_until: datetime = datetime(2024, 8, 1),
) -> DataFrame:
    """Publish two builds of all ten tables under the same names; return control totals for both.

    The first build excludes transactions recorded and complaints filed on or after
    `first_edition_until`. If no database is given, a new one is created.
    """
    raw = RawLayer(spark, source)
    warehouse = Warehouse(spark, target)
    settings = Settings(as_of)
    if database is None:
        database, location = (
            f"sportello_{uuid4().hex[:12]}",
            f"{warehouse.root}/_catalog",
        )
        spark.sql(
            f"CREATE DATABASE {database} LOCATION {{location}}", location=location
        )

    def snapshot_control_totals(build_number: int) -> DataFrame:
        build_column = lit(build_number).cast("long").alias("edizione")
        return materialize(
            compute_control_totals(spark, database).select(build_column, "*")
        )

    initial_inputs = {name: raw.read(name) for name in EXTRACT_TABLES}
    is_filed_since_cutoff = (
        col("data_apertura") >= first_edition_until.date()
    ).eqNullSafe(True)
    initial_inputs["movimenti"] = initial_inputs["movimenti"].filter(
        recorded_before(first_edition_until)
    )
    initial_inputs["reclami"] = initial_inputs["reclami"].filter(~is_filed_since_cutoff)
    sample = sample_transactions(raw.transactions)
    build_tables(
        initial_inputs,
        warehouse,
        list(TABLE_SPECS),
        create_run_metadata(settings),
        sample,
    )
    for table in TABLE_SPECS:
        warehouse.publish(table, database)
    initial_totals = snapshot_control_totals(1)
    rebuild(raw, warehouse, settings, sample=sample)
    return initial_totals.unionByName(snapshot_control_totals(2))
