"""Spending analytics: category breakdowns and transaction size percentiles."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, rank

from sportello.clock import EXTRACT_DATE
from sportello.functions.aggregates import safe_divide, sum_amount
from sportello.functions.dates import in_trailing_months
from sportello.functions.predicates import is_spend
from sportello.marts.flows import enriched_transactions
from sportello.operators.ordered import exact_percentiles
from sportello.operators.owners import aggregate_by_customer
from sportello.sources.raw import RawLayer
from sportello.sources.scratch import materialize

SIZE_PERCENTILES = {"p50": 50, "p90": 90, "p99": 99, "massimo": 100}


def regional_category_spend(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Rank each region's categories by trailing 12-month spend and compare with bank-wide shares.

    An ``indice`` above 1 means the category has a larger share of spend in the region than overall.
    """
    debits = transactions.filter(
        is_spend() & in_trailing_months("data_operazione", as_of)
    )
    category_spend = materialize(
        aggregate_by_customer(
            debits, accounts, {"spend": sum_amount(-col("importo"))}, by=["categoria"]
        )
        .join(customers, "cliente_id")
        .groupBy("regione", "categoria")
        .agg(sum_amount("spend").alias("tot_speso"), count("*").alias("num_clienti"))
    )
    total_spend = F.sum("tot_speso")
    region_window = Window.partitionBy("regione")
    regional_share = safe_divide("tot_speso", total_spend.over(region_window))
    overall_share = safe_divide(
        total_spend.over(Window.partitionBy("categoria")),
        category_spend.select(total_spend).scalar(),
    )
    return category_spend.withColumns(
        {
            "posizione": rank()
            .over(region_window.orderBy(desc("tot_speso")))
            .cast("long"),
            "quota": regional_share,
            "indice": safe_divide(regional_share, overall_share),
        }
    )


def transaction_size_percentiles(enriched_txns: DataFrame) -> DataFrame:
    """Compute the exact p50, p90, p99 and max absolute amount per segment and transaction type."""
    absolute_amounts = enriched_txns.filter(isnotnull("importo")).withColumn(
        "importo", F.abs("importo")
    )
    percentiles = exact_percentiles(
        absolute_amounts, ["segmento", "tipo_operazione"], "importo", SIZE_PERCENTILES
    )
    return percentiles.withColumnRenamed("size", "num_movimenti")


def run_regional_category_spend(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Rank each region's spending categories and compare them with bank-wide spend."""
    raw = RawLayer(spark, source)
    return regional_category_spend(raw.transactions, raw.accounts, raw.customers, as_of)


def run_transaction_size_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact median and tail transaction sizes, which are robust to outliers."""
    raw = RawLayer(spark, source)
    return transaction_size_percentiles(
        enriched_transactions(raw.transactions, raw.accounts, raw.customers)
    )
