"""The package scorecard and its two staging tables.

Customers and all their past complaints are attributed to their current package.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit

from sportello.functions import predicates as P
from sportello.functions import rules
from sportello.functions.aggregates import (
    exact_mean,
    coalesce_zero,
    safe_divide,
    sum_amount,
    sum_amount_or_zero,
    fill_nulls_with_zero,
)
from sportello.functions.dates import month_boundaries
from sportello.marts.customers import aggregate_complaints_by_customer
from sportello.sources.raw import RawLayer


def package_customer_kpis(customers: DataFrame) -> DataFrame:
    """Aggregate subscriber counts, assets, income and credit score by package.

    A customer with a null status counts as neither active nor churned.
    """
    return (
        _filter_subscribers(customers)
        .groupBy("pacchetto_id")
        .agg(
            count("*").alias("num_clienti_totali"),
            count_if(~P.is_closed()).alias("num_clienti_attivi"),
            count_if(P.is_closed()).alias("num_clienti_churned"),
            sum_amount("aum").alias("aum_totale"),
            exact_mean("aum").alias("aum_medio"),
            sum_amount("reddito_annuo").alias("reddito_totale"),
            avg("score_credito").alias("score_medio"),
            F.min("data_apertura").alias("data_prima_sottoscrizione"),
            F.max("data_apertura").alias("data_ultima_sottoscrizione"),
        )
    )


def package_complaint_kpis(customers: DataFrame, complaints: DataFrame) -> DataFrame:
    """Aggregate complaint counts, refunds, satisfaction and acceptance rate by package.

    The acceptance rate can exceed 1, because a complaint can be accepted before it is closed.
    """
    return (
        _filter_subscribers(customers)
        .join(aggregate_complaints_by_customer(complaints), "cliente_id", "left")
        .groupBy("pacchetto_id")
        .agg(
            coalesce_zero(F.sum("num_reclami_totali")).alias("num_reclami"),
            coalesce_zero(F.sum("num_reclami_priorita_alta")).alias(
                "num_reclami_critici"
            ),
            sum_amount_or_zero("tot_rimborsi").alias("tot_rimborsi_erogati"),
            safe_divide(F.sum("somma_voti"), F.sum("num_voti")).alias(
                "soddisfazione_media"
            ),
            safe_divide(F.sum("num_accolti"), F.sum("num_reclami_chiusi")).alias(
                "tasso_accoglimento"
            ),
        )
    )


def package_performance(
    packages: DataFrame,
    customer_kpis: DataFrame,
    complaint_kpis: DataFrame,
    as_of: date,
    loaded_at: datetime,
    active_only: bool = False,
) -> DataFrame:
    """Compute churn, fee revenue, complaint KPIs and tier for every package, including unsold ones.

    Revenue includes churned customers unless `active_only` is set. A package without customers
    has zero counts and totals, and null revenue and rates.
    """
    num_paying_customers = col(
        "num_clienti_attivi" if active_only else "num_clienti_totali"
    )
    fee = col("canone_mensile")
    tier = rules.performance_tier(col("num_clienti_attivi"), col("soddisfazione_media"))
    return (
        packages.join(customer_kpis, "pacchetto_id", "left")
        .join(complaint_kpis, "pacchetto_id", "left")
        .select(
            "pacchetto_id",
            col("nome").alias("pacchetto_nome"),
            "segmento",
            "canone_mensile",
            "cashback_pct",
            "data_lancio",
            month_boundaries(lit(as_of), "data_lancio").alias("mesi_sul_mercato"),
            *fill_nulls_with_zero(
                "num_clienti_totali", "num_clienti_attivi", "num_clienti_churned"
            ),
            safe_divide("num_clienti_churned", "num_clienti_totali").alias(
                "churn_rate"
            ),
            *fill_nulls_with_zero("aum_totale", "aum_medio"),
            coalesce_zero("score_medio").alias("score_credito_medio"),
            rules.recurring_revenue(num_paying_customers, fee).alias(
                "revenue_mensile_stimata"
            ),
            rules.recurring_revenue(num_paying_customers, fee, months=12).alias(
                "revenue_annua_stimata"
            ),
            *fill_nulls_with_zero("num_reclami", "num_reclami_critici"),
            safe_divide("num_reclami", "num_clienti_totali").alias(
                "reclami_per_cliente"
            ),
            *fill_nulls_with_zero("tot_rimborsi_erogati"),
            "soddisfazione_media",
            "tasso_accoglimento",
            tier.alias("performance_tier"),
            lit(loaded_at).alias("etl_loaded_at"),
        )
    )


def _filter_subscribers(customers: DataFrame) -> DataFrame:
    return customers.filter(col("pacchetto_id").isNotNull())


def run_package_customer_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Compute subscriber and churn counts, assets, income and credit score per package."""
    return package_customer_kpis(RawLayer(spark, source).customers)


def run_package_complaint_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Compute complaint counts, refunds, satisfaction and acceptance rate per package."""
    raw = RawLayer(spark, source)
    return package_complaint_kpis(raw.customers, raw.complaints)
