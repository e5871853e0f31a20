"""Package reports: net margin, segment fit, switches and customer retention."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    product,
    struct,
    when,
)

from sportello import codes
from sportello.clock import EXTRACT_DATE
from sportello.functions import predicates as P
from sportello.functions.aggregates import (
    cast_money,
    coalesce_zero,
    safe_divide,
    sum_amount,
    fill_nulls_with_zero,
)
from sportello.functions.dates import (
    timestamp_to_date,
    month_boundaries,
    truncate_to_month,
    in_trailing_months,
)
from sportello.functions.rules import recurring_revenue
from sportello.ingest.change_log import build_state_transitions
from sportello.marts.customers import aggregate_complaints_by_customer
from sportello.operators.owners import aggregate_by_customer
from sportello.sources.raw import RawLayer


def package_net_margin(
    packages: DataFrame,
    customers: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    complaints: DataFrame,
    as_of: date,
) -> DataFrame:
    """Compute retained customers' annual fees less trailing-year cashback and refunds per package."""
    card_payments = transactions.filter(
        P.is_completed()
        & P.is_card_payment()
        & in_trailing_months("data_operazione", as_of)
    )
    card_spend = aggregate_by_customer(
        card_payments, accounts, {"spend": sum_amount(-col("importo"))}
    )
    refunds = aggregate_complaints_by_customer(
        complaints.filter(in_trailing_months("data_apertura", as_of))
    )
    package_totals = (
        customers.join(card_spend, "cliente_id", "left")
        .join(refunds, "cliente_id", "left")
        .groupBy("pacchetto_id")
        .agg(
            count_if(~P.is_closed()).alias("remaining"),
            count_if(P.is_closed()).alias("churned"),
            sum_amount("spend").alias("spesa_carta"),
            sum_amount("tot_rimborsi").alias("tot_rimborsi"),
        )
    )
    fee = coalesce_zero("canone_mensile")
    # Multiplying euros by a percentage gives cents, so this is the only step that loses precision.
    cashback_cents = F.round(col("spesa_carta") * col("cashback_pct"))
    margin = col("revenue_attiva") - col("costo_cashback") - col("tot_rimborsi")
    return (
        packages.join(package_totals, "pacchetto_id", "left")
        .select(
            "pacchetto_id",
            recurring_revenue(coalesce_zero("remaining"), fee, months=12).alias(
                "revenue_attiva"
            ),
            recurring_revenue(coalesce_zero("churned"), fee, months=12).alias(
                "revenue_persa"
            ),
            *fill_nulls_with_zero("spesa_carta"),
            cast_money(coalesce_zero(cashback_cents) / 100).alias("costo_cashback"),
            *fill_nulls_with_zero("tot_rimborsi"),
        )
        .withColumn("margine", cast_money(margin))
    )


def package_segment_fit(
    packages: DataFrame, customers: DataFrame, complaints: DataFrame
) -> DataFrame:
    """Compute customer share, churn rate and complaint metrics by package and customer segment."""
    target_segments = packages.select(
        "pacchetto_id", col("segmento").alias("segmento_pacchetto")
    )
    num_customers = count("*")
    segment_stats = (
        customers.join(
            aggregate_complaints_by_customer(complaints), "cliente_id", "left"
        )
        .groupBy("pacchetto_id", col("segmento").alias("segmento_cliente"))
        .agg(
            num_customers.alias("num_clienti"),
            safe_divide(count_if(P.is_closed()), num_customers).alias("churn_rate"),
            safe_divide(
                coalesce_zero(F.sum("num_reclami_totali")), num_customers
            ).alias("reclami_per_cliente"),
            safe_divide(F.sum("somma_voti"), F.sum("num_voti")).alias(
                "soddisfazione_media"
            ),
        )
    )
    is_target = col("segmento_cliente") == col("segmento_pacchetto")
    package_customer_count = F.sum("num_clienti").over(
        Window.partitionBy("pacchetto_id")
    )
    return segment_stats.join(target_segments, "pacchetto_id").select(
        "pacchetto_id",
        "segmento_cliente",
        "segmento_pacchetto",
        is_target.eqNullSafe(True).alias("in_target"),
        "num_clienti",
        safe_divide("num_clienti", package_customer_count).alias("quota"),
        "churn_rate",
        "reclami_per_cliente",
        "soddisfazione_media",
    )


def package_switches(changes: DataFrame, packages: DataFrame) -> DataFrame:
    """Count package switches per month and compute their effect on monthly fees.

    Subscribing or unsubscribing counts as a switch from or to null. Customer deletions are excluded.
    """
    switches = (
        build_state_transitions(changes, "pacchetto_id")
        .filter(col("before") != col("after"))
        .groupBy(
            truncate_to_month(timestamp_to_date("variato_il")).alias("mese"),
            col("before.pacchetto_id").alias("pacchetto_da"),
            col("after.pacchetto_id").alias("pacchetto_a"),
        )
        .agg(
            count("*").alias("num_passaggi"),
            count_distinct("cliente_id").alias("num_clienti"),
        )
    )
    fees = packages.select("pacchetto_id", "canone_mensile")
    fee_delta = coalesce_zero("new_fee") - coalesce_zero("old_fee")
    return (
        switches.join(fees.toDF("pacchetto_da", "old_fee"), "pacchetto_da", "left")
        .join(fees.toDF("pacchetto_a", "new_fee"), "pacchetto_a", "left")
        .select(
            *switches.columns,
            recurring_revenue(col("num_passaggi"), fee_delta).alias("delta_canone"),
        )
    )


def package_survival(changes: DataFrame, as_of: date) -> DataFrame:
    """Compute Kaplan-Meier survival curves by initial package, with tenure in months.

    The scorecard's churn rate is biased toward new packages, whose customers have had little time
    to churn. Here, retained customers (``num_rimasti``) are right-censored at their observed tenure.
    Only customers whose change log starts with an insert have a complete history and are included.
    """
    first_change = F.min(
        struct("variato_il", "variazione_id", "operazione", "pacchetto_id")
    )
    churn_date = F.min(
        when(P.is_closed() | P.is_deletion(), timestamp_to_date("variato_il"))
    )
    tenure_months = month_boundaries(
        coalesce(churn_date, lit(as_of)), F.min(timestamp_to_date("variato_il"))
    )
    tenures = (
        changes.filter(timestamp_to_date("variato_il") <= as_of)
        .groupBy("cliente_id")
        .agg(
            first_change.alias("first"),
            churn_date.alias("left_on"),
            tenure_months.alias("mesi"),
        )
        .filter(col("first.operazione") == codes.INSERTION)
    )
    package_window = Window.partitionBy("pacchetto_id")
    num_at_risk = F.sum("customers").over(package_window.orderBy(desc("mesi")))
    retention_rate = 1 - safe_divide("num_usciti", "num_a_rischio")
    return (
        tenures.groupBy(col("first.pacchetto_id").alias("pacchetto_id"), "mesi")
        .agg(count("*").alias("customers"), count("left_on").alias("num_usciti"))
        .select(
            "pacchetto_id",
            "mesi",
            num_at_risk.alias("num_a_rischio"),
            "num_usciti",
            (col("customers") - col("num_usciti")).alias("num_rimasti"),
        )
        .withColumn(
            "sopravvivenza",
            product(retention_rate).over(package_window.orderBy("mesi")),
        )
    )


def run_package_net_margin(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Report each package's annual margin after cashback and refunds."""
    raw = RawLayer(spark, source)
    return package_net_margin(
        raw.packages,
        raw.customers,
        raw.accounts,
        raw.transactions,
        raw.complaints,
        as_of,
    )


def run_package_segment_fit(spark: SparkSession, source: str) -> DataFrame:
    """Compare each package's customer segments with its target segment."""
    raw = RawLayer(spark, source)
    return package_segment_fit(raw.packages, raw.customers, raw.complaints)


def run_package_switches(spark: SparkSession, source: str) -> DataFrame:
    """Report monthly package switches and their effect on fee revenue."""
    raw = RawLayer(spark, source)
    return package_switches(raw.customer_changes, raw.packages)


def run_package_survival(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Report customer survival curves by initial package."""
    return package_survival(RawLayer(spark, source).customer_changes, as_of)
