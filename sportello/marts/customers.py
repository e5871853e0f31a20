"""The customer 360 mart and its four staging tables, each with one row per customer.

Raw rows are not deduplicated, and rows with a null customer id are aggregated as one group.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from sportello import codes
from sportello.clock import EXTRACT_DATE
from sportello.functions import predicates as P
from sportello.functions import rules
from sportello.functions.aggregates import (
    count_by_values,
    sum_inflows,
    net_flow,
    sum_outflows,
    safe_divide,
    sum_if,
    merge_partial_sums,
    sum_amount,
    sum_amount_or_zero,
    fill_nulls_with_zero,
)
from sportello.functions.dates import in_trailing_months, year_boundaries
from sportello.operators.joins import lookup_join
from sportello.operators.ordered import top_n_per_group
from sportello.operators.owners import aggregate_by_customer
from sportello.operators.samples import Sample
from sportello.sources.raw import RawLayer

CUSTOMER_MART = "dm_cliente_360"

COMPLAINT_STATUS_COUNTS = {
    "num_reclami_aperti": codes.OPEN,
    "num_reclami_in_lavorazione": codes.IN_PROGRESS,
    "num_reclami_chiusi": codes.CLOSED,
}
COMPLAINT_OUTCOME_COUNTS = {
    "num_accolti": codes.ACCEPTED,
    "num_rifiutati": codes.REFUSED,
}


def customer_account_kpis(accounts: DataFrame, as_of: date) -> DataFrame:
    """Compute account counts, balance, overdraft limit and tenure over accounts of any status."""
    return (
        accounts.groupBy("cliente_id")
        .agg(
            count("*").alias("num_conti"),
            count_if(col("stato") == codes.ACTIVE).alias("num_conti_attivi"),
            sum_amount("saldo").alias("saldo_totale"),
            sum_amount("fido_accordato").alias("fido_totale"),
            F.min("data_apertura").alias("data_primo_conto"),
            F.max("data_apertura").alias("data_ultimo_conto"),
        )
        .withColumn("anni_anzianita", year_boundaries(lit(as_of), "data_primo_conto"))
    )


def customer_transaction_kpis(
    transactions: DataFrame,
    accounts: DataFrame,
    as_of: date,
    months: int = 12,
    completed_only: bool = False,
) -> DataFrame:
    """Compute cash flow, salary, card and investment KPIs over the trailing `months`.

    Transactions of any status are included unless `completed_only` is set. Outflows stay negative;
    investments are purchases net of sales.
    """
    recent = _filter_recent_transactions(transactions, as_of, months, completed_only)
    return _sums_to_kpis(
        aggregate_by_customer(
            recent, accounts, _activity_aggregates(), _last_transaction_date_aggregate()
        )
    )


def customer_activity(
    transactions: DataFrame,
    accounts: DataFrame,
    as_of: date,
    months: int = 12,
    completed_only: bool = False,
    sample: Sample | None = None,
) -> DataFrame:
    """Compute `customer_transaction_kpis` and `customer_top_spend_category` in a single scan.

    The top category is returned in the ``top`` struct column.
    """
    activity_aggs = _activity_aggregates()
    spend_agg = {"spend": sum_amount(when(P.is_spend(), col("importo")))}
    recent = _filter_recent_transactions(transactions, as_of, months, completed_only)
    category_totals = aggregate_by_customer(
        recent,
        accounts,
        activity_aggs | spend_agg,
        _last_transaction_date_aggregate(),
        ["categoria"],
        sample,
    )
    customer_totals = category_totals.groupBy("cliente_id").agg(
        *merge_partial_sums(category_totals, activity_aggs),
        F.max("data_ultimo_movimento").alias("data_ultimo_movimento"),
        top_spend_category("spend").alias("top"),
    )
    return _sums_to_kpis(customer_totals)


def transaction_kpis_of(activity: DataFrame) -> DataFrame:
    return activity.drop("top")


def top_spend_category_of(activity: DataFrame) -> DataFrame:
    category = col("top.categoria").alias("categoria_top")
    spend = -col("top.spend")
    customers_with_spend = activity.filter(col("top").isNotNull())
    return customers_with_spend.select("cliente_id", category, spend.alias("tot_speso"))


def top_spend_category(debit_col: str) -> Column:
    """Return an aggregate expression that selects the category with the highest spend, as a struct."""
    # Debits are negative, so the minimum struct has the highest spend. Ties break by category name.
    sort_key = struct(debit_col, isnull("categoria").alias("is_missing"), "categoria")
    return F.min(when(isnotnull(debit_col), sort_key))


def _filter_recent_transactions(
    transactions: DataFrame, as_of: date, months: int, completed_only: bool
) -> DataFrame:
    recent = transactions.filter(in_trailing_months("data_operazione", as_of, months))
    return recent.filter(P.is_completed()) if completed_only else recent


def _activity_aggregates() -> dict[str, Column]:
    amount = col("importo")
    return {
        "num_movimenti_12m": count("*"),
        "tot_entrate_12m": sum_inflows(),
        "tot_uscite_12m": sum_outflows(),
        "saldo_netto_12m": net_flow(),
        "num_importi": count(amount),
        "num_stipendi": count_if(P.is_salary()),
        "tot_stipendi": sum_if(P.is_salary(), amount),
        "num_pag_carta": count_if(P.is_card_payment()),
        "num_investimenti": count_if(P.is_investment()),
        "tot_investimenti": sum_if(P.is_investment(), -amount),
    }


def _last_transaction_date_aggregate() -> dict[str, Column]:
    return {"data_ultimo_movimento": F.max("data_operazione")}


def _sums_to_kpis(totals: DataFrame) -> DataFrame:
    """Replace the count of non-null amounts with the mean amount, keeping the other columns."""
    mean_amount = safe_divide("saldo_netto_12m", "num_importi").alias("importo_medio")
    return totals.select(
        [mean_amount if name == "num_importi" else name for name in totals.columns]
    )


def aggregate_complaints_by_customer(complaints: DataFrame) -> DataFrame:
    """Aggregate complaints per customer into measures that roll up over any set of customers."""
    return complaints.groupBy("cliente_id").agg(
        count("*").alias("num_reclami_totali"),
        *count_by_values("stato", COMPLAINT_STATUS_COUNTS),
        count_if(P.is_high_priority()).alias("num_reclami_priorita_alta"),
        *count_by_values("esito", COMPLAINT_OUTCOME_COUNTS),
        sum_amount_or_zero("rimborso_importo").alias("tot_rimborsi"),
        F.sum(col("soddisfazione").cast("decimal(28,6)")).alias("somma_voti"),
        count("soddisfazione").alias("num_voti"),
        F.max("data_apertura").alias("data_ultimo_reclamo"),
    )


def customer_complaint_kpis(complaints: DataFrame) -> DataFrame:
    """Count all-time complaints by status, priority and outcome, with refunds and satisfaction."""
    return aggregate_complaints_by_customer(complaints).select(
        "cliente_id",
        "num_reclami_totali",
        *COMPLAINT_STATUS_COUNTS,
        "num_reclami_priorita_alta",
        *COMPLAINT_OUTCOME_COUNTS,
        "tot_rimborsi",
        safe_divide("somma_voti", "num_voti").alias("soddisfazione_media"),
        "data_ultimo_reclamo",
    )


def customer_top_spend_category(
    transactions: DataFrame, accounts: DataFrame, as_of: date, months: int = 12
) -> DataFrame:
    """Return each customer's top category by total completed debits over the trailing `months`.

    A null category is eligible. Ties break by ascending category name, with nulls last.
    """
    debits = transactions.filter(
        P.is_spend() & in_trailing_months("data_operazione", as_of, months)
    )
    category_spend = aggregate_by_customer(
        debits, accounts, {"tot_speso": sum_amount(-col("importo"))}, by=["categoria"]
    )
    order_by = [desc("tot_speso"), asc_nulls_last("categoria")]
    top_categories = top_n_per_group(category_spend, ["cliente_id"], order_by)
    return top_categories.withColumnRenamed("categoria", "categoria_top")


def customer_360(
    customers: DataFrame,
    packages: DataFrame,
    account_kpis: DataFrame,
    transaction_kpis: DataFrame,
    complaint_kpis: DataFrame,
    top_categories: DataFrame,
    as_of: date,
    loaded_at: datetime,
) -> DataFrame:
    """Build the mart with each customer's profile, package, staged KPIs and three labels.

    Closed customers are included. Complaint counts default to zero, whereas account and transaction
    measures stay null for customers without accounts or recent transactions.
    """
    package_lookup = packages.select(
        "pacchetto_id", col("nome").alias("pacchetto_nome"), "canone_mensile"
    )
    mart = lookup_join(customers, package_lookup, ["pacchetto_id"], "left")
    for staging_df in (account_kpis, transaction_kpis, complaint_kpis, top_categories):
        mart = mart.join(staging_df, "cliente_id", "left")
    return mart.select(
        "cliente_id",
        "nome",
        "cognome",
        "data_nascita",
        year_boundaries(lit(as_of), "data_nascita").alias("eta"),
        "genere",
        "citta",
        "regione",
        "email",
        col("stato").alias("stato_cliente"),
        "segmento",
        "pacchetto_id",
        "pacchetto_nome",
        "canone_mensile",
        "data_apertura",
        "aum",
        "reddito_annuo",
        "score_credito",
        "num_conti",
        "num_conti_attivi",
        "saldo_totale",
        "fido_totale",
        "anni_anzianita",
        "num_movimenti_12m",
        "tot_entrate_12m",
        "tot_uscite_12m",
        "saldo_netto_12m",
        "num_stipendi",
        "tot_stipendi",
        "num_pag_carta",
        "num_investimenti",
        "tot_investimenti",
        "data_ultimo_movimento",
        col("categoria_top").alias("categoria_spesa_top"),
        *fill_nulls_with_zero(
            "num_reclami_totali",
            "num_reclami_aperti",
            "num_reclami_priorita_alta",
            "tot_rimborsi",
        ),
        "soddisfazione_media",
        *_labels(as_of),
        lit(loaded_at).alias("etl_loaded_at"),
    )


def label_customers(
    customers: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    complaints: DataFrame,
    as_of: date,
) -> DataFrame:
    """Add the complaint count and the mart's labels to `customers` without building the full mart."""
    activity = customer_transaction_kpis(transactions, accounts, as_of)
    return (
        customers.join(activity, "cliente_id", "left")
        .join(aggregate_complaints_by_customer(complaints), "cliente_id", "left")
        .select(
            *customers.columns,
            *fill_nulls_with_zero("num_reclami_totali"),
            *_labels(as_of),
        )
    )


def churn_risk_label() -> Column:
    """Return the churn risk label. Customers must already be joined with their complaint measures."""
    high_priority_count = col("num_reclami_priorita_alta")
    complaint_count = col("num_reclami_totali")
    return rules.complaint_churn_risk(high_priority_count, complaint_count)


def _labels(as_of: date) -> list[Column]:
    engagement = rules.engagement_status(
        col("data_ultimo_movimento"), col("num_movimenti_12m"), as_of
    )
    return [
        rules.value_tier(col("aum")).alias("value_tier"),
        churn_risk_label().alias("churn_risk_reclami"),
        engagement.alias("engagement_status"),
    ]


def run_customer_account_kpis(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Compute account counts, balance, overdraft limit and tenure per customer."""
    return customer_account_kpis(RawLayer(spark, source).accounts, as_of)


def run_customer_transaction_kpis(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Compute trailing twelve-month cash flow, salary, card and investment KPIs per customer."""
    raw = RawLayer(spark, source)
    return customer_transaction_kpis(raw.transactions, raw.accounts, as_of)


def run_customer_complaint_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Compute complaint, refund and satisfaction KPIs per customer."""
    return customer_complaint_kpis(RawLayer(spark, source).complaints)


def run_customer_top_spend_category(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Return each customer's top spending category over the trailing twelve months."""
    raw = RawLayer(spark, source)
    return customer_top_spend_category(raw.transactions, raw.accounts, as_of)
