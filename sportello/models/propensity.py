"""Propensity models for customer churn, customer inactivity and complaint acceptance."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    datediff,
    lit,
    log1p,
    struct,
    when,
)

from sportello import codes
from sportello.clock import EXTRACT_DATE, add_months
from sportello.functions import predicates as P
from sportello.functions.aggregates import coalesce_zero
from sportello.functions.rules import INACTIVITY_MONTHS, normalize_code
from sportello.marts.customers import customer_complaint_kpis
from sportello.models.features import profile_predictors
from sportello.models.logistic import (
    TrainTestSplit,
    make_kfold_splits,
    predict_held_out_probabilities,
)
from sportello.operators.joins import lookup_join
from sportello.operators.owners import aggregate_by_customer, filter_accounts_with_owner
from sportello.sources.raw import RawLayer

# Trailing window lengths, in months, for the transaction counts that capture declining activity.
TREND_MONTHS = (1, 3, 6, 12)


def churn_propensity(
    customers: DataFrame, packages: DataFrame, complaints: DataFrame, as_of: date
) -> DataFrame:
    """Estimate each customer's probability of having churned from profile, package and complaints."""
    package_lookup = packages.select(
        "pacchetto_id", "canone_mensile", col("segmento").alias("target")
    )
    predictors = {
        **profile_predictors(as_of),
        "fee": col("canone_mensile"),
        "package_fits": normalize_code("target") == normalize_code("segmento"),
        "complaints": log1p(coalesce_zero("num_reclami_totali")),
        "grave_complaints": log1p(coalesce_zero("num_reclami_priorita_alta")),
        "refused_complaints": log1p(coalesce_zero("num_rifiutati")),
        "satisfaction": col("soddisfazione_media"),
    }
    examples = (
        lookup_join(customers, package_lookup, ["pacchetto_id"], "left")
        .join(customer_complaint_kpis(complaints), "cliente_id", "left")
        .withColumns({"churned": P.is_closed(), **predictors})
        .select("cliente_id", "churned", *predictors)
    )
    scored = predict_held_out_probabilities(
        examples, "churned", list(predictors), make_kfold_splits("cliente_id")
    )
    return scored.select("cliente_id", "churned", "probabilita")


def complaint_acceptance(
    complaints: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Predict each complaint's acceptance probability from features known at filing time."""
    is_decided = col("esito").isin(codes.ACCEPTED, codes.REFUSED)
    # Deduplicate complaints by taking the max struct, which prefers non-nulls and ignores outcomes.
    filing_fields = F.max(struct("priorita", "cliente_id", "data_apertura"))
    deduplicated = complaints.groupBy("reclamo_id").agg(
        bool_or(when(is_decided, P.is_accepted())).alias("accolto"),
        filing_fields["cliente_id"].alias("cliente_id"),
        normalize_code(filing_fields["priorita"]).alias("priority"),
        datediff(lit(as_of), filing_fields["data_apertura"]).alias("days_ago"),
    )
    profile_features = profile_predictors(as_of)
    profiles = customers.withColumns(profile_features).select(
        "cliente_id", *profile_features
    )
    examples = lookup_join(deduplicated, profiles, ["cliente_id"], "left")
    predictors = ["priority", "days_ago", *profile_features]
    scored = predict_held_out_probabilities(
        examples, "accolto", predictors, make_kfold_splits("reclamo_id")
    )
    return scored.select("reclamo_id", "accolto", "probabilita")


def inactivity_prediction(
    transactions: DataFrame, accounts: DataFrame, as_of: date
) -> DataFrame:
    """Return the inactivity probability and actual outcome for customers active six months ago.

    To avoid leakage from those six months, the model is trained on the same task with the cutoff
    shifted back another six months.
    """
    cutoff = add_months(as_of, -INACTIVITY_MONTHS)
    train_df = _build_inactivity_examples(
        transactions, accounts, add_months(cutoff, -INACTIVITY_MONTHS), cutoff
    )
    test_df = _build_inactivity_examples(transactions, accounts, cutoff, as_of)
    output_cols = ["cliente_id", "num_movimenti_12m", "inattivo"]
    predictors = [
        name for name in test_df.columns if name not in (*output_cols, "cutoff")
    ]
    split = TrainTestSplit(
        training=col("cutoff") < cutoff, scored=col("cutoff") == cutoff
    )
    scored = predict_held_out_probabilities(
        train_df.unionByName(test_df), "inattivo", predictors, [split]
    )
    return scored.select(*output_cols, "probabilita")


def _build_inactivity_examples(
    transactions: DataFrame, accounts: DataFrame, cutoff: date, horizon_end: date
) -> DataFrame:
    """Build features for the year up to `cutoff`, labelled by inactivity from then to `horizon_end`."""
    transaction_date = col("data_operazione")
    in_feature_window = transaction_date <= cutoff
    counts = {
        f"last_{months}m": count_if(
            in_feature_window & (transaction_date > add_months(cutoff, -months))
        )
        for months in TREND_MONTHS
    }
    counts["salaries"] = count_if(in_feature_window & P.is_salary())
    activity = aggregate_by_customer(
        transactions.filter(
            (transaction_date > add_months(cutoff, -12))
            & (transaction_date <= horizon_end)
        ),
        filter_accounts_with_owner(accounts),
        sums={**counts, "later": count_if(~in_feature_window)},
        maxima={"latest": F.max(when(in_feature_window, transaction_date))},
    )
    days_inactive = datediff(lit(cutoff), "latest")
    return activity.filter(col("last_12m") > 0).select(
        "cliente_id",
        lit(cutoff).alias("cutoff"),
        col("last_12m").alias("num_movimenti_12m"),
        (col("later") == 0).alias("inattivo"),
        days_inactive.alias("silent_days"),
        log1p(days_inactive).alias("log_silent_days"),
        *(log1p(name).alias(name) for name in counts),
    )


def run_churn_propensity_model(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Predict each customer's churn probability, a finer-grained take on the complaint-count rule."""
    raw = RawLayer(spark, source)
    return churn_propensity(raw.customers, raw.packages, raw.complaints, as_of)


def run_complaint_acceptance_model(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Predict each complaint's acceptance probability, to help triage pending complaints."""
    raw = RawLayer(spark, source)
    return complaint_acceptance(raw.complaints, raw.customers, as_of)


def run_inactivity_prediction(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Predict each active customer's probability of six months of inactivity, with a backtest."""
    raw = RawLayer(spark, source)
    return inactivity_prediction(raw.transactions, raw.accounts, as_of)
