"""Entity resolution for customer records that belong to the same person."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, lower, nullif, struct, trim

from sportello.functions.aggregates import cast_money, sum_amount
from sportello.operators.components import connected_components
from sportello.operators.frames import union_by_name
from sportello.operators.joins import lookup_join
from sportello.sources.raw import RawLayer
from sportello.sources.scratch import materialize


def duplicate_customer_clusters(
    customers: DataFrame, max_records_per_key: int = 20
) -> DataFrame:
    """Assign each record a person ID by matching transitively on email or on name and birth date.

    Match keys shared by more than `max_records_per_key` records are ignored as placeholders.
    """
    components = connected_components(
        _build_match_edges(customers, max_records_per_key)
    )
    cluster_members = materialize(components.withColumnRenamed("node", "cliente_id"))
    clusters = (
        cluster_members.join(customers, "cliente_id")
        .groupBy("component")
        .agg(
            F.min("cliente_id").alias("persona_id"),
            count("*").alias("num_anagrafiche"),
            sum_amount("aum").alias("aum_persona"),
        )
    )
    return customers.join(
        lookup_join(cluster_members, clusters, ["component"]), "cliente_id", "left"
    ).select(
        "cliente_id",
        coalesce("persona_id", "cliente_id").alias("persona_id"),
        coalesce("num_anagrafiche", lit(1)).alias("num_anagrafiche"),
        cast_money(coalesce("aum_persona", "aum")).alias("aum_persona"),
    )


def _build_match_edges(customers: DataFrame, max_records_per_key: int) -> DataFrame:
    """Link records sharing a match key to their lowest customer ID, avoiding all-pairs edges."""
    email_keys = customers.select("cliente_id", _normalize_identifier("email")).dropna()
    name_keys = customers.select(
        "cliente_id",
        _normalize_identifier("nome"),
        _normalize_identifier("cognome"),
        "data_nascita",
    ).dropna()
    match_key = struct("email", "nome", "cognome", "data_nascita").alias("identifier")
    customer_keys = union_by_name([email_keys, name_keys]).select(
        col("cliente_id").alias("a"), match_key
    )
    shared_keys = (
        customer_keys.groupBy("identifier")
        .agg(F.min("a").alias("b"), count("*").alias("holders"))
        .filter(col("holders").between(2, max_records_per_key))
    )
    return lookup_join(customer_keys, shared_keys, ["identifier"]).select("a", "b")


def _normalize_identifier(column: str) -> Column:
    return nullif(lower(trim(column)), lit("")).alias(column)


def run_duplicate_customer_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster duplicate customer records and total their assets per person."""
    return duplicate_customer_clusters(RawLayer(spark, source).customers)
