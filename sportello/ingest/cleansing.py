"""Raw layer cleansing: normalize codes and deduplicate transactions and complaints.

The marts read raw rows as is. Using this job's target as their source ensures that they count only
the latest version of each transaction and do not miss codes with inconsistent case or padding.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    col,
    count,
    count_if,
    lit,
    nullif,
)

from sportello import codes
from sportello.functions.aggregates import coalesce_zero, sum_amount, sum_amount_or_zero
from sportello.functions.rules import normalize_code
from sportello.ingest.upsert import latest_versions
from sportello.operators.frames import union_by_name
from sportello.operators.ordered import top_n_per_group
from sportello.session import execute_in_parallel
from sportello.sources.raw import RawLayer
from sportello.sources.warehouse import Warehouse

CODED_COLUMNS = (
    "stato",
    "segmento",
    "tipo_operazione",
    "categoria",
    "canale",
    "priorita",
    "esito",
)
# Amount column used for each table's control total.
AMOUNT_COLUMN_BY_TABLE = {
    "clienti": "aum",
    "conti": "saldo",
    "movimenti": "importo",
    "reclami": "rimborso_importo",
    "pacchetti": "canone_mensile",
}
COMPLAINT_STATUS_ORDER = [codes.OPEN, codes.IN_PROGRESS, codes.CLOSED]


def _normalize_codes(df: DataFrame) -> dict[str, Column]:
    code_columns = [name for name in df.columns if name in CODED_COLUMNS]
    return {name: nullif(normalize_code(name), lit("")) for name in code_columns}


def furthest_versions(complaints: DataFrame) -> DataFrame:
    """Deduplicate complaints, keeping the most advanced status and breaking ties by lowest values."""
    status_rank = coalesce_zero(
        array_position(lit(COMPLAINT_STATUS_ORDER), col("stato"))
    )
    tiebreakers = [
        "stato",
        "rimborso_importo",
        *complaints.drop("stato", "rimborso_importo").columns,
    ]
    order_by = [status_rank.desc(), *map(asc_nulls_last, tiebreakers)]
    return top_n_per_group(complaints, ["reclamo_id"], order_by)


def cleanse(table: str, df: DataFrame) -> DataFrame:
    """Normalize codes, convert blank codes to null, and deduplicate transactions and complaints."""
    normalized = df.withColumns(_normalize_codes(df))
    deduplicate = {"movimenti": latest_versions, "reclami": furthest_versions}.get(
        table
    )
    return deduplicate(normalized) if deduplicate else normalized


def build_cleansing_report(
    table: str, raw_df: DataFrame, cleansed_df: DataFrame
) -> DataFrame:
    """Report rows read, corrected and written, and the amount written, per normalized status."""
    normalized_codes = _normalize_codes(raw_df)
    null_status = lit(None).cast("string")
    is_corrected = reduce(
        or_, (~col(name).eqNullSafe(code) for name, code in normalized_codes.items())
    )
    status = normalized_codes.get("stato", null_status).alias("stato")
    input_stats = raw_df.groupBy(status).agg(
        count("*").alias("num_lette"), count_if(is_corrected).alias("num_corrette")
    )
    output_stats = cleansed_df.groupBy(status).agg(
        count("*").alias("num_scritte"),
        sum_amount(AMOUNT_COLUMN_BY_TABLE[table]).alias("amount"),
    )
    count_columns = ("num_lette", "num_corrette", "num_scritte")
    return (
        union_by_name([input_stats, output_stats])
        .groupBy(lit(table).alias("tabella"), "stato")
        .agg(
            *(coalesce_zero(F.sum(name)).alias(name) for name in count_columns),
            sum_amount_or_zero("amount").alias("tot_scritto"),
        )
    )


def run_raw_layer_cleansing(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write a cleansed copy of the five raw tables that other jobs can use as their source."""
    raw = RawLayer(spark, source)
    warehouse = Warehouse(spark, target)

    def cleanse_and_write(table: str) -> DataFrame:
        raw_df = raw.read(table)
        return build_cleansing_report(
            table, raw_df, warehouse.replace(table, cleanse(table, raw_df))
        )

    return union_by_name(
        execute_in_parallel(spark, cleanse_and_write, AMOUNT_COLUMN_BY_TABLE)
    )
