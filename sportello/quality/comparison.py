"""Compare two builds of a table before a rule or platform change goes live."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit, struct, when

from sportello.clock import EXTRACT_DATE
from sportello.operators.frames import explode_records
from sportello.plans.rebuild import CUSTOMER_MART, Settings, rebuild
from sportello.session import execute_in_parallel
from sportello.sources.raw import RawLayer
from sportello.sources.warehouse import Warehouse


def table_diff(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Count mismatched rows per column between two tables with a unique, non-null `key`.

    The key column is compared over all rows and differs where either table is missing the row.
    Other columns are compared only over matched rows. ``esempio`` is a sample mismatched key.
    """
    sides = [
        df.select(key, struct(*old.columns).alias(side))
        for side, df in (("old", old), ("new", new))
    ]
    in_both = isnotnull("old") & isnotnull("new")

    def build_diff_metrics(column: str) -> dict:
        is_compared = lit(True) if column == key else in_both
        is_mismatch = is_compared & ~col("old")[column].eqNullSafe(col("new")[column])
        return dict(
            colonna=column,
            num_confrontate=count_if(is_compared),
            num_diverse=count_if(is_mismatch),
            esempio=F.min(when(is_mismatch, col(key))),
        )

    return (
        sides[0]
        .join(sides[1], key, "full")
        .agg(explode_records(map(build_diff_metrics, old.columns)))
    )


def run_customer_360_rule_impact(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Report which customer 360 columns change when only completed transactions are included."""

    def build_mart(settings: Settings) -> DataFrame:
        temp_warehouse = Warehouse(spark)
        rebuild(RawLayer(spark, source), temp_warehouse, settings, [CUSTOMER_MART])
        return temp_warehouse.read(CUSTOMER_MART).drop("etl_loaded_at")

    variants = [Settings(as_of), Settings(as_of, completed_only=True)]
    return table_diff(
        *execute_in_parallel(spark, build_mart, variants), key="cliente_id"
    )
