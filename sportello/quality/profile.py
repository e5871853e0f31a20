"""Column profiling with exact null, cardinality and skew statistics."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, when

from sportello.functions.aggregates import alias_columns, fill_nulls_with_zero
from sportello.operators.frames import explode_records, union_by_name
from sportello.sources.raw import RawLayer
from sportello.sources.schemas import EXTRACT_TABLES


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null, distinct and singleton counts and the top value frequency per column."""
    columns = [(table, column) for table, df in tables.items() for column in df.columns]
    frequency = col("rows")
    is_not_null = col("present")
    metrics = {
        "num_righe": F.sum(frequency),
        "num_nulli": F.sum(when(~is_not_null, frequency)),
        "num_distinti": count_if(is_not_null),
        "frequenza_massima": F.max(when(is_not_null, frequency)),
        "num_unici": count_if(is_not_null & (frequency == 1)),
    }
    profile = (
        _value_frequencies(tables, columns)
        .groupBy("column")
        .agg(*alias_columns(metrics))
    )
    column_names = profile.sparkSession.range(0, 1, numPartitions=1).select(
        explode_records(
            dict(column=index, tabella=table, colonna=column)
            for index, (table, column) in enumerate(columns)
        )
    )
    full_profile = column_names.join(profile, "column", "left")
    return full_profile.select("tabella", "colonna", *fill_nulls_with_zero(*metrics))


def _value_frequencies(
    tables: Mapping[str, DataFrame], columns: list[tuple[str, str]]
) -> DataFrame:
    """Count rows per column index and distinct value.

    Columns of the same data type are aggregated together, so values keep their compact native
    type instead of being cast to strings, and each column is scanned once.
    """
    unpivoted_by_type = defaultdict(list)
    for table, df in tables.items():
        for dtype in dict.fromkeys(dtype for _, dtype in df.dtypes):
            unpivot_expr = explode_records(
                dict(column=columns.index((table, name)), value=col(name))
                for name, column_dtype in df.dtypes
                if column_dtype == dtype
            )
            unpivoted_by_type[dtype].append(df.select(unpivot_expr))
    return union_by_name(
        union_by_name(dfs)
        .groupBy("column", "value")
        .agg(count("*").alias("rows"))
        .select("column", "rows", isnotnull("value").alias("present"))
        for dfs in unpivoted_by_type.values()
    )


def run_raw_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile nulls, cardinality and skew of every column of the raw extract."""
    raw = RawLayer(spark, source)
    return column_profile({table: raw.read(table) for table in EXTRACT_TABLES})
