"""DataFrame reshaping helpers."""

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, pmod, struct, xxhash64


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def split_by_key(df: DataFrame, column: str, num_buckets: int) -> list[DataFrame]:
    """Split `df` into `num_buckets` DataFrames by hash of `column`, keeping equal keys together."""
    return [
        df.filter(pmod(xxhash64(column), lit(num_buckets)) == bucket)
        for bucket in range(num_buckets)
    ]


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Return a generator expression that emits one row per record of columns or literals."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return inline(array(*structs))


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns so that they are evaluated only once per row.

    Spark inlines a regular column's expression into every downstream filter that references it,
    but never inlines a generator expression.
    """
    return df.select("*", explode_records([columns]))
