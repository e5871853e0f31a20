"""Catalog views over warehouse files, for SQL users and dashboards."""

from collections.abc import Iterable

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def create_or_replace_view(
    spark: SparkSession, database: str, name: str, query: str
) -> None:
    """Create the view ``database.name``, or alter it in place so it stays available to readers."""
    namespace = ".".join(map(quoted, database.split(".")))
    view = f"{namespace}.{quoted(name)}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(view) else 'CREATE'} VIEW {view} AS {query}"
    )


def build_union_sql(schema: StructType, paths: Iterable[str]) -> str:
    """Build a query that unions the columns in `schema` across zero or more Parquet directories."""
    select_list = ", ".join(map(quoted, schema.names))
    typed_nulls = [
        f"CAST(NULL AS {field.dataType.simpleString()}) {quoted(field.name)}"
        for field in schema
    ]
    scans = [f"SELECT {select_list} FROM parquet.{quoted(path)}" for path in paths]
    return " UNION ALL ".join(scans) or f"SELECT {', '.join(typed_nulls)} WHERE false"


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
