"""Read the raw tables with their declared schemas."""

import re
from collections.abc import Collection
from dataclasses import dataclass, field
from functools import cached_property
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import IntegralType

from sportello.sources.files import Folder, read_parquet_columns
from sportello.sources.schemas import RAW_TABLE_SCHEMAS, get_schema_ddl
from sportello.sources.warehouse import Warehouse

CATALOG_PREFIX = "catalog:"


class SchemaError(ValueError):
    """Raised when a declared column is missing from a raw table or has the wrong type."""


@dataclass(frozen=True)
class RawLayer:
    """Reader for the raw tables at `source`.

    The source is a directory of ``NAME.parquet`` tables, ``catalog:DATABASE``, or a warehouse root.
    """

    spark: SparkSession
    source: str
    _reading: str = field(
        default_factory=lambda: uuid4().hex, init=False, compare=False
    )

    @cached_property
    def _folder(self) -> Folder | None:
        return (
            None
            if self.source.startswith(CATALOG_PREFIX)
            else Folder(self.spark, self.source)
        )

    def path(self, table: str) -> str | None:
        """Return the table's Parquet path, or None for a catalog or warehouse table."""
        if self._folder is None or self._folder.holds(f"{table}/_commits"):
            return None
        return f"{self.source.rstrip('/')}/{table}.parquet"

    def is_single_file(self, table: str) -> bool:
        return self._folder.holds_file(f"{table}.parquet")

    def versions(self, table: str) -> dict[str, str]:
        """Map each file of a table to a version that changes when the file is rewritten.

        A catalog or warehouse table counts as one file, with a new version per `RawLayer` instance.
        """
        if self.path(table):
            return self._folder.versions(f"{table}.parquet")
        return {table: self._reading}

    def read(self, table: str, files: Collection[str] | None = None) -> DataFrame:
        """Read a table's declared columns, optionally from only the given `files`.

        The first and last files are validated so that a missing column is not read as nulls.
        """
        if not self.path(table):
            return self.conformed(table, files=files)
        df = self._scan(table, files, self.spark.read.schema(get_schema_ddl(table)))
        input_files = df._jdf.inputFiles()
        for file in (
            {input_files[0], input_files[len(input_files) - 1]}
            if len(input_files)
            else ()
        ):
            columns = [
                *read_parquet_columns(self.spark, file),
                *re.findall(r"/(\w+)=", file),
            ]
            _require_columns(table, [name.lower() for name in columns])
        return df.select(*RAW_TABLE_SCHEMAS[table])

    def conformed(
        self,
        table: str,
        optional: Collection[str] = (),
        files: Collection[str] | None = None,
    ) -> DataFrame:
        """Read a table from any exporter and conform it to the declared columns and types.

        String IDs and fractional scores are not cast, since the builders accept both.
        """
        source_df = self._as_stored(table, files)
        declared_types = RAW_TABLE_SCHEMAS[table]
        _require_columns(table, [*source_df.columns, *optional])

        def conform(name: str) -> Column:
            is_integer = isinstance(source_df.schema[name].dataType, IntegralType)
            skip_cast = declared_types[name] == "bigint" and not is_integer
            return col(name) if skip_cast else col(name).cast(declared_types[name])

        return source_df.select(
            [conform(name) for name in declared_types if name in source_df.columns]
        )

    def check_schema(self, table: str) -> None:
        """Raise `SchemaError` unless every declared column exists with its exact declared type."""
        actual_types = dict(self._as_stored(table).dtypes)
        errors = [
            f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
            for column, expected_type in RAW_TABLE_SCHEMAS[table].items()
            if actual_types.get(column) != expected_type
        ]
        if errors:
            raise SchemaError(f"{table}: {'; '.join(errors)}")

    def _as_stored(self, table: str, files: Collection[str] | None = None) -> DataFrame:
        if files is not None and not files:
            return self.spark.read.schema(get_schema_ddl(table)).parquet()
        if self.path(table):
            return self._scan(table, files, self.spark.read)
        if self._folder:
            return Warehouse(self.spark, self.source).read(table)
        return self.spark.table(f"{self.source.removeprefix(CATALOG_PREFIX)}.{table}")

    def _scan(
        self, table: str, files: Collection[str] | None, reader: DataFrameReader
    ) -> DataFrame:
        if files is None or files and self.is_single_file(table):
            return reader.parquet(self.path(table))
        return reader.options(
            **{"basePath": self.path(table)} if files else {}
        ).parquet(*files)

    @property
    def customers(self) -> DataFrame:
        return self.read("clienti")

    @property
    def accounts(self) -> DataFrame:
        return self.read("conti")

    @property
    def transactions(self) -> DataFrame:
        return self.read("movimenti")

    @property
    def complaints(self) -> DataFrame:
        return self.read("reclami")

    @property
    def packages(self) -> DataFrame:
        return self.read("pacchetti")

    @property
    def customer_changes(self) -> DataFrame:
        return self.read("clienti_variazioni")

    @property
    def transaction_lines(self) -> DataFrame:
        return self.read("movimenti_tracciato")


def _require_columns(table: str, columns: Collection[str]) -> None:
    if missing := sorted(RAW_TABLE_SCHEMAS[table].keys() - set(columns)):
        raise SchemaError(f"{table} lacks {', '.join(missing)}")
