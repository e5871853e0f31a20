"""Test helpers for writing small raw tables, comparing results and simulating job failures."""

import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from io import StringIO
from itertools import count
from math import isclose
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from sportello.definitions import load_sql_definitions
from sportello.sources.files import Folder
from sportello.sources.schemas import RAW_TABLE_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(9,4)": pa.decimal128(9, 4),
}


def get_sample_data_path(scale: str) -> str:
    """Return the sample dataset directory for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def create_arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of the given raw table.

    Omitted columns are null. Dates and amounts may be passed as strings.
    """

    def cast_value(value, data_type: str):
        if value is None or data_type == "string":
            return value
        if data_type == "bigint":
            return int(value)
        parsers = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}
        return parsers.get(data_type, Decimal)(str(value))

    column_types = RAW_TABLE_SCHEMAS[table]
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in column_types.items()}
    )
    records = [
        {name: cast_value(value, column_types[name]) for name, value in row.items()}
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_bank(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all raw tables to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in RAW_TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(table, tables.get(table, [])),
            folder / f"{table}.parquet",
        )
    return str(folder)


def append_raw_files(source: Path, **tables: Iterable[Mapping]) -> str:
    """Append a Parquet file to each given raw table. Other tables are created empty if missing."""
    for table in RAW_TABLE_SCHEMAS:
        table_dir = source / f"{table}.parquet"
        if table in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            file_path = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
            pq.write_table(create_arrow_table(table, tables.get(table, [])), file_path)
    return str(source)


def run_query(source: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the raw tables in `source` and return its rows."""
    return _fetch_columns_and_rows(source, sql)[1]


def _fetch_columns_and_rows(source: str, sql: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for path in Path(source).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, excluding the ``etl_loaded_at`` column."""
    table = df.drop("etl_loaded_at").toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that rows match in any order, comparing floats with a tolerance and other values exactly."""

    def sort_key(row: tuple) -> list:
        exact_key = [
            (0,) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]
        return [exact_key, [value for value in row if isinstance(value, float)]]

    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        return a == b

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_definition(result: DataFrame, name: str, source: str) -> None:
    """Assert that `result` has the same columns and rows as the named SQL definition."""
    columns, rows = _fetch_columns_and_rows(source, load_sql_definitions()[name])
    assert result.drop("etl_loaded_at").columns == columns
    assert_same_rows(collect_rows(result), rows)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at_commit(
    table: str, after: int = 0, committed: bool = False
) -> Iterator[None]:
    """Inject and expect a job failure at the next commit to `table` once `after` commits succeed.

    The job fails with the rows written but uncommitted, or just after the commit if `committed` is set.
    """
    original_create_text = Folder.create_text
    commit_counter = count()

    def create_text_or_fail(folder: Folder, name: str, text: str) -> None:
        should_fail = name.startswith(f"{table}/") and next(commit_counter) >= after
        if committed or not should_fail:
            original_create_text(folder, name, text)
        if should_fail:
            raise SimulatedJobFailure(f"stopped at {table}")

    with patch.object(Folder, "create_text", create_text_or_fail):
        with pytest.raises(
            (SimulatedJobFailure, StreamingQueryException), match="stopped at"
        ):
            yield


def count_scanned_rows(df: DataFrame) -> int:
    """Run a query and count the rows output by its file scans. The query must not contain a shuffle."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    )


def get_physical_plan(df: DataFrame) -> str:
    buffer = StringIO()
    with redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()
