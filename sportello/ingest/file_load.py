"""Load delimited transaction files into a typed table and quarantine invalid lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, nullif, size, split, trim, when

from sportello.functions.rules import first_match
from sportello.operators.frames import union_by_name, with_columns_evaluated_once
from sportello.operators.joins import lookup_join
from sportello.session import execute_in_parallel
from sportello.sources.raw import RawLayer
from sportello.sources.schemas import TRANSACTION_FIELDS
from sportello.sources.warehouse import Warehouse

LOADED_TABLE = "movimenti_caricati"
QUARANTINE_TABLE = "movimenti_scartati"
ACCEPTED = "OK"

# File format: unquoted, semicolon-delimited fields, with patterns for IDs, dates and amounts.
DELIMITER = ";"
ID_PATTERN = r"\A[0-9]{1,18}\z"
DATE_PATTERN = r"\A(19|[2-9][0-9])[0-9]{2}-[0-9]{2}-[0-9]{2}\z"
AMOUNT_PATTERN = r"\A-?[0-9]{1,16}(\.[0-9]{1,2})?\z"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line, adding a validation status (``verdetto``) and typed fields if it is ``OK``.

    The status identifies the first failed check. Malformed lines never raise an error.
    """
    # Limit the split: one extra token is enough to detect a line with too many fields.
    tokens = split("riga", DELIMITER, len(TRANSACTION_FIELDS) + 1)
    fields = {
        name: nullif(trim(get("pieces", index)), lit(""))
        for index, name in enumerate(TRANSACTION_FIELDS)
    }
    parsed = lines
    for step in ({"pieces": tokens}, fields, {"verdetto": _validation_status()}):
        parsed = with_columns_evaluated_once(parsed, step)
    typed_columns = [
        when(col("verdetto") == ACCEPTED, col(name).try_cast(data_type)).alias(name)
        for name, data_type in TRANSACTION_FIELDS.items()
    ]
    return parsed.select(*lines.columns, "verdetto", *typed_columns)


def _validation_status() -> Column:
    txn_date = col("data_operazione")
    ids_valid = col("movimento_id").rlike(ID_PATTERN) & col("conto_id").rlike(
        ID_PATTERN
    )
    error_conditions = {
        "EMPTY": col("riga").isNull() | (trim("riga") == ""),
        "FIELD_COUNT": size("pieces") != len(TRANSACTION_FIELDS),
        "HEADER": col("movimento_id") == "movimento_id",
        "BAD_ID": ~ids_valid.eqNullSafe(True),
        "BAD_DATE": txn_date.isNotNull()
        & (~txn_date.rlike(DATE_PATTERN) | txn_date.try_cast("date").isNull()),
        "BAD_AMOUNT": ~col("importo").rlike(AMOUNT_PATTERN),
    }
    return first_match(error_conditions, ACCEPTED)


def load_files(warehouse: Warehouse, lines: DataFrame) -> None:
    """Append valid lines to the typed table and invalid lines, unchanged, to the quarantine table.

    Files arrive complete and are identified by name. Each table skips files it has already loaded,
    so the load is idempotent and can be retried if it fails between the two writes.
    """
    is_accepted = col("verdetto") == ACCEPTED
    table_specs = {
        LOADED_TABLE: (is_accepted, list(TRANSACTION_FIELDS)),
        QUARANTINE_TABLE: (~is_accepted, ["riga", "verdetto"]),
    }

    def append_new_files(table: str) -> None:
        row_filter, columns = table_specs[table]
        new_lines = lines
        if warehouse.exists(table):
            loaded_files = warehouse.read(table).select("nome_file").distinct()
            new_lines = lookup_join(lines, loaded_files, ["nome_file"], "left_anti")
        batch = (
            parse_lines(new_lines)
            .filter(row_filter)
            .select("riga_id", "nome_file", *columns)
        )
        warehouse.append(table, with_batch_id(batch, warehouse, table))

    execute_in_parallel(warehouse.spark, append_new_files, table_specs)


def with_batch_id(df: DataFrame, warehouse: Warehouse, table: str) -> DataFrame:
    """Add a batch ID column (``consegna``) greater than any batch ID already in `table`."""
    return df.withColumn("consegna", lit(warehouse.version(table) + 1))


def build_load_report(warehouse: Warehouse) -> DataFrame:
    """Return every line loaded so far with its validation status and, if accepted, its fields."""
    accepted = warehouse.read(LOADED_TABLE).withColumn("verdetto", lit(ACCEPTED))
    all_lines = union_by_name([accepted, warehouse.read(QUARANTINE_TABLE)])
    return all_lines.select("riga_id", "nome_file", "verdetto", *TRANSACTION_FIELDS)


def run_transaction_file_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load delimited transaction files and quarantine invalid lines with a rejection reason."""
    warehouse = Warehouse(spark, target)
    load_files(warehouse, RawLayer(spark, source).transaction_lines)
    return build_load_report(warehouse)
