"""Monetary aggregates. Amounts remain exact decimals; only means and ratios are doubles."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide, when

MONEY_TOTAL_TYPE = "decimal(28,2)"


def cast_money(amount: Column) -> Column:
    """Cast an amount to the decimal type used for all published totals."""
    return amount.cast(MONEY_TOTAL_TYPE)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with zero, preserving the data type."""
    return coalesce(value, lit(0))


def fill_nulls_with_zero(*column_names: str) -> list[Column]:
    """Return the named columns with nulls replaced by zero."""
    return [coalesce_zero(name).alias(name) for name in column_names]


def sum_amount(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return cast_money(F.sum(amount))


def sum_amount_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning zero if there are none."""
    return cast_money(coalesce_zero(F.sum(amount)))


def sum_if(condition: Column, amount: Column) -> Column:
    """Sum `amount` where `condition` is true; other rows contribute zero."""
    return sum_amount(when(condition, amount).otherwise(0))


def sum_inflows() -> Column:
    """Sum the credit (positive) transaction amounts."""
    return sum_amount_or_zero(when(col("importo") > 0, col("importo")))


def sum_outflows() -> Column:
    """Sum the debit transaction amounts, preserving the negative sign."""
    return sum_amount_or_zero(when(col("importo") < 0, col("importo")))


def net_flow() -> Column:
    """Sum all transaction amounts, returning null if there are none.

    Reuses the inflow and outflow aggregates to avoid a third sum when computed alongside them.
    """
    return cast_money(when(count("importo") > 0, sum_inflows() + sum_outflows()))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if either operand is null or `denominator` is zero."""
    numerator, denominator = (
        col(c) if isinstance(c, str) else c for c in (numerator, denominator)
    )
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def exact_mean(amount: Column | str) -> Column:
    """Compute the mean from the exact sum, since Spark's decimal mean keeps only six places."""
    return safe_divide(F.sum(amount), count(amount))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in ``agg`` or ``select``."""
    return [column.alias(name) for name, column in columns.items()]


def merge_partial_sums(
    partial_sums: DataFrame, column_names: Iterable[str]
) -> list[Column]:
    """Return aggregates that combine partial sums, preserving column names and types."""
    dtypes = dict(partial_sums.dtypes)
    return [F.sum(name).cast(dtypes[name]).alias(name) for name in column_names]


def count_by_values(column: str, values: Mapping[str, str]) -> list[Column]:
    """Build a static pivot: count the rows where `column` equals each value, aliased by its key."""
    return [
        count_if(col(column) == value).alias(name) for name, value in values.items()
    ]
