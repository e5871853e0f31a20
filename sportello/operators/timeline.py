"""Windowed sums over date ranges that avoid the row explosion of a range join."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_date

from sportello.functions.aggregates import coalesce_zero
from sportello.operators.tasks import repartition_if_large


class DayRange(NamedTuple):
    """A sum of `column` over day offsets `first` to `last` inclusive; negative means earlier."""

    column: str
    first: int
    last: int


def with_range_sums(
    daily_df: DataFrame, key: str, date_col: str, **ranges: DayRange
) -> DataFrame:
    """Add sums over date ranges, cast to the summed column's type. Empty ranges sum to zero.

    `daily_df` must be pre-aggregated to a few rows per `key` and non-null `date_col`, so the number
    of days bounds every window. A range of any length is the difference of two cumulative sums.
    """
    dtypes = dict(daily_df.dtypes)
    window = Window.partitionBy(key).orderBy("_day_number")

    def cumulative_sum(column: str, offset: int) -> Column:
        return coalesce_zero(
            F.sum(column).over(window.rangeBetween(Window.unboundedPreceding, offset))
        )

    sums = {
        name: (cumulative_sum(column, end) - cumulative_sum(column, start - 1)).cast(
            dtypes[column]
        )
        for name, (column, start, end) in ranges.items()
    }
    with_day_number = repartition_if_large(daily_df, key).withColumn(
        "_day_number", unix_date(date_col)
    )
    return with_day_number.withColumns(sums).drop("_day_number")
