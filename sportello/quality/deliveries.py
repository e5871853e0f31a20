"""Detect anomalies in daily transaction volume per channel."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    day,
    dayofweek,
    explode,
    lead,
    lit,
    nullif,
    percentile,
    sequence,
    sqrt,
    when,
)

from sportello import codes
from sportello.clock import EXTRACT_DATE
from sportello.functions.dates import timestamp_to_date
from sportello.functions.rules import first_match, normalize_code
from sportello.sources.raw import RawLayer


def daily_volume_alerts(
    transactions: DataFrame,
    as_of: date,
    lookback_weeks: int = 8,
    lookback_months: int = 3,
    max_ratio: int = 2,
    max_stddevs: int = 4,
) -> DataFrame:
    """Compare each channel's row count per recording date with its historical median.

    The baseline is the same weekday over `lookback_weeks`. The bank's system postings are monthly,
    so they use the same day of the month over `lookback_months`. All rows recorded by `as_of` are
    counted, with channel codes normalized and blanks treated as null.

    Dates are gap-filled from each channel's first day, so a missing file shows as a zero count.
    A day is ``LOW`` or ``HIGH`` if it is off by more than a factor of `max_ratio` and, to avoid
    false alerts on low-volume channels, by more than `max_stddevs` Poisson standard deviations.
    Days with insufficient history get a null status.
    """
    channel = nullif(normalize_code("canale"), lit("")).alias("canale")
    daily_counts = (
        transactions.filter(timestamp_to_date("registrato_il") <= as_of)
        .groupBy(channel, timestamp_to_date("registrato_il").alias("day"))
        .count()
    )
    next_delivery_date = lead("day").over(Window.partitionBy("canale").orderBy("day"))
    gap_filled_counts = (
        daily_counts.withColumn(
            "until", coalesce(date_sub(next_delivery_date, 1), lit(as_of))
        )
        .withColumn("giorno", explode(sequence("day", "until")))
        .withColumn(
            "rows", when(col("giorno") == col("day"), col("count")).otherwise(0)
        )
    )

    def trailing_median(periods: int) -> Column:
        window = (
            Window.partitionBy("canale", "phase")
            .orderBy("giorno")
            .rowsBetween(-periods, -1)
        )
        return when(
            count("*").over(window) == periods, percentile("rows", 0.5).over(window)
        )

    is_monthly = col("canale") == codes.SYSTEM_CHANNEL
    day_of_cycle = when(is_monthly, day("giorno")).otherwise(dayofweek("giorno"))
    median = when(is_monthly, trailing_median(lookback_months)).otherwise(
        trailing_median(lookback_weeks)
    )
    actual = col("num_movimenti")
    expected = col("num_attesi")
    is_significant = F.abs(actual - expected) > max_stddevs * sqrt(expected + 1)
    status_rules = {
        "LOW": is_significant & (actual * max_ratio < expected),
        "HIGH": is_significant & (actual > expected * max_ratio),
        "OK": expected.isNotNull(),
    }
    return (
        gap_filled_counts.withColumn("phase", day_of_cycle)
        .select(
            "giorno",
            "canale",
            col("rows").alias("num_movimenti"),
            median.alias("num_attesi"),
        )
        .withColumn("verdetto", first_match(status_rules))
    )


def run_daily_volume_alerts(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Detect missing or duplicate deliveries from each channel's daily row count."""
    return daily_volume_alerts(RawLayer(spark, source).transactions, as_of)
