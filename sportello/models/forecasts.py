"""Per-segment forecasts of transaction volume and engagement label distribution."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    explode,
    lit,
    map_from_arrays,
    posexplode,
    transform,
    when,
)

from sportello.clock import (
    EXTRACT_DATE,
    add_months,
    last_month_end,
    month_end,
    month_start,
)
from sportello.functions.aggregates import coalesce_zero, safe_divide
from sportello.functions.predicates import is_completed
from sportello.functions.rules import ENGAGEMENT_LABELS
from sportello.marts.snapshots import get_snapshot_columns, with_trailing_activity
from sportello.operators.frames import explode_records
from sportello.operators.owners import aggregate_by_segment_and_month
from sportello.sources.raw import RawLayer
from sportello.sources.scratch import materialize


def segment_volume_forecast(
    transactions: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    as_of: date,
    horizon: int = 3,
    base_months: int = 6,
) -> DataFrame:
    """Forecast monthly transaction counts per segment, and backtest on the last complete months.

    A forecast is the segment's recent volume, scaled by the change in bank-wide volume between
    the same months a year earlier. Sharing that seasonal factor reduces noise in small segments.
    """
    cutoff = last_month_end(as_of)
    completed = transactions.filter(is_completed() & (col("data_operazione") <= cutoff))
    monthly = materialize(
        aggregate_by_segment_and_month(
            completed, accounts, customers, {"rows": count("*")}
        )
    )
    recent = monthly.filter(
        col("mese") >= month_start(cutoff, -12 - horizon - base_months)
    )
    bank_volume = dict(recent.groupBy("mese").agg(F.sum("rows")).collect())

    def sum_volume(start: date, end: date) -> Column:
        return coalesce_zero(F.sum(when(col("mese").between(start, end), col("rows"))))

    def build_forecast(origin: date, months_ahead: int) -> dict:
        month = month_start(origin, months_ahead)
        base_period = [month_start(origin, -lag) for lag in range(base_months)]
        return dict(
            mese=month,
            num_movimenti=when(lit(month <= cutoff), sum_volume(month, month)),
            num_previsti=sum_volume(base_period[-1], base_period[0])
            * _seasonal_factor(bank_volume, base_period, month),
        )

    origins = [month_start(cutoff, -horizon), cutoff]
    forecasts = [
        build_forecast(origin, step + 1)
        for origin in origins
        for step in range(horizon)
    ]
    return monthly.groupBy("segmento").agg(explode_records(forecasts))


def _seasonal_factor(
    bank_volume: Mapping[date, int], base_period: list[date], month: date
) -> float:
    """Return the expected ratio of the volume in `month` to the total volume in `base_period`."""
    prior_year_volumes = [
        bank_volume.get(add_months(day, -12), 0) for day in (month, *base_period)
    ]
    if all(prior_year_volumes):
        return prior_year_volumes[0] / sum(prior_year_volumes[1:])
    # Without complete prior-year history, fall back to the mean of the available base months.
    return 1 / max(1, sum(day in bank_volume for day in base_period))


def engagement_projection(
    customers: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    as_of: date,
    months: int = 12,
) -> DataFrame:
    """Project customer counts by segment and engagement label from last month's transition rates.

    Uses one Markov chain per segment. A label with no customers a month ago is an absorbing state.
    """
    month_ends = [month_end(last_month_end(as_of), -1), last_month_end(as_of)]
    before, after = (
        get_snapshot_columns(snapshot_date)["engagement_status"]
        for snapshot_date in month_ends
    )
    transitions = with_trailing_activity(
        customers, accounts, transactions, month_ends
    ).select("segmento", before.alias("before"), after.alias("after"))
    counts_by_label = map_from_arrays(lit(list(ENGAGEMENT_LABELS)), "mix")
    return (
        _build_markov_chains(transitions)
        .select("segmento", posexplode(_path(months)).alias("passo", "mix"))
        .select(
            "segmento",
            col("passo").cast("long").alias("passo"),
            explode(counts_by_label).alias("engagement_status", "clienti_attesi"),
        )
    )


def _build_markov_chains(transitions: DataFrame) -> DataFrame:
    """Compute each segment's current label counts (``mix``) and transition matrix (``rates_into``)."""
    before, after = col("before"), col("after")

    def estimate_transition_rate(origin: str, destination: str) -> Column:
        transition_count = count_if((before == origin) & (after == destination))
        default_rate = lit(float(origin == destination))
        return coalesce(
            safe_divide(transition_count, count_if(before == origin)), default_rate
        )

    label_counts = [
        count_if(after == label).cast("double") for label in ENGAGEMENT_LABELS
    ]
    transition_matrix = [
        array(
            [
                estimate_transition_rate(origin, destination)
                for origin in ENGAGEMENT_LABELS
            ]
        )
        for destination in ENGAGEMENT_LABELS
    ]
    return transitions.groupBy("segmento").agg(
        array(label_counts).alias("mix"), array(transition_matrix).alias("rates_into")
    )


def _path(months: int) -> Column:
    """Return the chain's current label counts and the projection for each of the next `months`."""

    def append_next_step(acc: Column, _: Column) -> Column:
        label_counts = element_at(acc, -1)

        def project_count(rates: Column) -> Column:
            return sum(
                label_counts[origin] * rates[origin]
                for origin in range(len(ENGAGEMENT_LABELS))
            )

        return array_append(acc, transform("rates_into", project_count))

    return aggregate(array_repeat(lit(0), months), array("mix"), append_next_step)


def run_segment_volume_forecast(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Forecast each segment's transaction volume three months ahead, with a three-month backtest."""
    raw = RawLayer(spark, source)
    return segment_volume_forecast(raw.transactions, raw.accounts, raw.customers, as_of)


def run_engagement_projection(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Project each segment's engagement mix twelve months ahead from last month's transitions."""
    raw = RawLayer(spark, source)
    return engagement_projection(raw.customers, raw.accounts, raw.transactions, as_of)
