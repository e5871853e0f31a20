"""Mix sources to target weights using balanced sampling.

To upsample a source by 1.3x, each document gets one copy plus a second with probability 0.3. With
independent sampling, a few long documents could push the total far from the target. The cube
method (Deville and Tillé, 2004) instead applies a random walk to the inclusion probabilities,
preserving the expected token and document counts, until only a few probabilities are fractional.
"""

from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    count,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
)

from sportello.functions.aggregates import coalesce_zero
from sportello.llm.tables import (
    ROW_KEY_COLUMNS,
    doc_id,
    greatest,
    pack_keyed_rows,
    read_table,
    replicate_rows,
    row_key,
    repartition_if_small,
    store,
    unpack_selected_rows,
)
from sportello.operators.frames import union_by_name
from sportello.operators.joins import lookup_join
from sportello.operators.ordered import RunningAggregate, with_running_aggregates

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
TOLERANCE = 1e-9
# Maximum documents left after the flight phase. The landing phase enumerates all their outcomes.
LANDING_PHASE_SIZE = 6
# A document is long if its size exceeds this multiple of the mean size in its source.
LONG_FACTOR = 4


def word_count() -> Column:
    return regexp_count("text", lit(WORD_PATTERN))


def _stratum_key() -> Column:
    """Build a non-null key from ``source`` that sorts in code point order, nulls last."""
    return coalesce(concat(lit("0"), "source"), lit("1")).alias("stratum")


def assign_cyclic_weights(
    documents: DataFrame, weights: Sequence[float] = (5, 2, 1)
) -> DataFrame:
    """Assign `weights` round-robin to sources in code point order, nulls last.

    Returns ``source`` and ``weight`` columns.
    """
    sources = documents.select("source").distinct().select("source", _stratum_key())
    partitioned_df = store(
        sources.repartitionByRange("stratum").withColumn("part", spark_partition_id())
    )
    ranked_df = with_running_aggregates(
        partitioned_df,
        [],
        "stratum",
        col("part"),
        before=RunningAggregate(F.sum, lit(1)),
    )
    weight_index = (coalesce("before", lit(0)) % len(weights)).cast("int")
    return ranked_df.select(
        "source",
        lit([float(weight) for weight in weights])[weight_index].alias("weight"),
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_repeats: int = 2,
    size: Column | None = None,
    seed: int = 0,
    block_documents: int = 512,
) -> DataFrame:
    """Compute the number of ``copies`` of each document to include in the mix.

    Allocates `budget` times the corpus size across sources by `weights` (``source``, ``weight``).
    Each ``target`` is capped at `max_repeats` times its ``source_size``, and the excess is
    redistributed to uncapped sources. A document's ``size`` is the `size` expression, by default
    its word count. Each source's total is within one document's size of its target, and results
    are deterministic regardless of input partitioning.

    Each source is sampled in blocks of about `block_documents`. Each block defers a few documents
    to the next pass, so no task processes an entire large source. Long documents, whose rounding
    error one block could not absorb, are sampled first. Their error is then spread across the
    source's remaining documents.

    A null size counts as 0, and a null source is treated as its own source. Sources without a
    positive weight or without tokens contribute nothing. Rows with the same id, text and source
    are deduplicated: ``rows`` holds their count and ``copies`` their combined number of copies.
    """
    if block_documents < 2 * LANDING_PHASE_SIZE or budget < 0 or max_repeats < 1:
        raise ValueError(
            f"needs block_documents >= {2 * LANDING_PHASE_SIZE}, budget >= 0, max_repeats >= 1"
        )
    size = coalesce(word_count() if size is None else size, lit(0)).cast("long")
    sampling_units = store(
        repartition_if_small(documents)
        .groupBy(
            *row_key("text", "source"), doc_id(), _stratum_key(), size.alias("size")
        )
        .agg(count("*").alias("rows"))
    )
    targets = _allocate_source_targets(sampling_units, weights, budget, max_repeats)
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    sampling_units = store(
        lookup_join(sampling_units, targets, ["stratum"]).withColumn("rate", rate)
    )
    sampling_units = sampling_units.withColumn("copies", col("rows") * col("rate"))
    is_long = col("size") > LONG_FACTOR * col("source_size") / col("units")
    long_df = _round_copies(
        sampling_units.filter(is_long),
        col("units") / LONG_FACTOR,
        block_documents,
        seed,
    )
    regular_df = _round_copies(
        _rebalance_probabilities(sampling_units.filter(~is_long), long_df),
        col("units"),
        block_documents,
        seed,
    )
    return union_by_name([long_df, regular_df]).select(
        *ROW_KEY_COLUMNS, "doc_id", "size", "source_size", "target", "rows", "copies"
    )


def _round_copies(
    sampling_units: DataFrame, max_units: Column, block_documents: int, seed: int
) -> DataFrame:
    """Round expected ``copies`` to integers. `max_units` is an upper bound on rows per source."""
    pending_df = sampling_units.withColumn("blocks", ceil(max_units / block_documents))
    rounded_dfs = []
    while not rounded_dfs or not pending_df.isEmpty():
        row_hash = xxhash64(lit(seed), lit(len(rounded_dfs)), *ROW_KEY_COLUMNS)
        bucketed_df = pending_df.withColumns(
            {"lot": row_hash, "block": pmod(row_hash, "blocks")}
        )
        updated_df = store(
            bucketed_df.groupBy("stratum", "block").applyInArrow(
                _round_block_copies, bucketed_df.schema
            )
        )
        is_integer = col("copies") == floor("copies")
        rounded_dfs.append(updated_df.filter(is_integer))
        next_num_blocks = ceil(LANDING_PHASE_SIZE * col("blocks") / block_documents)
        pending_df = updated_df.filter(~is_integer).withColumn(
            "blocks", next_num_blocks
        )
    return union_by_name(rounded_dfs).withColumn("copies", col("copies").cast("long"))


def _rebalance_probabilities(
    sampling_units: DataFrame, rounded_df: DataFrame
) -> DataFrame:
    """Minimally adjust inclusion probabilities to offset the rounding error in `rounded_df`."""
    size = col("size").cast("decimal(14,0)")
    rate = F.max("rate")
    residuals = rounded_df.groupBy("stratum").agg(
        (rate * F.sum("rows") - F.sum("copies")).alias("documents"),
        (rate * F.sum(size * col("rows")) - F.sum(size * col("copies"))).alias(
            "tokens"
        ),
    )
    mean = F.sum("size") / count("*")
    size_stats = sampling_units.groupBy("stratum").agg(
        count("*").alias("count"),
        mean.alias("mean"),
        (F.sum(size * size) - mean * F.sum("size")).alias("squares"),
    )
    slope = try_divide(col("tokens") - col("mean") * col("documents"), "squares")
    adjustment = col("documents") / col("count") + coalesce_zero(slope) * (
        col("size") - col("mean")
    )
    adjusted_copies = col("copies") + coalesce_zero(adjustment)
    adjusted_copies = least(
        F.greatest(adjusted_copies, floor("copies")), ceil("copies")
    )
    joined_df = lookup_join(
        sampling_units,
        store(residuals.join(size_stats, "stratum")),
        ["stratum"],
        "left",
    )
    return joined_df.withColumn("copies", adjusted_copies).select(
        sampling_units.columns
    )


def _allocate_source_targets(
    sampling_units: DataFrame, weights: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    """Allocate the token budget across sources by water-filling.

    Increases the tokens per unit of weight until the uncapped sources use the remaining budget.
    """
    tokens = col("source_size")
    weight = F.greatest(col("weight").cast("double"), lit(0.0))
    sources = store(
        sampling_units.groupBy("stratum")
        .agg(
            F.sum(col("size") * col("rows")).alias("source_size"),
            count("*").alias("units"),
        )
        .join(
            weights.groupBy(_stratum_key()).agg(F.max("weight").alias("weight")),
            "stratum",
            "left",
        )
    )
    scale = 0.0
    while True:
        is_capped = weight * scale >= tokens * max_repeats
        # Sum as decimal so the result does not depend on row order.
        total_tokens, capped_tokens, uncapped_weight = sources.agg(
            F.sum(tokens),
            F.sum(when(is_capped, tokens).otherwise(0)),
            F.sum(when(~is_capped, weight.cast("decimal(38,18)"))),
        ).first()
        next_scale = (
            (budget * total_tokens - max_repeats * capped_tokens)
            / float(uncapped_weight)
            if uncapped_weight
            else 0
        )
        if next_scale <= scale:
            target = least(weight * scale, (tokens * max_repeats).cast("double"))
            return sources.select(
                "stratum", "source_size", "units", target.alias("target")
            )
        scale = next_scale


def _round_block_copies(block: pa.Table) -> pa.Table:
    block = block.sort_by([("size", "descending"), ("lot", "ascending")])
    sizes = block["size"].to_numpy().astype(float)
    probs, base_copies = np.modf(block["copies"].to_numpy())
    probs = flight_phase(
        probs,
        sizes,
        np.random.default_rng(block["lot"][0].as_py() % 2**64),
        LANDING_PHASE_SIZE,
    )
    if block["blocks"][0].as_py() == 1:
        probs = landing_phase(probs, sizes)
    return block.set_column(
        block.schema.get_field_index("copies"), "copies", [base_copies + probs]
    )


def flight_phase(
    probs: np.ndarray,
    sizes: np.ndarray,
    rng: np.random.Generator,
    max_fractional: int = 2,
) -> np.ndarray:
    """Run the cube method's flight phase, rounding probabilities to 0 or 1, earliest first.

    Stops when at most `max_fractional` (which must be at least 2) remain fractional. Each step
    moves forward or backward along a balanced direction until a probability reaches 0 or 1. The
    sign is chosen at random so that every probability keeps its expected value.
    """
    probs, active_indices = probs.copy(), np.arange(len(probs))
    while True:
        active_probs = probs[active_indices]
        is_fractional = (active_probs > TOLERANCE) & (active_probs < 1 - TOLERANCE)
        probs[active_indices[~is_fractional]] = np.rint(active_probs[~is_fractional])
        active_indices = active_indices[is_fractional]
        active_probs = active_probs[is_fractional]
        if len(active_indices) <= max_fractional:
            return probs
        direction = _balanced_direction(active_probs, sizes[active_indices])
        rate_to_one = direction / (1 - active_probs)
        rate_to_zero = direction / active_probs
        max_forward = 1 / max(rate_to_one.max(), -rate_to_zero.min())
        max_backward = 1 / max(rate_to_zero.max(), -rate_to_one.min())
        step = (
            max_forward
            if rng.random() * (max_forward + max_backward) < max_backward
            else -max_backward
        )
        probs[active_indices] = active_probs + step * direction


def _balanced_direction(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Project a pivot document's update onto the null space of the document and token totals.

    The other documents offset the update, weighted by their Bernoulli standard deviations. The
    pivot is the first document, unless it alone differs in size and so cannot be offset.
    """
    pivot = 0 if np.ptp(sizes[1:]) else 1
    weights = np.sqrt(probs * (1 - probs))
    weights /= weights.sum()
    direction = -weights
    if np.ptp(sizes):
        centred = sizes - sizes[pivot]
        centred -= weights @ centred
        direction -= weights * centred * (centred[pivot] / (weights @ centred**2))
    direction[pivot] += 1
    return direction


def landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Run the cube method's landing phase, rounding the remaining fractional probabilities.

    Picks the outcome with the smallest token error among those whose document count is within one
    of the expected count.
    """
    fractional_indices = np.flatnonzero(probs % 1)

    def rounding_cost(outcome: tuple[int, ...]) -> tuple[bool, float]:
        delta = np.array(outcome) - probs[fractional_indices]
        return abs(delta.sum()) > 1, abs(delta @ sizes[fractional_indices])

    rounded = probs.copy()
    rounded[fractional_indices] = min(
        product((0, 1), repeat=len(fractional_indices)), key=rounding_cost
    )
    return rounded


def mix_sources(documents: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Return each row of `documents` unchanged, replicated as many times as `plan_mix` specifies."""
    plan = plan_mix(documents, weights, **options)
    return unpack_selected_rows(pack_keyed_rows(documents, "text", "source"), plan)


def run_source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Report sampled word counts per document for a 150% budget with cyclic weights 5, 2, 1."""
    documents = read_table(spark, source, "documents")
    plan = plan_mix(documents, assign_cyclic_weights(documents))
    expanded_df = replicate_rows(plan, "rows", *greatest(plan, "rows"))
    copies = call_function("div", col("copies") + col("turn"), col("rows"))
    sampled_words = (copies * col("size")).alias("taken")
    return expanded_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, copies.alias("copies")
    )
