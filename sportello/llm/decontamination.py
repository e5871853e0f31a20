"""Detect benchmark contamination in documents using only built-in Spark functions.

A document is contaminated if it *contains* most of a benchmark item's word shingles. Plain MinHash
estimates Jaccard similarity instead, which is near zero for a short item in a long document. As in
LSH Ensemble (Zhu et al., 2016), items and documents are therefore partitioned by size, and each
pair of partitions compares signatures just long enough for the minimum Jaccard similarity that a
contaminated pair can have.

Signatures are bottom-k MinHash: the k smallest shingle hashes of a text. A contaminated pair
becomes a candidate if its smallest shared hash is in both signatures. If a document of at most u
shingles shares s with an item, that hash is missing from the document's signature with probability
at most (1 - k/u)^s, and from the item's with probability at most (1 - threshold)^k. Candidates are
then verified against the actual shingles.
"""

from collections.abc import Callable
from math import ceil, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_remove,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    split,
    transform,
    xxhash64,
)

from sportello.llm.tables import (
    ROW_KEY_COLUMNS,
    doc_id,
    pack_keyed_rows,
    read_table,
    row_key,
    repartition_if_small,
    store,
)
from sportello.operators.frames import with_columns_evaluated_once
from sportello.operators.joins import lookup_join

WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
# Maximum ratio between the largest and smallest shingle counts in a size partition.
PARTITION_RATIO = 1.25
# Assumes narrow rows of a few numeric columns. Larger tables use a shuffle join.
MAX_BROADCAST_ROWS = 1_000_000

# Brute-force reference query for `run_contamination_report`, in DuckDB SQL.
CONTAMINATION_REPORT_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
), words AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM texts
), shingles AS (
    SELECT DISTINCT is_item, id, unnest([
        array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))
    ]) AS shingle
    FROM words WHERE len(words) > 0
), items AS (
    SELECT id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE is_item
), leaks AS (
    SELECT d.id AS doc_id, i.id AS item_id, count(*) / i.size AS containment
    FROM shingles d JOIN items i USING (shingle)
    WHERE NOT d.is_item
    GROUP BY d.id, i.id, i.size HAVING count(*) / i.size >= 0.8
)
SELECT doc_id, count(containment) > 0 AS contaminated, count(containment) AS n_items,
    coalesce(max(containment), 0) AS containment
FROM documents LEFT JOIN leaks USING (doc_id)
GROUP BY doc_id
"""


def find_contaminated_pairs(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_chance: float = 1e-4,
) -> DataFrame:
    """Return the ``doc_id``, ``item_id`` and exact ``containment`` of each contaminated pair.

    Containment is the fraction of an item's distinct shingles that appear anywhere in the document.
    The false negative probability is at most `miss_chance` for a pair at the `threshold` and much
    lower above it. Pairs below it are never reported. Words are lowercased alphanumeric runs.

    A text shorter than `shingle_words` produces a single shingle of all its words, so such an item
    matches only a document with exactly those words. Null texts and texts without words match
    nothing. Null ids are treated like any other id, and rows are deduplicated on id and text.
    """
    if not (0 < threshold <= 1 and 0 < miss_chance < 1 and shingle_words > 0):
        raise ValueError(
            "needs 0 < threshold <= 1, 0 < miss_chance < 1 and shingle_words > 0"
        )
    items_df = _with_words(benchmark.select("item_id", "text").distinct())
    items_df = store(
        items_df.select(
            monotonically_increasing_id().alias("item"),
            "item_id",
            _shingles(shingle_words, _join_words).alias("item_shingles"),
            sort_array(_shingles(shingle_words, xxhash64)).alias("hashes"),
        )
    )
    texts_df = repartition_if_small(
        documents.select(*row_key("text"), doc_id(), "text")
    )
    item_signatures_df = store(
        _compute_item_signatures(items_df, threshold, miss_chance / 2)
    )
    candidates_df = store(
        _find_candidate_pairs(texts_df, item_signatures_df, shingle_words)
    )

    candidate_docs_df = texts_df.join(
        _broadcast_if_small(candidates_df.select(ROW_KEY_COLUMNS)),
        ROW_KEY_COLUMNS,
        "left_semi",
    )
    shingled_df = with_columns_evaluated_once(
        _with_words(candidate_docs_df.dropDuplicates(ROW_KEY_COLUMNS)),
        {"shingles": _shingles(shingle_words, _join_words)},
    )
    pairs_df = lookup_join(candidates_df, items_df.drop("hashes"), ["item"]).join(
        shingled_df, ROW_KEY_COLUMNS
    )
    overlap = F.size(array_intersect("shingles", "item_shingles"))
    scored_df = with_columns_evaluated_once(
        pairs_df, {"containment": overlap / F.size("item_shingles")}
    )
    contaminated_df = scored_df.filter(col("containment") >= threshold)
    return store(
        contaminated_df.select(*ROW_KEY_COLUMNS, "doc_id", "item_id", "containment")
    )


def _with_words(texts: DataFrame) -> DataFrame:
    words = array_remove(split(lower("text"), WORD_SEPARATOR_PATTERN), "")
    return (
        with_columns_evaluated_once(texts, {"words": words})
        .drop("text")
        .filter(F.size("words") > 0)
    )


def _shingles(shingle_words: int, combine: Callable[..., Column]) -> Column:
    def build_shingle(start: Column) -> Column:
        return combine(
            *(get("words", start + offset) for offset in range(shingle_words))
        )

    starts = sequence(lit(0), greatest(F.size("words") - shingle_words, lit(0)))
    return array_distinct(transform(starts, build_shingle))


def _join_words(*words: Column) -> Column:
    return concat_ws(" ", *words)


def _partition_bound(size: Column, round_fn: Callable[[Column], Column]) -> Column:
    """Return the lower (``F.floor``) or upper (``F.ceil``) bound of the partition for `size`."""
    return round_fn(F.pow(PARTITION_RATIO, round_fn(F.log(PARTITION_RATIO, size))))


def _compute_item_signatures(
    items_df: DataFrame, threshold: float, miss_chance: float
) -> DataFrame:
    """Return one row per item and ``minhash``, with the search ``depth`` k/u of its partition."""
    size = F.size("hashes")
    min_overlap = greatest(floor(threshold * _partition_bound(size, floor)), lit(1))
    depth = 1 - F.pow(miss_chance, 1 / min_overlap)
    probabilistic_length = (
        1 if threshold == 1 else ceil(log(miss_chance) / log(1 - threshold))
    )
    guaranteed_length = (size - floor(threshold * size) + 1).cast("int")
    signature = F.slice(
        "hashes", 1, least(lit(probabilistic_length), guaranteed_length)
    )
    return items_df.select(
        "item", depth.alias("depth"), explode(signature).alias("minhash")
    )


def _find_candidate_pairs(
    texts: DataFrame, item_signatures_df: DataFrame, shingle_words: int
) -> DataFrame:
    """Return document-item pairs that share a hash within their partitions' signature length."""
    (max_depth,) = item_signatures_df.agg(coalesce(F.max("depth"), lit(0.0))).first()
    hashes = {"hashes": sort_array(_shingles(shingle_words, xxhash64))}
    upper_bound = _partition_bound(F.size("hashes"), F.ceil)
    signature = F.slice("hashes", 1, F.ceil(upper_bound * max_depth).cast("int"))
    doc_signatures_df = with_columns_evaluated_once(_with_words(texts), hashes).select(
        *ROW_KEY_COLUMNS, upper_bound.alias("bound"), signature.alias("signature")
    )
    return (
        doc_signatures_df.select(
            *ROW_KEY_COLUMNS, "bound", posexplode("signature").alias("rank", "minhash")
        )
        .join(_broadcast_if_small(item_signatures_df), "minhash")
        .filter(col("rank") < col("bound") * col("depth"))
        .select(*ROW_KEY_COLUMNS, "item")
        .distinct()
    )


def _broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= MAX_BROADCAST_ROWS
        else materialized_df
    )


def build_contamination_report(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return each row's ``contaminated`` flag, match count ``n_items`` and maximum ``containment``.

    Both metrics are 0 for a clean document. See `find_contaminated_pairs` for options and edge
    cases.
    """
    pairs_by_doc = find_contaminated_pairs(documents, benchmark, **options).groupBy(
        ROW_KEY_COLUMNS
    )
    metrics_df = pairs_by_doc.agg(
        count("*").alias("n_items"), F.max("containment").alias("containment")
    )
    joined_df = documents.select(*row_key("text"), doc_id()).join(
        metrics_df, ROW_KEY_COLUMNS, "left"
    )
    is_contaminated = col("n_items").isNotNull().alias("contaminated")
    report_df = joined_df.select("doc_id", is_contaminated, "n_items", "containment")
    return report_df.fillna(0, ["n_items", "containment"])


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop the documents flagged by `find_contaminated_pairs`, leaving other rows unchanged."""
    contaminated_keys_df = _broadcast_if_small(
        find_contaminated_pairs(documents, benchmark, **options).select(ROW_KEY_COLUMNS)
    )
    return (
        pack_keyed_rows(documents, "text")
        .join(contaminated_keys_df, ROW_KEY_COLUMNS, "left_anti")
        .select("row.*")
    )


def run_contamination_report(spark: SparkSession, source: str) -> DataFrame:
    """Report which documents contain at least 80% of a benchmark item's five-word shingles."""
    documents = read_table(spark, source, "documents")
    return build_contamination_report(documents, read_table(spark, source, "benchmark"))
