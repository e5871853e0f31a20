"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of character n-grams. Spherical k-means
fits several centroids per language, because different scripts, registers and boilerplate do not
form a single cluster. A text is assigned the language of the centroid with the highest cosine
similarity, unless its distance is much larger than for similarly sized texts in that language.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    col,
    count,
    crc32,
    greatest,
    lit,
    map_from_arrays,
    stddev_pop,
    when,
    xxhash64,
)

from sportello.llm.arrays import owners
from sportello.llm.batches import (
    Batches,
    rebatch_by_bytes,
    to_list_column,
    flatten_list_column,
)
from sportello.llm.letters import NGRAM_HASH_BITS, TEXT_BATCH_BYTES, count_ngrams
from sportello.llm.tables import (
    doc_id,
    read_table,
    repartition_if_small,
    sanitized_text,
)
from sportello.operators.ordered import top_n_per_group

UNDETERMINED = "und"
NUM_FEATURES = 1 << NGRAM_HASH_BITS
# Limits the broadcast model to 256 MB.
MAX_CENTROIDS = 2048
# Minimum sample size for fitting a rejection radius, and minimum margin over the mean distance.
MIN_TEXTS_PER_RADIUS = 20
MIN_MARGIN = 0.05
KMEANS_STEPS = 10


class LanguageModel(NamedTuple):
    """A fitted language identification model.

    `languages` labels each column of `centroids`, so a language appears once per centroid.
    `radii` maps (language, size class) to the maximum accepted cosine distance. Size class None
    is the fallback for texts of any size.
    """

    longest_ngram: int
    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radii: dict[tuple[str, int | None], float]


def fit_language_model(
    labelled_df: DataFrame,
    centroids_per_language: int = 4,
    texts_per_language: int = 1000,
    longest_ngram: int = 3,
    num_stddevs: float = 4.0,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, ignoring rows with no label or no letters.

    Centroids are fitted on a hash-based sample of at most `texts_per_language` texts per language.
    Document frequencies and rejection radii use all rows, including duplicates. Each radius is
    the mean distance plus `num_stddevs` standard deviations.
    """
    valid_df = labelled_df.filter(col("lang").isNotNull() & _has_letter())
    texts = repartition_if_small(
        valid_df.select(col("lang").cast("string"), sanitized_text())
    )
    max_languages = MAX_CENTROIDS // centroids_per_language
    count_exprs = count("*").alias("texts"), approx_count_distinct("text").alias(
        "distinct"
    )
    language_counts = (
        texts.groupBy("lang").agg(*count_exprs).limit(max_languages + 1).collect()
    )
    if len(language_counts) > max_languages:
        raise ValueError(
            f"over {max_languages} languages: lower centroids_per_language or merge labels"
        )
    doc_frequencies = _document_frequencies(texts, longest_ngram)
    num_texts = sum(row.texts for row in language_counts)
    idf = (np.log((1 + num_texts) / (1 + doc_frequencies)) + 1).astype(np.float32)

    # Oversample slightly up front so that only the sampled texts need to be ranked.
    fractions = {
        row.lang: (1.25 * texts_per_language + 50) / row.distinct
        for row in language_counts
    }
    vectors = _drawn(texts, fractions).mapInArrow(
        partial(_vectorize_batches, idf=idf, longest=longest_ngram),
        "lang string, lot long, features array<int>, weights array<float>",
    )

    def fit_centroids(group: pa.Table) -> pa.Table:
        group = group.sort_by("lot")
        features, offsets = flatten_list_column(group["features"].combine_chunks())
        weights, _ = flatten_list_column(group["weights"].combine_chunks())
        group_centroids = spherical_kmeans(
            features, weights, offsets, centroids_per_language
        )
        return pa.table(
            {"lang": group["lang"][:1], "centroids": [group_centroids.T.tobytes()]}
        )

    sample = top_n_per_group(vectors, ["lang"], ["lot"], texts_per_language).groupBy(
        "lang"
    )
    centroid_rows = sorted(
        sample.applyInArrow(fit_centroids, "lang string, centroids binary").collect()
    )
    centroids_by_lang = {
        lang: np.frombuffer(data, np.float32).reshape(-1, NUM_FEATURES)
        for lang, data in centroid_rows
    }
    centroids = np.concatenate(
        [np.zeros((0, NUM_FEATURES), np.float32), *centroids_by_lang.values()]
    )
    languages = [
        lang
        for lang, lang_centroids in centroids_by_lang.items()
        for _ in lang_centroids
    ]
    model = LanguageModel(
        longest_ngram, idf, np.ascontiguousarray(centroids.T), languages, {}
    )
    return model._replace(radii=_fit_radii(texts, model, num_stddevs))


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _document_frequencies(texts: DataFrame, longest: int) -> np.ndarray:
    def count_partition(batches: Batches) -> Batches:
        totals = np.zeros(NUM_FEATURES, np.int64)
        for batch in rebatch_by_bytes(batches, "text", TEXT_BATCH_BYTES):
            totals += np.bincount(
                count_ngrams(batch["text"], longest)[0], minlength=NUM_FEATURES
            )
        yield pa.record_batch(
            {"feature": np.flatnonzero(totals), "texts": totals[totals > 0]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "feature long, texts long"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    return np.bincount(totals["feature"], totals["texts"], NUM_FEATURES)


def _drawn(texts: DataFrame, fractions: dict[str, float]) -> DataFrame:
    """Sample texts by hash using each language's sampling fraction, then deduplicate them."""
    fraction = map_from_arrays(
        lit(list(fractions)).cast("array<string>"),
        lit(list(fractions.values())).cast("array<double>"),
    )[col("lang")]
    hashed_df = texts.select("lang", xxhash64("text").alias("lot"), "text")
    return hashed_df.filter(col("lot") / 2.0**64 + 0.5 <= fraction).dropDuplicates(
        ["lang", "lot"]
    )


def _tfidf_unit_vectors(
    texts: pa.Array, idf: np.ndarray, longest: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    features, counts, offsets = count_ngrams(texts, longest)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    row_indices = owners(np.diff(offsets))
    norms = np.sqrt(np.bincount(row_indices, weights**2)).astype(np.float32)
    return features, weights / norms[row_indices], offsets


def _vectorize_batches(batches: Batches, idf: np.ndarray, longest: int) -> Batches:
    for batch in rebatch_by_bytes(batches, "text", TEXT_BATCH_BYTES):
        features, weights, offsets = _tfidf_unit_vectors(batch["text"], idf, longest)
        batch = batch.drop_columns("text").append_column(
            "features", to_list_column(features, offsets)
        )
        yield batch.append_column("weights", to_list_column(weights, offsets))


def _cosine_similarities(
    features: np.ndarray,
    weights: np.ndarray,
    offsets: np.ndarray,
    centroids: np.ndarray,
) -> np.ndarray:
    """Return a similarity matrix with a row per sparse unit vector and a column per centroid."""
    spans = zip(offsets[:-1], offsets[1:])
    return np.array(
        [
            weights[start:end] @ centroids.take(features[start:end], axis=0)
            for start, end in spans
        ]
    )


def spherical_kmeans(
    features: np.ndarray, weights: np.ndarray, offsets: np.ndarray, k: int
) -> np.ndarray:
    """Cluster sparse unit vectors and return up to `k` unit centroids as columns.

    The vectors must be in random order, because initial assignments are round-robin.
    """
    row_indices = owners(np.diff(offsets))
    assignments = np.arange(len(offsets) - 1) % k
    for _ in range(KMEANS_STEPS):
        sums = np.bincount(
            features * k + assignments[row_indices], weights, NUM_FEATURES * k
        )
        sums = sums.reshape(NUM_FEATURES, k)[:, np.unique(assignments)]
        centroids = np.ascontiguousarray(
            sums / np.linalg.norm(sums, axis=0), np.float32
        )
        nearest = _cosine_similarities(features, weights, offsets, centroids).argmax(
            axis=1
        )
        if np.array_equal(nearest, assignments):
            break
        assignments = nearest
    return centroids


def _fit_radii(
    texts: DataFrame, model: LanguageModel, num_stddevs: float
) -> dict[tuple[str, int | None], float]:
    distance = 1 - col("score")
    margin = greatest(num_stddevs * stddev_pop(distance), lit(MIN_MARGIN))
    radii = (
        _score_texts(texts, model)
        .filter(col("lang") == col("nearest"))
        .groupingSets([["lang", "size_class"], ["lang"]], "lang", "size_class")
        .agg(
            F.round(avg(distance) + margin, 6).alias("radius"),
            count("*").alias("texts"),
        )
        .filter(col("texts") >= MIN_TEXTS_PER_RADIUS)
    )
    return {(row.lang, row.size_class): row.radius for row in radii.collect()}


def _score_texts(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace ``text`` with ``nearest``, ``score``, ``size_class`` and ``rejected`` columns."""
    broadcast_model = texts.sparkSession.sparkContext.broadcast(tuple(model))
    prediction_fields = {
        "nearest": "string",
        "score": "double",
        "size_class": "long",
        "rejected": "boolean",
    }

    def score_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, "text", TEXT_BATCH_BYTES):
            predictions = zip(
                *_predict_languages(
                    batch["text"], LanguageModel(*broadcast_model.value)
                )
            )
            passthrough = batch.drop_columns("text")
            columns = [*passthrough.columns, *map(pa.array, predictions)]
            yield pa.record_batch(
                columns, [*passthrough.column_names, *prediction_fields]
            )

    schema = texts.drop("text").schema
    for name, data_type in prediction_fields.items():
        schema.add(name, data_type)
    return texts.mapInArrow(score_batches, schema)


def _predict_languages(
    texts: pa.Array, model: LanguageModel
) -> Iterator[tuple[str, float, int, bool]]:
    features, weights, offsets = _tfidf_unit_vectors(
        texts, model.idf, model.longest_ngram
    )
    similarity_matrix = _cosine_similarities(
        features, weights, offsets, model.centroids
    )
    for similarities, num_ngrams in zip(similarity_matrix, np.diff(offsets).tolist()):
        if not num_ngrams or not model.languages:
            yield UNDETERMINED, 0.0, 0, True
            continue
        language = model.languages[similarities.argmax()]
        score = min(float(similarities.max()), 1.0)
        # Short texts are further from every centroid, so the radius depends on the size class.
        # Each class spans a factor of sqrt(2) in distinct n-gram count.
        size_class = (num_ngrams**2).bit_length()
        radius = model.radii.get(
            (language, size_class), model.radii.get((language, None), 1.0)
        )
        yield language, score, size_class, 1 - score >= radius


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each document.

    Returns ``doc_id``, ``language``, the ``nearest`` language, its cosine similarity ``score`` and
    ``rejected``. ``language`` equals ``nearest``, or ``und`` if the text is rejected as too distant.
    Ties resolve to the first language in code point order. If the text is null or has no letters,
    or the model has no languages, both columns are ``und`` and the score is 0. Each row is scored
    independently on its full text, regardless of its id.
    """
    text = when(_has_letter(), sanitized_text()).alias("text")
    scored_df = _score_texts(
        repartition_if_small(documents.select(doc_id(), text)), model
    )
    language = when(col("rejected"), UNDETERMINED).otherwise(col("nearest"))
    return scored_df.select(
        "doc_id", language.alias("language"), "nearest", "score", "rejected"
    )


def run_language_id(spark: SparkSession, source: str) -> DataFrame:
    """Train on a 75% split of the documents and predict languages for all of them."""
    documents = read_table(spark, source, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~is_held_out))
    )
    nearest = col("nearest").alias("lang_pred")
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), nearest, "score", "rejected"
    )
