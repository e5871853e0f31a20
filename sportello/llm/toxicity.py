"""Toxicity classification with a classifier chain (Read et al., 2009).

Categories are predicted in order, each by a logistic regression over the words and stems in a text
and the predicted probabilities of the preceding categories. Training uses out-of-fold probabilities
to avoid label leakage, so later classifiers learn how reliable the earlier ones are on unseen text
rather than how well they memorize their labels.

Abusive words tend to co-occur, so an unconstrained fit would split the weight between them and miss
texts that contain only one. Their weights are therefore regularized towards their individual log
odds ratios. To avoid flagging benign words that merely co-occur with abusive ones, near-duplicate
examples count once, and a word with weak evidence must explain examples that stronger words do not.
"""

import logging
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    broadcast,
    col,
    first,
    length,
    lit,
    xxhash64,
)

from sportello.llm.arrays import (
    lengths_to_offsets,
    owners,
    run_offsets,
    chunk_row_ranges,
)
from sportello.llm.batches import (
    Batches,
    to_binary_column,
    rebatch_by_bytes,
    byte_offsets,
)
from sportello.llm.letters import (
    TEXT_BATCH_BYTES,
    WORD_HASH_BITS,
    hash_distinct_words,
    stem_lengths,
)
from sportello.llm.tables import (
    doc_id,
    read_table,
    repartition_if_small,
    store,
    sanitized_text,
)

log = logging.getLogger(__name__)

# Stems are prefixes, which inflected forms share. Short stems may also match unrelated words.
STEM_LENGTHS = (3, 4, 5, 6, 7)
CONFIDENT_STEM_LENGTH = 6
MAX_ITERATIONS = 30
CONVERGENCE_TOLERANCE = 0.01
SMOOTHING = 0.1
# Gain thresholds for a word to be a candidate and a confident marker, respectively, as multiples
# of the highest gain expected by chance across all words.
CHANCE_SHARE = 0.75
CONFIDENT_MARKER_RATIO = 1.5
# Examples are near duplicates if they match in any of these runs of their sorted word hashes.
SKETCH_RUNS = 16
SKETCH_RUN_WORDS = 16


class CategoryClassifier(NamedTuple):
    """Logistic regression model for one category.

    `weights` aligns with the sorted hashes in `words`; `earlier` holds the weights for the
    probabilities of the preceding classifiers.
    """

    category: str
    words: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    bias: float


class _TrainingSample(NamedTuple):
    """Inverted index of labelled texts: ``rows[offsets[i]:offsets[i + 1]]`` contain ``words[i]``."""

    words: np.ndarray
    rows: np.ndarray
    offsets: np.ndarray

    def rows_with(self, word_idx: int) -> np.ndarray:
        return self.rows[self.offsets[word_idx] : self.offsets[word_idx + 1]]


class _Counts(NamedTuple):
    """Row counts (`rows`) and positive row counts (`hits`), per word and overall."""

    hits: np.ndarray
    rows: np.ndarray
    all_hits: int
    all_rows: int

    def of(self, words: np.ndarray) -> "_Counts":
        return self._replace(hits=self.hits[words], rows=self.rows[words])

    def mostly_positive(self) -> np.ndarray:
        return 2 * self.hits > self.rows

    def gain(self) -> np.ndarray:
        """Return the log-likelihood gain from splitting the rows on the presence of each word."""
        split_likelihood = _log_likelihood(self.hits, self.rows) + _log_likelihood(
            *self._others()
        )
        return split_likelihood - _log_likelihood(self.all_hits, self.all_rows)

    def log_odds_ratio(self) -> np.ndarray:
        return _log_odds(self.hits, self.rows) - _log_odds(*self._others())

    def _others(self) -> tuple[np.ndarray, np.ndarray]:
        return self.all_hits - self.hits, self.all_rows - self.rows


class _SparseFeature(NamedTuple):
    """A sparse feature column whose weight is regularized towards `prior` by an L2 `penalty`."""

    rows: np.ndarray
    values: np.ndarray | float
    prior: float
    penalty: float


def fit_classifier_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = 20_000,
    max_example_words: int = 8_000_000,
    model_words: int = 256,
    num_folds: int = 4,
    penalty: float = 0.1,
) -> list[CategoryClassifier]:
    """Train one classifier per category, in order.

    `labels` must have ``doc_id`` and a 0/1 column per category. The chain is fitted on a hash-based
    sample of whole labelled documents, capped at `max_examples` rows and `max_example_words`
    distinct words and stems summed over the rows. Each classifier uses at most `model_words` of
    these features, with an L2 `penalty`.

    A null label excludes the row for that category, and duplicate labels resolve to their maximum.
    Labels with a null id or no matching document are ignored, and near duplicates with equal labels
    count once. A category with no positive examples is never predicted.
    """
    if num_folds < 2 or not categories:
        raise ValueError("needs at least two folds and one category")
    examples = _build_training_examples(documents, labels, categories, max_examples)
    text_hashes, targets, sample = _collect_training_sample(
        examples, len(categories), max_examples, max_example_words
    )
    chain = []
    earlier = np.zeros((len(text_hashes), 0))
    fold_ids = text_hashes % num_folds
    for category, target in zip(categories, targets.T):
        labelled, positive = ~np.isnan(target), target > 0
        fit_args = (category, sample, earlier, positive, model_words, penalty)
        chain.append(_fit_link(labelled, *fit_args)[0])
        out_of_fold = np.zeros(len(text_hashes))
        for held_out in (fold_ids == fold for fold in range(num_folds)):
            out_of_fold[held_out] = _fit_link(labelled & ~held_out, *fit_args)[1][
                held_out
            ]
        num_errors = np.count_nonzero(((out_of_fold >= 0.5) != positive)[labelled])
        log.info(
            "%s: %d of %d examples are wrong out of fold",
            category,
            num_errors,
            labelled.sum(),
        )
        earlier = np.column_stack([earlier, out_of_fold])
    return chain


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return hash_distinct_words(texts, stems=STEM_LENGTHS, repeats=True)


def _build_training_examples(
    documents: DataFrame, labels: DataFrame, categories: Sequence[str], rows: int
) -> DataFrame:
    def featurize_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, "text", TEXT_BATCH_BYTES):
            hashes = to_binary_column(*_extract_features(batch["text"]))
            yield batch.drop_columns("text").append_column("words", hashes)

    targets = array(*(F.max(col(name).cast("double")) for name in categories))
    sampled_labels = (
        labels.groupBy(doc_id())
        .agg(targets.alias("labels"))
        .join(documents.select(doc_id()), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(rows)
    )
    texts = repartition_if_small(documents.select(doc_id(), "text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    # Deduplicate by text hash so that identical texts cannot leak across folds.
    return store(
        texts.select(xxhash64("text").alias("lot"), "labels", sanitized_text())
        .mapInArrow(featurize_batches, "lot long, labels array<double>, words binary")
        .groupBy("lot")
        .agg(F.max("labels").alias("labels"), first("words").alias("words"))
    )


def _collect_training_sample(
    examples: DataFrame, num_categories: int, max_rows: int, max_words: int
) -> tuple[np.ndarray, np.ndarray, _TrainingSample]:
    """Collect the text hashes, labels and inverted index of the examples within the size limits.

    Words are streamed into a single array. Near duplicates of an earlier example get NaN labels,
    which excludes them from training.
    """
    sizes = (
        examples.select("lot", length("words")).orderBy("lot").limit(max_rows).collect()
    )
    text_hashes, sizes = np.array(sizes, np.int64).reshape(-1, 2).T
    offsets = lengths_to_offsets(sizes // np.dtype(np.int64).itemsize)
    text_hashes, row_bits = (
        text_hashes[offsets[1:] <= max_words],
        len(text_hashes).bit_length(),
    )
    keys = np.empty(offsets[len(text_hashes)], np.int64)
    targets = np.empty((len(text_hashes), num_categories))
    sketches = np.empty((len(text_hashes), SKETCH_RUNS), np.int64)
    max_hash = lit(int(text_hashes[-1]) if len(text_hashes) else None)
    for text_hash, labels, words in examples.filter(
        col("lot") <= max_hash
    ).toLocalIterator():
        row = text_hashes.searchsorted(text_hash)
        words = np.frombuffer(words, np.int64)
        keys[offsets[row] : offsets[row + 1]] = words << row_bits | row
        targets[row], sketches[row] = labels, _compute_sketch(words)
    targets[_flag_near_duplicates(sketches, targets)] = np.nan
    keys.sort()
    rows = keys.astype(np.min_scalar_type(len(offsets)))
    rows &= (1 << row_bits) - 1
    keys >>= row_bits
    word_offsets = run_offsets(keys)
    return (
        text_hashes,
        targets,
        _TrainingSample(keys[word_offsets[:-1]], rows, word_offsets),
    )


def _compute_sketch(words: np.ndarray) -> np.ndarray:
    """Sum runs of the sorted `words` starting at evenly spaced hash values; all zeros if empty."""
    start_hashes = np.arange(SKETCH_RUNS) * ((1 << WORD_HASH_BITS) // SKETCH_RUNS)
    indices = words.searchsorted(start_hashes)[:, None] + np.arange(
        min(SKETCH_RUN_WORDS, len(words))
    )
    return words.take(indices, mode="wrap").sum(axis=1)


def _flag_near_duplicates(sketches: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Flag rows that match an earlier row on all labels and at least one sketch component."""
    labels = np.nan_to_num(targets, nan=-1)
    is_duplicate = np.zeros(len(targets), bool)
    for component in sketches.T:
        _, first_indices = np.unique(
            np.column_stack([component, labels]), axis=0, return_index=True
        )
        is_duplicate |= np.bincount(first_indices, minlength=len(targets)) == 0
    return is_duplicate


def _fit_link(
    train: np.ndarray,
    category: str,
    sample: _TrainingSample,
    earlier: np.ndarray,
    positive: np.ndarray,
    model_words: int,
    penalty: float,
) -> tuple[CategoryClassifier, np.ndarray]:
    """Fit one classifier on the `train` mask and return it with its probabilities for all rows."""
    if not positive[train].any():
        always_negative = CategoryClassifier(
            category, sample.words[:0], np.zeros(0), np.zeros(earlier.shape[1]), -np.inf
        )
        return always_negative, np.zeros(len(train))
    selected, log_odds = _select_informative_words(sample, train, positive, model_words)
    word_features = [
        _SparseFeature(sample.rows_with(w), 1.0, prior, penalty)
        for w, prior in zip(selected, log_odds)
    ]
    # As with words, regularize the bias and earlier predictions towards their standalone weights.
    dense_features = [
        _SparseFeature(np.arange(len(train)), values, 0.0, penalty)
        for values in (1.0, *earlier.T)
    ]
    dense_priors, _ = _fit_logistic_regression(dense_features, train, positive)
    dense_features = [
        feature._replace(prior=weight)
        for feature, weight in zip(dense_features, dense_priors)
    ]
    weights, margins = _fit_logistic_regression(
        dense_features + word_features, train, positive
    )
    bias, earlier_weights, word_weights = np.split(weights, [1, len(dense_features)])
    order = np.argsort(selected)
    classifier = CategoryClassifier(
        category,
        sample.words[selected[order]],
        word_weights[order],
        earlier_weights,
        float(bias[0]),
    )
    return classifier, _sigmoid(margins)


def _select_informative_words(
    sample: _TrainingSample, train: np.ndarray, positive: np.ndarray, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the most informative words and their prior weights.

    A word is a *marker* if most texts containing it are positive and it either exceeds the
    confident gain threshold or is chosen by forward selection. The prior is the log odds ratio for
    markers and 0 for other words. Short stems are included only through forward selection.
    """
    counts = _counts(sample, train, positive)
    chance_gain = np.log(1 + np.count_nonzero(counts.rows > 1))
    words = _rank_words_by_gain(sample, counts, CHANCE_SHARE * chance_gain)
    words = words[stem_lengths(sample.words[words]) >= CONFIDENT_STEM_LENGTH]
    word_counts = counts.of(words)
    informative = words[
        (word_counts.gain() > CONFIDENT_MARKER_RATIO * chance_gain)
        | ~word_counts.mostly_positive()
    ]
    required = _forward_select_words(
        sample, train, positive, CHANCE_SHARE * chance_gain, max_features
    )
    selected = np.concatenate([required, informative[~np.isin(informative, required)]])[
        :max_features
    ]
    word_counts = counts.of(selected)
    return selected, np.where(
        word_counts.mostly_positive(), word_counts.log_odds_ratio(), 0
    )


def _forward_select_words(
    sample: _TrainingSample,
    train: np.ndarray,
    positive: np.ndarray,
    min_gain: float,
    max_features: int,
) -> np.ndarray:
    """Greedily select words that predict positives among rows no selected word covers yet."""
    uncovered = train.copy()
    selected = []
    prev_count = -1
    while prev_count < len(selected) < max_features:
        counts = _counts(sample, uncovered, positive)
        prev_count = len(selected)
        words = _rank_words_by_gain(sample, counts, min_gain)
        for word_idx in words[counts.of(words).mostly_positive()][:max_features]:
            rows = sample.rows_with(word_idx)
            hits = uncovered & positive
            word_counts = _Counts(
                hits[rows].sum(), uncovered[rows].sum(), hits.sum(), uncovered.sum()
            )
            if word_counts.mostly_positive() and word_counts.gain() > min_gain:
                selected.append(word_idx)
                uncovered[rows] = False
    return np.array(selected, np.int64)


def _rank_words_by_gain(
    sample: _TrainingSample, counts: _Counts, min_gain: float
) -> np.ndarray:
    """Rank words above `min_gain` that occur in at least two rows, by descending gain, then length."""
    words = np.flatnonzero(counts.rows > 1)
    words = words[counts.of(words).gain() > min_gain]
    return words[
        np.lexsort([-stem_lengths(sample.words[words]), -counts.of(words).gain()])
    ]


def _counts(
    sample: _TrainingSample, row_mask: np.ndarray, positive: np.ndarray
) -> _Counts:
    hits, rows = (
        np.add.reduceat(mask[sample.rows], sample.offsets[:-1], dtype=np.int32)
        for mask in (row_mask & positive, row_mask)
    )
    return _Counts(hits, rows, positive[row_mask].sum(), row_mask.sum())


def _log_likelihood(hits: np.ndarray, rows: np.ndarray) -> np.ndarray:
    counts = np.array([hits, rows - hits])
    return (counts * np.log(np.maximum(counts, 1) / np.maximum(rows, 1))).sum(axis=0)


def _log_odds(hits: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return np.log((hits + SMOOTHING) / (rows - hits + SMOOTHING))


def _fit_logistic_regression(
    features: Sequence[_SparseFeature], train: np.ndarray, positive: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit by coordinate descent with clipped Newton steps; return weights and all rows' margins."""
    weights = np.zeros(len(features))
    margins = np.zeros(len(train))
    for _ in range(MAX_ITERATIONS):
        prev_weights = weights.copy()
        for i, (rows, values, prior, penalty) in enumerate(features):
            probs = _sigmoid(margins[rows])
            train_values = train[rows] * values
            gradient = train_values @ (probs - positive[rows]) + penalty * (
                weights[i] - prior
            )
            curvature = train_values @ (values * probs * (1 - probs)) + penalty + 1e-9
            step = min(max(-gradient / curvature, -1), 1)
            weights[i] += step
            margins[rows] += step * values
        if np.abs(weights - prev_weights).max() < CONVERGENCE_TOLERANCE:
            break
    return weights, margins


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def predict_proba(chain: Sequence[CategoryClassifier], texts: pa.Array) -> np.ndarray:
    """Return a probability matrix with one row per text and one column per classifier."""
    words, offsets = _extract_features(texts)
    rows = owners(np.diff(offsets))
    probs = np.zeros((len(texts), len(chain)))
    for i, classifier in enumerate(chain):
        vocab_idx = np.searchsorted(classifier.words, words)
        in_vocab = np.append(classifier.words, -1)[vocab_idx] == words
        margins = np.bincount(
            rows[in_vocab], classifier.weights[vocab_idx[in_vocab]], len(texts)
        )
        probs[:, i] = _sigmoid(
            margins + probs[:, :i] @ classifier.earlier + classifier.bias
        )
    return probs


def category_probabilities(chain: Sequence[CategoryClassifier]) -> Column:
    """Return a struct of per-category probabilities for the untruncated ``text`` column.

    Rows are scored independently. Null texts and texts without letters get the chain's base rates.
    """
    names = [classifier.category for classifier in chain]

    @arrow_udf(", ".join(f"`{name}` double" for name in names))
    def predict_udf(texts: pa.Array) -> pa.Array:
        row_ranges = chunk_row_ranges(byte_offsets(texts), TEXT_BATCH_BYTES)
        chunk_probs = [
            predict_proba(chain, texts[start:end]) for start, end in row_ranges
        ]
        return pa.StructArray.from_arrays(
            np.vstack([np.zeros((0, len(chain))), *chunk_probs]).T, names
        )

    return predict_udf(sanitized_text())


def _is_rejected(probs: Column, rejecting: Sequence[str], threshold: float) -> Column:
    return array_max(array(*(probs[name] for name in rejecting))) >= threshold


def score_toxicity(
    documents: DataFrame,
    chain: Sequence[CategoryClassifier],
    rejecting: Sequence[str],
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``rejected`` and a ``p_CATEGORY`` probability per category for each row.

    A row is rejected if the probability of any `rejecting` category is at least `threshold`.
    """
    texts = repartition_if_small(documents.select(doc_id(), "text"))
    scored = texts.withColumn("chances", category_probabilities(chain))
    probs = col("chances")
    prob_cols = [
        probs[classifier.category].alias(f"p_{classifier.category}")
        for classifier in chain
    ]
    rejected = _is_rejected(probs, rejecting, threshold)
    return scored.select("doc_id", rejected.alias("rejected"), *prob_cols)


def drop_toxic(
    documents: DataFrame,
    chain: Sequence[CategoryClassifier],
    rejecting: Sequence[str],
    threshold: float = 0.5,
) -> DataFrame:
    """Filter out the rows `score_toxicity` rejects, without a shuffle. Other rows are unchanged."""
    return documents.filter(
        ~_is_rejected(category_probabilities(chain), rejecting, threshold)
    )


def fit_quality_toxicity_chain(
    documents: DataFrame, labels: DataFrame
) -> list[CategoryClassifier]:
    """Fit a chain of ``junk``, then ``toxic``, from the ``quality`` and ``toxic`` label columns."""
    category_labels = labels.select(
        "doc_id", (1 - col("quality")).alias("junk"), "toxic"
    )
    return fit_classifier_chain(documents, category_labels, ["junk", "toxic"])


def run_toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Train on the labelled documents, score every document and flag toxic ones as rejected."""
    documents = read_table(spark, source, "documents")
    chain = fit_quality_toxicity_chain(documents, read_table(spark, source, "labels"))
    return score_toxicity(documents, chain, rejecting=["toxic"])
