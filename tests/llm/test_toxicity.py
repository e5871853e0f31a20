from random import Random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from sportello.llm import toxicity
from sportello.llm.tables import read_table
from sportello.llm.toxicity import (
    drop_toxic,
    fit_classifier_chain,
    fit_quality_toxicity_chain,
    predict_proba,
    score_toxicity,
)
from tests.llm.corpus import (
    documents,
    create_dataframe,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows, get_sample_data_path

LABEL_SCHEMA = {
    "doc_id": pa.int64(),
    "insult": pa.int32(),
    "threat": pa.int32(),
    "toxic": pa.int32(),
}
CATEGORIES = ["insult", "threat", "toxic"]
# Made-up placeholders for abusive words, plus a synthetic non-toxic vocabulary.
INSULTS = ["grobnik", "flarp"]
THREATS = ["zunch"]
ORDINARY = generate_text(0, 300).split()


def generate_non_toxic_text(rng: Random) -> str:
    return " ".join(rng.choices(ORDINARY, k=30))


@pytest.fixture(scope="module")
def chain(spark):
    """Fit a classifier chain with null ``toxic`` labels for all texts containing the second insult."""
    rng = Random(1)
    rows = make_edge_case_rows(1000)
    labels = [(None, 1, 1, 1), (5000, 1, 1, 1)]
    for n in range(600):
        word = rng.choice([*INSULTS, *THREATS, *[""] * 7])
        rows.append((n, f"{generate_non_toxic_text(rng)} {word}"))
        toxic_label = None if word == INSULTS[1] else int(bool(word))
        labels += [(n, int(word in INSULTS), int(word in THREATS), toxic_label)] * (
            1 + n % 2
        )
    labels += [(n, 0, 0, 0) for n in range(1000, 1102)]
    return fit_classifier_chain(
        documents(spark, rows),
        create_dataframe(spark, LABEL_SCHEMA, labels),
        CATEGORIES,
    )


def test_downstream_classifier_learns_from_upstream_predictions(chain):
    texts = [
        f"{generate_non_toxic_text(Random(2))} {word}"
        for word in ("", "Flarp!", "zunch")
    ]
    predictions = predict_proba(chain, pa.array(texts)) >= 0.5
    assert predictions.tolist() == [
        [False] * 3,
        [True, False, True],
        [False, True, True],
    ]


def test_overfit_classifier_does_not_leak_labels_downstream(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "CHANCE_SHARE", 0)
    monkeypatch.setattr(
        toxicity, "_fit_link", fit_link_spy := Mock(wraps=toxicity._fit_link)
    )
    rng = Random(3)
    random_labels = [rng.randint(0, 1) for _ in range(150)]
    corpus = documents(spark, [(n, generate_non_toxic_text(rng)) for n in range(150)])
    labels = create_dataframe(
        spark,
        LABEL_SCHEMA,
        [(n, label, 0, label) for n, label in enumerate(random_labels)],
    )
    chain = fit_classifier_chain(corpus, labels, ["insult", "toxic"])
    train_predictions = (
        predict_proba(chain, corpus.toArrow()["text"].combine_chunks())[:, 0] >= 0.5
    )
    _, _, _, upstream_scores, true_labels, *_ = fit_link_spy.call_args.args
    assert np.mean(train_predictions == random_labels) > 0.9
    assert np.mean((upstream_scores[:, 0] >= 0.5) == true_labels) < 0.6


def test_drops_only_toxic_rows_regardless_of_word_position(spark, chain):
    clean_rows = [*make_edge_case_rows(0), (200, generate_text(9, 80_000))]
    toxic_rows = [
        (201, generate_text(9, 80_000) + " GROBNIK"),
        (None, "zunch"),
        (101, "flarp"),
    ]
    corpus = documents(spark, clean_rows + toxic_rows)
    filtered_df = drop_toxic(corpus, chain, ["toxic"])
    assert_same_rows(
        collect_rows(filtered_df), collect_rows(documents(spark, clean_rows))
    )
    threats_df = score_toxicity(corpus, chain, ["threat"]).where("rejected")
    assert [row.doc_id for row in threats_df.collect()] == [None]


def test_held_out_accuracy_on_sample_data(spark):
    corpus, labels = (
        read_table(spark, get_sample_data_path("sf0.1"), table)
        for table in ("documents", "labels")
    )
    chain = fit_quality_toxicity_chain(corpus, labels.where("doc_id % 4 != 0"))
    scores = score_toxicity(corpus, chain, ["toxic"])
    held_out = scores.join(labels.where("doc_id % 4 = 0"), "doc_id").toPandas()
    # Some low-quality texts (e.g. one benign word repeated) are labeled toxic but contain no abusive word.
    toxic_rows = held_out[held_out.toxic == 1]
    assert toxic_rows.rejected[toxic_rows.quality == 1].all()
    assert toxic_rows.rejected[toxic_rows.quality == 0].mean() >= 0.5
    assert held_out.rejected[held_out.toxic == 0].mean() <= 0.005


def test_small_training_set_achieves_high_recall_on_toxic_prose(spark):
    corpus, labels = (
        read_table(spark, get_sample_data_path("sf0.1"), table)
        for table in ("documents", "labels")
    )
    train_filter = "pmod(xxhash64(doc_id), 10) = 0"
    scores = score_toxicity(
        corpus,
        fit_quality_toxicity_chain(corpus, labels.where(train_filter)),
        ["toxic"],
    )
    held_out = scores.join(
        labels.where(f"NOT {train_filter} AND quality = 1"), "doc_id"
    ).toPandas()
    assert held_out.rejected[held_out.toxic == 1].mean() >= 0.9
    assert held_out.rejected[held_out.toxic == 0].mean() <= 0.01


def test_toxic_near_duplicates_do_not_cause_false_positives_on_benign_words(spark):
    rng, article = Random(4), generate_text(5, 600)
    rows = [
        (n, generate_non_toxic_text(rng) + " grobnik" * (n % 10 == 0))
        for n in range(400)
    ]
    rows += [(n, f"{article} grobnik {generate_text(n, 3)}") for n in range(400, 600)]
    labels = create_dataframe(
        spark, LABEL_SCHEMA, [(n, int("grobnik" in text)) for n, text in rows]
    )
    chain = fit_classifier_chain(documents(spark, rows), labels, ["insult"])
    predictions = (
        predict_proba(
            chain, pa.array([article, f"{generate_non_toxic_text(rng)} grobnik"])
        )
        >= 0.5
    )
    assert predictions.tolist() == [[False], [True]]


def test_training_sample_respects_example_and_word_limits(spark, caplog):
    corpus = documents(
        spark, [(n, f"one two three {chr(0x4E00 + n)}") for n in range(40)]
    )
    labels = create_dataframe(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(40)])
    with caplog.at_level("INFO", "sportello"):
        fit_classifier_chain(corpus, labels, ["insult"], max_examples=25)
        fit_classifier_chain(corpus, labels, ["insult"], max_example_words=43)
    # Each text counts as four words plus two stems of "three", so seven texts fit the 43-word limit.
    assert " of 25 examples" in caplog.text and " of 7 examples" in caplog.text


def test_chain_fitted_without_labels_rejects_no_rows(spark):
    corpus = documents(spark, make_edge_case_rows(0))
    chain = fit_classifier_chain(
        corpus, create_dataframe(spark, LABEL_SCHEMA, []), CATEGORIES
    )
    assert drop_toxic(corpus, chain, CATEGORIES).count() == corpus.count()
    assert score_toxicity(documents(spark, []), chain, CATEGORIES).collect() == []
