from zlib import crc32

import pytest

from sportello.llm.language import (
    fit_language_model,
    identify_languages,
    run_language_id,
)
from tests.llm.corpus import documents, generate_text, load_sample_rows
from tests.support import collect_rows, get_sample_data_path

# Synthetic languages; "both" is written in two scripts, Latin and Cyrillic.
ALPHABETS = [("both", "abcdefg"), ("both", "абвгдеж"), ("other", "efghijkl")]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 80, ALPHABETS[n % 3][1]), ALPHABETS[n % 3][0])
        for n in range(150)
    ]
    invalid_rows = [
        (None, None, "none"),
        (200, "123", "digits"),
        (201, generate_text(0, 80, "xyz"), None),
    ]
    return fit_language_model(
        documents(spark, rows + rows[:3] + invalid_rows), texts_per_language=60
    )


def test_held_out_accuracy_on_sample(spark):
    labels = dict(load_sample_rows("documents", "doc_id", "lang", scale="sf0.01"))
    result = run_language_id(spark, get_sample_data_path("sf0.01")).collect()
    assert sorted(row.doc_id for row in result) == sorted(labels)
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 4 == 2) for row in result)
    assert all(0 <= row.score <= 1 for row in result)
    is_correct = [row.lang_pred == labels[row.doc_id] for row in result if row.held_out]
    assert sum(is_correct) >= 0.96 * len(is_correct)


def test_identifies_language_in_each_script(spark, model):
    rows = [
        (n, generate_text(1000 + n, 80, letters))
        for n, (_, letters) in enumerate(ALPHABETS)
    ]
    result = sorted(identify_languages(documents(spark, rows), model).collect())
    assert set(model.languages) == {"both", "other"}
    assert [row.language for row in result] == ["both", "both", "other"]
    assert min(row.score for row in result) > 0.8


def test_rejects_unknown_language_but_reports_nearest(spark, model):
    unknown_docs = documents(spark, [(1, generate_text(1, 80, "klmnopq"))])
    (row,) = identify_languages(unknown_docs, model).collect()
    assert (row.language, row.nearest, row.rejected) == ("und", "other", True)


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [(1, None), (1, None), (None, ""), (2, "12 + 3"), (3, "́🙂")]
    result = collect_rows(identify_languages(documents(spark, rows), model))
    assert [row[1:] for row in result] == [("und", "und", 0.0, True)] * 5


def test_long_text_is_not_truncated(spark, model):
    text = "a" * 400_000 + " " + generate_text(1, 2000, "efghijkl")
    assert (
        identify_languages(documents(spark, [(1, text)]), model).first().nearest
        == "other"
    )


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    model = fit_language_model(documents(spark, []))
    assert identify_languages(documents(spark, []), model).collect() == []
    assert (
        identify_languages(documents(spark, [(1, "word")]), model).first().nearest
        == "und"
    )
