import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from sportello.llm import pretokens
from sportello.llm.pretokens import resolve_tokenizer_path
from sportello.llm.token_counts import (
    TokenCounter,
    count_tokens,
    build_merge_table,
    run_token_counts,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    load_sample_rows,
)
from tests.support import assert_same_rows, collect_rows, get_sample_data_path

FRAGMENTS = [*" ▁\n\r-1é", "   ", "<s>", "</s>", "<0x0A>", "the", "ing", "=="]


@pytest.fixture(scope="module")
def model_file() -> str:
    return resolve_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(model_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def counter(model) -> TokenCounter:
    return TokenCounter(model, build_merge_table(model))


def compute_expected_counts(model, rows: list[tuple]) -> list[tuple]:
    return [
        (doc_id, len((text or "").encode()), len(model.encode(text or "")))
        for doc_id, text in rows
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join))
)
def test_counts_match_sentencepiece_for_arbitrary_text(model, counter, texts):
    assert counter(texts).tolist() == [len(model.encode(text)) for text in texts]


@pytest.mark.parametrize("unit", [" ", "a", "=-", "the", "ACGTTGA", "ин"])
def test_long_runs_break_ties_leftmost_in_vectorized_and_heap_merges(
    model, counter, unit
):
    texts = [
        f"x {unit * repeat_count}y"
        for repeat_count in (*range(40), 255, 256, 257, 5000)
    ]
    assert counter(texts).tolist() == [len(model.encode(text)) for text in texts]


def test_counts_are_correct_after_cache_eviction(model, counter, monkeypatch):
    monkeypatch.setattr(pretokens, "CACHE_BYTES", 100)
    for text in (generate_text(1, 99), generate_text(2, 99), generate_text(1, 99)):
        assert counter([text]).tolist() == [len(model.encode(text))]


def test_sample_data_counts_match_sentencepiece(spark, model):
    rows = compute_expected_counts(
        model, load_sample_rows("documents", "doc_id", "text", scale="sf0.01")
    )
    expected = [(*row, row[2] > 4096) for row in rows]
    assert_same_rows(
        collect_rows(run_token_counts(spark, get_sample_data_path("sf0.01"))), expected
    )


def test_handles_edge_case_rows_and_empty_input(spark, model, model_file):
    rows = [*make_edge_case_rows(0), (200, generate_text(1, 1000) * 400)]
    result = count_tokens(documents(spark, rows), model_file)
    assert_same_rows(collect_rows(result), compute_expected_counts(model, rows))
    assert count_tokens(documents(spark, []), model_file).collect() == []
