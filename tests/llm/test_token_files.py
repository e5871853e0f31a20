from itertools import product
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sportello.llm.arrays import lengths_to_offsets
from sportello.llm.huffman import HuffmanCode, code_lengths
from sportello.llm.pretokens import resolve_tokenizer_path
from sportello.llm.token_files import (
    decode_file,
    read_token_files,
    run_token_files,
    write_token_files,
)
from sportello.llm.token_ids import TokenEncoder, encode_documents
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    load_sample_rows,
)
from tests.support import assert_same_rows, collect_rows, get_sample_data_path

FRAGMENTS = [*" \n\t\r'.,7é\x1c\x85\xa0 　", "'s", "'ll", "the", "  ", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def encoder(tokenizer) -> TokenEncoder:
    return TokenEncoder(tokenizer, by_parts=True)


def encode_token_id_bytes(tokenizer: Tokenizer, text: str | None) -> bytes:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, 0], "<u4").tobytes()


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join))
)
def test_piecewise_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    ids, offsets = encoder(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


@settings(deadline=None)
@given(st.lists(st.integers(1, 200), min_size=2, max_size=6), st.integers(3, 4))
def test_length_limited_huffman_code_is_optimal(counts, max_bits):
    candidate_lengths = np.array(
        list(product(range(1, max_bits + 1), repeat=len(counts)))
    )
    min_total_bits = (
        candidate_lengths[(0.5**candidate_lengths).sum(axis=1) <= 1] @ counts
    ).min()
    lengths = code_lengths(np.array(counts), max_bits)
    assert lengths.max() <= max_bits and (0.5**lengths).sum() == 1
    assert np.array(counts) @ lengths == min_total_bits


def test_codes_are_canonical():
    data, _, _ = HuffmanCode(np.array([3, 0, 1, 3, 2], np.uint8)).encode(
        np.array([2, 4, 0, 3]), np.array([0, 4])
    )
    assert data.tolist() == [0b0_10_110_11, 0b1_0000000]


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.lists(st.integers(0, 29), min_size=1), min_size=1), st.integers(5, 20)
)
def test_checkpoints_support_random_access_decoding(rows, max_bits):
    code = HuffmanCode(code_lengths(3 ** np.arange(30), max_bits))
    symbols = np.concatenate(rows)
    sizes = np.array([len(row) for row in rows])
    data, byte_offsets, bit_offsets = code.encode(symbols, lengths_to_offsets(sizes))
    assert np.array_equal(code.decode(data, 8 * byte_offsets[:-1], sizes), symbols)
    assert np.array_equal(
        code.decode(data, bit_offsets[::-1], np.ones_like(symbols)), symbols[::-1]
    )


def test_sample_data_round_trips_in_under_ten_bits_per_token(
    spark, tokenizer, tmp_path
):
    expected, start = [], 0
    for doc_id, text in sorted(load_sample_rows("documents", "doc_id", "text")):
        id_bytes = encode_token_id_bytes(tokenizer, text)
        expected.append((doc_id, start, len(id_bytes) // 4, crc32(id_bytes)))
        start += len(id_bytes) // 4
    result = run_token_files(spark, get_sample_data_path("sf0.001"), str(tmp_path))
    assert_same_rows(collect_rows(result), expected)
    file_contents = [path.read_bytes() for path in tmp_path.glob("*.tokens")]
    assert len(file_contents) > 1
    assert (
        sum(int.from_bytes(data[-48:-40], "little") for data in file_contents)
        < start * 10 / 8
    )
    with pytest.raises(ValueError, match="not a complete"):
        next(decode_file(pa.BufferReader(file_contents[0][:-1])))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, name):
    rows = [(200, generate_text(1, 50_000)), *make_edge_case_rows(-3)]
    tokenizer_path = resolve_tokenizer_path(name)
    write_token_files(
        encode_documents(documents(spark, rows), tokenizer_path),
        str(tmp_path),
        block_ids=7,
    )
    result = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [
        (doc_id, encode_token_id_bytes(tokenizer, text)) for doc_id, text in rows
    ]
    assert_same_rows([(row.doc_id, bytes(row.ids)) for row in result], expected)
    doc_ids = [doc_id for doc_id, _ in rows]
    assert [row.doc_id for row in result] == sorted(
        doc_ids, key=lambda n: (n is None, n or 0)
    )
    expected_offsets = lengths_to_offsets([len(row.ids) // 4 for row in result])[:-1]
    assert [row.start for row in result] == expected_offsets.tolist()


def test_heavily_duplicated_row_is_distributed_across_files(spark, tokenizer, tmp_path):
    rows = [(n, "the same") for n in range(100)] + [(None, "the same")] * 4000
    encoded_df = encode_documents(
        documents(spark, rows), resolve_tokenizer_path("byte_bpe_50k.json")
    )
    write_token_files(encoded_df, str(tmp_path), file_bytes=300)
    docs_per_file = [
        row.n_documents for row in spark.read.parquet(f"{tmp_path}/_index/*").collect()
    ]
    assert max(docs_per_file) < len(rows) / 4
    result = sorted(
        collect_rows(read_token_files(spark, str(tmp_path)).select("start", "doc_id"))
    )
    n_tokens = len(encode_token_id_bytes(tokenizer, "the same")) // 4
    assert result == [
        (index * n_tokens, doc_id) for index, (doc_id, _) in enumerate(rows)
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_and_single_symbol_inputs_round_trip(spark, tmp_path, rows):
    encoded_df = encode_documents(
        documents(spark, rows), resolve_tokenizer_path("byte_bpe_50k.json")
    )
    write_token_files(encoded_df, str(tmp_path))
    assert collect_rows(read_token_files(spark, str(tmp_path))) == [
        (1, 0, bytes(4))
    ] * len(rows)
