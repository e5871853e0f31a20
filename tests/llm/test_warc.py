import struct
from base64 import b32encode
from hashlib import sha1

import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException

from sportello.llm.warc import (
    fetch_records,
    read_warc,
    read_warc_index,
    run_warc_archive,
    write_warc,
)
from tests.llm.corpus import create_dataframe, generate_text, load_sample_rows
from tests.support import assert_same_rows, collect_rows, get_sample_data_path

PAGE_SCHEMA = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}


def described(html: str | None) -> tuple[int, str]:
    payload = (html or "").encode()
    return len(payload), b32encode(sha1(payload).digest()).decode()


def test_sample_data_is_written_as_zstd_frames_with_dictionary_header(spark, tmp_path):
    pages = dict(load_sample_rows("pages", "page_id", "html", scale="sf0.01"))
    result = run_warc_archive(spark, get_sample_data_path("sf0.01"), str(tmp_path))
    expected = [
        (page_id, *described(html), "response", None) for page_id, html in pages.items()
    ]
    assert_same_rows(collect_rows(result), expected)

    index_df = read_warc_index(spark, str(tmp_path))
    size_without_dictionary = 0
    entries = index_df.collect()
    for entry in entries:
        data = (tmp_path / entry.file).read_bytes()
        magic, size = struct.unpack_from("<II", data)
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(data[8 : 8 + size])
        )
        record_frame = data[entry.offset : entry.offset + entry.length]
        assert (
            zstandard.get_frame_parameters(record_frame).dict_id == dictionary.dict_id()
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(record_frame)
        assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        assert record.endswith(pages[entry.page_id].encode() + b"\r\n\r\n")
        size_without_dictionary += len(zstandard.compress(record))
    assert sum(entry.length for entry in entries) < 0.8 * size_without_dictionary
    (fetched,) = fetch_records(index_df.filter("page_id = 7"), str(tmp_path)).collect()
    assert fetched.payload == pages[7].encode()


def test_duplicate_payloads_become_revisits_of_max_id_and_edge_cases_round_trip(
    cluster_spark, tmp_path
):
    # Synthetic URL and page body that mimic WARC syntax.
    injection_url = "http://a.example/é x\r\nWARC-Type: revisit"
    injection_html = "\r\n\r\nWARC/1.1\r\n\r\né"
    long_text = generate_text(1, 200_000)
    rows = [
        (1, "http://a.example/", "same"),
        (9, None, "same"),
        (None, "", "same"),
        (2, injection_url, injection_html),
        (3, "u", None),
        (4, "u", ""),
        (5, "u", long_text),
        (6, "u", "twice"),
        (6, "u", "twice"),
    ]
    write_warc(create_dataframe(cluster_spark, PAGE_SCHEMA, rows), str(tmp_path))
    escaped_url = "http://a.example/%C3%A9%20x%0D%0AWARC-Type:%20revisit"
    expected = [
        (1, "http://a.example/", "revisit", 9, *described("same"), None),
        (9, "about:blank", "response", None, *described("same"), b"same"),
        (None, "about:blank", "revisit", 9, *described("same"), None),
        (
            2,
            escaped_url,
            "response",
            None,
            *described(injection_html),
            injection_html.encode(),
        ),
        (3, "u", "revisit", 4, *described(""), None),
        (4, "u", "response", None, *described(""), b""),
        (5, "u", "response", None, *described(long_text), long_text.encode()),
        *[(6, "u", "response", None, *described("twice"), b"twice")] * 2,
    ]
    assert_same_rows(collect_rows(read_warc(cluster_spark, str(tmp_path))), expected)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")]
    index_df = write_warc(
        create_dataframe(spark, PAGE_SCHEMA, rows), str(tmp_path), min_revisit_bytes=4
    )
    assert [
        row.page_id for row in index_df.collect() if row.record_type == "revisit"
    ] == [3]


def test_reading_corrupted_archive_raises(spark, tmp_path):
    (entry,) = write_warc(
        create_dataframe(spark, PAGE_SCHEMA, [(1, "u", generate_text(1, 99))]),
        str(tmp_path),
    ).collect()
    # Flip one bit to deliberately corrupt the archive.
    data = bytearray((tmp_path / entry.file).read_bytes())
    data[-20] ^= 1
    (tmp_path / entry.file).write_bytes(data)
    with pytest.raises(PythonException):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert (
        write_warc(create_dataframe(spark, PAGE_SCHEMA, []), str(tmp_path)).collect()
        == []
    )
    assert read_warc(spark, str(tmp_path)).collect() == []
