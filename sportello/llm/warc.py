"""Read and write web archives (WARC 1.1) compressed per record with a shared dictionary.

Per-record compression allows random access by offset, but cannot exploit redundancy across records.
A Zstandard dictionary trained on the records recovers that loss. Following "Zstandard Compression
for WARC Files", every file starts with its dictionary in a skippable frame::

    FOLDER/part-000000.warc.zst    dictionary frame, warcinfo record, one frame per page
    FOLDER/_index/                 Parquet: page_id, url, record_type, file, offset, length
"""

import struct
from base64 import b32encode
from collections.abc import Iterator, Mapping
from datetime import datetime, timezone
from functools import partial
from hashlib import sha1
from io import BufferedReader, BytesIO
from itertools import chain
from typing import Any, BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    substring,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from sportello.llm.batches import Batches, rebatch_by_bytes
from sportello.llm.shards import (
    create_file,
    resolve_empty_output_dir,
    open_file,
    current_partition_id,
)
from sportello.llm.tables import read_table, store
from sportello.operators.joins import lookup_join
from sportello.sources.files import Folder
from sportello.sources.scratch import new_scratch_path

# Defined by the format specifications: frame layout, revisit profile and URI-safe characters.
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
FRAME_HEADER_FORMAT = "<II"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="

PLACEHOLDER_URL = "about:blank"
RECORD_SORT_COLUMNS = ("page_id", "url", "digest")
BATCH_BYTES = 8 << 20
# Maximum payload bytes per record for dictionary training. Archived payloads are not truncated.
SAMPLE_BYTES = 32 << 10

INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    sample_records: int = 1000,
    dictionary_bytes: int = 110 << 10,
    level: int = 3,
) -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html`` in a new `folder` and return the index.

    The payload is the UTF-8 encoded HTML. Identical payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the largest id is a ``response`` and the others are ``revisit``
    records that refer to it. The dictionary is trained on at most `sample_records` records, and is
    omitted if there are too few to train on.

    Null HTML is treated as empty. A null or empty URL is archived as ``about:blank``, and invalid
    URI characters are percent-encoded. Null ids sort lowest. Every row gets a record, so rows that
    tie for the largest id are all responses.
    """
    spark = pages.sparkSession
    folder = resolve_empty_output_dir(spark, folder)
    captured_at = (captured_at or datetime.now()).astimezone(timezone.utc)
    date = captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = coalesce("html", lit("")).cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        payload.alias("payload"),
        unhex(F.sha1(payload)).alias("digest"),
        # SHA-1 collisions can be crafted, so duplicates must also match on a second hash.
        xxhash64(payload).alias("check"),
    )
    dictionary = _train_dictionary(
        hashed_pages, date, sample_records, dictionary_bytes, level
    )
    write_partition = partial(
        _write_file, folder=folder, date=date, dictionary=dictionary, level=level
    )
    # Sort so that task retries write identical files and the index offsets stay valid.
    sorted_pages = _with_revisit_references(
        hashed_pages, min_revisit_bytes
    ).sortWithinPartitions(*RECORD_SORT_COLUMNS)
    index = sorted_pages.mapInArrow(write_partition, from_arrow_schema(INDEX_SCHEMA))
    index.write.parquet(f"{folder}/_index")
    return read_warc_index(spark, folder)


def _with_revisit_references(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``original``, the id and URL of the page that a revisit refers to; null for responses."""
    originals = store(
        pages.where(F.length("payload") >= min_bytes)
        .groupBy("digest", "check")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            count("*").alias("pages"),
        )
        .where(col("pages") > 1)
        .drop("pages")
    )
    is_revisit = ~col("page_id").eqNullSafe(col("original.page_id"))
    joined = lookup_join(pages, originals, ["digest", "check"], "left")
    return joined.withColumn("original", when(is_revisit, col("original"))).drop(
        "check"
    )


def _train_dictionary(
    pages: DataFrame, date: str, sample_records: int, dictionary_bytes: int, level: int
) -> bytes:
    hashed_pages = pages.withColumn("lot", xxhash64("page_id", "url"))
    (max_hash,) = (
        hashed_pages.select("lot")
        .orderBy("lot")
        .limit(sample_records)
        .agg(F.max("lot"))
        .first()
    )
    sample = hashed_pages.where(col("lot") <= lit(max_hash))
    sample = sample.withColumn("payload", substring("payload", 1, SAMPLE_BYTES)).limit(
        sample_records
    )
    records = sorted(
        _build_page_record(page.asDict(), date) for page in sample.collect()
    )
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, records, k=1024, d=8, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _write_file(
    batches: Batches, folder: str, date: str, dictionary: bytes, level: int
) -> Batches:
    batches = rebatch_by_bytes(batches, "payload", BATCH_BYTES)
    if (first_batch := next(batches, None)) is None:
        return
    filename = f"part-{current_partition_id():06d}.warc.zst"
    compression_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compress = zstandard.ZstdCompressor(
        level, compression_dict, write_checksum=True
    ).compress
    with create_file(folder, filename) as file:
        offset = file.write(
            _build_dictionary_frame(dictionary)
            + compress(_build_warcinfo_record(filename, date))
        )
        for batch in chain([first_batch], batches):
            index_entries = []
            for page in batch.to_pylist():
                length = file.write(compress(_build_page_record(page, date)))
                location = {"file": filename, "offset": offset, "length": length}
                index_entries.append(
                    {**page, **location, "record_type": _get_record_type(page)}
                )
                offset += length
            yield pa.RecordBatch.from_pylist(index_entries, INDEX_SCHEMA)


def _build_dictionary_frame(dictionary: bytes) -> bytes:
    if not dictionary:
        return b""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return (
        struct.pack(FRAME_HEADER_FORMAT, DICTIONARY_FRAME_MAGIC, len(compressed))
        + compressed
    )


def _build_record(fields: Mapping[str, Any], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"%s\r\n\r\n%s\r\n\r\n" % (header.encode(), block)


def _build_warcinfo_record(filename: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(filename, date),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _build_record(
        fields, b"software: sportello\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: Mapping[str, Any], date: str) -> bytes:
    """Serialize a page as a response or revisit record.

    A revisit omits the payload but keeps the HTTP header, which states the payload's length.
    """
    digest = b32encode(page["digest"]).decode()
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http_header += b"Content-Length: %d\r\n\r\n" % len(page["payload"])
    fields = {
        "WARC-Type": _get_record_type(page),
        "WARC-Record-ID": _make_record_id(page["page_id"], page["url"], digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if not (original := page.get("original")):
        return _build_record(fields, http_header + page["payload"])
    fields |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(
            original["page_id"], original["url"], digest, date
        ),
        "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return _build_record(fields, http_header)


def _get_record_type(page: Mapping[str, Any]) -> str:
    return "revisit" if page.get("original") else "response"


def _make_record_id(*parts: Any) -> str:
    return f"<{uuid5(NAMESPACE_URL, repr(parts)).urn}>"


def _encode_uri(url: str | None) -> str:
    return quote(url or PLACEHOLDER_URL, safe=URI_SAFE_CHARS)


def read_warc_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of record locations. It is written last, so it also marks a complete archive."""
    return spark.read.parquet(f"{folder}/_index/*.parquet")


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read all response and revisit records from the archives in `folder`, streaming each file.

    ``payload_bytes`` and ``payload_digest`` describe the full payload. A revisit has a null
    ``payload``; its content is stored with the page it ``refers_to``. A corrupt record fails the job.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(folder)
    )

    def read_records(batches: Batches) -> Iterator[dict]:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            with open_file(path) as file:
                reader = _create_decompressor(file).stream_reader(
                    file, read_across_frames=True
                )
                yield from _parse_records(BufferedReader(reader, 1 << 20))

    return files.select("path").mapInArrow(
        lambda batches: _to_record_batches(read_records(batches)),
        from_arrow_schema(RECORD_SCHEMA),
    )


def fetch_records(index_entries: DataFrame, folder: str) -> DataFrame:
    """Read only the records that `index_entries` point to, in the same format as `read_warc`."""
    folder = Folder(index_entries.sparkSession, folder).location

    def read_records(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            list_aggs = [("offset", "list"), ("length", "list")]
            for file_ranges in (
                pa.table(batch).group_by("file").aggregate(list_aggs).to_pylist()
            ):
                with open_file(f"{folder}/{file_ranges['file']}") as file:
                    decompress = _create_decompressor(file).decompress
                    for offset, length in zip(
                        file_ranges["offset_list"], file_ranges["length_list"]
                    ):
                        yield from _parse_records(
                            BytesIO(decompress(file.read_at(length, offset)))
                        )

    return index_entries.select("file", "offset", "length").mapInArrow(
        lambda batches: _to_record_batches(read_records(batches)),
        from_arrow_schema(RECORD_SCHEMA),
    )


def _create_decompressor(file: pa.NativeFile) -> zstandard.ZstdDecompressor:
    """Create a decompressor with the file's dictionary, if any, leaving `file` at its first record."""
    magic, size = struct.unpack(
        FRAME_HEADER_FORMAT, file.read(struct.calcsize(FRAME_HEADER_FORMAT))
    )
    if magic != DICTIONARY_FRAME_MAGIC:
        file.seek(0)
        return zstandard.ZstdDecompressor()
    dictionary = file.read(size)
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.decompress(dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    while version := stream.readline():
        fields = _read_header_fields(stream)
        block = stream.read(int(fields.get("content-length", 0)))
        if not version.startswith(b"WARC/") or stream.read(4) != b"\r\n\r\n":
            raise ValueError(
                f"malformed WARC record {fields.get('warc-record-id', '')}"
            )
        if fields["warc-type"] in ("response", "revisit"):
            yield _parse_page(fields, BytesIO(block))


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _parse_page(fields: Mapping[str, str], block: BinaryIO) -> dict:
    http_fields = _read_header_fields(block)
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    payload = block.read() if fields["warc-type"] == "response" else None
    if payload is not None and b32encode(sha1(payload).digest()).decode() != digest:
        raise ValueError(
            f"the payload of {fields['warc-record-id']} does not match its digest"
        )
    page_id = fields.get("page-id")
    refers_to = fields.get("refers-to-page-id")
    return {
        "page_id": page_id and int(page_id),
        "url": fields["warc-target-uri"],
        "record_type": fields["warc-type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": (
            int(http_fields["content-length"]) if payload is None else len(payload)
        ),
        "payload_digest": digest,
        "payload": payload,
    }


def _to_record_batches(records: Iterator[dict]) -> Batches:
    buffer, buffer_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffer_bytes += (
            len(record["payload"] or b"")
            + len(record["url"])
            + len(record["payload_digest"])
        )
        if buffer_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
            buffer, buffer_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)


def run_warc_archive(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Archive all pages in `target` (default: a scratch folder) and read back the record metadata."""
    folder = target or new_scratch_path(spark, "warc")
    write_warc(read_table(spark, source, "pages"), folder)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return read_warc(spark, folder).select(columns)
