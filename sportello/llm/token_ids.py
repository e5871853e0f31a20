"""Encode documents as token ids with the ``tokenizers`` library."""

import json
import os
import string
from codecs import charmap_decode
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from sportello.llm.batches import (
    Batches,
    to_binary_column,
    rebatch_by_bytes,
    flatten_binary_column,
    flatten_list_column,
)
from sportello.llm.pretokens import TEXT_BATCH_BYTES, PreTokenCache, split_texts
from sportello.llm.tables import doc_id, repartition_if_small, sanitized_text

ID_TYPE = np.dtype("<u4")
ID_LIST_TYPE = pa.list_(pa.uint32())
# Every non-ASCII whitespace character starts with one of these bytes in UTF-8.
WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
CUT_BEFORE, CUT_BETWEEN = 1, 2


def _build_byte_level_split_table() -> np.ndarray:
    """Build a byte-pair lookup table of where the byte-level pattern splits regardless of context.

    It splits before the last space or line feed of a run, after such a line feed, and between a
    letter or digit and punctuation. Each side of such a split pre-tokenizes the same in isolation.
    """
    non_whitespace = [
        *range(0x21, 0x7F),
        *(set(range(0xC0, 0x100)) - set(WHITESPACE_LEAD_BYTES)),
    ]
    alphanumeric = list((string.ascii_letters + string.digits).encode())
    split_table = np.zeros((256, 256), np.uint8)
    split_table[ord(" "), non_whitespace] = CUT_BEFORE
    split_table[ord("\n"), non_whitespace] = CUT_BEFORE | CUT_BETWEEN
    split_table[np.ix_(alphanumeric, list(string.punctuation.encode()))] = CUT_BETWEEN
    return split_table.ravel()


def _byte_alphabet() -> str:
    """Return each byte's character in a byte-level vocabulary; unprintable bytes map above 255."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    unused_code_points = count(0x100)
    return "".join(
        chr(byte if byte in printable else next(unused_code_points))
        for byte in range(256)
    )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    has_plain_split = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
        "add_prefix_space"
    )
    is_cacheable = not config.get("normalizer") and not config["model"].get("dropout")
    has_added_words = any(
        token["content"].strip().isalpha() for token in config["added_tokens"]
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and has_plain_split
        and is_cacheable
        and not has_added_words
    )


class TokenEncoder:
    """Encodes batches of texts to the same token ids as the ``tokenizers`` library.

    With `by_parts`, which is valid only for plain byte-level tokenizers, texts are split at the
    library's own pre-token boundaries and each distinct part is encoded once.
    """

    def __init__(self, tokenizer: Tokenizer, by_parts: bool):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._cuts = _build_byte_level_split_table() if by_parts else None
        self._alphabet = _byte_alphabet()
        self._cached = PreTokenCache(
            lambda parts: pa.array(map(self._part_ids, parts), ID_LIST_TYPE)
        )

    def _text_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _part_ids(self, part: str) -> list[int]:
        """Encode one part. A plain word is one pre-token, so it skips splitting, the slowest step."""
        if not part.removeprefix(" ").isalpha():
            return self._text_ids(part)
        byte_level_text, _ = charmap_decode(part.encode(), "strict", self._alphabet)
        return [token.id for token in self._model.tokenize(byte_level_text)]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the per-text offsets."""
        if self._cuts is None:
            return flatten_list_column(
                pa.array(map(self._text_ids, texts.to_pylist()), ID_LIST_TYPE)
            )
        data, offsets = flatten_binary_column(texts)
        split_flags = self._cuts[data.astype(np.uint16) << 8 | np.roll(data, -1)]
        split_flags[offsets[offsets > 0] - 1] = 0
        for token in self._added:
            for row in np.flatnonzero(pc.match_substring(texts, token)):
                split_flags[offsets[row] : offsets[row + 1]] = 0
        is_part_start = (
            split_flags & CUT_BEFORE | np.roll(split_flags, 1) & CUT_BETWEEN
        ) > 0
        parts, text_offsets = split_texts(data, offsets, is_part_start)
        ids, part_offsets = flatten_list_column(self._cached(parts))
        return ids, part_offsets[text_offsets]


def encode_documents(
    documents: DataFrame, tokenizer_file: str, eos_id: int = 0
) -> DataFrame:
    """Return each row's ``doc_id`` and ``ids``: all its tokens plus `eos_id`, as little-endian uint32.

    No other special tokens are added, but any that appear literally in a text get their ids. A null
    or empty text yields only `eos_id`. Each row is encoded independently of its id.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    by_parts = _is_plain_byte_level(json.loads(tokenizer_json))
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_partition(batches: Batches) -> Batches:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = TokenEncoder(broadcast_tokenizer.value, by_parts)
        for batch in rebatch_by_bytes(batches, "text", TEXT_BATCH_BYTES):
            ids, offsets = encoder(batch["text"])
            ids_with_eos = np.insert(
                ids.astype(ID_TYPE, copy=False), offsets[1:], eos_id
            )
            ids_column = to_binary_column(
                ids_with_eos, offsets + np.arange(len(offsets))
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids_column})

    texts_df = repartition_if_small(documents.select(doc_id(), sanitized_text()))
    return texts_df.mapInArrow(encode_partition, "doc_id long, ids binary")
