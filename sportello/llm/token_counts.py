"""Exact token counts for a SentencePiece BPE model, using merges vectorized over whole batches.

BPE repeatedly merges the adjacent pair of symbols with the lowest rank. Here all pre-tokens of a
batch share one ragged array. Each step merges the lowest-ranked pair of every pre-token at once and
removes those with no merges left. Their remaining symbols are counted without building any tokens.
"""

from heapq import heapify, heappop, heappush
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, octet_length
from sentencepiece import SentencePieceProcessor

from sportello.llm.arrays import lengths_to_offsets, row_sums
from sportello.llm.batches import Batches, rebatch_by_bytes, flatten_binary_column
from sportello.llm.pretokens import (
    TEXT_BATCH_BYTES,
    PreTokenCache,
    split_texts,
    resolve_tokenizer_path,
)
from sportello.llm.tables import (
    doc_id,
    read_table,
    repartition_if_small,
    sanitized_text,
)

# SentencePiece's whitespace marker, which this module converts back to a space.
SPACE_MARKER = "▁"
NO_MERGE = np.iinfo(np.int32).max
# Vectorized merging is quadratic in sequence length, so longer sequences each use a heap instead.
MAX_VECTORIZED_SYMBOLS = 256


class MergeTable(NamedTuple):
    """A BPE vocabulary stored as arrays.

    A character's symbol is its code point, and longer pieces are numbered after the code points.
    `pairs` holds ``left << 32 | right`` in ascending order; `ranks` and `merged` are parallel
    arrays. `joins` flags the byte pairs that are adjacent within some piece.
    """

    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    characters: np.ndarray
    joins: np.ndarray

    FIRST_PIECE = 0x110000

    def look_up(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's rank (or NO_MERGE) and the symbol it merges into."""
        keys = left << 32 | right
        indices = self.pairs.searchsorted(keys)
        return (
            np.where(self.pairs[indices] == keys, self.ranks[indices], NO_MERGE),
            self.merged[indices],
        )

    def tokens(self, symbols: np.ndarray) -> np.ndarray:
        """Count tokens per symbol: one for a piece, or one per UTF-8 byte if out of vocabulary."""
        is_piece = (symbols >= self.FIRST_PIECE) | np.isin(symbols, self.characters)
        return np.where(
            is_piece, 1, np.searchsorted([0, 0x80, 0x800, 0x10000], symbols, "right")
        )


def build_merge_table(model: SentencePieceProcessor) -> MergeTable:
    """Build a table of all symbol pairs that concatenate to a piece. Equal scores share a rank."""
    scores = {
        model.id_to_piece(piece_id).replace(SPACE_MARKER, " "): model.get_score(
            piece_id
        )
        for piece_id in range(model.get_piece_size())
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    }
    rank_by_score = {
        score: i for i, score in enumerate(sorted(set(scores.values()), reverse=True))
    }
    symbol_ids = {piece: MergeTable.FIRST_PIECE + i for i, piece in enumerate(scores)}
    symbol_ids |= {character: ord(character) for character in set("".join(scores))}
    merges = [
        (
            symbol_ids[piece[:split]] << 32 | symbol_ids[piece[split:]],
            rank_by_score[score],
            symbol_ids[piece],
        )
        for piece, score in scores.items()
        for split in range(1, len(piece))
        if piece[:split] in symbol_ids and piece[split:] in symbol_ids
    ]
    merges.append((np.iinfo(np.int64).max, NO_MERGE, 0))
    can_join = np.zeros((256, 256), bool)
    can_join[:, 0x80:0xC0] = True
    for left_byte, right_byte in {
        pair for data in map(str.encode, scores) for pair in zip(data, data[1:])
    }:
        can_join[left_byte, right_byte] = True
    characters = np.array([ord(piece) for piece in scores if len(piece) == 1])
    return MergeTable(*np.array(sorted(merges)).T.copy(), characters, can_join.ravel())


def count_tokens_per_pretoken(table: MergeTable, pretokens: list[str]) -> np.ndarray:
    """Return the token count of each pre-token. Pre-tokens must be non-empty."""
    symbols = np.frombuffer("".join(pretokens).encode("utf-32-le"), "<u4").astype(
        np.int64
    )
    lengths = np.array([len(pretoken) for pretoken in pretokens], np.int64)
    offsets = lengths_to_offsets(lengths)
    is_short = lengths <= MAX_VECTORIZED_SYMBOLS
    counts = np.zeros(len(pretokens), np.int64)
    counts[is_short] = _merge_vectorized(
        table, symbols[np.repeat(is_short, lengths)], lengths[is_short]
    )
    for row in np.flatnonzero(~is_short):
        counts[row] = _merge_by_heap(table, symbols[offsets[row] : offsets[row + 1]])
    return counts


def _merge_vectorized(
    table: MergeTable, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    counts = np.zeros(len(lengths), np.int64)
    active = np.arange(len(lengths))
    # Entry i describes the pair that starts at position i.
    ranks, merged = table.look_up(symbols, np.roll(symbols, -1))
    while len(active):
        offsets = lengths_to_offsets(lengths)
        ranks[offsets[1:] - 1] = NO_MERGE
        best_pairs = np.minimum.reduceat(
            ranks << 32 | np.arange(len(ranks)), offsets[:-1]
        )
        done = best_pairs >> 32 == NO_MERGE
        drop_mask = np.repeat(done, lengths)
        counts[active[done]] = row_sums(
            table.tokens(symbols[drop_mask]), lengths_to_offsets(lengths[done])
        )

        pos = best_pairs[~done] & 0xFFFFFFFF
        symbols[pos], drop_mask[pos + 1] = merged[pos], True
        next_symbols = symbols.take(pos + 2, mode="wrap")
        ranks[pos - 1], merged[pos - 1] = table.look_up(symbols[pos - 1], symbols[pos])
        ranks[pos], merged[pos] = table.look_up(symbols[pos], next_symbols)
        symbols = symbols[~drop_mask]
        ranks = ranks[~drop_mask]
        merged = merged[~drop_mask]
        active = active[~done]
        lengths = lengths[~done] - 1
    return counts


def _merge_by_heap(table: MergeTable, sequence: np.ndarray) -> int:
    """Count one sequence's tokens using a merge heap. Entries go stale if either symbol changes."""
    tombstone, symbols = -1, [*sequence.tolist(), -1]
    prev_pos = list(range(-1, len(symbols)))
    next_pos = list(range(1, len(symbols) + 1))
    ranks, merged = (
        array.tolist() for array in table.look_up(sequence[:-1], sequence[1:])
    )
    heap = list(zip(ranks, range(len(ranks)), symbols, symbols[1:], merged))
    heapify(heap)
    merge_cache: dict[tuple[int, int], list[int]] = {}
    while heap and heap[0][0] != NO_MERGE:
        _, pos, left, right, merged_symbol = heappop(heap)
        if symbols[pos] != left or symbols[next_pos[pos]] != right:
            continue
        symbols[pos], symbols[next_pos[pos]] = merged_symbol, tombstone
        next_pos[pos] = next_pos[next_pos[pos]]
        prev_pos[next_pos[pos]] = pos
        for left_pos, right_pos in ((prev_pos[pos], pos), (pos, next_pos[pos])):
            if tombstone not in (pair := (symbols[left_pos], symbols[right_pos])):
                if pair not in merge_cache:
                    merge_cache[pair] = [int(value) for value in table.look_up(*pair)]
                heappush(
                    heap, (merge_cache[pair][0], left_pos, *pair, merge_cache[pair][1])
                )
    return int(
        table.tokens(
            np.array([symbol for symbol in symbols if symbol != tombstone])
        ).sum()
    )


class TokenCounter:
    """Counts tokens for batches of texts. The SentencePiece model is used only for normalization."""

    def __init__(self, model: SentencePieceProcessor, table: MergeTable):
        self._model, self._table = model, table
        self._counts = PreTokenCache(
            lambda pretokens: pa.array(count_tokens_per_pretoken(table, pretokens))
        )

    def __call__(self, texts: list[str]) -> np.ndarray:
        normalized = [
            self._model.normalize(text).replace(SPACE_MARKER, " ") for text in texts
        ]
        data, offsets = flatten_binary_column(pa.array(normalized, pa.large_string()))
        # Split between bytes that are never adjacent in a piece, since no merge can span them.
        byte_pairs = np.roll(data, 1).astype(np.uint16) << 8 | data
        pretokens, text_offsets = split_texts(
            data, offsets, ~self._table.joins[byte_pairs]
        )
        return row_sums(self._counts(pretokens).to_numpy(), text_offsets)


def count_tokens(documents: DataFrame, model_file: str) -> DataFrame:
    """Return each row's ``doc_id``, UTF-8 size ``n_bytes`` and SentencePiece count ``n_tokens``.

    No BOS or EOS token is added, and strings such as ``<s>`` are treated as ordinary text. Null and
    empty texts have zero tokens, texts are never truncated, and each row is counted independently
    of its id. Raises ValueError unless the model is plain BPE with byte fallback.
    """
    proto = Path(model_file).read_bytes()
    model = SentencePieceProcessor(model_proto=proto)
    table = build_merge_table(model)
    pieces = [model.id_to_piece(piece_id) for piece_id in range(model.get_piece_size())]
    probes = ["\U0010fffd", *("".join(pieces[start::500]) for start in range(100))]
    if TokenCounter(model, table)(probes).tolist() != [
        len(model.encode(probe)) for probe in probes
    ]:
        raise ValueError(f"{model_file} is not a plain BPE model with byte fallback")
    broadcast_model = documents.sparkSession.sparkContext.broadcast((proto, *table))

    def count_partition_tokens(batches: Batches) -> Batches:
        proto, *table = broadcast_model.value
        counter = TokenCounter(
            SentencePieceProcessor(model_proto=proto), MergeTable(*table)
        )
        for batch in rebatch_by_bytes(batches, "text", TEXT_BATCH_BYTES):
            counts = counter(batch["text"].to_pylist())
            yield batch.drop_columns("text").append_column("n_tokens", pa.array(counts))

    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes")
    texts_df = repartition_if_small(
        documents.select(doc_id(), n_bytes, sanitized_text())
    )
    return texts_df.mapInArrow(
        count_partition_tokens, "doc_id long, n_bytes long, n_tokens long"
    )


def run_token_counts(
    spark: SparkSession, source: str, tokenizers: str | None = None, limit: int = 4096
) -> DataFrame:
    """Count tokens per document and flag documents that exceed a context window of `limit` tokens."""
    model_file = resolve_tokenizer_path("piece_bpe_32k.model", tokenizers)
    counts_df = count_tokens(read_table(spark, source, "documents"), model_file)
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)
