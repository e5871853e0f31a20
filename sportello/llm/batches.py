"""Task-side Arrow utilities for rebatching and converting columns to and from ragged arrays."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sportello.llm.arrays import lengths_to_offsets, run_offsets, chunk_row_ranges

Batches = Iterable[pa.RecordBatch]


def rebatch_by_bytes(
    batches: Batches, column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most `max_bytes` in `column`. An oversized row gets its own batch."""
    for batch in batches:
        for start, end in chunk_row_ranges(byte_offsets(batch[column]), max_bytes):
            yield batch[start:end]


def rebatch_by_group(batches: Batches, keys: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Rebatch so that no group spans batches. Rows must be sorted by non-null numeric `keys`."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = int(group_offsets(batch, keys)[-2])
        if (
            last_group_start
            or buffered
            and any(buffered[-1][key][-1] != batch[key][0] for key in keys)
        ):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    return run_offsets(*(numbers(batch[key]) for key in keys))


def numbers(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def byte_offsets(column: pa.Array) -> np.ndarray:
    return lengths_to_offsets(numbers(pc.binary_length(column).fill_null(0)))


def flatten_binary_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_list_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric list column, treating nulls as empty."""
    return numbers(column.flatten()), lengths_to_offsets(
        numbers(column.value_lengths().fill_null(0))
    )


def to_binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to a binary column containing the bytes of each row."""
    offsets_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def to_list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
