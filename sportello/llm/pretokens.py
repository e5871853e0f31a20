"""Split texts into pre-tokens and cache the result for each distinct pre-token within a task."""

from collections.abc import Callable
from os import environ
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sportello.llm.batches import to_binary_column

TEXT_BATCH_BYTES = 2 << 20
CACHE_BYTES = 16 << 20


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to ``$TOKENIZER_DIR``."""
    if not (folder := folder or environ.get("TOKENIZER_DIR")):
        raise ValueError(f"name the folder that holds {filename}, or set TOKENIZER_DIR")
    return str(Path(folder, filename))


def split_texts(
    data: np.ndarray, offsets: np.ndarray, start_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split before each byte set in `start_mask`; return the pre-tokens and per-text offsets."""
    start_mask = np.append(start_mask, True)
    start_mask[offsets] = True
    bounds = np.flatnonzero(start_mask)
    return to_binary_column(data, bounds), np.searchsorted(bounds, offsets)


class PreTokenCache:
    """Memoizes `compute` per pre-token. The whole cache is cleared once it exceeds `CACHE_BYTES`."""

    def __init__(self, compute: Callable[[list[str]], pa.Array]):
        self._compute = compute
        self._forget()

    def _forget(self) -> None:
        self._known, self._results = pa.array([], pa.binary()), self._compute([])

    def __call__(self, pretokens: pa.Array) -> pa.Array:
        """Return the result for each pre-token in input order, computing only cache misses."""
        if self._known.nbytes + self._results.nbytes > CACHE_BYTES:
            self._forget()
        encoded = pretokens.dictionary_encode()
        cache_indices = np.array(
            pc.index_in(encoded.dictionary, self._known).fill_null(-1)
        )
        cache_misses = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )
        results = self._compute(cache_misses.cast(pa.string()).to_pylist())
        self._known = pa.concat_arrays([self._known, cache_misses])
        self._results = pa.concat_arrays([self._results, results])
        return self._results.take(cache_indices[encoded.indices.to_numpy()])
