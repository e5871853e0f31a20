import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sportello.llm.batches import (
    rebatch_by_bytes,
    flatten_binary_column,
    rebatch_by_group,
)
from sportello.llm.groups import find_local_roots
from sportello.llm.letters import hash_distinct_words, count_ngrams
from sportello.llm.shards import create_file, resolve_empty_output_dir, open_file
from tests.llm.corpus import get_component_min_ids


@pytest.fixture(scope="module", autouse=True)
def loaded_arrow() -> None:
    """Trigger Arrow's lazy pandas import so it does not count against a Hypothesis deadline."""
    pa.array([], pa.int64())


@given(st.lists(st.integers(0, 6)), st.integers(1, 5))
def test_rebatch_by_group_never_splits_groups(keys, batch_size):
    table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    rebatched = rebatch_by_group(table.to_batches(batch_size), ["key"])
    batches = [batch["key"].to_pylist() for batch in rebatched]
    assert sum(batches, []) == sorted(keys)
    assert sum(len(set(batch)) for batch in batches) == len(set(keys))


def test_rebatch_by_bytes_splits_at_limit_and_isolates_oversized_row():
    batch = pa.record_batch({"text": ["ab", None, "cd", "e" * 9, "f", "g"]})
    chunks = [chunk["text"] for chunk in rebatch_by_bytes([batch], "text", 4)]
    assert [len(chunk) for chunk in chunks] == [3, 1, 2]
    data, offsets = flatten_binary_column(chunks[2])
    assert (data.tobytes(), offsets.tolist()) == (b"fg", [0, 1, 2])


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_local_roots_are_component_min_ids(edges):
    src, dst = np.array(edges, int).reshape(-1, 2).T
    assert find_local_roots(20, src, dst).tolist() == get_component_min_ids(
        range(20), edges
    )


def test_word_hashing_splits_on_non_letters_and_ignores_case():
    hashes, offsets = hash_distinct_words(
        pa.array(["Été, été! x1y", None, "12 ?", "y ÉTÉ x"])
    )
    assert offsets.tolist() == [0, 3, 3, 3, 6]
    assert hashes[:3].tolist() == hashes[3:].tolist()


def test_ngrams_include_padding_and_do_not_span_words():
    _, counts, offsets = count_ngrams(pa.array(["ab AB", "", "c"]), 4)
    # a, b, _a, ab, b_, _ab, ab_ and _ab_ twice each; then c, _c, c_ and _c_.
    assert (counts.tolist(), offsets.tolist()) == ([2] * 8 + [1] * 4, [0, 8, 8, 12])


def test_create_file_is_atomic_and_overwrites_on_retry(spark, tmp_path):
    output_dir = resolve_empty_output_dir(spark, str(tmp_path / "with space"))
    with pytest.raises(OSError, match="lost"), create_file(output_dir, "part") as file:
        file.write(b"half")
        raise OSError("executor lost")
    assert not (tmp_path / "with space" / "part").exists()
    for content in (b"first", b"second"):
        with create_file(output_dir, "part") as file:
            file.write(content)
    assert open_file(f"{output_dir}/part").read() == b"second"
    with pytest.raises(FileExistsError):
        resolve_empty_output_dir(spark, output_dir)
