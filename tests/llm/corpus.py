"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import get_sample_data_path

DOCUMENT_SCHEMA = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}
# Column names that the operators use internally, added to test inputs to catch collisions.
CLASHING_COLUMN_NAMES = """
    id_key content_key row rows copies size count data node words hashes lot score chances target
    weight stratum offset spans item payload digest original hash check crowd n_bytes ids col
""".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "Two  WORDS",
    "日本語のテキスト 🙂 é́",
    "a\x00b \r\n c",
]


def generate_text(
    seed: int, num_words: int, letters: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def create_dataframe(
    spark: SparkSession, schema: dict, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame, padding short rows with nulls and adding `CLASHING_COLUMN_NAMES`."""
    table = pa.Table.from_pylist(
        [dict(zip(schema, row)) for row in rows], pa.schema(schema)
    )
    return spark.createDataFrame(table).withColumns(
        {name: lit(name) for name in CLASHING_COLUMN_NAMES}
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_dataframe(spark, DOCUMENT_SCHEMA, rows)


def make_edge_case_rows(first_id: int) -> list[tuple]:
    """Return edge-case texts, a duplicated row, two texts sharing an ID and two null-ID rows."""
    duplicate_row = (first_id + 100, generate_text(first_id, 60))
    shared_id = first_id + 101
    invalid_id_rows = [
        (shared_id, generate_text(-1, 70)),
        (shared_id, generate_text(-2, 7)),
        (None, generate_text(-3, 50)),
        (None, None),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        duplicate_row,
        duplicate_row,
        *invalid_id_rows,
    ]


def load_sample_rows(
    table_name: str, *columns: str, scale: str = "sf0.001"
) -> list[tuple]:
    table = pq.read_table(
        f"{get_sample_data_path(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))


def get_component_min_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list:
    """Return the minimum non-null ID in each node's connected component.

    Each edge is a pair of indices into `ids`.
    """
    components = [{node} for node in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in list(components[b]):
                components[node] = components[a]
    return [
        min({ids[node] for node in component} - {None}, default=None)
        for component in components
    ]
