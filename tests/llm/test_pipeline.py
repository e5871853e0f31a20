from collections import Counter
from random import Random

import pyarrow as pa

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    create_dataframe,
    make_edge_case_rows,
    generate_text,
)

LABEL_SCHEMA = {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
ITEM_SCHEMA = {"item_id": pa.int64(), "text": pa.string()}


def write_corpus(spark, folder, rows=(), labels=(), benchmark_items=()) -> str:
    documents(spark, rows).write.parquet(str(folder / "documents.parquet"))
    create_dataframe(spark, LABEL_SCHEMA, labels).write.parquet(
        str(folder / "labels.parquet")
    )
    create_dataframe(spark, ITEM_SCHEMA, benchmark_items).write.parquet(
        str(folder / "benchmark.parquet")
    )
    return str(folder)


def test_pipeline_applies_all_stages_and_preserves_edge_case_rows(spark, tmp_path):
    rng = Random(1)
    vocabulary = generate_text(0, 400).split()
    benchmark_text = generate_text(1, 25)
    texts = [" ".join(rng.choices(vocabulary, k=60)) for _ in range(200)]
    # "grobnik" is a made-up placeholder for an abusive word. The last five toxic texts are unlabeled.
    toxic_ids = range(170, 200)
    rows = [
        (n, text + " grobnik" * (n in toxic_ids), "xx", "a")
        for n, text in enumerate(texts)
    ]
    rows += [
        (300, texts[0].upper(), "xx", "a"),
        (301, f"{generate_text(2, 500)} {benchmark_text}", "xx", "a"),
    ]
    labels = [(n, 1, int(n in toxic_ids)) for n in range(50, 195)]
    source = write_corpus(
        spark, tmp_path, rows + make_edge_case_rows(1000), labels, [(1, benchmark_text)]
    )

    result = corpus_pipeline.run(spark, source, str(tmp_path / "tokens")).collect()
    copy_counts = Counter(row.doc_id for row in result)
    blank_duplicate_ids = {1001, 1002}
    assert (
        copy_counts.keys()
        == {*range(170), *(n for n, _ in make_edge_case_rows(1000))}
        - blank_duplicate_ids
    )
    assert {copy_counts[n] for n in range(170)} == {1, 2}
    assert max(row.start + row.n_tokens for row in result) == sum(
        row.n_tokens for row in result
    )
    assert list((tmp_path / "tokens").glob("*.tokens"))


def test_stages_preserve_schema_on_empty_input(spark, tmp_path):
    source = write_corpus(spark, tmp_path)
    docs = spark.read.parquet(f"{source}/documents.parquet")
    *selection_stages, (_, write_stage) = corpus_pipeline.STAGES
    for _, stage in selection_stages:
        result = stage(spark, docs, source)
        assert result.dtypes == docs.dtypes and result.isEmpty()
    assert write_stage(spark, docs, source).isEmpty()
