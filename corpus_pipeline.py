"""Five-stage pipeline that converts raw documents into token files.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory containing the other tables. All stages except the last return
unmodified rows of ``docs``, including any extra columns. See the operator docstrings for how null,
empty and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from sportello.llm.decontamination import drop_contaminated
from sportello.llm.mixing import mix_sources, assign_cyclic_weights
from sportello.llm.simhash import drop_near_duplicates
from sportello.llm.tables import read_table, store
from sportello.llm.token_files import write_and_summarize_token_files
from sportello.llm.toxicity import drop_toxic, fit_quality_toxicity_chain


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain fit on the labels. No-op without labels."""
    classifier_chain = fit_quality_toxicity_chain(
        docs, read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, classifier_chain, rejecting=["toxic"])


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each SimHash cluster. Null and blank texts form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and blank texts are kept."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark, shingle_words=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to 150% of the word count with source weights 5, 2, 1. Copies keep their ID."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, (5, 2, 1)), budget=1.5, max_repeats=2
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Write token IDs for all rows, including duplicates, then read back and summarize each row."""
    return write_and_summarize_token_files(docs, target)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, saving each result as Parquet in the shared directory.

    Token files are written to the new directory `target`, by default under the shared directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    *selection_stages, (_, write_stage) = STAGES
    for _, stage in selection_stages:
        docs = store(stage(spark, docs, sf_dir))
    return store(write_stage(spark, docs, sf_dir, target))
