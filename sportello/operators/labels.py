"""Dictionary encoding that packs low-cardinality strings into one integer to reduce shuffle size."""

from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    desc,
    get,
    length,
    lit,
    shiftleft,
    shiftright,
    struct,
    when,
)

from sportello.operators.joins import MAX_LISTED_VALUES
from sportello.operators.samples import Sample
from sportello.operators.tasks import estimate_num_tasks

# Bits per encoded column. The most frequent labels in a sample get codes starting at 1.
# Rows with any other label keep their original strings, so the sample affects only shuffle size.
LABEL_BITS = 5
MAX_LABELS = 2**LABEL_BITS - 1
MAX_LABEL_LENGTH = 100

TRANSACTION_LABEL_COLUMNS = ("tipo_operazione", "categoria", "canale", "stato")


def apply_with_dictionary_encoding(
    rows: DataFrame,
    columns: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    sample: Sample | None = None,
) -> DataFrame:
    """Encode up to twelve string `columns`, apply `transform`, then decode them.

    `transform` may shuffle these columns but must not read them. They come last in the result.
    If no `sample` is given, `rows` is sampled to build the dictionaries.
    """
    if not columns:
        return transform(rows)
    top_labels = (
        sample.summary(_most_frequent_labels, columns)
        if sample
        else _most_frequent_labels(rows, columns)
    )
    dictionaries = {
        name: lit(top_labels[name]).cast("array<string>") for name in columns
    }
    bit_offsets = {name: index * LABEL_BITS for index, name in enumerate(columns)}
    packed_codes, is_rare = lit(0), lit(False)
    for name in columns:
        label_code = array_position(dictionaries[name], col(name))
        packed_codes += shiftleft(coalesce(label_code, lit(0)), bit_offsets[name])
        is_rare |= label_code == 0
    encoded = rows.withColumns(
        {"_labels": packed_codes, "_rare": when(is_rare, struct(*columns))}
    )

    decoded_cols = {}
    for name in columns:
        label_code = (
            shiftright("_labels", bit_offsets[name]).bitwiseAND(MAX_LABELS).cast("int")
        )
        decoded_cols[name] = coalesce(
            get(dictionaries[name], label_code - 1), col("_rare")[name]
        )
    return (
        transform(encoded.drop(*columns))
        .withColumns(decoded_cols)
        .drop("_labels", "_rare")
    )


def _most_frequent_labels(
    rows: DataFrame, columns: Sequence[str]
) -> dict[str, list[str]]:
    short_labels = [
        when(length(name) <= MAX_LABEL_LENGTH, col(name)) for name in columns
    ]
    sample = rows.select(*columns).sample(1 / estimate_num_tasks(rows), seed=0)
    combinations = (
        sample.groupBy(*short_labels)
        .count()
        .orderBy(desc("count"))
        .limit(MAX_LISTED_VALUES)
    )
    counts = {name: Counter() for name in columns}
    for *labels, count in combinations.collect():
        for name, label in zip(columns, labels):
            if label is not None:
                counts[name][label] += count
    return {
        name: [label for label, _ in counts[name].most_common(MAX_LABELS)]
        for name in columns
    }
