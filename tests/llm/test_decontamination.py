import re
from unittest.mock import Mock

import pyarrow as pa

from sportello.llm import decontamination
from sportello.llm.decontamination import (
    CONTAMINATION_REPORT_SQL,
    build_contamination_report,
    drop_contaminated,
    find_contaminated_pairs,
    run_contamination_report,
)
from tests.llm.corpus import (
    documents,
    create_dataframe,
    make_edge_case_rows,
    generate_text,
)
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    run_query,
    collect_rows,
    get_sample_data_path,
)

ITEM_SCHEMA = {"item_id": pa.int64(), "text": pa.string()}


def test_sample_report_matches_brute_force_without_python_udfs(spark, monkeypatch):
    monkeypatch.setattr(
        decontamination, "store", store_spy := Mock(wraps=decontamination.store)
    )
    expected = run_query(get_sample_data_path("sf0.01"), CONTAMINATION_REPORT_SQL)
    assert any(contaminated for _, contaminated, *_ in expected)
    report = run_contamination_report(spark, get_sample_data_path("sf0.01"))
    assert_same_rows(collect_rows(report), expected)
    for df in (report, *(call.args[0] for call in store_spy.call_args_list)):
        assert not re.search(
            "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", get_physical_plan(df)
        )


def test_detects_items_at_threshold_regardless_of_document_size(
    cluster_spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_ROWS", 0)
    items, rows, expected = [], [], []
    for item_id, num_shingles in enumerate([5, 10, 10, 20, 50, 400]):
        words = generate_text(item_id, num_shingles + 4).split()
        items.append((item_id, " ".join(words)))
        for filler_words in (0, 30, 1000, 20_000):
            min_words = num_shingles * 4 // 5 + 4
            expected.append((len(rows), item_id, 0.8))
            for num_words in (min_words, min_words - 1):
                rows.append(
                    (
                        len(rows),
                        " ".join(
                            [
                                generate_text(100 + len(rows), filler_words),
                                *words[:num_words],
                            ]
                        ),
                    )
                )
    pairs = find_contaminated_pairs(
        documents(cluster_spark, rows),
        create_dataframe(cluster_spark, ITEM_SCHEMA, items),
    )
    assert_same_rows(
        collect_rows(pairs.select("doc_id", "item_id", "containment")), expected
    )


def test_drops_only_contaminated_rows(spark):
    words = generate_text(7, 60).split()
    item = " ".join(words)
    items = [(1, item), (1, item), (2, None), (3, "..."), (None, "just three words")]
    split_item = (
        f"{' '.join(words[30:])} {generate_text(8, 3000)} {' '.join(words[:30])}"
    )
    contaminated = [
        (10, "(" + ",\n".join(words).upper() + ")"),
        (11, split_item),
        (None, item),
    ]
    contaminated += [(12, "Just three words."), (101, item)]
    clean = [*make_edge_case_rows(0), (13, "these are just three words among more")]
    corpus = documents(spark, clean + contaminated)
    benchmark = create_dataframe(spark, ITEM_SCHEMA, items)
    result = drop_contaminated(corpus, benchmark)
    assert result.columns == corpus.columns
    assert_same_rows(collect_rows(result), collect_rows(documents(spark, clean)))


def test_empty_inputs_have_no_contamination(spark):
    rows = [(1, generate_text(1, 20))]
    report = build_contamination_report(
        documents(spark, rows), create_dataframe(spark, ITEM_SCHEMA, [])
    )
    assert collect_rows(report) == [(1, False, 0, 0.0)]
    assert (
        drop_contaminated(
            documents(spark, []), create_dataframe(spark, ITEM_SCHEMA, rows)
        ).collect()
        == []
    )
