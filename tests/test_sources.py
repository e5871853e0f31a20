"""Test raw tables, warehouse tables and scratch storage."""

from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, floor, lit

from sportello.sources.files import Folder
from sportello.sources.layouts import PartitionLayout
from sportello.sources.raw import RawLayer, SchemaError
from sportello.sources.scratch import materialize, get_shared_folder
from sportello.sources.warehouse import Warehouse
from tests.support import assert_same_rows, collect_rows, stopped_at_commit


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def make_id_range_layout() -> PartitionLayout:
    return PartitionLayout(floor(col("id") / 10))


def test_replace_can_read_from_target_table(spark, warehouse):
    original_df = warehouse.replace("numbers", spark.range(3))
    warehouse.replace("numbers", original_df.select((col("id") + 10).alias("id")))
    assert ids(warehouse.read("numbers")) == [10, 11, 12]
    assert ids(original_df) == [0, 1, 2]
    assert len(warehouse.unused_paths("numbers")) == 1


def test_interrupted_write_leaves_data_and_metadata_unchanged(spark, warehouse):
    warehouse.replace("numbers", spark.range(2), notes={"load": 1})
    with stopped_at_commit("numbers"):
        warehouse.replace("numbers", spark.range(5), notes={"load": 2})
    assert (ids(warehouse.read("numbers")), warehouse.notes("numbers")) == (
        [0, 1],
        {"load": 1},
    )


def test_uncommitted_table_does_not_exist(spark, warehouse):
    with stopped_at_commit("numbers"):
        warehouse.replace("numbers", spark.range(5))
    assert not warehouse.exists("numbers")
    with pytest.raises(FileNotFoundError):
        warehouse.read("numbers")


def test_replace_partitions_preserves_files_in_other_partitions(spark, warehouse):
    warehouse.replace("numbers", spark.range(0, 30, 5), make_id_range_layout())
    original_paths = warehouse.paths("numbers", [0])
    warehouse.replace_partitions(
        "numbers", spark.range(11, 12), make_id_range_layout(), [1, 2]
    )
    assert ids(warehouse.read("numbers")) == [0, 5, 11]
    assert ids(warehouse.read("numbers", [2])) == []
    assert warehouse.paths("numbers", [0]) == original_paths


def test_replace_partitions_rejects_rows_outside_target_partitions(spark, warehouse):
    warehouse.replace("numbers", spark.range(0, 20, 10), make_id_range_layout())
    with pytest.raises(ValueError, match=r"partitions \[1\]"):
        warehouse.replace_partitions(
            "numbers", spark.range(9, 11), make_id_range_layout(), [0]
        )
    assert ids(warehouse.read("numbers")) == [0, 10]


def test_commit_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_published_views_support_partitioned_and_empty_tables(spark, warehouse):
    warehouse.replace("some", spark.range(0, 30, 10), make_id_range_layout())
    warehouse.replace("none", spark.range(0), make_id_range_layout())
    warehouse.publish("some", "published")
    warehouse.publish("none", "published")
    assert collect_rows(spark.table("published.some").orderBy("id")) == [
        (0,),
        (10,),
        (20,),
    ]
    assert spark.table("published.none").dtypes == [("id", "bigint")]
    assert spark.table("published.none").isEmpty()


def test_merge_writes_only_changes_and_updates_published_views(spark, warehouse):
    def create_labelled_df(label: str, *row_ids: int | None):
        return spark.createDataFrame(
            [(n, label) for n in row_ids], "id long, label string"
        )

    base_df = (
        spark.range(50_000)
        .withColumn("label", lit("old"))
        .union(create_labelled_df("old", None))
    )
    warehouse.replace("things", base_df, notes={"kept": 1})
    warehouse.publish("things", "merged")
    warehouse.merge(
        "things",
        create_labelled_df("", 1, 2, None).select("id"),
        create_labelled_df("first", 1, 1, None),
    )
    assert warehouse.last_write("things").rows.count() == 6
    warehouse.merge(
        "things",
        create_labelled_df("", 1).select("id"),
        create_labelled_df("second", 1),
    )
    warehouse.append("things", create_labelled_df("added", 2))
    expected = [(0, "old"), (1, "second"), (2, "added"), (None, "first")]
    for _ in ("merged", "compacted"):
        for df in (warehouse.read("things"), spark.table("merged.things")):
            assert_same_rows(collect_rows(df.filter("id < 3 OR id IS NULL")), expected)
        warehouse.compact("things")
    assert len(warehouse.paths("things")) == 1 and warehouse.notes("things") == {
        "kept": 1
    }


def test_cleanup_removes_only_unused_dirs_created_by_current_process(
    spark, warehouse, tmp_path
):
    warehouse.replace("numbers", spark.range(3))
    warehouse.replace("numbers", spark.range(0, 20, 5), make_id_range_layout())
    warehouse.append("numbers", spark.range(1, 2), make_id_range_layout())
    with stopped_at_commit("numbers"):
        warehouse.compact("numbers")
    external_dirs = [
        tmp_path / "warehouse" / "numbers" / name for name in ("0" * 32, "notes")
    ]
    for directory in external_dirs:
        directory.mkdir()
    warehouse.compact("numbers")
    remaining_paths = warehouse.remove_unused("numbers")
    assert (
        remaining_paths
        == warehouse.unused_paths("numbers")
        == [f"file:{external_dirs[0]}"]
    )
    assert all(directory.exists() for directory in external_dirs)
    assert ids(warehouse.read("numbers", [0])) == [0, 1, 5]
    assert len(warehouse.read("numbers").inputFiles()) == 2


def test_version_returns_latest_commit_for_any_log_length(spark, warehouse):
    for version in range(1, 12):
        warehouse.files.create_text(f"numbers/_commits/{version:010d}.json", "{}")
        assert Warehouse(spark, warehouse.root).version("numbers") == version


def test_raw_layer_reads_from_catalog(spark, awkward):
    accounts_df = RawLayer(spark, awkward).accounts
    spark.sql("CREATE DATABASE landing")
    accounts_df.withColumn("extra", lit(1)).write.saveAsTable("landing.conti")
    catalog_layer = RawLayer(spark, "catalog:landing")
    catalog_layer.check_schema("conti")
    assert_same_rows(collect_rows(catalog_layer.accounts), collect_rows(accounts_df))


def test_raw_schema_drift_is_reported(spark, tmp_path):
    pq.write_table(pa.table({"conto_id": ["x"]}), tmp_path / "conti.parquet")
    with pytest.raises(
        SchemaError, match="conto_id should be bigint but is string.*missing"
    ):
        RawLayer(spark, str(tmp_path)).check_schema("conti")
    with pytest.raises(SchemaError, match="conti lacks cliente_id, data_apertura"):
        RawLayer(spark, str(tmp_path)).conformed("conti")
    with pytest.raises(SchemaError, match="conti lacks cliente_id, data_apertura"):
        RawLayer(spark, str(tmp_path)).read("conti")


def test_materialize_writes_to_shared_folder(spark):
    (file_path,) = materialize(spark.range(0, 3, numPartitions=1)).inputFiles()
    assert get_shared_folder(spark).removeprefix("file:") in file_path


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
