"""Test session cloning and parallel job execution."""

import pytest

from sportello.session import build_session, execute_in_parallel, clone_session


def test_cloned_session_inherits_config_without_modifying_parent(cluster_spark):
    cloned_session = clone_session(cluster_spark, {"spark.sql.shuffle.partitions": "3"})
    assert cloned_session.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
    assert cloned_session.conf.get("spark.sql.shuffle.partitions") == "3"
    assert cluster_spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_cloned_session_ignores_application_config_set_after_startup(spark):
    assert build_session({"spark.executor.memory": "3g"}) is spark
    assert clone_session(spark, {}).range(2).count() == 2


def test_parallel_jobs_all_finish_before_failure_is_raised(spark):
    results = []

    def run_job(num_rows: int) -> None:
        results.append(1 / spark.range(num_rows).count())

    with pytest.raises(ZeroDivisionError):
        execute_in_parallel(spark, run_job, [0, 1, 2])
    assert sorted(results) == [0.5, 1]
