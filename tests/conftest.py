import sys

import pytest
from pyspark.sql import SparkSession

from sportello.session import build_session, clone_session
from sportello.sources.warehouse import Warehouse
from tests.awkward_bank import generate_edge_case_tables
from tests.support import write_bank

JVM_OPTIONS = [
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
]
if sys.platform == "linux":
    JVM_OPTIONS.append("-Djdk.lang.Process.launchMechanism=VFORK")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The suite runs thousands of tiny jobs, so reduce JIT compilation time and the cost
            # of spawning Hadoop's chmod subprocesses.
            "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cluster_spark(spark) -> SparkSession:
    """Return a non-UTC session with auto-broadcast disabled to mimic large-table query plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "America/Santiago",
    }
    return clone_session(spark, settings)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write the edge-case dataset and return its directory."""
    return write_bank(tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables())


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
