import os
import shutil
from pathlib import Path

import pytest

from recordlake.plans.refresh import refresh
from recordlake.runtime.session import build_session
from recordlake.sinks.data_folder import DataFolder
from tests.awkward import make_edge_case_tables
from tests.scenario import DAY_ONE, FIRST_TREE, make_feeds
from tests.support import settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "3",
            # Let streaming queries reuse the code generated for earlier queries.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.driver.memory": "6g",
            # Skip the optimizing JIT compiler, which is not worth its overhead on tiny inputs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the folder containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def table_dirs(data_root, awkward_dir) -> dict[str, str]:
    """Return the directories of the sample tables and the small edge-case tables."""
    return {"sample": str(data_root / "sf0.01"), "awkward": awkward_dir}


@pytest.fixture(params=["sample", "awkward"])
def tables_dir(request, table_dirs) -> str:
    return table_dirs[request.param]


@pytest.fixture
def folder(spark, tmp_path) -> DataFolder:
    return DataFolder(spark, str(tmp_path / "data"))


@pytest.fixture(scope="session")
def first_build(spark, tmp_path_factory) -> Path:
    path = tmp_path_factory.mktemp("first-build")
    refresh(DataFolder(spark, str(path)), make_feeds(spark, tree=FIRST_TREE), DAY_ONE)
    return path


@pytest.fixture
def built(folder, first_build) -> DataFolder:
    """Return a copy of the data folder after its initial build."""
    shutil.copytree(first_build, folder.root.path)
    return folder


@pytest.fixture
def like_a_cluster(spark):
    """Simulate a cluster by keeping small data in multiple partitions and using shuffle joins."""
    cluster_conf = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, cluster_conf):
        yield
