from __future__ import annotations

import os
from collections.abc import Callable

import pytest
from pyspark.sql import SparkSession

from morrowcast.runtime import build_session
from morrowcast.sources.workspace import Workspace
from tests import made_up


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    # Spark retains the last 1,000 query plans by default, which causes memory pressure at the default heap size.
    session = build_session(
        "local[*]", conf | {"spark.sql.ui.retainedExecutions": "20"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def workspace_with(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Workspace]:
    """Return a factory that creates a workspace from input tables passed as keyword arguments."""

    def make_workspace(**tables) -> Workspace:
        root = tmp_path_factory.mktemp("workspace")
        workspace = Workspace(spark, str(root / "data"), str(root / "work"))
        made_up.write_tables(workspace.data_dir, **tables)
        return workspace

    return make_workspace
