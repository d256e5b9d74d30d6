import os
from types import SimpleNamespace

import pytest

from starmill.model.training import fit_model
from starmill.plans.inputs import read_split
from starmill.schemas import TABLE_SCHEMAS
from starmill.session import build_session
from tests.awkward_tables import build_edge_case_tables
from tests.support import write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # The tables are tiny, so the JVM's optimising compiler would cost more than it saves.
    jvm_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    os.environ.setdefault("SPARK_SUBMIT_OPTS", jvm_options)
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in build_edge_case_tables().items():
        write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, [])
    return str(data_dir)


@pytest.fixture(scope="session", params=["tiny_dir", "awkward_dir"])
def fitted(request, spark) -> SimpleNamespace:
    """Return a dataset's `data_dir` and the `model` fitted on its training split."""
    data_dir = request.getfixturevalue(request.param)
    train_df, _ = read_split(spark, data_dir)
    return SimpleNamespace(data_dir=data_dir, model=fit_model(train_df))
