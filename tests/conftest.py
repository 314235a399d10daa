import os
from pathlib import Path

import pytest

from filmstrata.session import build_session
from tests.support import lower_size_thresholds


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def uncoalesced(spark):
    """Return a session with partition coalescing and auto-broadcast disabled, so small tables behave like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path to the sample tables, at a scale factor large enough to exercise every job."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(params=["even", "skewed"])
def either_path(request, monkeypatch):
    """Run a test with default size thresholds, then with lowered ones so small inputs take the large-table code paths."""
    if request.param == "skewed":
        lower_size_thresholds(monkeypatch)
