"""Fixtures. `TEST_DATA_DIR` names the folder that holds the sample data sets."""

import os
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter

from gridseries import Warehouse, build_session
from gridseries.operators import skew
from gridseries.sources import folders
from tests.hostile import write_dataset, write_edge_case_dataset

# Tests run thousands of tiny jobs. Reduce per-job overhead without changing query plans.
LOW_OVERHEAD_CONF = {
    "spark.buffer.pageSize": "1m",
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC -Xmn1g",
    "spark.driver.memory": "3g",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.maxMetadataStringLength": "1000",
        # The data spans a DST transition in this zone. Results must not depend on the time zone.
        "spark.sql.session.timeZone": "Europe/Paris",
    }
    session = build_session("local[4]", LOW_OVERHEAD_CONF | settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _dataset_path(name):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    return _dataset_path("sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    return _dataset_path("sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("hostile"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["larger_dir", "hostile_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def cluster_scale(spark):
    """Lower thresholds so small inputs exercise the skew-handling and non-broadcast code paths."""
    thresholds = {skew.HOT_GROUP_ROWS_CONF: "20", skew.BROADCAST_BYTES_CONF: "0"}
    for name, value in thresholds.items():
        spark.conf.set(name, value)
    yield
    for name in thresholds:
        spark.conf.unset(name)


@pytest.fixture
def executed_plans(spark, monkeypatch):
    """Capture the physical plan of each checkpoint, write or collect in a test, in order."""
    plans = []

    def patch_action(cls, action, get_df):
        original_method = getattr(cls, action)

        def wrapper(self, *args, **kwargs):
            plans.append(get_df(self)._jdf.queryExecution().executedPlan().toString())
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(cls, action, wrapper)

    for action in ("checkpoint", "collect", "count", "isEmpty", "toArrow"):
        patch_action(type(spark.range(0)), action, lambda df: df)
    for action in ("parquet", "save"):
        patch_action(DataFrameWriter, action, lambda writer: writer._df)
    return plans


@pytest.fixture
def stopping_at():
    """Return a context manager that injects and expects a failure before publishing to a matching path."""

    @contextmanager
    def expect_publish_failure(path_substring):
        original_publish = folders.publish

        def publish_or_fail(spark, staging_path, target_path):
            if path_substring in target_path:
                raise OSError("simulated stop")
            original_publish(spark, staging_path, target_path)

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(folders, "publish", publish_or_fail)
            with pytest.raises(Exception, match="simulated stop"):
                yield

    return expect_publish_failure
