import os
from pathlib import Path

import pytest

from postalmill.operators import joins
from postalmill.session import build_session
from postalmill.sources.folders import Folder

# Tests run many tiny jobs, which finish before JIT optimization can pay off.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
# Plan compilation and file creation dominate test runtime, so minimize both.
LOW_OVERHEAD_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
}

FORCED_SALTING = {"MIN_HOT_ROWS": 0, "SAMPLE_FRACTION": 1.0}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(scratch / "shared"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{FAST_STARTUP_JVM_OPTIONS} -Dderby.system.home={scratch}",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "FATAL",
            **LOW_OVERHEAD_SETTINGS,
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session settings for the duration of one test."""
    original_values = {}

    def apply_overrides(overrides):
        for name, value in overrides.items():
            original_values.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_overrides
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def salting(settings, monkeypatch):
    """Force the large-table join path for tiny tables: disable broadcasts and salt hot keys."""
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    for name, value in FORCED_SALTING.items():
        monkeypatch.setattr(joins, name, value)
