"""Shared fixtures for the Spark session and the test archives."""

import os
from pathlib import Path

import pytest

import plaudit
from plaudit.model.classifier import SentimentModel
from plaudit.operators.scaling import BROADCAST_LIMIT
from plaudit.session import build_session
from tests import awkward
from tests.rows import make_df, write_archive


@pytest.fixture(scope="session")
def spark():
    package_parent = str(Path(plaudit.__file__).parent.parent)
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.driver.memory": "6g",
        "spark.executorEnv.PYTHONPATH": package_parent,
        # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Use a zone far from UTC and with daylight saving time: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("plaudit-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def change_setting(spark):
    """Yield a function that sets a Spark config value until the test ends."""
    changed_keys = set()

    def set_conf(key, value):
        changed_keys.add(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture
def broadcast_up_to(change_setting):
    """Disable automatic broadcast joins and return a function that sets the limit for explicit, size-checked ones."""
    change_setting("spark.sql.autoBroadcastJoinThreshold", -1)
    return lambda limit: change_setting(BROADCAST_LIMIT, limit)


@pytest.fixture(scope="session")
def archive():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample archives sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_archive(spark, tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_archive(spark, tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def model(spark):
    """Return a model that predicts 1 for "bello", and 0 for "brutto" and unknown words."""
    return SentimentModel.from_table(
        make_df(spark, awkward.WEIGHTS, "model_weights"), ["non", "mi"]
    )
