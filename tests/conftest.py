"""Shared fixtures: a local Spark session and directories of input tables."""

import os
from functools import partial

import pytest

from sheafline.session import build_session, changed_settings
from sheafline.sources.schemas import TABLES
from tests.support.messy import generate_messy_tables
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a non-UTC time zone, since results must not depend on the time zone."""
    session = build_session(
        "sheafline tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def settings(spark):
    """Override session settings for the duration of a ``with`` block."""
    return partial(changed_settings, spark)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory):
    """Write small tables with hot keys, duplicates, nulls and every edge case the jobs handle."""
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Write every input table with no rows."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{table_name: [] for table_name in TABLES}
    )


@pytest.fixture(params=["sample_dir", "messy_dir", "empty_dir"])
def any_dir(request):
    """Parametrize a test over the sample, messy and empty input directories."""
    return request.getfixturevalue(request.param)
