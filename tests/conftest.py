import os
from pathlib import Path

import pytest
from caseloom.session import build_session
from caseloom.sources.workspace import create_literal_df
from tests.messy import generate_messy_tables
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark():
    """A Spark session configured to expose bugs: a non-UTC time zone and codegen fallback disabled."""
    strict_conf = {
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.codegen.fallback": "false",
    }
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", **strict_conf}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def table(spark):
    """Return a factory that creates a small DataFrame from a schema and rows."""
    return lambda schema, *rows: create_literal_df(spark, rows, schema)


@pytest.fixture
def settings(spark):
    """Override the Spark configuration for one test and restore it afterwards."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_folder():
    """Realistic exports of a few thousand patients."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory):
    """Small exports with a high rate of every kind of data quality issue."""
    return write_inputs(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )
