"""Shared fixtures for the Spark session and sample extracts."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from gridtally.session import build_session, session_settings
from gridtally.sources.locations import Location
from gridtally.sources.outputs import OutputFolder
from tests.extracts import Extract, spotless
from tests.messy import messy


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("gridtally tests", spark_conf)


@pytest.fixture(scope="session")
def small_extract():
    """Path to a sample extract of about 600 bills."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_extract():
    """Path to a sample extract of about 6,000 bills."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_extract():
    """Path to a sample extract of about 60,000 bills, with enough audits for model training."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def messy_extract(tmp_path_factory):
    """Path to an extract with every error type, plus nulls and duplicates throughout."""
    return messy().write(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def spotless_extract(tmp_path_factory):
    """Path to an extract that passes every data quality check."""
    return spotless().write(tmp_path_factory.mktemp("spotless"))


@pytest.fixture
def extract():
    """An extract with only prices and retailers, for the test to populate."""
    return Extract()


@pytest.fixture
def run(spark, extract, tmp_path):
    """Return a function that writes the current state of ``extract`` and runs a job on it."""
    return lambda job, **options: job(
        spark, extract.write(tmp_path / "extract"), **options
    )


@pytest.fixture
def out(spark, tmp_path):
    """An output folder that does not exist yet."""
    return OutputFolder(Location(spark, str(tmp_path / "out")))


@pytest.fixture
def settings(spark):
    """Return a function that overrides Spark session settings until the test ends."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(session_settings(spark, overrides))
