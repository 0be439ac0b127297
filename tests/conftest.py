import itertools
import os
from pathlib import Path

import pytest

from tests.support.awkward import EdgeCaseTableGenerator
from tests.support.rows import write_tables
from tidemart.model.calendar import Calendar
from tidemart.plans.warehouse import Warehouse
from tidemart.session import create_session_builder
from tidemart.sources.inputs import InputTables


@pytest.fixture(scope="session")
def spark():
    builder = (
        create_session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **EdgeCaseTableGenerator(1).tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def given(spark, tmp_path):
    """Return a factory that builds input tables from rows: `given(silver_fact=[...])`."""
    counter = itertools.count()

    def create_input_tables(**tables):
        return InputTables(
            spark, write_tables(tmp_path / f"input-{next(counter)}", **tables)
        )

    return create_input_tables


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), Calendar.of_years(2021, 2024))


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and partition coalescing to simulate cluster-scale data."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)
