import os
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import awkward, shop
from trastienda.session import build_session
from trastienda.warehouse.store import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Spark session in a time zone with DST and a half-hour offset, which must not affect results."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data() -> Path:
    """Directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_folder(spark, tmp_path_factory) -> str:
    return awkward.write(tmp_path_factory.mktemp("awkward"), awkward.tables(seed=1))


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory) -> str:
    return awkward.write(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(awkward.tables(1), [])
    )


@pytest.fixture
def empty_warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(
        spark, str(tmp_path / "warehouse"), clock=lambda: datetime(2025, 1, 16, 2)
    )


@pytest.fixture
def warehouse(empty_warehouse) -> Warehouse:
    """Warehouse seeded with the sample shop's dimensions, crosswalk and initial watermarks, but no sales."""
    shop.seed_warehouse(empty_warehouse)
    return empty_warehouse
