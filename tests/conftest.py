from __future__ import annotations

import os

import pytest

from moodtape.session import build_session
from tests.landing import LandingWriter
from tests.messy_market import land_messy_market


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Deliberately far from UTC: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Seoul",
        "spark.log.level": "ERROR",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return land_messy_market(LandingWriter(tmp_path_factory.mktemp("messy")), seed=1)


@pytest.fixture
def landing(tmp_path) -> LandingWriter:
    return LandingWriter(tmp_path / "landed")


@pytest.fixture
def store_dir(tmp_path) -> str:
    return str(tmp_path / "store")
