from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from costmill.operators.mart import variance_mart
from costmill.session import build_session
from costmill.sources.scratch import checkpoint
from costmill.sources.warehouse import BUCKETS_KEY, Warehouse
from tests.odd_rows import write_edge_case_tables
from tests.worked_example import books


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            # The tables are tiny, so full JIT optimization costs more than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root, tmp_path_factory) -> str:
    """Return a directory containing the smallest dataset with edge-case rows added."""
    output_dir = tmp_path_factory.mktemp("tables")
    write_edge_case_tables(data_root / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def worked_mart(spark):
    """Return the variance mart for the worked example."""
    return checkpoint(variance_mart(*books(spark)))


@pytest.fixture
def warehouse(spark, tmp_path, configure) -> Warehouse:
    configure({BUCKETS_KEY: 2})
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def write_plans(monkeypatch) -> dict[str, str]:
    """Capture the optimized plan of the latest write to each stored table."""
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        if Path(path).parent.name == "data":
            plans[Path(path).parents[1].name] = (
                writer._df._jdf.queryExecution().optimizedPlan().toString()
            )
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans
