from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from villus.schemas import TABLES


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("villus-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def write_tables(spark, folder: str, tables: dict[str, list[dict]]) -> str:
    """Write small lab tables with their declared schemas; absent tables are empty."""
    for name, spec in TABLES.items():
        rows = tables.get(name, [])
        data = [tuple(r.get(c) for c in spec.source_names) for r in rows]
        spark.createDataFrame(data, spec.schema()).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet"
        )
    return folder
