from __future__ import annotations

import os
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from barloom.scaling.hot_keys import TASK_ROWS_SETTING
from barloom.session import build_session, configure_session
from barloom.sources.tables import Table


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # The tests run many short jobs, which finish faster with only the C1 JIT compiler enabled.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.default.parallelism": "4",
            "spark.sql.shuffle.partitions": "4",
            # Allow many stage retries because one test deliberately and repeatedly drops shuffle output.
            "spark.stage.maxConsecutiveAttempts": "500",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone far from UTC with daylight saving time to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained(spark):
    """Return a factory for sessions that simulate large data: no auto broadcast joins and a low hot-key threshold."""

    def make_session(task_rows: int) -> SparkSession:
        session = configure_session(spark.newSession())
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        session.conf.set(TASK_ROWS_SETTING, str(task_rows))
        return session

    return make_session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample data")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def stored_frames(spark):
    """Capture every DataFrame checkpointed or written to Parquet during the test, with its original query plan."""
    captured, empty_df = [], spark.range(0)
    checkpoint = type(empty_df).checkpoint
    write = type(empty_df.write).parquet
    with (
        patch.object(
            type(empty_df),
            "checkpoint",
            lambda df: captured.append(df) or checkpoint(df),
        ),
        patch.object(
            type(empty_df.write),
            "parquet",
            lambda writer, *a, **k: captured.append(writer._df)
            or write(writer, *a, **k),
        ),
    ):
        yield captured


@pytest.fixture
def failing_write():
    """Return a context manager that makes writes to the named table fail, simulating an interrupted job."""

    @contextmanager
    def inject_write_failure(table_name: str):
        original_write = Table._write

        def write_or_fail(table: Table, *args):
            if table.path.endswith(f"/{table_name}"):
                raise OSError("stopped by the test")
            return original_write(table, *args)

        with patch.object(Table, "_write", write_or_fail):
            yield

    return inject_write_failure
