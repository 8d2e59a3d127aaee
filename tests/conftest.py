import tempfile

import duckdb
import pytest
from helpers import ODD, SF
from pyspark.sql import SparkSession

TABLES = ("tweet_lines", "feed_chunks", "order_requests", "order_log", "order_executions", "tick_samples", "status_messages")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tidepool-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidepool-test-checkpoints-"))
    yield session
    session.stop()


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


@pytest.fixture(scope="session")
def duck():
    return {SF: duck_for(SF), ODD: duck_for(ODD)}


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tidepool-test-")
