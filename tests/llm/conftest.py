import duckdb
import pytest


@pytest.fixture(scope="session")
def spark(spark):
    """Return a session with few partitions and tiny Arrow batches to exercise batch boundaries."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "2")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    return session


@pytest.fixture(scope="session")
def sample(sample_dir):
    """Return a function that runs DuckDB SQL on the sample corpus."""
    connection = duckdb.connect()
    for name in ("documents", "pages", "labels", "benchmark"):
        connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
    return connection.sql
