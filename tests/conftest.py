import os
import tempfile

import pytest

from civicspark.session import local_session

TABLES = ["bsl_locations", "bsl_offers", "block_filings", "epi_deaths", "epi_vaccinations", "housing_records", "filing_snapshots", "valued_sales"]


def data_root(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="civicspark-test-")
    session = local_session(cores=4, shuffle_partitions=8, extra={
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
    })
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="civicspark-case-")


@pytest.fixture(scope="session")
def duck():
    import duckdb

    con = duckdb.connect()
    root = data_root()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    yield con
    con.close()


@pytest.fixture(scope="session")
def root():
    return data_root()
