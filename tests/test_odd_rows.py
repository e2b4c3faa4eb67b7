"""Every query with reference SQL, over the small tables seeded with NULLs, repeated rows and keys."""

import os

import duckdb
import pytest

from tests import test_coverage, test_epidemic, test_filings, test_housing
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import TABLES

CASES = test_coverage.CASES + test_epidemic.CASES + test_housing.CASES + test_filings.CASES


@pytest.fixture(scope="module")
def odd_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def odd_duck(odd_root):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(odd_root, t + '.parquet')}')")
    yield con
    con.close()


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows_match_reference_sql(spark, odd_duck, odd_root, name, job, sql):
    assert_same_rows(rows_of_spark(job(spark, odd_root)), rows_of_duck(odd_duck, sql))
