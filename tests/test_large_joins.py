"""Joins whose sides grow with the input are never collected on the driver, however small the sides look; rows are made up for the tests."""

import pytest
from civicspark.plans.coverage import provider_reach, unserved_areas, validate_offers


@pytest.fixture(scope="module")
def tables(spark):
    locations = spark.range(6).selectExpr("id AS bsl_id", "10.0D AS latitude", "id * 0.0005D AS longitude", "2 AS unit_count")
    offers = spark.range(8).selectExpr("id % 4 + 3 AS bsl_id", "'Brand' AS provider", "'Fiber' AS tech", "IF(id < 7, 100.0D, 5.0D) AS mxadactdwn", "20.0D AS mxadactup")
    return locations, offers


def rows_without_broadcast(df):
    assert "Broadcast" not in df._jdf.queryExecution().executedPlan().toString()
    return sorted(tuple(r) for r in df.collect())


def test_unserved_areas(tables):
    assert rows_without_broadcast(unserved_areas(*tables)) == [(0, 0, 3, 6), (1, 0, 3, 6), (2, 0, 3, 6)]


def test_validated_offers(tables):
    locations, offers = tables
    assert "ShuffledHashJoin" in validate_offers(offers, locations)._jdf.queryExecution().executedPlan().toString()
    found = rows_without_broadcast(validate_offers(offers, locations).select("bsl_id", "problem").fillna("none"))
    assert found == [(i, "none" if i < 6 else "unknown_location") for i in (3, 3, 4, 4, 5, 5, 6, 6)]


def test_provider_reach(tables):
    assert "ShuffledHashJoin" in provider_reach(*tables)._jdf.queryExecution().executedPlan().toString()
    assert rows_without_broadcast(provider_reach(*tables)) == [("Brand", "Fiber", 3, 3)]
