"""Replacing stored tables, and placing points in footprints, on rows made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F
from civicspark.operators.relational import crowded_join
from civicspark.plans import filings
from civicspark.sources.sinks import replace_table
from civicspark.sources.tables import SCHEMAS


def test_a_table_is_replaced_with_other_types_and_partitions(spark, scratch):
    first = replace_table(spark.range(3), "replaced_types", scratch)
    assert first.count() == 3
    second = replace_table(spark.sql("SELECT 'x' AS id"), "replaced_types", scratch)
    assert [r.id for r in second.collect()] == ["x"]
    for day in ("a", "b"):
        third = replace_table(spark.sql(f"SELECT 1 AS n, '{day}' AS day"), "replaced_types", scratch, partition_by=["day"])
        assert [(r.n, r.day) for r in third.collect()] == [(1, day)]
    assert len(os.listdir(os.path.join(scratch, "replaced_types"))) == 4  # earlier versions stay
    assert [t.name for t in spark.catalog.listTables() if t.name.startswith("replaced_types")] == ["replaced_types"]


def test_a_managed_table_is_left_alone(spark, scratch):
    spark.range(5).write.mode("overwrite").saveAsTable("kept_by_spark")
    with pytest.raises(ValueError, match="managed"):
        replace_table(spark.sql("SELECT 'x' AS other"), "kept_by_spark", scratch)
    assert spark.table("kept_by_spark").count() == 5


def filed(spark, shapes):
    rows = [(k, "1", "0001", "Legal", "Brand", "Holding", "AR", f"05001{k:010d}", 50, 1, 100.0, 20.0, 1, wkt) for k, wkt in enumerate(shapes)]
    return spark.createDataFrame(rows, SCHEMAS["block_filings"])


def test_points_on_borders_are_inside_and_points_in_holes_are_not(spark):
    ring = "POLYGON ((0 0, 0.03 0, 0.03 0.03, 0 0.03, 0 0), (0.01 0.01, 0.02 0.01, 0.02 0.02, 0.01 0.02, 0.01 0.01))"
    layer = filed(spark, [ring, "POLYGON ((0.03 0, 0.04 0, 0.04 0.01, 0.03 0))"])
    points = {1: (0.005, 0.005), 2: (0.015, 0.015), 3: (0.01, 0.015), 4: (0.03, 0.0), 5: (0.035, 0.005), 6: (0.033, 0.008), 7: (0.03, 0.031), 8: (0.025, 0.01), 9: (0.039, 0.001)}
    places = spark.createDataFrame([(i, x, y) for i, (x, y) in points.items()], "bsl_id long, longitude double, latitude double")
    found = filings.location_footprints(places, layer).collect()
    assert sorted(r.bsl_id for r in found) == [1, 3, 4, 5, 8, 9]
    assert found[0].asDict() | {"bsl_id": 0} == {"bsl_id": 0, "TECH": "Fiber", "PROVIDER": "Legal", "PRVDER_DBA": "Brand", "FCC_FRN": "0001", "MxAdActDwn": 100.0, "MxAdActUp": 20.0}


def test_locations_of_a_crowded_block_are_spread_and_each_is_paired_in_one_place(spark):
    square = "POLYGON (({0} 0, {1} 0, {1} 0.001, {0} 0.001, {0} 0))"
    left, right = square.format(0, 0.001), square.format(0.001, 0.002)
    layer = spark.createDataFrame([(k, "1", "0001", "Legal", name, "Holding", "AR", block, 50, 1, 100.0, 20.0, 1, wkt) for k, (name, block, wkt) in enumerate(
        [("A", "1", left), ("B", "1", left), ("C", "1", left), ("A", "2", right), ("D", "2", right)])], SCHEMAS["block_filings"])
    # 4,000 locations in the left block, one of them listed twice, one on the border and one in the right block
    points = [(i, 0.0001 + i * 1e-7, 0.0005) for i in range(4000)] + [(7, 0.0001, 0.0005), (5000, 0.001, 0.0005), (5001, 0.0015, 0.0005), (5002, None, 0.0005)]
    places = spark.createDataFrame(points, "bsl_id long, longitude double, latitude double")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        found = filings.location_footprints(places, layer).select("bsl_id", "PRVDER_DBA", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set(coalesce, before)
    wanted = [(i, name) for i in range(4000) for name in "ABC"] + [(5000, name) for name in "ABCD"] + [(5001, "A"), (5001, "D")]
    assert sorted((r.bsl_id, r.PRVDER_DBA) for r in found) == wanted
    assert len({(r.bsl_id, r.task) for r in found}) == 4002
    assert len({r.task for r in found if r.bsl_id < 4000}) > 1


def test_a_crowded_join_makes_every_pair_once(spark):
    many = spark.range(2500).selectExpr("id", "CASE WHEN id < 2000 THEN 1 WHEN id < 2400 THEN id END AS k")
    few = spark.createDataFrame([(1, "a"), (1, "b"), (2100, "c"), (9999, "d"), (None, "e")], "k long, v string")
    made = sorted((r.id, r.k, r.v) for r in crowded_join(many, few, ["k"], at_once=100).collect())
    assert made == [(i, 1, v) for i in range(2000) for v in "ab"] + [(2100, 2100, "c")]
