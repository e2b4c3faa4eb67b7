"""Coverage areas as providers draw them: polygons that overlap freely, reduced to footprints and to how many names cover a place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.operators.dissolve import coverage_depths, dissolve, group_id
from civicspark.plans.filings import FOOTPRINT_KEYS, classify_tech
from civicspark.sources.tables import read_table


def named_areas(areas: DataFrame) -> DataFrame:
    """Areas of the four technology classes that carry a trade name, with their ``TECH``."""
    return classify_tech(areas).filter(F.col("DBAName").isNotNull())


def dissolve_coverage_areas(areas: DataFrame) -> DataFrame:
    """One footprint per (provider, trade name, FRN, speed pair, technology): the union of its areas, measured, and their number."""
    named = named_areas(areas)
    counts = named.groupBy(group_id(FOOTPRINT_KEYS).alias("gid")).agg(F.count(F.lit(1)).alias("areas"))
    footprints = dissolve(named, FOOTPRINT_KEYS, "AreaId").withColumn("gid", group_id(FOOTPRINT_KEYS))
    return footprints.join(counts, "gid").select(*FOOTPRINT_KEYS, "areas", "area", "perimeter", "parts", "holes", "geometry")


def coverage_depth(areas: DataFrame) -> DataFrame:
    """Per technology and number of trade names: the area that exactly so many of them cover."""
    return coverage_depths(named_areas(areas), ["TECH"], "DBAName").select("TECH", F.col("layers").alias("trade_names"), "area")


def run_dissolve_coverage_areas(spark: SparkSession, root: str) -> DataFrame:
    return dissolve_coverage_areas(read_table(spark, root, "coverage_areas"))


def run_coverage_depth(spark: SparkSession, root: str) -> DataFrame:
    return coverage_depth(read_table(spark, root, "coverage_areas"))
