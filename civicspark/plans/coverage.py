"""Broadband coverage per serviceable location.

Inputs are ``bsl_locations`` (one row per location) and ``bsl_offers`` (one row per service offer
at a location). Every per-location figure is computed in **one** grouped aggregate over the offers
(conditional maxima, a struct maximum and small provider sets), which Spark combines map-side before
the shuffle on ``bsl_id``; one left join then attaches the figures to every location. Offers at
unknown locations fall away in that join, and repeated offers cannot change a maximum or a set.

Tiers are inclusive (download, upload) minimums in Mbit/s; a NULL speed fails a minimum. Classes
are "any technology", wireline (Fiber, DSL, Cable) and wireless (Fixed Wireless), compared exactly.
By design the 25x3 served flags and the best speeds trust the offers and do not test speeds, while
the provider counts test every tier.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicspark.operators.proximity import nearby_groups
from civicspark.operators.relational import distinct_count_with_null, frequent_values, large, lexicographic_max
from civicspark.plans.filings import location_footprints
from civicspark.sources.sinks import point_table, replace_table, run_folder, warehouse_root
from civicspark.sources.tables import read_table

# Speed tiers: label, minimum download, minimum upload (Mbit/s).
TIERS: list[tuple[str, float, float]] = [("25x3", 25, 3), ("100x20", 100, 20), ("100x100", 100, 100), ("1Gx1G", 1000, 1000)]
# Technology classes: label used in column names, technologies (None means any technology).
CLASSES: list[tuple[str, list[str] | None]] = [("", None), ("Wireline", ["Fiber", "DSL", "Cable"]), ("Wireless", ["Fixed Wireless"])]
# The tier whose served flags accept any offer of the class, whatever its speeds.
SPEED_UNTESTED_TIER = "25x3"


def meets(down: float, up: float) -> Column:
    """True when an offer reaches both minimums; NULL speeds fail."""
    return F.coalesce((F.col("mxadactdwn") >= F.lit(down)) & (F.col("mxadactup") >= F.lit(up)), F.lit(False))


def in_class(techs: list[str] | None) -> Column:
    return F.lit(True) if techs is None else F.coalesce(F.col("tech").isin(*techs), F.lit(False))


def flag_columns(tiers=TIERS, classes=CLASSES) -> list[str]:
    return [f"Served{cls}{tier}" for tier, _, _ in tiers for cls, _ in classes]


def speed_columns(classes=CLASSES) -> list[str]:
    return [f"Max{d}{cls}" for cls, techs in classes if techs is not None for d in ("Down", "Up")]


def count_columns(tiers=TIERS) -> list[str]:
    return [f"NumProviders{tier}" for tier, _, _ in tiers]


def per_location_aggregates(offers: DataFrame, tiers=TIERS, classes=CLASSES) -> DataFrame:
    """All twenty per-location figures in one grouped aggregate over the offers."""
    aggs: list[Column] = []
    for tier, down, up in tiers:
        speed_ok = F.lit(True) if tier == SPEED_UNTESTED_TIER else meets(down, up)
        for cls, techs in classes:
            aggs.append(F.when(F.max(in_class(techs) & speed_ok), F.lit("Yes")).alias(f"Served{cls}{tier}"))
    for cls, techs in classes:
        if techs is None:
            continue
        best = lexicographic_max(F.col("mxadactdwn"), F.col("mxadactup"), where=in_class(techs))
        aggs.append(best.alias(f"_best{cls}"))
    reached = [meets(down, up) for _, down, up in tiers]
    for i, (tier, _, _) in enumerate(tiers):
        aggs.append(distinct_count_with_null(F.col("provider"), reached, i).cast("bigint").alias(f"NumProviders{tier}"))
    grouped = offers.groupBy("bsl_id").agg(*aggs)
    outputs = [F.col("bsl_id"), *[F.col(c) for c in flag_columns(tiers, classes)]]
    for cls, techs in classes:
        if techs is not None:
            outputs += [F.col(f"_best{cls}.major").alias(f"MaxDown{cls}"), F.col(f"_best{cls}.minor").alias(f"MaxUp{cls}")]
    outputs += [F.when(F.col(c) > 0, F.col(c)).alias(c) for c in count_columns(tiers)]
    return grouped.select(*outputs)


def coverage_report(locations: DataFrame, offers: DataFrame, tiers=TIERS, classes=CLASSES) -> DataFrame:
    """Every location column plus 12 served flags, 4 best speeds and 4 provider counts."""
    figures = per_location_aggregates(offers, tiers, classes)
    report = locations.join(figures, "bsl_id", "left")
    return report.select(*locations.columns, *flag_columns(tiers, classes), *speed_columns(classes), *count_columns(tiers))


def served_flags(locations: DataFrame, offers: DataFrame, tiers=TIERS, classes=CLASSES) -> DataFrame:
    """Per location the Yes-or-NULL flags: an offer of the class meets the tier."""
    return coverage_report(locations.select("bsl_id"), offers, tiers, classes).select("bsl_id", *flag_columns(tiers, classes))


def max_speeds(locations: DataFrame, offers: DataFrame, classes=CLASSES) -> DataFrame:
    """Per location the best wireline and wireless (download, upload) pair."""
    return coverage_report(locations.select("bsl_id"), offers, classes=classes).select("bsl_id", *speed_columns(classes))


def provider_counts(locations: DataFrame, offers: DataFrame, tiers=TIERS) -> DataFrame:
    """Per location the distinct providers meeting each tier, NULL instead of 0."""
    counted = offers.filter(reduce(or_, [meets(down, up) for _, down, up in tiers], F.lit(False)))
    return coverage_report(locations.select("bsl_id"), counted, tiers).select("bsl_id", *count_columns(tiers))


def unserved_locations(locations: DataFrame, offers: DataFrame, down: float = 25, up: float = 3) -> DataFrame:
    """Locations with no offer of any technology reaching the tier, with their offer count and best download."""
    stats = offers.groupBy("bsl_id").agg(
        F.count(F.lit(1)).alias("offer_count"),
        F.max("mxadactdwn").alias("best_down"),
        F.max(meets(down, up)).alias("_served"),
    )
    joined = locations.select("bsl_id", "county_geoid", "block_geoid").join(stats, "bsl_id", "left")
    return joined.filter(~F.coalesce(F.col("_served"), F.lit(False))).select(
        "bsl_id", "county_geoid", "block_geoid",
        F.coalesce(F.col("offer_count"), F.lit(0)).cast("bigint").alias("offer_count"), "best_down")


def unserved_areas(locations: DataFrame, offers: DataFrame, max_gap: float = 100, down: float = 25, up: float = 3) -> DataFrame:
    """Locations without an offer reaching the tier, grouped into areas in which none is more than ``max_gap``
    metres from the next. An area is named by its smallest location."""
    unserved = locations.select("bsl_id", "latitude", "longitude", "unit_count").join(large(offers.filter(meets(down, up))), "bsl_id", "left_anti")
    grouped = nearby_groups(unserved, max_gap)
    areas = grouped.groupBy("group").agg(F.min("bsl_id").alias("area"), F.count(F.lit(1)).alias("area_locations"), F.sum("unit_count").alias("area_units"))
    return grouped.join(large(areas), "group").select("bsl_id", "area", "area_locations", "area_units")


def filed_offers(locations: DataFrame, filings: DataFrame, down: float = 25, up: float = 3) -> DataFrame:
    """Offers that block filings imply: one per location and filed footprint around it that reaches the tier."""
    return location_footprints(locations, filings).select(
        "bsl_id", F.col("PROVIDER").alias("provider"), F.col("TECH").alias("tech"),
        F.col("MxAdActDwn").alias("mxadactdwn"), F.col("MxAdActUp").alias("mxadactup")).filter(meets(down, up))


def coverage_by_county(locations: DataFrame, offers: DataFrame, tiers=TIERS) -> DataFrame:
    """Per county: locations, and locations reached by an offer meeting each tier (speeds tested)."""
    served = offers.groupBy("bsl_id").agg(*[F.max(meets(d, u)).alias(f"_s{t}") for t, d, u in tiers])
    joined = locations.select("bsl_id", "county_geoid").join(served, "bsl_id", "left")
    counts = [F.sum(F.coalesce(F.col(f"_s{t}"), F.lit(False)).cast("bigint")).alias(f"served_{t.lower()}") for t, _, _ in tiers]
    out = joined.groupBy("county_geoid").agg(F.count(F.lit(1)).alias("locations"), *counts)
    return out.withColumn("share_100x20", F.col("served_100x20") / F.col("locations"))


def provider_reach(locations: DataFrame, offers: DataFrame, down: float = 100, up: float = 20) -> DataFrame:
    """Per (provider, technology): distinct known locations served, and those at the tier or better."""
    # only the ids are held in memory, a partition at a time; the many offers pass by unsorted
    known = offers.join(locations.select("bsl_id").hint("shuffle_hash"), "bsl_id", "left_semi")
    per_location = known.groupBy("provider", "tech", "bsl_id").agg(F.max(meets(down, up)).alias("_fast"))
    return per_location.groupBy("provider", "tech").agg(
        F.count(F.lit(1)).alias("locations_any"),
        F.sum(F.col("_fast").cast("bigint")).alias("locations_100x20"),
    )


def competition_distribution(locations: DataFrame, offers: DataFrame, down: float = 100, up: float = 20) -> DataFrame:
    """Histogram of locations by the number of distinct providers meeting the tier (0 included)."""
    n = offers.groupBy("bsl_id").agg(distinct_count_with_null(F.col("provider"), meets(down, up)).alias("_n"))
    joined = locations.select("bsl_id").join(n, "bsl_id", "left")
    return joined.groupBy(F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("providers")) \
        .agg(F.count(F.lit(1)).alias("locations"))


def best_offer_per_location(offers: DataFrame) -> DataFrame:
    """Per offered location: best (download, upload) pair, technologies present and distinct offers.

    The offers of a location are brought together once, for all of its figures. Only those of the few most crowded
    locations are made distinct across all tasks first, so that no task gets a large share of the table.
    """
    crowded = F.coalesce(F.col("bsl_id").isin(frequent_values(offers, "bsl_id")), F.lit(False))
    return _best_offers(offers.filter(~crowded).repartition("bsl_id")).unionByName(_best_offers(offers.filter(crowded)))


def _best_offers(offers: DataFrame) -> DataFrame:
    distinct_rows = offers.dropDuplicates()
    stats = distinct_rows.groupBy("bsl_id").agg(
        lexicographic_max(F.col("mxadactdwn"), F.col("mxadactup")).alias("_best"),
        F.size(F.collect_set("tech")).cast("bigint").alias("techs"),
        F.count(F.lit(1)).alias("offers"),
    )
    return stats.filter(F.col("_best").isNotNull()).select(
        "bsl_id", F.col("_best.major").alias("best_down"), F.col("_best.minor").alias("best_up"), "techs", "offers")


def dedupe_offers(offers: DataFrame) -> DataFrame:
    """One copy of every distinct whole offer row (NULL equal to NULL)."""
    return offers.dropDuplicates()


# Offer problems in the order they are tested; the first that applies tags the row.
OFFER_PROBLEMS = ["unknown_location", "missing_speed", "negative_speed", "missing_provider"]


def validate_offers(offers: DataFrame, locations: DataFrame) -> DataFrame:
    """Every offer row with ``problem``: its first problem, or NULL for a clean row."""
    known = locations.select("bsl_id").distinct().withColumn("_known", F.lit(True))
    # only the ids are held in memory, a partition at a time; the many offers pass by unsorted
    tagged = offers.join(known.hint("shuffle_hash"), "bsl_id", "left")
    down, up = F.col("mxadactdwn"), F.col("mxadactup")
    problem = (
        F.when(F.col("_known").isNull(), F.lit("unknown_location"))
        .when(down.isNull() | up.isNull(), F.lit("missing_speed"))
        .when((down < 0) | (up < 0), F.lit("negative_speed"))
        .when(F.col("provider").isNull(), F.lit("missing_provider"))
    )
    return tagged.select(*offers.columns, problem.alias("problem"))


def approx_providers_by_county(locations: DataFrame, offers: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per county: exact offer rows and a HyperLogLog++ estimate of distinct provider names."""
    joined = offers.select("bsl_id", "provider").join(locations.select("bsl_id", "county_geoid"), "bsl_id")
    return joined.groupBy("county_geoid").agg(
        F.count(F.lit(1)).alias("offers"),
        F.approx_count_distinct("provider", rsd).cast("bigint").alias("approx_providers"),
    )


def approx_speed_quantiles_by_tech(offers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per technology: offers with a download, and approximate median and 90th percentile download."""
    q = F.percentile_approx("mxadactdwn", [0.5, 0.9], accuracy)
    stats = offers.filter(F.col("tech").isNotNull() & F.col("mxadactdwn").isNotNull()) \
        .groupBy("tech").agg(F.count(F.lit(1)).alias("offers"), q.alias("_q"))
    return stats.select("tech", "offers", F.col("_q")[0].alias("p50_down"), F.col("_q")[1].alias("p90_down"))


# Filing technology codes that count as broadband: DSL family, cable family, fiber, fixed wireless.
BROADBAND_TECH_CODES = [10, 11, 12, 20, 30, 40, 41, 42, 43, 50, 70]


def _filing_meets(down: float, up: float) -> Column:
    return F.coalesce((F.col("MaxAdDown") >= F.lit(down)) & (F.col("MaxAdUp") >= F.lit(up)), F.lit(False))


def filing_coverage_by_location(locations: DataFrame, filings: DataFrame, down: float = 25, up: float = 3) -> DataFrame:
    """Per location: trade names filing the tier for its block, and the best filed download."""
    per_block = filings.filter(F.col("TechCode").isin(*BROADBAND_TECH_CODES)).groupBy("GEOID10").agg(
        F.size(F.collect_set(F.when(_filing_meets(down, up), F.col("DBAName")))).cast("bigint").alias("_filers"),
        F.max("MaxAdDown").alias("best_filed_down"),
    )
    joined = locations.select("bsl_id", "block_geoid").join(
        per_block, locations["block_geoid"] == per_block["GEOID10"], "left")
    return joined.select("bsl_id", "block_geoid", F.coalesce(F.col("_filers"), F.lit(0)).cast("bigint").alias("filers_25x3"),
                         "best_filed_down")


def _filed_and_offered(locations: DataFrame, offers: DataFrame, filings: DataFrame, down: float, up: float) -> DataFrame:
    """Per location whether its block is filed, and the location offered, service at the tier."""
    filed = filings.filter(F.col("TechCode").isin(*BROADBAND_TECH_CODES) & _filing_meets(down, up)) \
        .select(F.col("GEOID10").alias("block_geoid")).distinct().withColumn("_filed", F.lit(True))
    offered = offers.filter(meets(down, up)).select("bsl_id").distinct().withColumn("_offered", F.lit(True))
    joined = locations.select("bsl_id", "block_geoid", "county_geoid").join(filed, "block_geoid", "left").join(offered, "bsl_id", "left")
    return joined.select("bsl_id", "block_geoid", "county_geoid",
                         F.coalesce(F.col("_filed"), F.lit(False)).alias("filed"),
                         F.coalesce(F.col("_offered"), F.lit(False)).alias("offered"))


def filing_offer_mismatch(locations: DataFrame, offers: DataFrame, filings: DataFrame,
                          down: float = 25, up: float = 3) -> DataFrame:
    """Locations where block filings and location offers disagree on service at the tier."""
    return _filed_and_offered(locations, offers, filings, down, up).filter(F.col("filed") != F.col("offered")).drop("county_geoid")


def county_served_gap(locations: DataFrame, offers: DataFrame, filings: DataFrame, down: float = 25, up: float = 3) -> DataFrame:
    """Per county: locations, those filed as served at the tier but not offered it, and their share."""
    gap = F.count_if(F.col("filed") & ~F.col("offered"))
    return _filed_and_offered(locations, offers, filings, down, up).groupBy("county_geoid").agg(
        F.count(F.lit(1)).alias("locations"), gap.alias("gap_locations"), (gap / F.count(F.lit(1))).alias("gap_share"))


# ---- jobs over the raw tables -------------------------------------------------------------

def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "bsl_locations"), read_table(spark, root, "bsl_offers")


def run_coverage_report(spark: SparkSession, root: str, table: str = "coverage_report", table_root: str | None = None) -> DataFrame:
    """Coverage report over the raw tables, stored as ``table`` in place of any earlier report."""
    return replace_table(coverage_report(*_inputs(spark, root)), table, table_root)


def run_served_flags(spark: SparkSession, root: str) -> DataFrame:
    return served_flags(*_inputs(spark, root))


def run_max_speeds(spark: SparkSession, root: str) -> DataFrame:
    return max_speeds(*_inputs(spark, root))


def run_provider_counts(spark: SparkSession, root: str) -> DataFrame:
    return provider_counts(*_inputs(spark, root))


def run_unserved_locations(spark: SparkSession, root: str) -> DataFrame:
    return unserved_locations(*_inputs(spark, root))


def run_unserved_areas(spark: SparkSession, root: str) -> DataFrame:
    return unserved_areas(*_inputs(spark, root))


def run_coverage_from_filings(spark: SparkSession, root: str, offers_table: str = "filed_offers", table: str = "filed_coverage_report",
                              table_root: str | None = None) -> DataFrame:
    """Coverage report on the offers that block filings imply. Stores these offers and the report, replacing earlier ones."""
    locations = read_table(spark, root, "bsl_locations")
    offers = replace_table(filed_offers(locations, read_table(spark, root, "block_filings")), offers_table, table_root)
    return replace_table(coverage_report(locations, offers), table, table_root)


def run_county_served_gap(spark: SparkSession, root: str) -> DataFrame:
    return county_served_gap(*_inputs(spark, root), read_table(spark, root, "block_filings"))


def run_coverage_by_county(spark: SparkSession, root: str) -> DataFrame:
    return coverage_by_county(*_inputs(spark, root))


def run_provider_reach(spark: SparkSession, root: str) -> DataFrame:
    return provider_reach(*_inputs(spark, root))


def run_competition_distribution(spark: SparkSession, root: str) -> DataFrame:
    return competition_distribution(*_inputs(spark, root))


def run_best_offer_per_location(spark: SparkSession, root: str) -> DataFrame:
    return best_offer_per_location(read_table(spark, root, "bsl_offers"))


def run_dedupe_offers(spark: SparkSession, root: str, table: str = "distinct_offers", table_root: str | None = None) -> DataFrame:
    """Distinct offers, stored as ``table``."""
    return replace_table(dedupe_offers(read_table(spark, root, "bsl_offers")), table, table_root)


def run_validate_offers(spark: SparkSession, root: str, accepted_table: str = "accepted_offers", problem_table: str = "offer_problems",
                        quarantine_root: str | None = None) -> DataFrame:
    """Every offer with its problem; stores accepted and rejected rows apart, and the number of rows per problem."""
    quarantine_root = quarantine_root or warehouse_root(spark)
    written = _store_offers(spark, root, accepted_table, quarantine_root)
    replace_table(written.groupBy("problem").agg(F.count(F.lit(1)).alias("rows")), problem_table, quarantine_root)
    return written.drop("status")


def store_validated_offers(spark: SparkSession, root: str, accepted_table: str, quarantine_root: str) -> DataFrame:
    """Store offers as :func:`run_validate_offers` does and return the row count per problem."""
    return _store_offers(spark, root, accepted_table, quarantine_root).groupBy("problem").agg(F.count(F.lit(1)).alias("rows"))


def _store_offers(spark: SparkSession, root: str, accepted_table: str, quarantine_root: str) -> DataFrame:
    """Validate raw offers in a single write. Rows go to a new run folder under ``quarantine_root``,
    split by ``status``: ``status=accepted`` holds the clean rows and becomes ``accepted_table``;
    ``status=quarantined`` holds the rest with their problem. Returns all rows as written."""
    locations, offers = _inputs(spark, root)
    tagged = validate_offers(offers, locations)
    status = F.when(F.col("problem").isNull(), F.lit("accepted")).otherwise(F.lit("quarantined"))
    folder = run_folder(quarantine_root, "offer_validation")
    tagged.withColumn("status", status).write.mode("errorifexists").partitionBy("status").parquet(folder)
    accepted_path = f"{folder}/status=accepted"
    spark.createDataFrame([], tagged.schema).write.mode("append").parquet(accepted_path)
    point_table(spark, accepted_table, accepted_path, tagged.schema)
    return spark.read.schema(T.StructType([*tagged.schema.fields, T.StructField("status", T.StringType())])).parquet(folder)


def run_approx_providers_by_county(spark: SparkSession, root: str) -> DataFrame:
    return approx_providers_by_county(*_inputs(spark, root))


def run_approx_speed_quantiles_by_tech(spark: SparkSession, root: str) -> DataFrame:
    return approx_speed_quantiles_by_tech(read_table(spark, root, "bsl_offers"))


def run_filing_coverage_by_location(spark: SparkSession, root: str) -> DataFrame:
    return filing_coverage_by_location(read_table(spark, root, "bsl_locations"), read_table(spark, root, "block_filings"))


def run_filing_offer_mismatch(spark: SparkSession, root: str) -> DataFrame:
    locations, offers = _inputs(spark, root)
    return filing_offer_mismatch(locations, offers, read_table(spark, root, "block_filings"))
