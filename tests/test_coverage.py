import pytest
from pyspark.sql import functions as F

from civicspark.plans import coverage, coverage_sql
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark

CASES = [
    ("coverage_report", coverage.run_coverage_report, coverage_sql.COVERAGE_REPORT_SQL),
    ("served_flags", coverage.run_served_flags, coverage_sql.SERVED_FLAGS_SQL),
    ("max_speeds", coverage.run_max_speeds, coverage_sql.MAX_SPEEDS_SQL),
    ("provider_counts", coverage.run_provider_counts, coverage_sql.PROVIDER_COUNTS_SQL),
    ("unserved_locations", coverage.run_unserved_locations, coverage_sql.UNSERVED_LOCATIONS_SQL),
    ("coverage_by_county", coverage.run_coverage_by_county, coverage_sql.COVERAGE_BY_COUNTY_SQL),
    ("provider_reach", coverage.run_provider_reach, coverage_sql.PROVIDER_REACH_SQL),
    ("competition_distribution", coverage.run_competition_distribution, coverage_sql.COMPETITION_DISTRIBUTION_SQL),
    ("best_offer_per_location", coverage.run_best_offer_per_location, coverage_sql.BEST_OFFER_PER_LOCATION_SQL),
    ("dedupe_offers", coverage.run_dedupe_offers, coverage_sql.DEDUPE_OFFERS_SQL),
    ("validate_offers", coverage.run_validate_offers, coverage_sql.VALIDATE_OFFERS_SQL),
    ("filing_coverage_by_location", coverage.run_filing_coverage_by_location, coverage_sql.FILING_COVERAGE_BY_LOCATION_SQL),
    ("filing_offer_mismatch", coverage.run_filing_offer_mismatch, coverage_sql.FILING_OFFER_MISMATCH_SQL),
    ("county_served_gap", coverage.run_county_served_gap, coverage_sql.COUNTY_SERVED_GAP_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck, root, name, job, sql):
    assert_same_rows(rows_of_spark(job(spark, root)), rows_of_duck(duck, sql))


def _offers(spark, rows):
    # made-up offers for the test
    schema = "bsl_id bigint, frn string, provider_id bigint, provider string, tech string, mxadactdwn double, " \
             "mxadactup double, low_latency int, biz_res_code string"
    return spark.createDataFrame([(b, "f", 1, p, t, d, u, 0, "R") for b, p, t, d, u in rows], schema)


def test_best_upload_is_taken_among_top_downloads(spark):
    offers = _offers(spark, [(1, "A", "Fiber", 300.0, 10.0), (1, "B", "DSL", 300.0, 20.0), (1, "C", "Cable", 100.0, 100.0),
                             (1, "D", "Fixed Wireless", None, 50.0), (1, "D", "Fixed Wireless", 50.0, None)])
    locs = spark.createDataFrame([(1,), (2,)], "bsl_id bigint")
    rows = {r.bsl_id: r for r in coverage.max_speeds(locs, offers).collect()}
    assert (rows[1].MaxDownWireline, rows[1].MaxUpWireline) == (300.0, 20.0)
    assert (rows[1].MaxDownWireless, rows[1].MaxUpWireless) == (50.0, None)
    assert rows[2].MaxDownWireline is None


def test_null_provider_counts_as_one(spark):
    offers = _offers(spark, [(1, "A", "Fiber", 100.0, 20.0), (1, "A", "Fiber", 100.0, 20.0),
                             (1, None, "DSL", 200.0, 30.0), (1, None, "DSL", 200.0, 30.0), (1, "a", "DSL", 10.0, 1.0)])
    locs = spark.createDataFrame([(1,), (3,)], "bsl_id bigint")
    rows = {r.bsl_id: r for r in coverage.provider_counts(locs, offers).collect()}
    assert rows[1].NumProviders100x20 == 2 and rows[1].NumProviders25x3 == 2 and rows[1].NumProviders1Gx1G is None
    assert rows[3].NumProviders25x3 is None


def test_provider_counts_share_one_set(spark):
    """Each provider's name travels once for all tiers, with the tiers that it reaches, and slow offers not at all."""
    offers = _offers(spark, [(1, "A", "Fiber", 30.0, 5.0), (1, "A", "DSL", 1000.0, 1000.0), (1, None, "DSL", 100.0, 20.0), (1, None, None, 100.0, 100.0),
                             (1, "a ", "DSL", 25.0, 3.0), (1, "B", "DSL", 25.0, None), (2, "A", "DSL", 10.0, 1.0), (None, "A", "DSL", 100.0, 20.0)])
    found = coverage.provider_counts(spark.createDataFrame([(1,), (2,), (None,)], "bsl_id bigint"), offers)
    assert {r.bsl_id: tuple(r)[1:] for r in found.collect()} == {1: (3, 2, 2, 1), 2: (None,) * 4, None: (None,) * 4}
    partial = next(x for x in found._jdf.queryExecution().executedPlan().toString().splitlines() if "partial_collect_set" in x)
    assert partial.count("partial_collect_set") == 1


def test_offers_of_a_location_are_brought_together_once(spark):
    rows = [(1, "A", "DSL", 10.0, None), (1, "A", "DSL", 10.0, None), (1, "B", None, 10.0, 2.0), (2, "A", "DSL", None, 5.0), (None, "A", "DSL", 5.0, 1.0), (None, "A", "DSL", 5.0, 1.0)]
    crowd = [(3, f"P{i % 40}", "Fiber", float(i % 7), 1.0) for i in range(400)]
    many = [(i, "A", "Cable", 50.0, -0.0 if i % 2 else 0.0) for i in range(1000, 3000)]
    found = coverage.best_offer_per_location(_offers(spark, rows + crowd + many))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_COL") == 1 and plan.count("Exchange hashpartitioning") == 3  # the other two are of crowded locations
    got = {r.bsl_id: tuple(r)[1:] for r in found.collect()}
    assert {k: got.pop(k) for k in (1, 3, None)} == {1: (10.0, 2.0, 1, 2), 3: (6.0, 1.0, 1, 280), None: (5.0, 1.0, 1, 1)}
    assert got == {i: (50.0, 0.0, 1, 1) for i in range(1000, 3000)}
    assert coverage.best_offer_per_location(_offers(spark, rows).limit(0)).count() == 0


def test_slow_offer_still_marks_basic_tier_served(spark):
    offers = _offers(spark, [(1, "A", "Fixed Wireless", 1.0, 0.5)])
    locs = spark.createDataFrame([(1,)], "bsl_id bigint")
    r = coverage.coverage_report(locs, offers).collect()[0]
    assert r.Served25x3 == "Yes" and r.ServedWireless25x3 == "Yes" and r.ServedWireline25x3 is None
    assert r.Served100x20 is None and r.NumProviders25x3 is None


def test_higher_tier_implies_lower_tier(spark, root):
    report = coverage.run_coverage_report(spark, root)
    bad = report.filter((F.col("Served1Gx1G") == "Yes") & F.col("Served100x100").isNull()
                        | (F.col("Served100x100") == "Yes") & F.col("Served100x20").isNull()
                        | (F.col("Served100x20") == "Yes") & F.col("Served25x3").isNull())
    assert bad.count() == 0
    assert report.count() == spark.read.parquet(f"{root}/bsl_locations.parquet").count()


def test_report_plan_scans_offers_once(spark, root):
    tables = [spark.read.parquet(f"{root}/{name}.parquet") for name in ("bsl_locations", "bsl_offers")]
    plan = coverage.coverage_report(*tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("bsl_offers") == 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_stored_report_replaces_earlier_version(spark, root, scratch):
    first = coverage.run_coverage_report(spark, root, table="coverage_report_store", table_root=scratch)
    n = first.count()
    second = coverage.run_coverage_report(spark, root, table="coverage_report_store", table_root=scratch)
    assert second.count() == n
    assert spark.table("coverage_report_store").count() == n


def test_validated_offers_split(spark, root, scratch):
    counts = {r.problem: r.rows for r in coverage.store_validated_offers(spark, root, "accepted_offers", scratch).collect()}
    total = spark.read.parquet(f"{root}/bsl_offers.parquet").count()
    assert sum(counts.values()) == total
    assert spark.table("accepted_offers").count() == counts.get(None, 0)


def test_approx_providers_within_tolerance(spark, root, duck):
    got = {r.county_geoid: (r.offers, r.approx_providers) for r in coverage.run_approx_providers_by_county(spark, root).collect()}
    exact = dict((c, (o, p)) for c, o, p in duck.execute(
        "SELECT l.county_geoid, count(*), count(DISTINCT o.provider) FROM bsl_offers o JOIN bsl_locations l USING (bsl_id) GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for c, (o, p) in exact.items():
        assert got[c][0] == o and abs(got[c][1] - p) <= 0.1 * p


def test_speed_quantiles_within_rank_error(spark, root, duck):
    for r in coverage.run_approx_speed_quantiles_by_tech(spark, root).collect():
        vals = sorted(v for (v,) in duck.execute(
            "SELECT mxadactdwn FROM bsl_offers WHERE tech = ? AND mxadactdwn IS NOT NULL", [r.tech]).fetchall())
        n = len(vals)
        assert r.offers == n
        for q, v in ((0.5, r.p50_down), (0.9, r.p90_down)):
            below = sum(1 for x in vals if x < v)
            at_or_below = sum(1 for x in vals if x <= v)
            assert v in vals and below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n
