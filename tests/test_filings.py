import math
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from civicspark.plans import filings, filings_sql
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark

CASES = [
    ("classify_tech", filings.run_classify_tech, filings_sql.CLASSIFY_TECH_SQL),
    ("blocks_per_tech", filings.run_blocks_per_tech, filings_sql.BLOCKS_PER_TECH_SQL),
    ("best_speed_per_block", filings.run_best_speed_per_block, filings_sql.BEST_SPEED_PER_BLOCK_SQL),
    ("distinct_offers", filings.run_distinct_offers, filings_sql.DISTINCT_OFFERS_SQL),
    ("sanitize_name", filings.run_sanitize_name, filings_sql.SANITIZE_NAME_SQL),
    ("block_competition", filings.run_block_competition, filings_sql.BLOCK_COMPETITION_SQL),
    ("footprint_locations", filings.run_footprint_locations, filings_sql.FOOTPRINT_LOCATIONS_SQL),
    ("footprint_changes", filings.run_footprint_changes, filings_sql.FOOTPRINT_CHANGES_SQL),
    ("layer_name_clashes", filings.run_layer_name_clashes, filings_sql.LAYER_NAME_CLASHES_SQL),
    ("trade_names_per_filer", filings.run_trade_names_per_filer, filings_sql.TRADE_NAMES_PER_FILER_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck, root, name, job, sql):
    assert_same_rows(rows_of_spark(job(spark, root)), rows_of_duck(duck, sql))


FILING = ("LogRecNo bigint, Provider_Id string, FRN string, ProviderName string, DBAName string, HoldingCompanyName string, "
          "StateAbbr string, GEOID10 string, TechCode int, Consumer int, MaxAdDown double, MaxAdUp double, Business int, "
          "geometry string")


def _filings(spark, rows):
    # made-up filings for the test: (block, trade name, code, down, up)
    sq = "POLYGON ((0 0, 1 0, 1 1, 0 1, 0 0))"
    return spark.createDataFrame([(i, "p", "F1", "Prov", dba, "H", "AR", g, code, 1, d, u, 0, sq)
                                  for i, (g, dba, code, d, u) in enumerate(rows)], FILING)


def test_best_speed_pick_examples(spark):
    df = _filings(spark, [("b1", "T", 10, 25.0, 3.0), ("b1", "T", 11, 100.0, 3.0), ("b1", "T", 12, 100.0, 20.0),
                          ("b2", "U", 10, 100.0, None), ("b2", "U", 20, 25.0, 3.0)])
    out = filings.best_speed_per_block(df).collect()
    assert [(r.GEOID10, r.MaxAdDown, r.MaxAdUp) for r in out] == [("b1", 100.0, 20.0)]


def test_distinct_offers_keep_every_speed_pair(spark):
    df = _filings(spark, [("b1", "T", 50, 100.0, 20.0), ("b1", "T", 50, 100.0, 20.0), ("b1", "T", 50, 1000.0, 1000.0)])
    assert filings.distinct_offers(df).count() == 2


def test_sanitize_examples(spark):
    # made-up trade names for the test
    names = ["A&B Net, Inc.", "Hill - Top", "Sky-Link", "Sky Link", "SKY LINK", "a___b"]
    df = spark.createDataFrame([(n,) for n in names], "DBAName string")
    got = {r.DBAName: r.clean_name for r in df.select("DBAName", filings.sanitize_name("DBAName").alias("clean_name")).collect()}
    assert got == {"A&B Net, Inc.": "A_B_Net_Inc", "Hill - Top": "Hill__Top", "Sky-Link": "Sky_Link", "Sky Link": "Sky_Link",
                   "SKY LINK": "SKY_LINK", "a___b": "a__b"}


def _cells(wkt):
    nums = [float(v) for v in re.findall(r"-?\d+\.?\d*", wkt)]
    xs, ys = nums[0::2], nums[1::2]
    return round(min(xs) * 1000), round(min(ys) * 1000)


def _raster_measures(cells):
    """Brute force over unit cells: area, perimeter, 4-connected parts, enclosed holes per part."""
    cells = set(cells)
    perimeter = sum(1 for (x, y) in cells for d in ((1, 0), (-1, 0), (0, 1), (0, -1)) if (x + d[0], y + d[1]) not in cells)
    seen, parts = set(), []
    for c in cells:
        if c in seen:
            continue
        stack, comp = [c], set()
        seen.add(c)
        while stack:
            x, y = stack.pop()
            comp.add((x, y))
            for d in ((1, 0), (-1, 0), (0, 1), (0, -1)):
                n = (x + d[0], y + d[1])
                if n in cells and n not in seen:
                    seen.add(n)
                    stack.append(n)
        parts.append(comp)
    holes = 0
    for comp in parts:
        x0, x1 = min(x for x, _ in comp) - 1, max(x for x, _ in comp) + 1
        y0, y1 = min(y for _, y in comp) - 1, max(y for _, y in comp) + 1
        free = {(x, y) for x in range(x0, x1 + 1) for y in range(y0, y1 + 1)} - comp
        while free:
            start = free.pop()
            stack, border = [start], False
            while stack:
                x, y = stack.pop()
                border |= x in (x0, x1) or y in (y0, y1)
                for d in ((1, 0), (-1, 0), (0, 1), (0, -1)):
                    n = (x + d[0], y + d[1])
                    if n in free:
                        free.remove(n)
                        stack.append(n)
            holes += not border
    return len(cells), perimeter, len(parts), holes


@pytest.fixture(scope="module")
def footprints(spark, root):
    return filings.run_provider_footprints(spark, root).collect()


def test_stored_best_speeds_are_not_worked_out_again(spark, root):
    layer = filings._filings(spark, root)
    stored = spark.createDataFrame(filings.best_speed_per_block(layer).collect(), filings.best_speed_per_block(layer).schema)
    kept = filings.kept_offers(layer, stored)
    assert "Window" not in kept._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(repr, kept.collect())) == sorted(map(repr, filings.kept_offers(layer).collect()))


def test_footprints_match_raster_brute_force(spark, root, footprints):
    kept = filings.kept_offers(filings._filings(spark, root)).collect()
    groups = defaultdict(set)
    for r in kept:
        groups[tuple(getattr(r, k) for k in filings.FOOTPRINT_KEYS)].add(_cells(r.geometry))
    got = {tuple(getattr(r, k) for k in filings.FOOTPRINT_KEYS): r for r in footprints}
    assert set(got) == set(groups)
    for key, cells in groups.items():
        area, perimeter, parts, holes = _raster_measures(cells)
        r = got[key]
        assert r.blocks == len(cells)
        assert math.isclose(r.area, area * 1e-6, rel_tol=1e-9) and math.isclose(r.perimeter, perimeter * 1e-3, rel_tol=1e-9)
        assert (r.parts, r.holes) == (parts, holes), key


def test_components_count_equals_parts(spark, root, footprints):
    comps = filings.run_footprint_components(spark, root)
    per = {tuple(r[:6]): r.n for r in comps.groupBy(*filings.FOOTPRINT_KEYS).agg(F.countDistinct("component").alias("n")).collect()}
    for r in footprints:
        assert per[tuple(getattr(r, k) for k in filings.FOOTPRINT_KEYS)] == r.parts


def test_county_outlines_match_raster(spark, root, duck):
    out = {r.county: r for r in filings.run_county_outlines(spark, root).collect()}
    rows = duck.execute("SELECT DISTINCT substr(GEOID10, 1, 5), GEOID10, geometry FROM block_filings").fetchall()
    by_county = defaultdict(set)
    for county, _, g in rows:
        by_county[county].add(_cells(g))
    for county, cells in by_county.items():
        area, perimeter, parts, holes = _raster_measures(cells)
        r = out[county]
        assert (r.blocks, r.parts, r.holes) == (len(cells), parts, holes)
        assert math.isclose(r.area, area * 1e-6) and math.isclose(r.perimeter, perimeter * 1e-3)


def test_feature_layer_report_and_quarantine(spark, root, scratch):
    report = filings.run_read_feature_layer(spark, root, quarantine_root=scratch)
    rows = report.collect()
    n = spark.read.parquet(f"{root}/block_filings.parquet").count()
    assert len(rows) == n
    assert all(r.rings == 1 and r.points == 5 and math.isclose(r.area, 1e-6, rel_tol=1e-6) for r in rows)
    assert all(r.min_x < r.max_x and r.min_y < r.max_y for r in rows)


def test_approx_blocks_within_tolerance(spark, root, duck):
    got = {r.DBAName: (r.filings, r.approx_blocks) for r in filings.run_approx_blocks_per_provider(spark, root).collect()}
    exact = {d: (n, b) for d, n, b in duck.execute(
        "SELECT DBAName, count(*), count(DISTINCT GEOID10) FROM block_filings WHERE DBAName IS NOT NULL GROUP BY 1").fetchall()}
    assert set(got) == set(exact)
    for k, (n, b) in exact.items():
        assert got[k][0] == n and abs(got[k][1] - b) <= 0.1 * b
