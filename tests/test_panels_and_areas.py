"""Country panels, price indices, unserved areas and change maps, on rows made up for the tests."""

import datetime as dt
import math
import random

import pytest

from civicspark.plans import coverage, epidemic, filings, housing
from civicspark.sources.tables import SCHEMAS


def test_country_panel_fills_gaps_and_keeps_totals(spark):
    day, at = (lambda d: dt.date(2021, 1, d)), (lambda h: dt.datetime(2021, 2, 1, h))
    deaths = spark.createDataFrame([
        ("A", "Asia", "Aland", day(2), 200, 10.0, 1.0, "5", "0", at(1)),
        ("A", "Asia", "Aland", day(2), 100, 12.0, None, " ", "0", at(2)),  # the later revision holds
        ("A", "Asia", "Aland", day(2), None, 11.0, 3.0, "7", "0", at(2)),
        ("A", "Asia", "Aland", day(5), None, None, 4.0, "many", "0", at(1)),
        ("W", " ", "World", day(2), 900, 1.0, 1.0, "1", "1", at(1)),
    ], SCHEMAS["epi_deaths"])
    given = spark.createDataFrame([
        ("A", "", "Aland", day(1), 5, 5, 5, 20), ("A", "", "Aland", day(3), 6, 5, 5, None), ("A", "", "Aland", day(3), 8, 5, 5, None),
        ("A", "", "Aland", day(5), None, 5, 5, 50), ("A", "", "Aland", day(9), 1, 5, 5, 90)], SCHEMAS["epi_vaccinations"])
    rows = sorted(tuple(r) for r in epidemic.daily_country_panel(deaths, given).collect())
    assert rows == [
        ("Aland", day(2), 100, 3.0, 12.0, 7, None, 20, 20.0), ("Aland", day(3), 100, None, 12.0, 7, 8, 20, 20.0),
        ("Aland", day(4), 100, None, 12.0, 7, None, 20, 20.0), ("Aland", day(5), 100, 4.0, 12.0, 7, None, 50, 50.0)]


def sales(spark, rows):
    filler = (None,) * 12
    return spark.createDataFrame([(i, parcel, "USE", None, dt.datetime(*day), price, "R", *filler) for i, (parcel, day, price) in enumerate(rows)],
                                 SCHEMAS["housing_records"])


def test_price_index_follows_repeat_sales_only(spark):
    made = sales(spark, [("a", (2020, 1, 5), 1000), ("a", (2020, 5, 5), 2000), ("a", (2020, 9, 5), 4000), ("b", (2020, 2, 1), 50), ("b", (2020, 4, 1), 900),
                         ("c", (2020, 3, 1), 300), ("c", (2020, 7, 1), 1200), ("d", (2021, 1, 1), 500), ("d", (2021, 2, 1), 700), ("e", (2021, 5, 1), 10), ("f", (2021, 7, 1), 100), ("f", (2021, 12, 1), 100)])
    found = {r.quarter.isoformat(): (r.pairs, r.price_index and round(r.price_index, 6)) for r in housing.repeat_sales_index(made).collect()}
    assert found == {"2020-01-01": (2, 100.0), "2020-04-01": (2, 200.0), "2020-07-01": (2, 400.0), "2021-01-01": (0, None),
                     "2021-07-01": (1, None), "2021-10-01": (1, None)}
    assert housing.repeat_sales_index(made.limit(0)).collect() == []


def metres(a, b):
    (y1, x1), (y2, x2) = (map(math.radians, p) for p in (a, b))
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


@pytest.mark.parametrize("lat, lon, high, wide", [(33.0, -94.0, 0.004, 0.005), (0.0, 180.0, 0.004, 0.004), (89.99, 0.0, 0.01, 180.0)])
def test_unserved_areas_equal_chains_of_close_places(spark, lat, lon, high, wide):
    rng = random.Random(3)
    at = {i: (lat + rng.uniform(-high, high), (lon + rng.uniform(-wide, wide) + 180) % 360 - 180) for i in range(120)}
    at[120] = at[7]  # two locations in one place
    blank = (None,) * 3
    places = spark.createDataFrame([(i, "AR", "c", "b", *p, *blank, i % 3, None) for i, p in at.items()], SCHEMAS["bsl_locations"])
    offers = spark.createDataFrame([(i, "1", 1, "P", "DSL", down, 3.0, 0, "X") for i, down in ((0, 25.0), (1, 24.0), (2, None), (3, 100.0))], SCHEMAS["bsl_offers"])
    area = {i: i for i in at if i not in (0, 3)}
    for _ in area:
        for i in area:
            area[i] = min(area[j] for j in area if metres(at[i], at[j]) <= 100)
    members = {a: [i for i in area if area[i] == a] for a in set(area.values())}
    wanted = sorted((i, a, len(members[a]), sum(k % 3 for k in members[a])) for i, a in area.items())
    assert 5 < len(members) < 110
    assert sorted(tuple(r) for r in coverage.unserved_areas(places, offers).collect()) == wanted


def box(x, y, w, h):
    return f"POLYGON (({x} {y}, {x + w} {y}, {x + w} {y + h}, {x} {y + h}, {x} {y}))"


def test_change_map_dissolves_gained_and_lost_blocks(spark):
    old, new = dt.date(2020, 6, 30), dt.date(2020, 12, 31)
    filed = [(old, "1", box(0, 0, 1, 1)), (new, "2", box(0, 0, 2, 2)), (new, "3", box(2, 0, 1, 1)), (new, "4", box(2, 1, 1, 1)), (new, "4", box(2, 1, 1, 1)),
             (old, "5", box(9, 9, 1, 1)), (new, "5", box(9, 9, 1, 1)), (dt.date(2019, 1, 1), "6", box(5, 5, 1, 1))]
    made = spark.createDataFrame([(i, day, "1", "1", "Legal", "Brand", "H", "AR", block, 50, 1, 1.0, 1.0, 1, wkt) for i, (day, block, wkt) in enumerate(filed)],
                                 SCHEMAS["filing_snapshots"])
    found = {r.change: (r.blocks, r.area, r.perimeter, r.parts, r.holes) for r in filings.footprint_change_map(made).collect()}
    assert found == {"gained": (3, 6.0, 10.0, 1, 0), "lost": (1, 1.0, 4.0, 1, 0)}


def test_coverage_from_filings_reports_filed_footprints(spark, scratch, root):
    made = coverage.run_coverage_from_filings(spark, root, "filed_offers_case", "filed_report_case", scratch)
    report = made.collect()
    assert len(report) == spark.table("filed_report_case").count() == coverage.read_table(spark, root, "bsl_locations").count()
    offered = {r.bsl_id for r in spark.table("filed_offers_case").collect()}
    assert offered and all((r.Served25x3 == "Yes") == (r.NumProviders25x3 is not None) == (r.bsl_id in offered) for r in report)
