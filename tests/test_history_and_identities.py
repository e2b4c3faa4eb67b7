"""Filing history, provider identities, assessment ratios and roll-up checks, on rows made up for the tests."""

import datetime as dt
import random
import statistics

import pytest

from civicspark.operators.relational import group_medians
from civicspark.plans import coverage, epidemic, filings_sql, history, housing, identities
from civicspark.plans.filings import location_footprints
from civicspark.sources.tables import SCHEMAS
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark

DAYS = [dt.date(2019, 12, 31), dt.date(2020, 6, 30), dt.date(2020, 12, 31), dt.date(2021, 6, 30)]


def filed(spark, rows):
    """Filings from (date, trade name, block, code, download, upload)."""
    return spark.createDataFrame([(i, day, "1", "1", "Legal", name, "H", "AR", block, code, 1, down, up, 1, "")
                                  for i, (day, name, block, code, down, up) in enumerate(rows)], SCHEMAS["filing_snapshots"])


def test_history_of_all_dates_equals_sql(spark, duck, root, scratch):
    made = history.run_filing_history(spark, root, "history_case", scratch)
    assert made.columns == ["TECH", "DBAName", "GEOID10", "best_down", "best_up", "valid_from", "valid_to"]
    wanted = rows_of_duck(duck, filings_sql.FILING_HISTORY_SQL)
    assert_same_rows(rows_of_spark(made), wanted)
    assert_same_rows(rows_of_spark(history.run_filing_history(spark, root, "history_case", scratch)), wanted)


def test_periods_end_resume_and_survive_repeats(spark, scratch):
    a, b, c, d = DAYS
    rows = [(a, "N", "1", 50, 10.0, 1.0), (a, "N", "1", 50, 10.0, 2.0), (a, "N", "1", 50, 5.0, 9.0), (c, "N", "1", 50, 10.0, 2.0),  # dropped and filed again
            (a, "N", "2", 10, None, 3.0), (b, "N", "2", 30, None, None), (c, "N", "2", 30, 8.0, None),  # no speed, then one
            (a, None, "3", 50, 1.0, 1.0), (b, "N", "3", 60, 1.0, 1.0)]  # neither counts
    made, days = filed(spark, rows), {}
    for day in DAYS:  # nothing is filed on the last date
        days[day] = made.filter(made.FilingDate == day)
        found = history.add_filing_date(days[day], day, "periods_case", scratch)
    periods = [("DSL", "N", "2", None, None, a, c), ("DSL", "N", "2", 8.0, None, c, d), ("Fiber", "N", "1", 10.0, 2.0, a, b), ("Fiber", "N", "1", 10.0, 2.0, c, d)]
    key = lambda row: (row[0], row[2], row[5])
    assert sorted(map(tuple, found.collect()), key=key) == periods
    for day in DAYS:
        assert sorted(map(tuple, history.add_filing_date(days[day], day, "periods_case", scratch).collect()), key=key) == periods
    with pytest.raises(ValueError, match="before"):
        history.add_filing_date(days[a], dt.date(2020, 1, 1), "periods_case", scratch)


def test_a_stopped_addition_is_finished_by_the_next_call(spark, scratch, monkeypatch):
    a, b = DAYS[:2]
    made = filed(spark, [(a, "N", "1", 50, 1.0, 1.0), (b, "N", "1", 50, 2.0, 1.0)])
    history.add_filing_date(made.filter(made.FilingDate == a), a, "stopped_case", scratch)
    real = spark.catalog.tableExists

    def stop(name):  # the view is looked up last, just before it moves
        if name == "stopped_case":
            raise KeyboardInterrupt
        return real(name)

    later = made.filter(made.FilingDate == b)
    with monkeypatch.context() as patched:
        patched.setattr(type(spark.catalog), "tableExists", lambda self, name: stop(name))
        with pytest.raises(KeyboardInterrupt):
            history.add_filing_date(later, b, "stopped_case", scratch)
    assert [tuple(r)[3:] for r in spark.table("stopped_case").collect()] == [(1.0, 1.0, a, None)]
    assert sorted(tuple(r)[3:5] + (r.valid_to,) for r in history.add_filing_date(later, b, "stopped_case", scratch).collect()) == [(1.0, 1.0, b), (2.0, 1.0, None)]


def test_identities_follow_chains_of_plain_names(spark):
    offers = [("1", "A&B Net"), ("2", "a b net"), ("2", "Hill"), ("9", None), ("8", " .- "), ("7", "--"), ("2", "Hill"), ("5", "Été 5"), (None, "Hill")]
    filings = [("3", "HILL.", "Other"), ("4", None, "été-5"), ("6", "Ete 5", None)]
    made = identities.provider_identities(
        spark.createDataFrame([(1, frn, 1, name, "DSL", 1.0, 1.0, 0, "X") for frn, name in offers], SCHEMAS["bsl_offers"]),
        spark.createDataFrame([(1, "1", frn, legal, name, "H", "AR", "1", 50, 1, 1.0, 1.0, 1, "") for frn, name, legal in filings], SCHEMAS["block_filings"]))
    assert sorted(tuple(r) for r in made.collect()) == [
        ("1", "1", 3, ["A&B Net"]), ("2", "1", 3, ["Hill", "a b net"]), ("3", "1", 3, ["HILL.", "Other"]), ("4", "4", 2, ["été-5"]),
        ("5", "4", 2, ["Été 5"]), ("6", "6", 1, ["Ete 5"]), ("7", "7", 1, ["--"]), ("8", "8", 1, [" .- "]), ("9", "9", 1, [])]


def test_identities_equal_plain_search(spark, root):
    import re

    made = {r.frn: r for r in identities.run_provider_identities(spark, root).collect()}
    names = {frn: {" ".join(re.findall(r"[^\W_]+", n.lower())) for n in r.names} - {""} for frn, r in made.items()}
    lowest = {frn: frn for frn in made}
    for _ in made:
        shared = {}
        for frn, plain in names.items():
            for n in plain:
                shared[n] = min(shared.get(n, lowest[frn]), lowest[frn])
        lowest = {frn: min([lowest[frn], *(shared[n] for n in names[frn])]) for frn in made}
    assert {frn: r.identity for frn, r in made.items()} == lowest
    assert all(r.filers == list(lowest.values()).count(r.identity) for r in made.values())


def test_medians_of_large_and_small_groups_are_exact(spark):
    rng = random.Random(5)
    groups = {"wide": [rng.uniform(0, 1) for _ in range(30_001)], "even": [rng.gauss(0, 9) for _ in range(20_000)], None: [3.0, 1.0], "one": [4.0], "ties": [1.0] * 5000 + [2.0] * 5000}
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "k string, v double").repartition(7)
    assert {r.k: r["median"] for r in group_medians(rows, ["k"], "v").collect()} == {k: statistics.median(v) for k, v in groups.items()}


def test_assessment_ratios_of_few_sales(spark):
    rows = [("D", 100, 80), ("D", 100, 100), ("D", 100, 120), ("D", 99, 1), ("D", 500, None), (None, 200, 0), ("none", 500, None)]
    made = spark.createDataFrame([(i, "p", "USE", None, None, price, "R", "No", None, None, None, district, None, None, value, None, None, None, None)
                                  for i, (district, price, value) in enumerate(rows)], SCHEMAS["valued_sales"])
    found = {r.TaxDistrict: tuple(r)[1:] for r in housing.assessment_ratios(made).collect()}
    assert found.keys() == {"D", None} and found[None] == (1, 0.0, None, None)
    assert found["D"] == pytest.approx((3, 1.0, 40 / 3, 1.0))


def test_rollups_are_compared_with_their_countries(spark):
    day, at = dt.date(2021, 1, 1), [dt.datetime(2021, 1, i + 2) for i in range(2)]
    rows = [("Asia", "A", "5", 0), ("Asia", "A", "7", 1), ("Asia", "A", None, 1), ("Asia", "B", "", 0), ("Europe", "C", "2", 0), ("Europe", "C", "2", 0),
            (None, "World", "10", 0), (" ", "Asia", "6", 0), ("", "Europe", "n/a", 0), (None, "Oceania", "1", 0)]
    made = spark.createDataFrame([("X", c, place, day, 1, 1.0, 1.0, "1", deaths, at[i]) for c, place, deaths, i in rows], SCHEMAS["epi_deaths"])
    assert sorted(tuple(r) for r in epidemic.rollup_reconciliation(made).collect()) == [
        ("Asia", day, 6, 7, 1, -1), ("Europe", day, None, 2, 1, None), ("World", day, 10, 9, 2, 1)]
    alone = epidemic.rollup_reconciliation(made.filter("location = 'World'")).collect()
    assert [tuple(r) for r in alone] == [("World", day, 10, None, 0, None)]


def test_areas_may_be_a_few_metres_apart(spark):
    step = 0.00001  # about 1.1 metres
    places = spark.createDataFrame([(i, "AR", "c", "b", at * step, 0.0, None, None, None, 1, None) for i, at in enumerate((0, 1, 2, 5, 6))], SCHEMAS["bsl_locations"])
    found = coverage.unserved_areas(places, spark.createDataFrame([], SCHEMAS["bsl_offers"]), max_gap=2.0).collect()
    assert sorted(tuple(r)[:3] for r in found) == [(0, 0, 3), (1, 0, 3), (2, 0, 3), (3, 3, 2), (4, 3, 2)]


def test_an_unreadable_polygon_fails_the_placing_of_locations(spark):
    # a made-up filing with a geometry that can't be read
    filing = spark.createDataFrame([(1, "1", "1", "Legal", "Brand", "H", "AR", "1", 50, 1, 1.0, 1.0, 1, "POLYGON oops")], SCHEMAS["block_filings"])
    place = spark.createDataFrame([(1, "AR", "c", "b", 0.5, 0.5, None, None, None, 1, None)], SCHEMAS["bsl_locations"])
    with pytest.raises(Exception, match="Brand"):
        location_footprints(place, filing).collect()
