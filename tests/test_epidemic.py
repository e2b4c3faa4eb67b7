import pytest
from pyspark.sql import functions as F

from civicspark.plans import epidemic, epidemic_sql
from civicspark.sources.sinks import shown_table
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark

CASES = [
    ("browse_series", epidemic.run_browse_series, epidemic_sql.BROWSE_SERIES_SQL),
    ("country_series", epidemic.run_country_series, epidemic_sql.COUNTRY_SERIES_SQL),
    ("fatality_rate_raw", epidemic.run_fatality_rate_raw, epidemic_sql.FATALITY_RATE_RAW_SQL),
    ("fatality_rate", epidemic.run_fatality_rate, epidemic_sql.FATALITY_RATE_SQL),
    ("infection_rate", epidemic.run_infection_rate, epidemic_sql.INFECTION_RATE_SQL),
    ("peak_infection", epidemic.run_peak_infection, epidemic_sql.PEAK_INFECTION_SQL),
    ("continent_peak_deaths", epidemic.run_continent_peak_deaths, epidemic_sql.CONTINENT_PEAK_DEATHS_SQL),
    ("rollup_death_totals", epidemic.run_rollup_death_totals, epidemic_sql.ROLLUP_DEATH_TOTALS_SQL),
    ("global_totals", epidemic.run_global_totals, epidemic_sql.GLOBAL_TOTALS_SQL),
    ("rolling_vaccinations", epidemic.run_rolling_vaccinations, epidemic_sql.ROLLING_VACCINATIONS_SQL),
    ("percent_vaccinated", epidemic.run_percent_vaccinated, epidemic_sql.PERCENT_VACCINATED_SQL),
    ("percent_vaccinated_staged", epidemic.run_percent_vaccinated_staged, epidemic_sql.PERCENT_VACCINATED_STAGED_SQL),
    ("vaccination_view", epidemic.run_vaccination_view, epidemic_sql.VACCINATION_VIEW_SQL),
    ("latest_epidemic_revisions", epidemic.run_latest_epidemic_revisions, epidemic_sql.LATEST_EPIDEMIC_REVISIONS_SQL),
    ("load_epidemic_series", epidemic.run_load_epidemic_series, epidemic_sql.LOAD_EPIDEMIC_SERIES_SQL),
    ("vaccination_rate_7d", epidemic.run_vaccination_rate_7d, epidemic_sql.VACCINATION_RATE_7D_SQL),
    ("weekly_cases", epidemic.run_weekly_cases, epidemic_sql.WEEKLY_CASES_SQL),
    ("vaccination_progress_latest", epidemic.run_vaccination_progress_latest, epidemic_sql.VACCINATION_PROGRESS_LATEST_SQL),
    ("monthly_continent_summary", epidemic.run_monthly_continent_summary, epidemic_sql.MONTHLY_CONTINENT_SUMMARY_SQL),
    ("peak_wave_dates", epidemic.run_peak_wave_dates, epidemic_sql.PEAK_WAVE_DATES_SQL),
    ("rollup_reconciliation", epidemic.run_rollup_reconciliation, epidemic_sql.ROLLUP_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck, root, name, job, sql):
    assert_same_rows(rows_of_spark(job(spark, root)), rows_of_duck(duck, sql))


def test_sorted_outputs(spark, root):
    rows = epidemic.run_continent_peak_deaths(spark, root).collect()
    values = [r.TotalDeathCount for r in rows]
    assert values == sorted(values, key=lambda v: (v is not None, v), reverse=True)
    series = [(r.location, r.date) for r in epidemic.run_country_series(spark, root).collect()]
    assert series == sorted(series)


def test_staged_types(spark, root):
    df = epidemic.run_percent_vaccinated_staged(spark, root)
    types = dict(df.dtypes)
    assert types["Date"] == "timestamp_ntz" and types["Population"] == "decimal(18,0)"
    assert types["PercVaccPerPop"] == "decimal(38,16)"


def _deaths(spark, rows):
    # made-up daily rows for the test
    schema = "iso_code string, continent string, location string, date date, population bigint, total_cases double, " \
             "new_cases double, total_deaths string, new_deaths string, updated_at timestamp_ntz"
    return spark.createDataFrame(rows, schema)


def test_upsert_keeps_latest_and_is_idempotent(spark, scratch):
    import datetime as dt

    d1, t1, t2 = dt.date(2021, 1, 1), dt.datetime(2021, 1, 2), dt.datetime(2021, 1, 5)
    first = _deaths(spark, [("X", "Asia", "X", d1, 10, 5.0, 1.0, "1", "1", t2)])
    late_old = _deaths(spark, [("X", "Asia", "X", d1, 10, 9.0, 9.0, "9", "9", t1)])
    epidemic.upsert_latest(first, "curated_series", scratch)
    out = epidemic.upsert_latest(late_old, "curated_series", scratch).collect()
    assert len(out) == 1 and out[0].total_cases == 5.0
    again = epidemic.upsert_latest(first, "curated_series", scratch).collect()
    assert [tuple(r) for r in again] == [tuple(r) for r in out]


def test_text_counts_quarantine(spark, scratch):
    import datetime as dt

    rows = [("X", None, "X", dt.date(2021, 1, d), 1, 1.0, 1.0, td, nd, dt.datetime(2021, 1, 2))
            for d, (td, nd) in enumerate([("5", " "), ("", None), ("1.5", "2"), ("7", "x"), ("-3", "-1")], start=1)]
    df = _deaths(spark, rows)
    good = epidemic.load_epidemic_series(df).orderBy("date").collect()
    assert [(r.total_deaths, r.new_deaths) for r in good] == [(5, 0), (0, None), (-3, -1)]
    bad = epidemic.invalid_epidemic_rows(df).orderBy("date").collect()
    assert [r.bad_column for r in bad] == ["total_deaths", "new_deaths"]


def test_view_is_lazy(spark, root):
    epidemic.run_vaccination_view(spark, root, name="vacc_view_test")
    assert spark.table("vacc_view_test").count() > 0
    assert any(t.name == "vacc_view_test" and t.isTemporary for t in spark.catalog.listTables())


def test_global_totals_one_row_on_empty(spark):
    empty = _deaths(spark, [])
    rows = epidemic.global_totals(empty).collect()
    assert len(rows) == 1 and rows[0].totalcases is None and rows[0].death_percentage is None


def _location(spark, table, month):
    rows = spark.sql(f"DESCRIBE FORMATTED {shown_table(spark, table)} PARTITION (month = '{month}')").collect()
    return next(r.data_type for r in rows if r.col_name == "Location")


def test_upsert_rewrites_only_touched_months(spark, scratch):
    import datetime as dt

    jan, feb = dt.date(2021, 1, 5), dt.date(2021, 2, 5)
    t1, t2 = dt.datetime(2021, 3, 1), dt.datetime(2021, 3, 2)
    first = _deaths(spark, [("X", "Asia", "X", jan, 10, 5.0, 1.0, "1", "1", t1), ("X", "Asia", "X", feb, 10, 6.0, 1.0, "1", "1", t1)])
    epidemic.upsert_latest(first, "curated_months", scratch)
    before = {m: _location(spark, "curated_months", m) for m in ("2021-01-01", "2021-02-01")}
    later = _deaths(spark, [("X", "Asia", "X", jan, 10, 7.0, 2.0, "2", "1", t2)])
    out = {r.date: r.total_cases for r in epidemic.upsert_latest(later, "curated_months", scratch).collect()}
    assert out == {jan: 7.0, feb: 6.0}
    after = {m: _location(spark, "curated_months", m) for m in ("2021-01-01", "2021-02-01")}
    assert after["2021-02-01"] == before["2021-02-01"] and after["2021-01-01"] != before["2021-01-01"]
