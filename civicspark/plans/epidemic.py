"""Daily epidemic series: rates, rankings, running vaccination totals and curated revisions.

Inputs are ``epi_deaths`` (daily counts per location; death counts arrive as text; roll-up rows
such as ``World`` have no continent) and ``epi_vaccinations``. Three continent tests are kept
distinct on purpose: *not NULL* (a blank continent passes), *non-blank* (NULL, '' and ' ' fail)
and *NULL* (roll-ups only). Name tests on literals ignore case and trailing spaces; join and
grouping keys compare exactly.

Raw-row queries use rows as stored, so repeated and revised rows count separately. Queries on the
*latest revision* first keep one row per (location, date): the one with the greatest
``updated_at``, picked by a grouped aggregate.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicspark.functions.text import (
    loose_equals, non_blank, percent, percent_unit_divisor, safe_percent, text_count, valid_text_count,
)
from civicspark.operators.relational import latest_per_key, running_sum
from civicspark.sources.sinks import (
    create_staging_table, insert_by_position, replace_partitions, replace_table, warehouse_root, write_quarantine,
)
from civicspark.sources.tables import read_table

# Roll-up locations left out of the per-roll-up death totals.
EXCLUDED_ROLLUPS = ["World", "European Union", "International"]
SERIES_KEYS = ["location", "date"]


def _states(df: DataFrame, pattern: str = "%states%") -> DataFrame:
    return df.filter(F.col("location").ilike(pattern))


def browse_series(deaths: DataFrame) -> DataFrame:
    """Every row, sorted by location then date."""
    return deaths.orderBy("location", "date")


def country_series(deaths: DataFrame) -> DataFrame:
    """Rows that have a continent (blank counts as present), by location and date."""
    return deaths.filter(F.col("continent").isNotNull()) \
        .select("location", "date", "total_cases", "new_cases", "total_deaths", "population") \
        .orderBy("location", "date")


def fatality_rate_raw(deaths: DataFrame, pattern: str = "%states%") -> DataFrame:
    """Deaths per case in percent for matching locations, NULL where undefined; no continent test."""
    d = _states(deaths, pattern).withColumn("total_deaths", text_count("total_deaths"))
    return d.select("location", "date", "total_deaths", "total_cases",
                    percent("total_deaths", "total_cases").alias("DeathPercentage")).orderBy("location", "date")


def fatality_rate(deaths: DataFrame, pattern: str = "%states%") -> DataFrame:
    """Deaths per case in percent for matching locations with a continent, 0 where undefined."""
    d = _states(deaths, pattern).filter(F.col("continent").isNotNull()).withColumn("total_deaths", text_count("total_deaths"))
    return d.select("location", "date", "total_cases", "total_deaths",
                    safe_percent("total_deaths", "total_cases").alias("DeathPercentage")).orderBy("location", "date")


def infection_rate(deaths: DataFrame, pattern: str = "%states%") -> DataFrame:
    """Cases per population in percent for matching locations, 0 where undefined."""
    return _states(deaths, pattern).select(
        "location", "total_cases", "population", safe_percent("total_cases", "population").alias("PercentCasesPerPop")
    ).orderBy(F.col("location"), F.col("total_cases").asc_nulls_first())


def peak_infection(deaths: DataFrame) -> DataFrame:
    """Per (location, population): highest case count and highest share infected, highest share first."""
    return deaths.groupBy("location", "population").agg(
        F.max("total_cases").alias("HighestInfectedCount"),
        F.max(safe_percent("total_cases", "population")).alias("PercPopInfected"),
    ).orderBy(F.col("PercPopInfected").desc())


def continent_peak_deaths(deaths: DataFrame) -> DataFrame:
    """Per non-blank continent: the largest single location's cumulative deaths, largest first."""
    return deaths.filter(non_blank("continent")).groupBy("continent") \
        .agg(F.max(text_count("total_deaths")).alias("TotalDeathCount")) \
        .orderBy(F.col("TotalDeathCount").desc())


def rollup_death_totals(deaths: DataFrame, excluded: list[str] = EXCLUDED_ROLLUPS) -> DataFrame:
    """Per roll-up location (NULL continent, not excluded): summed daily deaths, largest first."""
    lowered = [e.lower().rstrip(" ") for e in excluded]
    rows = deaths.filter(F.col("continent").isNull() & ~F.lower(F.rtrim("location")).isin(*lowered))
    return rows.groupBy("location").agg(F.sum(text_count("new_deaths")).cast("bigint").alias("TotalDeathCount")) \
        .orderBy(F.col("TotalDeathCount").desc())


def global_totals(deaths: DataFrame) -> DataFrame:
    """One row: summed daily cases and deaths over non-blank continents and deaths per case in percent."""
    sums = deaths.filter(non_blank("continent")).agg(
        F.sum("new_cases").alias("totalcases"),
        F.sum(text_count("new_deaths")).cast("bigint").alias("total_deaths"),
    )
    return sums.withColumn("death_percentage", percent_unit_divisor("total_deaths", "totalcases"))


def _joined_vaccinations(deaths: DataFrame, vaccinations: DataFrame, keep: Column | None = None,
                         vaccination_filter: Column | None = None) -> DataFrame:
    """Inner join of daily deaths and vaccination rows on location and date, with the running
    total of new vaccinations per location by date (rows of one date share their total)."""
    d = deaths.select("continent", "location", "date", "population")
    if keep is not None:
        d = d.filter(keep)
    v = vaccinations.select("location", "date", "new_vaccinations")
    if vaccination_filter is not None:
        v = v.filter(vaccination_filter)
    joined = d.join(v, SERIES_KEYS, "inner")
    return joined.withColumn("RollingPeopleVaccinated", running_sum("new_vaccinations", ["location"], "date"))


def rolling_vaccinations(deaths: DataFrame, vaccinations: DataFrame, location: str = "Albania") -> DataFrame:
    """Running vaccination total by date for one location with a non-blank continent."""
    named = loose_equals("location", location)
    out = _joined_vaccinations(deaths, vaccinations, keep=non_blank("continent") & named, vaccination_filter=named)
    return out.select("continent", "location", "date", "population", "new_vaccinations", "RollingPeopleVaccinated") \
        .orderBy("location", "date")


def vaccination_running_totals(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Joined rows with a continent (blank counts) and their running vaccination totals."""
    out = _joined_vaccinations(deaths, vaccinations, keep=F.col("continent").isNotNull())
    return out.select("continent", "location", "date", "population", "new_vaccinations", "RollingPeopleVaccinated")


def percent_vaccinated(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Running totals as a percentage of population; NULL and zero populations are dropped after
    the running total is taken. The share may exceed 100."""
    t = vaccination_running_totals(deaths, vaccinations)
    t = t.filter(F.col("population").isNotNull() & (F.col("population") != 0))
    return t.select(
        F.col("continent").alias("Continent"), F.col("location").alias("Location"), F.col("date").alias("Date"),
        F.col("population").alias("Population"), F.col("new_vaccinations").alias("New_Vaccinations"),
        "RollingPeopleVaccinated", percent("RollingPeopleVaccinated", "population").alias("PercVaccPerPop"))


# Column types of the vaccination staging table.
STAGING_SCHEMA = T.StructType([
    T.StructField("Continent", T.StringType()), T.StructField("Location", T.StringType()),
    T.StructField("Date", T.TimestampNTZType()), T.StructField("Population", T.DecimalType(18, 0)),
    T.StructField("New_vaccinations", T.DecimalType(18, 0)), T.StructField("RollingPeopleVaccinated", T.DecimalType(18, 0)),
])


def percent_from_staged(staged: DataFrame) -> DataFrame:
    """The decimal vaccination percentage over staged rows with a non-zero population."""
    kept = staged.filter(F.col("Population").isNotNull() & (F.col("Population") != 0))
    hundred = F.lit(100).cast("decimal(3,0)")
    share = (F.col("RollingPeopleVaccinated") * hundred / F.col("Population")).cast("decimal(38,16)")
    return kept.withColumn("PercVaccPerPop", share)


def percent_vaccinated_staged(spark: SparkSession, deaths: DataFrame, vaccinations: DataFrame,
                              table: str = "PercentPopulationVaccinatedStaging", table_root: str | None = None) -> DataFrame:
    """Stage the joined running totals in a freshly created typed table (dates become midnight
    timestamps, numbers decimal(18,0)), then compute the percentage from that stored snapshot."""
    create_staging_table(spark, table, STAGING_SCHEMA, table_root or warehouse_root(spark))
    insert_by_position(vaccination_running_totals(deaths, vaccinations), table)
    return percent_from_staged(spark.table(table))


def vaccination_view(deaths: DataFrame, vaccinations: DataFrame, name: str = "PercentPopulationVaccinated") -> DataFrame:
    """Publish the joined running totals as a temporary view, evaluated afresh on every read."""
    vaccination_running_totals(deaths, vaccinations).createOrReplaceTempView(name)
    return deaths.sparkSession.table(name)


COUNTRY_STATUS = """
WITH days AS (
  SELECT location, date, max(named_struct('at', updated_at, 'v', population)).v AS population, max(named_struct('at', updated_at, 'v', total_cases)).v AS total_cases,
    max(named_struct('at', updated_at, 'v', IF(trim(total_deaths) RLIKE '^-?[0-9]+$', try_cast(trim(total_deaths) AS BIGINT), NULL))).v AS total_deaths,
    max(named_struct('at', updated_at, 'v', coalesce(rtrim(continent) <> '', false))).v AS in_country
  FROM {deaths} GROUP BY location, date),
countries AS (
  SELECT location, max(date) AS date, max(population) AS population, max_by(total_cases, date) FILTER (WHERE total_cases IS NOT NULL) AS total_cases,
    max_by(total_deaths, date) FILTER (WHERE total_deaths IS NOT NULL) AS total_deaths
  FROM days GROUP BY location HAVING max(in_country)),
vaccinated AS (
  SELECT v.location, max(named_struct('date', v.date, 'v', v.people_fully_vaccinated)).v AS people_fully_vaccinated
  FROM {vaccinations} v JOIN countries c ON v.location = c.location AND v.date <= c.date WHERE v.people_fully_vaccinated IS NOT NULL GROUP BY v.location)
SELECT location, date, population, total_cases, total_deaths, people_fully_vaccinated,
  try_divide(CAST(people_fully_vaccinated AS DOUBLE), CAST(population AS DOUBLE)) * 100 AS share_fully,
  coalesce(try_divide(CAST(total_deaths AS DOUBLE), total_cases), 0D) * 100 AS DeathPercentage
FROM countries LEFT JOIN vaccinated USING (location)
"""


def country_status_view(spark: SparkSession, deaths_table: str, vaccinations_table: str, name: str) -> DataFrame:
    """Publish each country's current state as a lasting view over two stored tables.

    The view is part of the catalog, so later sessions find it, and it is worked out anew at every reading, so rows
    added to the tables show without publishing again. A country's values are those of its last day in :func:`daily_country_panel`.
    """
    query = COUNTRY_STATUS.format(deaths=deaths_table, vaccinations=vaccinations_table)
    spark.sql(f"{'ALTER' if spark.catalog.tableExists(name) else 'CREATE'} VIEW {name} AS {query}")
    return spark.table(name)


def latest_revisions(deaths: DataFrame) -> DataFrame:
    """One row per (location, date): the revision with the greatest ``updated_at``."""
    return latest_per_key(deaths, SERIES_KEYS, "updated_at")


def upsert_latest(incoming: DataFrame, table: str, table_root: str | None = None) -> DataFrame:
    """Merge ``incoming`` rows into curated table ``table`` keyed by (location, date).

    A stored row is replaced only by a row with a later ``updated_at``; equal timestamps keep the
    stored row. The curated table is partitioned by month: only the months present in ``incoming``
    are read (partition pruning), merged and written as new versions, each switched in
    atomically, so the cost of an upsert follows the months it touches. A rerun or restart on the
    same input leaves the table unchanged.
    """
    spark = incoming.sparkSession
    cols = incoming.columns
    fresh = incoming.select(*cols, F.lit(0).alias("_stored"))
    if spark.catalog.tableExists(table):
        # a short list of literals, so that the scan skips the other months' folders
        touched = [r.month for r in incoming.select(F.trunc("date", "month").alias("month")).distinct().collect()]
        stored = spark.table(table).filter(F.col("month").isin(touched))
        fresh = fresh.unionByName(stored.select(*cols, F.lit(1).alias("_stored")))
    others = [c for c in cols if c not in SERIES_KEYS and c != "updated_at"]
    packed = F.struct(F.col("updated_at"), F.col("_stored"), *[F.col(c) for c in others])
    merged = fresh.groupBy(*SERIES_KEYS).agg(F.max(packed).alias("_m")) \
        .select(*SERIES_KEYS, "_m.updated_at", *[F.col(f"_m.{c}").alias(c) for c in others]).select(*cols)
    # few files per month, and no month in a single task
    by_month = merged.withColumn("month", F.trunc("date", "month")).repartition("month", F.pmod(F.xxhash64("location"), F.lit(4)))
    replace_partitions(by_month, table, table_root, "month")
    return spark.table(table).select(*cols)


def load_epidemic_series(deaths: DataFrame) -> DataFrame:
    """Rows whose two text death counts are valid integers (or blank, meaning 0), typed as bigint."""
    ok = valid_text_count("total_deaths") & valid_text_count("new_deaths")
    return deaths.filter(ok).withColumns({"total_deaths": text_count("total_deaths"), "new_deaths": text_count("new_deaths")})


def invalid_epidemic_rows(deaths: DataFrame) -> DataFrame:
    """Rows with an invalid text count, with ``bad_column`` naming the first offending column."""
    bad = F.when(~valid_text_count("total_deaths"), F.lit("total_deaths")).when(~valid_text_count("new_deaths"), F.lit("new_deaths"))
    return deaths.withColumn("bad_column", bad).filter(F.col("bad_column").isNotNull())


def _day_number(c: str) -> Column:
    return F.unix_date(F.col(c))


def trailing_sum(value: str, days: int = 7) -> Column:
    """Window: sum of ``value`` over the location's dates from ``days - 1`` days back to this date."""
    w = Window.partitionBy("location").orderBy(_day_number("date")).rangeBetween(-(days - 1), 0)
    return F.sum(value).over(w)


def weekly_cases(deaths: DataFrame) -> DataFrame:
    """Seven-day trailing sum of new cases per location and date, on the latest revisions."""
    latest = latest_revisions(deaths.select("location", "date", "updated_at", "new_cases"))
    return latest.select("location", "date", trailing_sum("new_cases").alias("new_cases_7d"))


def vaccination_rate_7d(vaccinations: DataFrame, days: int = 7) -> DataFrame:
    """Trailing mean of each location's daily vaccinations; repeated days count once, days without a value not at all."""
    daily = vaccinations.groupBy("location", "date").agg(F.max("new_vaccinations").alias("_value"))
    span = Window.partitionBy("location").orderBy(_day_number("date")).rangeBetween(-(days - 1), 0)
    return daily.select("location", "date", F.avg("_value").over(span).alias("new_vaccinations_7d"))


def vaccination_progress_latest(vaccinations: DataFrame, deaths: DataFrame) -> DataFrame:
    """Per location: last date with a fully-vaccinated count, that count, population and share."""
    last = vaccinations.filter(F.col("people_fully_vaccinated").isNotNull()).groupBy("location").agg(
        F.max(F.struct("date", "people_fully_vaccinated")).alias("_last"))
    pop = deaths.groupBy("location").agg(F.max("population").alias("population"))
    out = last.join(pop, "location", "left")
    return out.select("location", F.col("_last.date").alias("last_date"),
                      F.col("_last.people_fully_vaccinated").alias("people_fully_vaccinated"), "population",
                      percent("_last.people_fully_vaccinated", "population").alias("share_fully"))


def daily_country_panel(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """One row per country and calendar day, from its first to its last reported day, without gaps.

    A day's value is the largest one among the day's latest revisions. Daily counts stay NULL on days without one;
    totals keep their last value. Vaccinations reported before a country's first day count towards its totals.
    """
    total = F.trim("total_deaths")
    values = {"population": F.col("population"), "new_cases": F.col("new_cases"), "total_cases": F.col("total_cases"),
              "total_deaths": F.when(total.rlike(r"^-?[0-9]+$"), total.try_cast("bigint")), "_country": non_blank("continent")}
    days = deaths.groupBy("location", "date").agg(*[F.max(F.struct("updated_at", v.alias("v"))).v.alias(c) for c, v in values.items()])
    countries = days.groupBy("location").agg(F.min("date").alias("_first"), F.max("date").alias("_last"),
                                             F.max("population").alias("population"), F.max("_country").alias("_country")).filter("_country")
    calendar = countries.select("location", "population", F.explode(F.sequence("_first", "_last")).alias("date"), F.lit(True).alias("_listed"))
    given = vaccinations.groupBy("location", "date").agg(*[F.max(c).alias(c) for c in ("new_vaccinations", "people_fully_vaccinated")])
    every = calendar.join(days.drop("population", "_country"), SERIES_KEYS, "left").join(given, SERIES_KEYS, "full")
    so_far = Window.partitionBy("location").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kept = {c: F.last(c, ignorenulls=True).over(so_far) for c in ("total_cases", "total_deaths", "people_fully_vaccinated")}
    return every.withColumns(kept).filter("_listed").select(
        "location", "date", "population", "new_cases", "total_cases", "total_deaths", "new_vaccinations", "people_fully_vaccinated",
        percent("people_fully_vaccinated", "population").alias("share_fully"))


def monthly_continent_summary(deaths: DataFrame) -> DataFrame:
    """Per (continent, month) on the latest revisions: new cases, new deaths, reporting locations."""
    latest = latest_revisions(deaths.select("location", "date", "updated_at", "continent", "new_cases", "new_deaths"))
    rows = latest.filter(non_blank("continent"))
    return rows.groupBy("continent", F.trunc("date", "month").alias("month")).agg(
        F.sum("new_cases").alias("new_cases"),
        F.sum(text_count("new_deaths")).cast("bigint").alias("new_deaths"),
        F.count_distinct("location").alias("locations"),
    )


def peak_wave_dates(deaths: DataFrame) -> DataFrame:
    """Per location: the date its seven-day trailing case sum peaks (earliest on ties), and the sum."""
    weekly = weekly_cases(deaths).filter(F.col("new_cases_7d").isNotNull())
    best = weekly.groupBy("location").agg(F.max(F.struct(F.col("new_cases_7d"), (-_day_number("date")).alias("neg_day"))).alias("_p"))
    return best.select("location", F.date_from_unix_date(-F.col("_p.neg_day")).alias("peak_date"),
                       F.col("_p.new_cases_7d").alias("peak_7d"))


def rollup_reconciliation(deaths: DataFrame) -> DataFrame:
    """Per day and roll-up row of a continent or the world: its deaths against the sum over its countries.

    Each day counts by its latest revisions, with the largest value where several tie. Text that is no integer is no value.
    """
    value = text_count(F.nullif(F.trim("new_deaths"), F.lit("")))
    latest = lambda c, name: F.max(F.struct("updated_at", c.alias("v"))).v.alias(name)
    days = deaths.groupBy("location", "date").agg(latest(value, "deaths"), latest(F.col("continent"), "continent"))
    within = F.explode(F.array_distinct(F.array(F.col("continent"), F.lit("World"))))
    sums = days.filter(non_blank("continent")).select(within.alias("location"), "date", "deaths").groupBy("location", "date") \
        .agg(F.sum("deaths").alias("summed"), F.count("deaths").alias("countries"))
    wholes = sums.select("location").distinct().withColumn("_whole", F.lit(True))
    reported = days.filter(~non_blank("continent")).select("location", "date", F.col("deaths").alias("reported"))
    return reported.join(wholes, "location", "left").filter("_whole OR location = 'World'").join(sums, SERIES_KEYS, "left").select(
        *SERIES_KEYS, "reported", "summed", F.coalesce("countries", F.lit(0)).cast("bigint").alias("countries"),
        (F.col("reported") - F.col("summed")).alias("gap"))


# ---- jobs over the raw tables -------------------------------------------------------------

def _deaths(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "epi_deaths")


def _both(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return _deaths(spark, root), read_table(spark, root, "epi_vaccinations")


def run_browse_series(spark: SparkSession, root: str) -> DataFrame:
    return browse_series(_deaths(spark, root))


def run_country_series(spark: SparkSession, root: str) -> DataFrame:
    return country_series(_deaths(spark, root))


def run_fatality_rate_raw(spark: SparkSession, root: str) -> DataFrame:
    return fatality_rate_raw(_deaths(spark, root))


def run_fatality_rate(spark: SparkSession, root: str) -> DataFrame:
    return fatality_rate(_deaths(spark, root))


def run_infection_rate(spark: SparkSession, root: str) -> DataFrame:
    return infection_rate(_deaths(spark, root))


def run_peak_infection(spark: SparkSession, root: str) -> DataFrame:
    return peak_infection(_deaths(spark, root))


def run_continent_peak_deaths(spark: SparkSession, root: str) -> DataFrame:
    return continent_peak_deaths(_deaths(spark, root))


def run_rollup_death_totals(spark: SparkSession, root: str) -> DataFrame:
    return rollup_death_totals(_deaths(spark, root))


def run_global_totals(spark: SparkSession, root: str) -> DataFrame:
    return global_totals(_deaths(spark, root))


def run_rolling_vaccinations(spark: SparkSession, root: str, location: str = "Albania") -> DataFrame:
    return rolling_vaccinations(*_both(spark, root), location=location)


def run_percent_vaccinated(spark: SparkSession, root: str) -> DataFrame:
    return percent_vaccinated(*_both(spark, root))


def run_percent_vaccinated_staged(spark: SparkSession, root: str, table: str = "PercentPopulationVaccinatedStaging",
                                  table_root: str | None = None) -> DataFrame:
    return percent_vaccinated_staged(spark, *_both(spark, root), table=table, table_root=table_root)


def run_vaccination_view(spark: SparkSession, root: str, name: str = "PercentPopulationVaccinated") -> DataFrame:
    return vaccination_view(*_both(spark, root), name=name)


def run_country_status_view(spark: SparkSession, root: str, name: str | None = None, table_root: str | None = None) -> DataFrame:
    """Store both series as tables and publish the view over them, by default under a name of its own per input folder."""
    name = name or f"country_status_{zlib.crc32(root.encode()):08x}"
    deaths, vaccinations = _both(spark, root)
    replace_table(deaths, f"{name}_deaths", table_root)
    replace_table(vaccinations, f"{name}_vaccinations", table_root)
    return country_status_view(spark, f"{name}_deaths", f"{name}_vaccinations", name)


def run_latest_epidemic_revisions(spark: SparkSession, root: str, table: str | None = None,
                                  table_root: str | None = None) -> DataFrame:
    """Upsert the daily rows into a curated table, by default one per input folder, and return it."""
    return upsert_latest(_deaths(spark, root), table or f"epidemic_series_{zlib.crc32(root.encode()):08x}", table_root)


def run_load_epidemic_series(spark: SparkSession, root: str, table: str = "typed_epidemic_series",
                             quarantine_root: str | None = None, table_root: str | None = None) -> DataFrame:
    """Typed daily rows, stored as ``table``; rejected rows go to a quarantine folder."""
    deaths = _deaths(spark, root)
    write_quarantine(invalid_epidemic_rows(deaths), quarantine_root or warehouse_root(spark), "epi_deaths_rejected")
    return replace_table(load_epidemic_series(deaths), table, table_root)


def run_weekly_cases(spark: SparkSession, root: str) -> DataFrame:
    return weekly_cases(_deaths(spark, root))


def run_vaccination_rate_7d(spark: SparkSession, root: str) -> DataFrame:
    return vaccination_rate_7d(read_table(spark, root, "epi_vaccinations"))


def run_vaccination_progress_latest(spark: SparkSession, root: str) -> DataFrame:
    deaths, vaccinations = _both(spark, root)
    return vaccination_progress_latest(vaccinations, deaths)


def run_monthly_continent_summary(spark: SparkSession, root: str) -> DataFrame:
    return monthly_continent_summary(_deaths(spark, root))


def run_daily_country_panel(spark: SparkSession, root: str) -> DataFrame:
    return daily_country_panel(*_both(spark, root))


def run_peak_wave_dates(spark: SparkSession, root: str) -> DataFrame:
    return peak_wave_dates(_deaths(spark, root))


def run_rollup_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return rollup_reconciliation(_deaths(spark, root))
