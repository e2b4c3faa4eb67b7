"""Reference SQL (DuckDB dialect) stating what each epidemic query returns."""

# Text count as bigint: blank is 0, NULL stays NULL.
def _num(col: str) -> str:
    return f"(CASE WHEN trim({col}) = '' THEN 0 ELSE CAST(trim({col}) AS BIGINT) END)"


_NON_BLANK = "(continent IS NOT NULL AND rtrim(continent) <> '')"


def _latest(tie_break: list[str]) -> str:
    """One row per (location, date): greatest updated_at, then the greatest tie-break columns, NULL lowest."""
    order = ", ".join(["updated_at DESC"] + [f"{c} DESC NULLS LAST" for c in tie_break])
    return f"""(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location, date ORDER BY {order}) AS rn
              FROM epi_deaths) WHERE rn = 1)"""


_LATEST = _latest(["iso_code", "continent", "population", "total_cases", "new_cases", "total_deaths", "new_deaths"])
_LATEST_CASES = _latest(["new_cases"])
_LATEST_MONTHLY = _latest(["continent", "new_cases", "new_deaths"])

BROWSE_SERIES_SQL = "SELECT * FROM epi_deaths"

COUNTRY_SERIES_SQL = """
SELECT location, date, total_cases, new_cases, total_deaths, population FROM epi_deaths WHERE continent IS NOT NULL
"""

FATALITY_RATE_RAW_SQL = f"""
SELECT location, date, {_num('total_deaths')} AS total_deaths, total_cases,
  CASE WHEN total_cases = 0 THEN NULL ELSE {_num('total_deaths')} / total_cases * 100 END AS DeathPercentage
FROM epi_deaths WHERE location ILIKE '%states%'
"""

FATALITY_RATE_SQL = f"""
SELECT location, date, total_cases, {_num('total_deaths')} AS total_deaths,
  coalesce(CASE WHEN total_cases = 0 THEN NULL ELSE {_num('total_deaths')} / total_cases END, 0) * 100 AS DeathPercentage
FROM epi_deaths WHERE location ILIKE '%states%' AND continent IS NOT NULL
"""

INFECTION_RATE_SQL = """
SELECT location, total_cases, population,
  coalesce(CASE WHEN population = 0 THEN NULL ELSE total_cases / population END, 0) * 100 AS PercentCasesPerPop
FROM epi_deaths WHERE location ILIKE '%states%'
"""

PEAK_INFECTION_SQL = """
SELECT location, population, max(total_cases) AS HighestInfectedCount,
  max(coalesce(CASE WHEN population = 0 THEN NULL ELSE total_cases / population END, 0)) * 100 AS PercPopInfected
FROM epi_deaths GROUP BY location, population
"""

CONTINENT_PEAK_DEATHS_SQL = f"""
SELECT continent, max({_num('total_deaths')}) AS TotalDeathCount FROM epi_deaths WHERE {_NON_BLANK} GROUP BY continent
"""

ROLLUP_DEATH_TOTALS_SQL = f"""
SELECT location, CAST(sum({_num('new_deaths')}) AS BIGINT) AS TotalDeathCount FROM epi_deaths
WHERE continent IS NULL AND lower(rtrim(location)) NOT IN ('world', 'european union', 'international')
GROUP BY location
"""

GLOBAL_TOTALS_SQL = f"""
SELECT totalcases, total_deaths,
  total_deaths / (CASE WHEN totalcases IS NULL OR totalcases = 0 THEN 1 ELSE totalcases END) * 100 AS death_percentage
FROM (SELECT sum(new_cases) AS totalcases, CAST(sum({_num('new_deaths')}) AS BIGINT) AS total_deaths
      FROM epi_deaths WHERE {_NON_BLANK})
"""

_JOINED = """(SELECT d.continent, d.location, d.date, d.population, v.new_vaccinations
   FROM epi_deaths d JOIN epi_vaccinations v ON d.location = v.location AND d.date = v.date
   WHERE {cond})"""


def _rolling(cond: str) -> str:
    return f"""(SELECT *, CAST(sum(new_vaccinations) OVER (PARTITION BY location ORDER BY date) AS BIGINT) AS RollingPeopleVaccinated
  FROM {_JOINED.format(cond=cond)})"""


ROLLING_VACCINATIONS_SQL = f"""
SELECT continent, location, date, population, new_vaccinations, RollingPeopleVaccinated
FROM {_rolling("d.continent IS NOT NULL AND rtrim(d.continent) <> '' AND lower(rtrim(d.location)) = 'albania'")}
"""

VACCINATION_VIEW_SQL = f"""
SELECT continent, location, date, population, new_vaccinations, RollingPeopleVaccinated
FROM {_rolling("d.continent IS NOT NULL")}
"""

PERCENT_VACCINATED_SQL = f"""
SELECT continent AS Continent, location AS Location, date AS Date, population AS Population,
  new_vaccinations AS New_Vaccinations, RollingPeopleVaccinated,
  RollingPeopleVaccinated / population * 100 AS PercVaccPerPop
FROM {_rolling("d.continent IS NOT NULL")} WHERE population IS NOT NULL AND population <> 0
"""

PERCENT_VACCINATED_STAGED_SQL = f"""
SELECT continent AS Continent, location AS Location, CAST(date AS TIMESTAMP) AS Date,
  CAST(population AS DECIMAL(18,0)) AS Population, CAST(new_vaccinations AS DECIMAL(18,0)) AS New_vaccinations,
  CAST(RollingPeopleVaccinated AS DECIMAL(18,0)) AS RollingPeopleVaccinated,
  round(RollingPeopleVaccinated * 100.0 / population, 10) AS PercVaccPerPop
FROM {_rolling("d.continent IS NOT NULL")} WHERE population IS NOT NULL AND population <> 0
"""

LATEST_EPIDEMIC_REVISIONS_SQL = f"""
SELECT iso_code, continent, location, date, population, total_cases, new_cases, total_deaths, new_deaths, updated_at
FROM {_LATEST}
"""

LOAD_EPIDEMIC_SERIES_SQL = f"""
SELECT iso_code, continent, location, date, population, total_cases, new_cases,
  {_num('total_deaths')} AS total_deaths, {_num('new_deaths')} AS new_deaths, updated_at
FROM epi_deaths
WHERE (total_deaths IS NULL OR regexp_full_match(trim(total_deaths), '-?[0-9]*'))
  AND (new_deaths IS NULL OR regexp_full_match(trim(new_deaths), '-?[0-9]*'))
"""

VACCINATION_RATE_7D_SQL = """
WITH daily AS (SELECT location, date, max(new_vaccinations) AS v FROM epi_vaccinations GROUP BY location, date)
SELECT a.location, a.date, avg(b.v) AS new_vaccinations_7d
FROM daily a JOIN daily b ON a.location = b.location AND b.date BETWEEN a.date - 6 AND a.date
GROUP BY a.location, a.date
"""

WEEKLY_CASES_SQL = f"""
SELECT location, date,
  sum(new_cases) OVER (PARTITION BY location ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS new_cases_7d
FROM {_LATEST_CASES}
"""

VACCINATION_PROGRESS_LATEST_SQL = """
WITH last AS (SELECT location, max(date) AS last_date FROM epi_vaccinations
              WHERE people_fully_vaccinated IS NOT NULL GROUP BY location),
     val AS (SELECT v.location, l.last_date, max(v.people_fully_vaccinated) AS people_fully_vaccinated
             FROM epi_vaccinations v JOIN last l ON v.location = l.location AND v.date = l.last_date GROUP BY ALL),
     pop AS (SELECT location, max(population) AS population FROM epi_deaths GROUP BY location)
SELECT val.location, last_date, people_fully_vaccinated, pop.population,
  CASE WHEN pop.population = 0 THEN NULL ELSE people_fully_vaccinated / pop.population * 100 END AS share_fully
FROM val LEFT JOIN pop ON pop.location = val.location
"""

MONTHLY_CONTINENT_SUMMARY_SQL = f"""
SELECT continent, CAST(date_trunc('month', date) AS DATE) AS month, sum(new_cases) AS new_cases,
  CAST(sum({_num('new_deaths')}) AS BIGINT) AS new_deaths, count(DISTINCT location) AS locations
FROM {_LATEST_MONTHLY} WHERE {_NON_BLANK} GROUP BY ALL
"""

PEAK_WAVE_DATES_SQL = f"""
WITH w AS ({WEEKLY_CASES_SQL}), r AS (
  SELECT *, row_number() OVER (PARTITION BY location ORDER BY new_cases_7d DESC, date) AS rk
  FROM w WHERE new_cases_7d IS NOT NULL)
SELECT location, date AS peak_date, new_cases_7d AS peak_7d FROM r WHERE rk = 1
"""

ROLLUP_RECONCILIATION_SQL = """
WITH newest AS (SELECT location, date, max(updated_at) AS updated_at FROM epi_deaths GROUP BY ALL),
     days AS (SELECT location, date, max(TRY_CAST(new_deaths AS BIGINT)) AS deaths, max(continent) AS continent
              FROM epi_deaths JOIN newest USING (location, date, updated_at) GROUP BY ALL),
     countries AS (SELECT * FROM days WHERE trim(continent) <> '')
SELECT r.location, r.date, r.deaths AS reported, CAST(sum(c.deaths) AS BIGINT) AS summed, count(c.deaths) AS countries,
  CAST(r.deaths - sum(c.deaths) AS BIGINT) AS gap
FROM days r LEFT JOIN countries c ON c.date = r.date AND (r.location = 'World' OR r.location = c.continent)
WHERE coalesce(trim(r.continent), '') = '' AND (r.location = 'World' OR r.location IN (SELECT continent FROM countries))
GROUP BY r.location, r.date, r.deaths
"""
