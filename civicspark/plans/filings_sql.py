"""Reference SQL (DuckDB dialect) stating what the attribute-level filings queries return."""

_TECH = """CASE WHEN TechCode IN (10, 11, 12, 20, 30) THEN 'DSL' WHEN TechCode IN (40, 41, 42, 43) THEN 'Cable'
  WHEN TechCode = 50 THEN 'Fiber' WHEN TechCode = 70 THEN 'Fixed Wireless' END"""
_CLASSIFIED = f"(SELECT *, {_TECH} AS TECH FROM block_filings WHERE TechCode IN (10, 11, 12, 20, 30, 40, 41, 42, 43, 50, 70))"
_CLEAN = "replace(regexp_replace(replace(DBAName, '.', ''), '[^A-Za-z0-9_]', '_', 'g'), '__', '_')"

CLASSIFY_TECH_SQL = f"SELECT * FROM {_CLASSIFIED}"

BLOCKS_PER_TECH_SQL = f"""
SELECT TECH, count(DISTINCT GEOID10) AS blocks FROM {_CLASSIFIED} WHERE TECH IN ('DSL', 'Cable') GROUP BY TECH
"""

_W = """OVER (PARTITION BY TECH, GEOID10, DBAName ORDER BY MaxAdDown DESC NULLS LAST, MaxAdUp DESC NULLS LAST,
        FRN ASC NULLS LAST, ProviderName ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""

BEST_SPEED_PER_BLOCK_SQL = f"""
WITH s AS (SELECT * FROM {_CLASSIFIED} WHERE TECH IN ('DSL', 'Cable')),
picks AS (
  SELECT DISTINCT TECH, GEOID10, DBAName,
    first_value(ProviderName IGNORE NULLS) {_W} AS pn, first_value(FRN IGNORE NULLS) {_W} AS frn,
    first_value(MaxAdDown IGNORE NULLS) {_W} AS d, first_value(MaxAdUp IGNORE NULLS) {_W} AS u
  FROM s WHERE DBAName IS NOT NULL)
SELECT DISTINCT s.GEOID10, p.pn AS ProviderName, p.DBAName, s.FRN, s.MaxAdDown, s.MaxAdUp, s.geometry, s.TECH
FROM s JOIN picks p ON s.TECH = p.TECH AND s.GEOID10 = p.GEOID10 AND s.MaxAdDown IS NOT DISTINCT FROM p.d
  AND s.MaxAdUp IS NOT DISTINCT FROM p.u AND s.FRN IS NOT DISTINCT FROM p.frn
WHERE p.pn IS NOT NULL
"""

DISTINCT_OFFERS_SQL = f"""
SELECT DISTINCT GEOID10, ProviderName, DBAName, FRN, MaxAdDown, MaxAdUp, geometry, TECH
FROM {_CLASSIFIED} WHERE TECH IN ('Fiber', 'Fixed Wireless')
"""

SANITIZE_NAME_SQL = f"SELECT DISTINCT DBAName, {_CLEAN} AS clean_name FROM block_filings WHERE DBAName IS NOT NULL"

BLOCK_COMPETITION_SQL = f"""
SELECT GEOID10, TECH, count(DISTINCT DBAName) AS trade_names, count(DISTINCT FRN) AS filers,
  max(MaxAdDown) AS best_down, count(*) AS filings
FROM {_CLASSIFIED} GROUP BY GEOID10, TECH
"""

FOOTPRINT_CHANGES_SQL = """
WITH dates AS (SELECT DISTINCT FilingDate AS d FROM filing_snapshots ORDER BY d DESC LIMIT 2),
filed AS (
    SELECT DISTINCT FilingDate AS d, DBAName, GEOID10,
           CASE WHEN TechCode IN (10, 11, 12, 20, 30) THEN 'DSL' WHEN TechCode BETWEEN 40 AND 43 THEN 'Cable'
                WHEN TechCode = 50 THEN 'Fiber' WHEN TechCode = 70 THEN 'Fixed Wireless' END AS TECH
    FROM filing_snapshots WHERE DBAName IS NOT NULL),
old AS (SELECT * FROM filed WHERE d = (SELECT min(d) FROM dates) AND (SELECT count(*) FROM dates) = 2),
new AS (SELECT * FROM filed WHERE d = (SELECT max(d) FROM dates) AND (SELECT count(*) FROM dates) = 2)
SELECT coalesce(old.TECH, new.TECH) AS TECH, coalesce(old.DBAName, new.DBAName) AS DBAName, count(old.GEOID10) AS blocks_before,
       count(new.GEOID10) AS blocks_after, count(*) FILTER (WHERE old.GEOID10 IS NULL) AS gained, count(*) FILTER (WHERE new.GEOID10 IS NULL) AS lost
FROM old FULL JOIN new ON old.TECH = new.TECH AND old.DBAName = new.DBAName AND old.GEOID10 = new.GEOID10
WHERE coalesce(old.TECH, new.TECH) IS NOT NULL
GROUP BY ALL
"""

FOOTPRINT_LOCATIONS_SQL = f"""
WITH f AS (SELECT DISTINCT TECH, DBAName, GEOID10 FROM {_CLASSIFIED} WHERE DBAName IS NOT NULL)
SELECT f.TECH, f.DBAName, count(DISTINCT f.GEOID10) AS blocks, count(l.bsl_id) AS locations,
  CAST(coalesce(sum(l.unit_count), 0) AS BIGINT) AS units
FROM f LEFT JOIN bsl_locations l ON l.block_geoid = f.GEOID10
GROUP BY f.TECH, f.DBAName
"""

LAYER_NAME_CLASHES_SQL = f"""
WITH n AS (SELECT DBAName, {_CLEAN} AS clean_name, count(*) AS k FROM block_filings WHERE DBAName IS NOT NULL GROUP BY DBAName)
SELECT clean_name, list_sort(list(DBAName)) AS names, CAST(sum(k) AS BIGINT) AS filings
FROM n GROUP BY clean_name HAVING count(*) >= 2
"""

TRADE_NAMES_PER_FILER_SQL = """
SELECT FRN, list_sort(list(DISTINCT ProviderName) FILTER (WHERE ProviderName IS NOT NULL)) AS provider_names,
  coalesce(list_sort(list(DISTINCT DBAName) FILTER (WHERE DBAName IS NOT NULL)), []) AS trade_names,
  count(*) FILTER (WHERE DBAName IS NULL) AS null_trade_name_rows,
  list_sort(list(DISTINCT TechCode)) AS tech_codes, count(DISTINCT GEOID10) AS blocks
FROM block_filings GROUP BY FRN
"""

FILING_HISTORY_SQL = """
WITH days AS (SELECT FilingDate AS day, row_number() OVER (ORDER BY FilingDate) AS n FROM (SELECT DISTINCT FilingDate FROM filing_snapshots)),
     counted AS (SELECT *, CASE WHEN TechCode IN (10, 11, 12, 20, 30) THEN 'DSL' WHEN TechCode BETWEEN 40 AND 43 THEN 'Cable'
                             WHEN TechCode = 50 THEN 'Fiber' WHEN TechCode = 70 THEN 'Fixed Wireless' END AS TECH
                 FROM filing_snapshots WHERE DBAName IS NOT NULL),
     ranked AS (SELECT *, max(MaxAdDown) OVER (PARTITION BY TECH, DBAName, GEOID10, FilingDate) AS top FROM counted WHERE TECH IS NOT NULL),
     offers AS (SELECT TECH, DBAName, GEOID10, n, top AS best_down, max(MaxAdUp) FILTER (WHERE MaxAdDown = top) AS best_up
                FROM ranked JOIN days ON FilingDate = day GROUP BY ALL),
     runs AS (SELECT *, n - row_number() OVER (PARTITION BY TECH, DBAName, GEOID10, best_down, best_up ORDER BY n) AS run FROM offers),
     periods AS (SELECT TECH, DBAName, GEOID10, best_down, best_up, min(n) AS first, max(n) AS last FROM runs
                 GROUP BY TECH, DBAName, GEOID10, best_down, best_up, run)
SELECT TECH, DBAName, GEOID10, best_down, best_up, a.day AS valid_from, b.day AS valid_to
FROM periods JOIN days a ON a.n = first LEFT JOIN days b ON b.n = last + 1
"""
