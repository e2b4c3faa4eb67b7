"""Reference SQL (DuckDB dialect) stating what each coverage query returns.

Written independently of the Spark plans: served flags as ``EXISTS`` tests, best speeds as a join
back to the rows holding the maximum download, provider counts over distinct (location, provider)
pairs. Tests run these over the same tables and compare results.
"""

_TIERS = [("25x3", 25, 3), ("100x20", 100, 20), ("100x100", 100, 100), ("1Gx1G", 1000, 1000)]
_CLASSES = [("", ""), ("Wireline", " AND o.tech IN ('Fiber', 'DSL', 'Cable')"), ("Wireless", " AND o.tech = 'Fixed Wireless'")]


def _flag(tier: str, down: int, up: int, cls: str, tech_test: str) -> str:
    speed = "" if tier == "25x3" else f" AND o.mxadactdwn >= {down} AND o.mxadactup >= {up}"
    return (f"CASE WHEN EXISTS (SELECT 1 FROM bsl_offers o WHERE o.bsl_id = l.bsl_id{tech_test}{speed}) "
            f"THEN 'Yes' END AS Served{cls}{tier}")


_FLAGS = ",\n  ".join(_flag(t, d, u, c, x) for t, d, u in _TIERS for c, x in _CLASSES)


def _best(cls: str, techs: str) -> str:
    return f"""best_{cls} AS (
  SELECT m.bsl_id, m.d, max(o.mxadactup) AS u
  FROM (SELECT bsl_id, max(mxadactdwn) AS d FROM bsl_offers WHERE tech IN ({techs}) GROUP BY bsl_id) m
  JOIN bsl_offers o ON o.bsl_id = m.bsl_id AND o.mxadactdwn = m.d AND o.tech IN ({techs})
  GROUP BY m.bsl_id, m.d)"""


def _count(tier: str, down: int, up: int) -> str:
    return f"""n_{tier} AS (
  SELECT bsl_id, count(*) AS n FROM (
    SELECT DISTINCT bsl_id, provider FROM bsl_offers WHERE mxadactdwn >= {down} AND mxadactup >= {up})
  GROUP BY bsl_id)"""


_CTES = ",\n".join([_best("Wireline", "'Fiber', 'DSL', 'Cable'"), _best("Wireless", "'Fixed Wireless'")]
                   + [_count(t, d, u) for t, d, u in _TIERS])
_JOINS = "\n".join(["LEFT JOIN best_Wireline bw ON bw.bsl_id = l.bsl_id", "LEFT JOIN best_Wireless bs ON bs.bsl_id = l.bsl_id"]
                   + [f"LEFT JOIN n_{t} ON n_{t}.bsl_id = l.bsl_id" for t, _, _ in _TIERS])
_COUNTS = ", ".join(f"CAST(n_{t}.n AS BIGINT) AS NumProviders{t}" for t, _, _ in _TIERS)

COVERAGE_REPORT_SQL = f"""
WITH {_CTES}
SELECT l.*,
  {_FLAGS},
  bw.d AS MaxDownWireline, bw.u AS MaxUpWireline, bs.d AS MaxDownWireless, bs.u AS MaxUpWireless,
  {_COUNTS}
FROM bsl_locations l
{_JOINS}
"""

SERVED_FLAGS_SQL = f"""
SELECT l.bsl_id,
  {_FLAGS}
FROM bsl_locations l
"""

MAX_SPEEDS_SQL = f"""
WITH {_best("Wireline", "'Fiber', 'DSL', 'Cable'")}, {_best("Wireless", "'Fixed Wireless'")}
SELECT l.bsl_id, bw.d AS MaxDownWireline, bw.u AS MaxUpWireline, bs.d AS MaxDownWireless, bs.u AS MaxUpWireless
FROM bsl_locations l
LEFT JOIN best_Wireline bw ON bw.bsl_id = l.bsl_id
LEFT JOIN best_Wireless bs ON bs.bsl_id = l.bsl_id
"""

PROVIDER_COUNTS_SQL = f"""
WITH {", ".join(_count(t, d, u) for t, d, u in _TIERS)}
SELECT l.bsl_id, {_COUNTS}
FROM bsl_locations l
{chr(10).join(f"LEFT JOIN n_{t} ON n_{t}.bsl_id = l.bsl_id" for t, _, _ in _TIERS)}
"""

UNSERVED_LOCATIONS_SQL = """
SELECT l.bsl_id, l.county_geoid, l.block_geoid,
  (SELECT count(*) FROM bsl_offers o WHERE o.bsl_id = l.bsl_id) AS offer_count,
  (SELECT max(o.mxadactdwn) FROM bsl_offers o WHERE o.bsl_id = l.bsl_id) AS best_down
FROM bsl_locations l
WHERE NOT EXISTS (SELECT 1 FROM bsl_offers o WHERE o.bsl_id = l.bsl_id AND o.mxadactdwn >= 25 AND o.mxadactup >= 3)
"""

COVERAGE_BY_COUNTY_SQL = """
WITH s AS (
  SELECT l.county_geoid,
    EXISTS (SELECT 1 FROM bsl_offers o WHERE o.bsl_id = l.bsl_id AND o.mxadactdwn >= 25 AND o.mxadactup >= 3) AS a,
    EXISTS (SELECT 1 FROM bsl_offers o WHERE o.bsl_id = l.bsl_id AND o.mxadactdwn >= 100 AND o.mxadactup >= 20) AS b,
    EXISTS (SELECT 1 FROM bsl_offers o WHERE o.bsl_id = l.bsl_id AND o.mxadactdwn >= 100 AND o.mxadactup >= 100) AS c,
    EXISTS (SELECT 1 FROM bsl_offers o WHERE o.bsl_id = l.bsl_id AND o.mxadactdwn >= 1000 AND o.mxadactup >= 1000) AS d
  FROM bsl_locations l)
SELECT county_geoid, count(*) AS locations,
  CAST(count(*) FILTER (WHERE a) AS BIGINT) AS served_25x3,
  CAST(count(*) FILTER (WHERE b) AS BIGINT) AS served_100x20,
  CAST(count(*) FILTER (WHERE c) AS BIGINT) AS served_100x100,
  CAST(count(*) FILTER (WHERE d) AS BIGINT) AS served_1gx1g,
  count(*) FILTER (WHERE b) / count(*) AS share_100x20
FROM s GROUP BY county_geoid
"""

PROVIDER_REACH_SQL = """
WITH k AS (SELECT DISTINCT o.provider, o.tech, o.bsl_id,
                  (o.mxadactdwn >= 100 AND o.mxadactup >= 20) AS fast
           FROM bsl_offers o WHERE o.bsl_id IN (SELECT bsl_id FROM bsl_locations))
SELECT provider, tech, count(DISTINCT bsl_id) AS locations_any,
       count(DISTINCT bsl_id) FILTER (WHERE fast) AS locations_100x20
FROM k GROUP BY provider, tech
"""

COMPETITION_DISTRIBUTION_SQL = """
WITH n AS (
  SELECT l.bsl_id, (SELECT count(*) FROM (SELECT DISTINCT o.provider FROM bsl_offers o
                    WHERE o.bsl_id = l.bsl_id AND o.mxadactdwn >= 100 AND o.mxadactup >= 20)) AS providers
  FROM bsl_locations l)
SELECT CAST(providers AS BIGINT) AS providers, count(*) AS locations FROM n GROUP BY providers
"""

BEST_OFFER_PER_LOCATION_SQL = """
WITH m AS (SELECT bsl_id, max(mxadactdwn) AS d FROM bsl_offers GROUP BY bsl_id HAVING max(mxadactdwn) IS NOT NULL)
SELECT m.bsl_id, m.d AS best_down,
  (SELECT max(o.mxadactup) FROM bsl_offers o WHERE o.bsl_id = m.bsl_id AND o.mxadactdwn = m.d) AS best_up,
  (SELECT count(DISTINCT o.tech) FROM bsl_offers o WHERE o.bsl_id = m.bsl_id) AS techs,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM bsl_offers o WHERE o.bsl_id = m.bsl_id)) AS offers
FROM m
"""

DEDUPE_OFFERS_SQL = "SELECT DISTINCT * FROM bsl_offers"

VALIDATE_OFFERS_SQL = """
SELECT o.*,
  CASE WHEN o.bsl_id NOT IN (SELECT bsl_id FROM bsl_locations) THEN 'unknown_location'
       WHEN o.mxadactdwn IS NULL OR o.mxadactup IS NULL THEN 'missing_speed'
       WHEN o.mxadactdwn < 0 OR o.mxadactup < 0 THEN 'negative_speed'
       WHEN o.provider IS NULL THEN 'missing_provider' END AS problem
FROM bsl_offers o
"""

_BROADBAND = "10, 11, 12, 20, 30, 40, 41, 42, 43, 50, 70"

FILING_COVERAGE_BY_LOCATION_SQL = f"""
SELECT l.bsl_id, l.block_geoid,
  (SELECT count(DISTINCT f.DBAName) FROM block_filings f WHERE f.GEOID10 = l.block_geoid
     AND f.TechCode IN ({_BROADBAND}) AND f.MaxAdDown >= 25 AND f.MaxAdUp >= 3) AS filers_25x3,
  (SELECT max(f.MaxAdDown) FROM block_filings f WHERE f.GEOID10 = l.block_geoid AND f.TechCode IN ({_BROADBAND})) AS best_filed_down
FROM bsl_locations l
"""

COUNTY_SERVED_GAP_SQL = """
SELECT county_geoid, count(*) AS locations, count(*) FILTER (WHERE filed AND NOT offered) AS gap_locations,
       count(*) FILTER (WHERE filed AND NOT offered) / count(*)::DOUBLE AS gap_share
FROM (SELECT county_geoid,
             EXISTS (SELECT 1 FROM block_filings f WHERE f.GEOID10 = l.block_geoid AND f.MaxAdDown >= 25 AND f.MaxAdUp >= 3
                     AND f.TechCode IN (10, 11, 12, 20, 30, 40, 41, 42, 43, 50, 70)) AS filed,
             EXISTS (SELECT 1 FROM bsl_offers o WHERE o.bsl_id = l.bsl_id AND o.mxadactdwn >= 25 AND o.mxadactup >= 3) AS offered
      FROM bsl_locations l)
GROUP BY county_geoid
"""

FILING_OFFER_MISMATCH_SQL = f"""
WITH t AS (
  SELECT l.bsl_id, l.block_geoid,
    EXISTS (SELECT 1 FROM block_filings f WHERE f.GEOID10 = l.block_geoid AND f.TechCode IN ({_BROADBAND})
            AND f.MaxAdDown >= 25 AND f.MaxAdUp >= 3) AS filed,
    EXISTS (SELECT 1 FROM bsl_offers o WHERE o.bsl_id = l.bsl_id AND o.mxadactdwn >= 25 AND o.mxadactup >= 3) AS offered
  FROM bsl_locations l)
SELECT * FROM t WHERE filed <> offered
"""
