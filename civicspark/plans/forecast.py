"""Fourteen-day forecasts of daily new cases per location.

The model is a damped-trend level with day-of-week factors, fitted per location from grouped
aggregates over the latest revision of each day:

* level: mean daily cases over the last 7 days before the forecast origin;
* trend: (last 7-day mean - previous 7-day mean) / 7 per day, damped by ``damping`` each day;
* weekday factor: mean cases on that weekday over the last 8 weeks / mean over all those days.

Every statistic is a conditional sum per location, so fitting is one grouped aggregate; the
forecast rows come from exploding a 14-step horizon per location. Forecasts are never negative.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicspark.plans.epidemic import latest_revisions
from civicspark.sources.tables import read_table


def case_forecast(deaths: DataFrame, horizon: int = 14, as_of: dt.date | None = None, damping: float = 0.9) -> DataFrame:
    """Per location and step 1..``horizon`` after its last reported date (or ``as_of``): the
    forecast of daily new cases."""
    series = latest_revisions(deaths.select("location", "date", "updated_at", "new_cases")).select("location", "date", "new_cases")
    if as_of is not None:
        series = series.filter(F.col("date") <= F.lit(as_of))
    last = F.max("date").over(Window.partitionBy("location"))
    s = series.withColumn("_age", F.datediff(last, F.col("date"))).withColumn("_origin", last)
    v = F.coalesce(F.col("new_cases"), F.lit(0.0))
    recent = F.col("_age") < 7
    previous = (F.col("_age") >= 7) & (F.col("_age") < 14)
    season = F.col("_age") < 56
    dow = F.dayofweek("date")
    fit = s.groupBy("location").agg(
        F.max("_origin").alias("origin"),
        F.avg(F.when(recent, v)).alias("level"),
        F.avg(F.when(previous, v)).alias("_prev"),
        F.avg(F.when(season, v)).alias("_season_mean"),
        *[F.avg(F.when(season & (dow == d), v)).alias(f"_dow{d}") for d in range(1, 8)],
    )
    fit = fit.withColumn("trend", F.coalesce((F.col("level") - F.col("_prev")) / 7, F.lit(0.0)))
    steps = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    target = F.date_add("origin", F.col("horizon"))
    factor = F.coalesce(F.element_at(F.array(*[F.col(f"_dow{d}") for d in range(1, 8)]), F.dayofweek(target))
                        / F.nullif(F.col("_season_mean"), F.lit(0.0)), F.lit(1.0))
    damped = F.lit(damping) * (F.lit(1.0) - F.pow(F.lit(damping), F.col("horizon"))) / F.lit(1.0 - damping)
    value = F.greatest((F.coalesce(F.col("level"), F.lit(0.0)) + F.col("trend") * damped) * factor, F.lit(0.0))
    return steps.select("location", F.col("origin").alias("last_date"), target.alias("forecast_date"),
                        F.col("horizon").cast("int").alias("horizon"), value.alias("forecast_new_cases"))


def run_case_forecast(spark: SparkSession, root: str) -> DataFrame:
    return case_forecast(read_table(spark, root, "epi_deaths"))
