"""The lasting view of countries' current state."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from civicspark.plans import epidemic
from civicspark.sources.sinks import replace_table
from civicspark.sources.tables import read_table


def last_days(deaths, vaccinations):
    panel = epidemic.daily_country_panel(deaths, vaccinations)
    last = panel.withColumn("_n", F.row_number().over(Window.partitionBy("location").orderBy(F.desc("date")))).filter("_n = 1")
    share = F.coalesce(F.try_divide(F.col("total_deaths").cast("double"), "total_cases"), F.lit(0.0)) * 100
    return last.select("location", "date", "population", "total_cases", "total_deaths", "people_fully_vaccinated", "share_fully", share)


def ordered(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_a_later_session_sees_rows_added_to_the_stored_tables(spark, root, scratch):
    deaths, vaccinations = read_table(spark, root, "epi_deaths"), read_table(spark, root, "epi_vaccinations")
    early = "date < '2021-06-01'"
    replace_table(deaths.filter(early), "status_deaths", scratch)
    replace_table(vaccinations.filter(early), "status_vaccinations", scratch)
    for _ in range(2):  # publishing twice changes nothing
        view = epidemic.country_status_view(spark, "status_deaths", "status_vaccinations", "status_now")
        assert ordered(view) == ordered(last_days(deaths.filter(early), vaccinations.filter(early)))
    deaths.filter(f"not {early}").write.insertInto("status_deaths")
    vaccinations.filter("date >= '2021-06-01' or new_vaccinations is null").write.insertInto("status_vaccinations")
    later = spark.newSession().table("status_now")
    assert ordered(later) == ordered(last_days(deaths, vaccinations)) and later.count() > 0
