import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from civicspark.plans import forecast, sale_price
from civicspark.plans.epidemic import latest_revisions
from civicspark.sources.tables import read_table


def _held_out(sales):
    train, test = sales.randomSplit([0.8, 0.2], seed=11)
    train, test = train.cache(), test.cache()
    scored = sale_price.score_sales(sale_price.fit_price_model(train), test)
    rmse = math.sqrt(scored.agg(F.avg(F.col("log_error") ** 2)).first()[0])
    mean = sale_price.sale_features(train).agg(F.avg("label")).first()[0]
    base = math.sqrt(sale_price.sale_features(test).agg(F.avg((F.col("label") - mean) ** 2)).first()[0])
    return rmse, base


@pytest.mark.parametrize("towns", [5, 5000])
def test_sale_price_model_learns_a_planted_relationship(spark, root, towns):
    import random

    rng = random.Random(5)
    sales = read_table(spark, root, "housing_records").limit(0)
    rows = []
    for i in range(6000):
        # made-up sales for the test: price grows with total value and differs by land use
        use = rng.choice(["SINGLE FAMILY", "CONDO", "DUPLEX"])
        value = rng.uniform(50_000, 500_000)
        price = value * {"SINGLE FAMILY": 1.2, "CONDO": 0.8, "DUPLEX": 1.0}[use] * math.exp(rng.gauss(0, 0.05))
        rows.append((i, f"P{i}", use, f"{i} MAIN ST, TOWN{i % towns}", dt.datetime(2014, 1 + i % 12, 1), int(price), "R",
                     None, None, None, None if i % 7 == 0 else 0.5, None, None, None, int(value), 1990, 3, 2, None))
    made = spark.createDataFrame(rows, sales.schema)
    rmse, base = _held_out(made)
    assert rmse < 0.5 * base


def test_sale_price_model_does_not_overfit_real_sales(spark, root):
    sales = read_table(spark, root, "housing_records")
    rmse, base = _held_out(sales)
    assert rmse <= 1.02 * base
    assert sale_price.run_sale_price_model(spark, root).count() == sales.count()


def test_case_forecast_held_out_accuracy(spark, root):
    deaths = read_table(spark, root, "epi_deaths")
    cutoff = dt.date(2022, 12, 17)
    fc = forecast.case_forecast(deaths, as_of=cutoff)
    assert fc.filter(F.col("forecast_new_cases") < 0).count() == 0
    rows = fc.collect()
    assert all(1 <= r.horizon <= 14 for r in rows)
    actual = latest_revisions(deaths).filter(F.col("date") > F.lit(cutoff)).select(
        "location", F.col("date").alias("forecast_date"), F.coalesce("new_cases", F.lit(0.0)).alias("actual"))
    joined = fc.join(actual, ["location", "forecast_date"])
    model_err, zero_err = joined.agg(F.avg(F.abs(F.col("forecast_new_cases") - F.col("actual"))),
                                     F.avg(F.abs(F.col("actual")))).first()
    assert joined.count() > 0 and model_err < zero_err
    full = forecast.run_case_forecast(spark, root)
    per_location = full.groupBy("location").count().collect()
    assert all(r["count"] == 14 for r in per_location)
