"""A sale-price model: learn price from parcel attributes, land use, location and date.

A Spark ML pipeline hashes land use, tax district and property city into a fixed number of features,
adds numeric assessor fields with missing-value indicators and the sale year and month, and fits a
regularised linear regression on log price step by step, so that neither the number of cities nor
that of sales is bounded. Every sale is then scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.plans.housing import sale_city
from civicspark.sources.tables import read_table

CATEGORIES = ["LandUse", "TaxDistrict", "city"]
NUMBERS = ["Acreage", "LandValue", "BuildingValue", "TotalValue", "YearBuilt", "Bedrooms", "FullBath", "HalfBath"]


def sale_features(sales: DataFrame) -> DataFrame:
    """Model inputs: categories as text (NULL as 'unknown'), numbers with missing flags, date parts."""
    cols = {c: F.coalesce(F.col(c).cast("string"), F.lit("unknown")) for c in ["LandUse", "TaxDistrict"]}
    cols["city"] = F.coalesce(sale_city(), F.lit("unknown"))
    for c in NUMBERS:
        cols[f"{c}_value"] = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        cols[f"{c}_missing"] = F.col(c).isNull().cast("double")
    cols["sale_year"] = F.year("SaleDate").cast("double")
    cols["sale_month"] = F.month("SaleDate").cast("double")
    cols["label"] = F.log1p(F.greatest(F.col("SalePrice").cast("double"), F.lit(0.0)))
    return sales.withColumns(cols)


def price_pipeline(reg_param: float = 0.01) -> Pipeline:
    hasher = FeatureHasher(inputCols=CATEGORIES, outputCol="categories", numFeatures=1 << 14)
    numeric = [f"{c}_{k}" for c in NUMBERS for k in ("value", "missing")] + ["sale_year", "sale_month"]
    assembler = VectorAssembler(inputCols=["categories", *numeric], outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=reg_param, solver="l-bfgs",
                             standardization=False)  # the penalty then weighs on rare categories, not on prices
    return Pipeline(stages=[hasher, assembler, model])


def fit_price_model(sales: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    return price_pipeline(reg_param).fit(sale_features(sales))


def score_sales(model: PipelineModel, sales: DataFrame) -> DataFrame:
    """Every sale with its predicted price."""
    scored = model.transform(sale_features(sales))
    return scored.select("UniqueID", "SalePrice", F.expm1("prediction").alias("predicted_price"),
                         (F.col("prediction") - F.col("label")).alias("log_error"))


def sale_price_model(sales: DataFrame) -> DataFrame:
    """Fit on all sales and score every sale."""
    return score_sales(fit_price_model(sales), sales)


def run_sale_price_model(spark: SparkSession, root: str) -> DataFrame:
    return sale_price_model(read_table(spark, root, "housing_records"))
