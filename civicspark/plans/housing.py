"""Property-sale clean-up and sale statistics over ``housing_records``.

The clean-up runs as one chained plan: sale times set to midnight, missing property addresses
filled from another sale of the parcel, property and owner addresses split, and the vacancy flag
recoded. Only rows that lack an address travel to the per-parcel donor lookup; every other row is
transformed in place, so the clean-up shuffles about one row in a hundred.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicspark.functions.text import midnight, owner_address_parts, recode, split_first_comma
from civicspark.operators.relational import group_medians
from civicspark.sources.sinks import replace_table
from civicspark.sources.tables import read_table

# Vacancy codes recoded to words.
YES_NO = {"Y": "Yes", "N": "No"}
# Columns that identify one sale when it was recorded more than once.
SALE_KEYS = ["ParcelID", "PropertyAddress", "SalePrice", "SaleDate", "LegalReference"]


def standardize_date(df: DataFrame, col: str = "SaleDate", out: str = "SaleDateConverted") -> DataFrame:
    """Set the sale time to midnight (type kept) and add the sale date as a date column."""
    return df.withColumns({col: midnight(col).cast(df.schema[col].dataType), out: F.to_date(col)})


def missing_addresses(df: DataFrame, col: str = "PropertyAddress") -> DataFrame:
    """Sales with no property address (empty text is an address)."""
    return df.filter(F.col(col).isNull())


def fill_candidates(df: DataFrame, key: str = "ParcelID", id_col: str = "UniqueID", col: str = "PropertyAddress") -> DataFrame:
    """Every pair of an address-less sale and another sale of the same parcel, with the address
    the first could take (NULL when the other sale has none either)."""
    a = df.filter(F.col(col).isNull() & F.col(key).isNotNull()).select(
        F.col(id_col).alias("a_UniqueID"), F.col(key).alias("_ka"), F.col(col).alias("_addr_a"))
    b = df.filter(F.col(key).isNotNull()).select(
        F.col(id_col).alias("b_UniqueID"), F.col(key).alias(key), F.col(col).alias("b_PropertyAddress"))
    pairs = a.join(b, (a["_ka"] == b[key]) & (a["a_UniqueID"] != b["b_UniqueID"]))
    return pairs.select("a_UniqueID", key, "b_UniqueID", "b_PropertyAddress",
                        F.coalesce(F.col("_addr_a"), F.col("b_PropertyAddress")).alias("proposed_address"))


def fill_from_siblings(df: DataFrame, key: str = "ParcelID", col: str = "PropertyAddress") -> DataFrame:
    """Fill a missing address with the smallest address among the parcel's other sales.

    Non-missing addresses never change and NULL parcel ids never match, so the step is idempotent.
    """
    needs = F.col(col).isNull() & F.col(key).isNotNull()
    wanted = df.filter(needs).select(key).distinct()
    donors = df.filter(F.col(col).isNotNull()).select(key, col).join(wanted, key, "left_semi").groupBy(key).agg(F.min(col).alias("_donor"))
    filled = df.filter(needs).join(donors, key, "left").withColumn(col, F.col("_donor")).select(*df.columns)
    return df.filter(~needs).unionByName(filled)


def split_property_address(df: DataFrame, col: str = "PropertyAddress") -> DataFrame:
    """Add street and city: the text before and after the first comma."""
    street, city = split_first_comma(col)
    return df.withColumns({"PropertySplitAddress": street, "PropertySplitCity": city})


def split_owner_address(df: DataFrame, col: str = "OwnerAddress") -> DataFrame:
    """Add owner street, city and state, read as dot-separated parts from the right."""
    street, city, state = owner_address_parts(col)
    return df.withColumns({"OwnerSplitAddress": street, "OwnerSplitCity": city, "OwnerSplitState": state})


def normalize_yes_no(df: DataFrame, col: str = "SoldAsVacant") -> DataFrame:
    """Recode Y and N (any case, trailing spaces ignored) to Yes and No; other values stay."""
    return df.withColumn(col, recode(col, YES_NO))


def sold_as_vacant_counts(df: DataFrame, col: str = "SoldAsVacant") -> DataFrame:
    """Each raw value and how often it occurs; the NULL group reports 0 (only values are counted)."""
    return df.groupBy(col).agg(F.count(col).alias("value_count"))


def clean_housing(df: DataFrame) -> DataFrame:
    """The cleaned table: same rows, six more columns."""
    return (df.transform(standardize_date).transform(fill_from_siblings).transform(split_property_address)
            .transform(split_owner_address).transform(normalize_yes_no))


def _deduplication_input(df: DataFrame) -> DataFrame:
    return df.withColumn("SaleDate", midnight("SaleDate").cast(df.schema["SaleDate"].dataType)).transform(fill_from_siblings)


def find_duplicates(df: DataFrame) -> DataFrame:
    """Later copies of a sale (same parcel, address, price, date and legal reference, after the
    date and address clean-up), numbered from 2 by UniqueID, sorted by address."""
    cleaned = _deduplication_input(df)
    numbered = cleaned.withColumn("row_num", F.row_number().over(Window.partitionBy(*SALE_KEYS).orderBy("UniqueID")))
    return numbered.filter(F.col("row_num") > 1).select("UniqueID", *SALE_KEYS, "row_num").orderBy("PropertyAddress")


def remove_duplicate_sales(df: DataFrame) -> DataFrame:
    """The first sale (smallest UniqueID) of each repeated group, with the clean-up applied."""
    cleaned = _deduplication_input(df)
    others = [c for c in cleaned.columns if c not in SALE_KEYS and c != "UniqueID"]
    first = cleaned.groupBy(*SALE_KEYS).agg(F.min(F.struct("UniqueID", *others)).alias("_f"))
    return first.select("_f.UniqueID", *SALE_KEYS, *[F.col(f"_f.{c}").alias(c) for c in others]).select(*cleaned.columns)


def parcel_sale_history(df: DataFrame) -> DataFrame:
    """Per parcel: sales, first and last sale dates and prices, and the price change."""
    out = df.groupBy("ParcelID").agg(
        F.count(F.lit(1)).alias("sales"),
        F.min("SaleDate").alias("first_sale"), F.max("SaleDate").alias("last_sale"),
        F.min(F.struct("SaleDate", "UniqueID", "SalePrice")).SalePrice.alias("first_price"),
        F.max(F.struct("SaleDate", "UniqueID", "SalePrice")).SalePrice.alias("last_price"),
    )
    return out.withColumn("price_change", F.col("last_price") - F.col("first_price"))


def sale_city(col: str = "PropertyAddress"):
    """City of a property address: text after the last comma, trimmed and upper-cased."""
    return F.when(F.instr(F.col(col), ",") > 0, F.upper(F.trim(F.substring_index(F.col(col), ",", -1))))


def sales_by_city_year(df: DataFrame) -> DataFrame:
    """Per (city, sale year): sales, exact lower median price and total price.

    Sales are first counted per price, so the ordered pass over a group holds its distinct prices, not its rows.
    The lower median is the smallest price with at least half of the sales at or below it.
    """
    base = df.select(sale_city().alias("city"), F.year("SaleDate").alias("year"), "SalePrice")
    counts = base.groupBy("city", "year", "SalePrice").agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy("city", "year")
    ranked = counts.withColumns({"_all": F.sum("_n").over(group), "_up_to": F.sum("_n").over(group.orderBy("SalePrice"))})
    return ranked.groupBy("city", "year").agg(
        F.sum("_n").alias("sales"), F.min(F.when(F.col("_up_to") * 2 >= F.col("_all"), F.col("SalePrice"))).alias("median_price"),
        F.sum(F.col("SalePrice") * F.col("_n")).alias("total_price"))


def repeat_sales_index(df: DataFrame, min_price: int = 100) -> DataFrame:
    """Quarterly price index from neighbouring sales of the same parcel; the first quarter has 100.

    The quarters' log prices are fitted by least squares to the growth between the two sales of every pair. Pairs are
    summed up per pair of quarters by Spark; the calendar bounds what is left to solve, however many sales there are.
    Quarters that no chain of pairs links to the first have a NULL index. Prices below ``min_price`` don't count.
    """
    counted = df.filter(F.col("SalePrice") >= min_price).select("ParcelID", "SaleDate", "UniqueID", F.trunc("SaleDate", "quarter").alias("quarter"),
                                                               F.log("SalePrice").alias("price"))
    order = Window.partitionBy("ParcelID").orderBy("SaleDate", "UniqueID")
    pairs = counted.select("quarter", F.lag("quarter").over(order).alias("before"), (F.col("price") - F.lag("price").over(order)).alias("growth"))
    grown = pairs.filter("before != quarter").groupBy("before", "quarter").agg(F.count(F.lit(1)).alias("pairs"), F.sum("growth").alias("growth")).collect()
    quarters = sorted(r.quarter for r in counted.select("quarter").distinct().collect())
    place = {quarter: i for i, quarter in enumerate(quarters)}
    balance, change = np.zeros((len(quarters), len(quarters))), np.zeros(len(quarters))
    for r in grown:
        a, b = place[r.before], place[r.quarter]
        balance[[a, b], [a, b]] += r.pairs
        balance[[a, b], [b, a]] -= r.pairs
        change[[a, b]] += -r.growth, r.growth
    linked = np.arange(len(quarters)) == 0
    while (more := linked | (balance[:, linked] != 0).any(axis=1)).sum() > linked.sum():
        linked = more
    free = np.flatnonzero(linked)[1:]
    level = np.zeros(len(quarters))
    level[free] = np.linalg.solve(balance[np.ix_(free, free)], change[free])
    rows = [(q, int(balance[i, i]), float(100 * np.exp(level[i])) if linked[i] else None) for i, q in enumerate(quarters)]
    return df.sparkSession.createDataFrame(rows, "quarter date, pairs bigint, price_index double")


def approx_price_quantiles_by_land_use(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per land use: sales and approximate quartiles of sale price (bounded-memory sketch)."""
    q = F.percentile_approx("SalePrice", [0.25, 0.5, 0.75], accuracy)
    stats = df.groupBy("LandUse").agg(F.count(F.lit(1)).alias("sales"), q.alias("_q"))
    return stats.select("LandUse", "sales", *[F.col("_q")[i].cast("bigint").alias(n)
                                              for i, n in enumerate(["p25_price", "p50_price", "p75_price"])])


def parcel_address_conflicts(df: DataFrame) -> DataFrame:
    """Parcels whose sales carry at least two different addresses, which makes filling ambiguous."""
    per = df.groupBy("ParcelID").agg(
        F.count_distinct("PropertyAddress").alias("addresses"),
        F.min("PropertyAddress").alias("smallest_address"), F.max("PropertyAddress").alias("largest_address"),
        F.sum(F.col("PropertyAddress").isNull().cast("bigint")).alias("missing"),
    )
    return per.filter(F.col("addresses") >= 2)


def assessment_ratios(df: DataFrame, min_price: int = 100) -> DataFrame:
    """Per tax district: how the assessor's values compare with sale prices.

    ``median_ratio`` is the usual value per unit of price, ``dispersion`` the mean distance from it in percent of it. A
    ``price_differential`` above 1 says that dear properties are valued lower than cheap ones. Sales under ``min_price``, which are
    nominal transfers, and sales without a value don't count. Measures with a zero divisor are NULL.
    """
    if min_price < 1:
        raise ValueError("min_price must be at least 1, as ratios need a price")
    counted = df.filter((F.col("SalePrice") >= min_price) & F.col("TotalValue").isNotNull()) \
        .select("TaxDistrict", "SalePrice", "TotalValue", (F.col("TotalValue") / F.col("SalePrice")).alias("ratio"))
    medians = group_medians(counted, ["TaxDistrict"], "ratio").select(F.col("TaxDistrict").alias("_district"), "median")
    return counted.join(medians, F.col("TaxDistrict").eqNullSafe(F.col("_district"))).groupBy("TaxDistrict", "median").agg(
        F.count(F.lit(1)).alias("sales"), F.avg(F.abs(F.col("ratio") - F.col("median"))).alias("_apart"),
        F.avg("ratio").alias("_mean"), F.try_divide(F.sum("TotalValue"), F.sum("SalePrice")).alias("_level")) \
        .select("TaxDistrict", "sales", F.col("median").alias("median_ratio"), (F.try_divide("_apart", "median") * 100).alias("dispersion"),
                F.try_divide("_mean", "_level").alias("price_differential"))


# ---- jobs over the raw tables -------------------------------------------------------------

def _sales(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "housing_records")


def run_standardize_date(spark: SparkSession, root: str) -> DataFrame:
    return standardize_date(_sales(spark, root))


def run_missing_addresses(spark: SparkSession, root: str) -> DataFrame:
    return missing_addresses(_sales(spark, root))


def run_fill_candidates(spark: SparkSession, root: str) -> DataFrame:
    return fill_candidates(_sales(spark, root))


def run_fill_from_siblings(spark: SparkSession, root: str) -> DataFrame:
    return fill_from_siblings(_sales(spark, root))


def run_split_property_address(spark: SparkSession, root: str) -> DataFrame:
    return split_property_address(_sales(spark, root)).select(
        "UniqueID", "PropertyAddress", "PropertySplitAddress", "PropertySplitCity")


def run_split_owner_address(spark: SparkSession, root: str) -> DataFrame:
    return split_owner_address(_sales(spark, root)).select(
        "UniqueID", "OwnerAddress", "OwnerSplitAddress", "OwnerSplitCity", "OwnerSplitState")


def run_normalize_yes_no(spark: SparkSession, root: str) -> DataFrame:
    return normalize_yes_no(_sales(spark, root))


def run_sold_as_vacant_counts(spark: SparkSession, root: str) -> DataFrame:
    return sold_as_vacant_counts(_sales(spark, root))


def run_find_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return find_duplicates(_sales(spark, root))


def run_remove_duplicate_sales(spark: SparkSession, root: str, table: str = "distinct_sales",
                               table_root: str | None = None) -> DataFrame:
    """Surviving sales, stored as ``table``."""
    return replace_table(remove_duplicate_sales(_sales(spark, root)), table, table_root)


def run_clean_housing(spark: SparkSession, root: str, table: str = "cleaned_sales", table_root: str | None = None) -> DataFrame:
    """Cleaned sales, written as a new table, never over the raw input."""
    if table_root and table_root.rstrip("/") == root.rstrip("/"):
        raise ValueError("the cleaned table must not be written into the raw input folder")
    return replace_table(clean_housing(_sales(spark, root)), table, table_root)


def run_parcel_sale_history(spark: SparkSession, root: str) -> DataFrame:
    return parcel_sale_history(_sales(spark, root))


def run_sales_by_city_year(spark: SparkSession, root: str) -> DataFrame:
    return sales_by_city_year(_sales(spark, root))


def run_repeat_sales_index(spark: SparkSession, root: str) -> DataFrame:
    return repeat_sales_index(_sales(spark, root))


def run_approx_price_quantiles_by_land_use(spark: SparkSession, root: str) -> DataFrame:
    return approx_price_quantiles_by_land_use(_sales(spark, root))


def run_parcel_address_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return parcel_address_conflicts(_sales(spark, root))


def run_assessment_ratios(spark: SparkSession, root: str, min_price: int = 100) -> DataFrame:
    return assessment_ratios(read_table(spark, root, "valued_sales"), min_price)
