"""Which filer numbers belong to one provider, by the names they share across offers and filings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.operators.graph import connected_components
from civicspark.session import Scratch
from civicspark.sources.tables import read_table


def plain_name(c: str) -> Column:
    """A name in lower case with single spaces for everything but letters and digits; NULL if nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(c), r"[^\p{L}\p{Nd}]+", " ")), F.lit(""))


def provider_identities(offers: DataFrame, filings: DataFrame) -> DataFrame:
    """Per filer number: the smallest number of its provider, how many numbers that has, and the names under this one.

    Numbers belong together if a chain of shared plain names joins them. Each number is linked only to the first
    one under a name, so a name that very many numbers share costs one link a number. Rows without a number are left out.
    """
    recorded = offers.select("frn", F.col("provider").alias("name")).distinct()
    for name in ("DBAName", "ProviderName"):
        recorded = recorded.unionByName(filings.select(F.col("FRN").alias("frn"), F.col(name).alias("name")).distinct())
    scratch = Scratch(offers.sparkSession, "provider-identities")
    per_filer = recorded.filter(F.col("frn").isNotNull()).groupBy("frn").agg(F.array_sort(F.collect_set("name")).alias("names"))
    # stored, so that the numbers given to the filers stay the same wherever they are read
    filers = scratch.keep(per_filer.withColumn("_id", F.monotonically_increasing_id()))
    named = filers.select("_id", F.explode("names").alias("name")).select("_id", plain_name("name").alias("_plain")).filter("_plain IS NOT NULL").distinct()
    first = named.groupBy("_plain").agg(F.min("_id").alias("b"))
    links = named.join(first, "_plain").select(F.col("_id").alias("a"), "b")
    joined = filers.join(connected_components(links), F.col("_id") == F.col("vertex"), "left") \
        .withColumn("_provider", F.coalesce("component", "_id"))
    providers = joined.groupBy("_provider").agg(F.min("frn").alias("identity"), F.count(F.lit(1)).alias("filers"))
    return joined.join(providers, "_provider").select("frn", "identity", "filers", "names")


def run_provider_identities(spark: SparkSession, root: str) -> DataFrame:
    return provider_identities(read_table(spark, root, "bsl_offers"), read_table(spark, root, "block_filings"))
