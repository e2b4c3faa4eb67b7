"""Declared schemas of the raw tables and a scan that conforms files to them.

A scan never infers types from data. It matches file columns to the declared ones by name with
surrounding spaces removed (one raw header is known to end in a space), casts each to its declared
type and keeps the declared column order. Catalyst prunes the columns a query does not use and
pushes its filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicspark.session import table_path

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # one serviceable broadband location
    "bsl_locations": _schema(
        ("bsl_id", _L), ("state_abbr", _S), ("county_geoid", _S), ("block_geoid", _S),
        ("latitude", _D), ("longitude", _D), ("address_primary", _S), ("city", _S), ("zip", _S),
        ("unit_count", _I), ("building_type_code", _S),
    ),
    # one broadband service offer at a location
    "bsl_offers": _schema(
        ("bsl_id", _L), ("frn", _S), ("provider_id", _L), ("provider", _S), ("tech", _S),
        ("mxadactdwn", _D), ("mxadactup", _D), ("low_latency", _I), ("biz_res_code", _S),
    ),
    # one provider filing for a census block and technology, with the block polygon as WKT
    "block_filings": _schema(
        ("LogRecNo", _L), ("Provider_Id", _S), ("FRN", _S), ("ProviderName", _S), ("DBAName", _S),
        ("HoldingCompanyName", _S), ("StateAbbr", _S), ("GEOID10", _S), ("TechCode", _I),
        ("Consumer", _I), ("MaxAdDown", _D), ("MaxAdUp", _D), ("Business", _I), ("geometry", _S),
    ),
    # block filings at several filing dates
    "filing_snapshots": _schema(
        ("LogRecNo", _L), ("FilingDate", T.DateType()), ("Provider_Id", _S), ("FRN", _S), ("ProviderName", _S), ("DBAName", _S),
        ("HoldingCompanyName", _S), ("StateAbbr", _S), ("GEOID10", _S), ("TechCode", _I),
        ("Consumer", _I), ("MaxAdDown", _D), ("MaxAdUp", _D), ("Business", _I), ("geometry", _S),
    ),
    # one area that a provider says it covers; areas may overlap
    "coverage_areas": _schema(
        ("AreaId", _L), ("FRN", _S), ("ProviderName", _S), ("DBAName", _S), ("TechCode", _I), ("MaxAdDown", _D), ("MaxAdUp", _D), ("geometry", _S),
    ),
    # daily epidemic counts per location; death counts arrive as text
    "epi_deaths": _schema(
        ("iso_code", _S), ("continent", _S), ("location", _S), ("date", T.DateType()),
        ("population", _L), ("total_cases", _D), ("new_cases", _D), ("total_deaths", _S),
        ("new_deaths", _S), ("updated_at", T.TimestampNTZType()),
    ),
    # daily vaccination counts per location
    "epi_vaccinations": _schema(
        ("iso_code", _S), ("continent", _S), ("location", _S), ("date", T.DateType()),
        ("new_vaccinations", _L), ("total_vaccinations", _L), ("people_vaccinated", _L),
        ("people_fully_vaccinated", _L),
    ),
    # one recorded property sale
    "housing_records": _schema(
        ("UniqueID", _L), ("ParcelID", _S), ("LandUse", _S), ("PropertyAddress", _S),
        ("SaleDate", T.TimestampNTZType()), ("SalePrice", _L), ("LegalReference", _S),
        ("SoldAsVacant", _S), ("OwnerName", _S), ("OwnerAddress", _S), ("Acreage", _D),
        ("TaxDistrict", _S), ("LandValue", _L), ("BuildingValue", _L), ("TotalValue", _L),
        ("YearBuilt", _I), ("Bedrooms", _I), ("FullBath", _I), ("HalfBath", _I),
    ),
}
# sales of another county, with the assessor's values for most of them
SCHEMAS["valued_sales"] = SCHEMAS["housing_records"]


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns of ``df``, matched on trimmed names and cast to declared types."""
    by_name = {c.strip(): c for c in df.columns}
    missing = [f.name for f in schema if f.name not in by_name]
    if missing:
        raise ValueError(f"input lacks declared columns {missing}; it has {df.columns}")
    cols = []
    for field in schema:
        source = df.schema[by_name[field.name]]
        column = F.col(f"`{source.name}`")
        if source.dataType != field.dataType:
            column = column.cast(field.dataType)
        cols.append(column.alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan raw table ``name`` under folder ``root`` and conform it to its declared schema."""
    declared = schema or SCHEMAS[name]
    return conform(spark.read.parquet(table_path(root, name)), declared)
