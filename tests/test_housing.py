import pytest

from civicspark.plans import housing, housing_sql
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark

CASES = [
    ("standardize_date", housing.run_standardize_date, housing_sql.STANDARDIZE_DATE_SQL),
    ("missing_addresses", housing.run_missing_addresses, housing_sql.MISSING_ADDRESSES_SQL),
    ("fill_candidates", housing.run_fill_candidates, housing_sql.FILL_CANDIDATES_SQL),
    ("fill_from_siblings", housing.run_fill_from_siblings, housing_sql.FILL_FROM_SIBLINGS_SQL),
    ("split_property_address", housing.run_split_property_address, housing_sql.SPLIT_PROPERTY_ADDRESS_SQL),
    ("split_owner_address", housing.run_split_owner_address, housing_sql.SPLIT_OWNER_ADDRESS_SQL),
    ("normalize_yes_no", housing.run_normalize_yes_no, housing_sql.NORMALIZE_YES_NO_SQL),
    ("sold_as_vacant_counts", housing.run_sold_as_vacant_counts, housing_sql.SOLD_AS_VACANT_COUNTS_SQL),
    ("find_duplicates", housing.run_find_duplicates, housing_sql.FIND_DUPLICATES_SQL),
    ("remove_duplicate_sales", housing.run_remove_duplicate_sales, housing_sql.REMOVE_DUPLICATE_SALES_SQL),
    ("clean_housing", housing.run_clean_housing, housing_sql.CLEAN_HOUSING_SQL),
    ("parcel_sale_history", housing.run_parcel_sale_history, housing_sql.PARCEL_SALE_HISTORY_SQL),
    ("sales_by_city_year", housing.run_sales_by_city_year, housing_sql.SALES_BY_CITY_YEAR_SQL),
    ("parcel_address_conflicts", housing.run_parcel_address_conflicts, housing_sql.PARCEL_ADDRESS_CONFLICTS_SQL),
    ("assessment_ratios", housing.run_assessment_ratios, housing_sql.ASSESSMENT_RATIOS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck, root, name, job, sql):
    assert_same_rows(rows_of_spark(job(spark, root)), rows_of_duck(duck, sql))


SCHEMA = ("UniqueID bigint, ParcelID string, PropertyAddress string, OwnerAddress string, SoldAsVacant string")


def test_hand_worked_cases(spark):
    # made-up sales for the test
    rows = [(1, "P1", None, "RIVERTON, TN", "y"), (2, "P1", "B", "9 ST. ANN RD, RIVERTON, TN", "No "),
            (3, "P1", "A", "P.O. BOX 4, RIVERTON, TN", None), (4, None, None, None, "Maybe"),
            (5, "P2", "1 ELM ST, UNIT 2, RIVERTON", "", "N")]
    df = spark.createDataFrame(rows, SCHEMA)
    filled = {r.UniqueID: r.PropertyAddress for r in housing.fill_from_siblings(df).collect()}
    assert filled == {1: "A", 2: "B", 3: "A", 4: None, 5: "1 ELM ST, UNIT 2, RIVERTON"}
    split = {r.UniqueID: (r.PropertySplitAddress, r.PropertySplitCity) for r in housing.split_property_address(df).collect()}
    assert split[5] == ("1 ELM ST", " UNIT 2, RIVERTON") and split[4] == (None, None)
    owner = {r.UniqueID: (r.OwnerSplitAddress, r.OwnerSplitCity, r.OwnerSplitState)
             for r in housing.split_owner_address(df).collect()}
    assert owner[1] == (None, "RIVERTON", " TN")
    assert owner[2] == (" ANN RD", " RIVERTON", " TN")
    assert owner[3] == (None, None, None) and owner[4] == (None, None, None) and owner[5] == (None, None, None)
    yn = {r.UniqueID: r.SoldAsVacant for r in housing.normalize_yes_no(df).collect()}
    assert yn == {1: "Yes", 2: "No ", 3: None, 4: "Maybe", 5: "No"}


def test_idempotent_and_row_preserving(spark, root):
    raw = housing._sales(spark, root)
    once = housing.fill_from_siblings(raw)
    twice = housing.fill_from_siblings(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert housing.clean_housing(raw).count() == raw.count()
    assert housing.clean_housing(raw.repartition(7)).count() == raw.count()


def test_duplicates_and_survivors_partition_the_input(spark, root):
    raw = housing._sales(spark, root)
    survivors = housing.remove_duplicate_sales(raw).count()
    duplicates = housing.find_duplicates(raw).count()
    assert survivors + duplicates == raw.count()


def test_cleaned_table_is_written_once_per_run(spark, root, scratch):
    stored = housing.run_clean_housing(spark, root, table="housing_clean", table_root=scratch)
    assert stored.count() == housing._sales(spark, root).count()
    with pytest.raises(ValueError):
        housing.run_clean_housing(spark, root, table="housing_clean", table_root=root)


def test_quantiles_within_rank_error(spark, root, duck):
    for r in housing.run_approx_price_quantiles_by_land_use(spark, root).collect():
        vals = sorted(v for (v,) in duck.execute("SELECT SalePrice FROM housing_records WHERE LandUse = ?", [r.LandUse]).fetchall())
        n = len(vals)
        assert r.sales == n
        for q, v in ((0.25, r.p25_price), (0.5, r.p50_price), (0.75, r.p75_price)):
            assert v in vals
            assert sum(1 for x in vals if x < v) <= (q + 0.01) * n and sum(1 for x in vals if x <= v) >= (q - 0.01) * n


def test_recoding_and_midnight_dates_are_idempotent(spark, root):
    raw = housing._sales(spark, root)
    for step in (housing.normalize_yes_no, housing.standardize_date):
        once = step(raw)
        twice = step(once)
        assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    values = {r.SoldAsVacant for r in housing.normalize_yes_no(raw).select("SoldAsVacant").distinct().collect()}
    assert not values & {"Y", "N", "y", "n"}
