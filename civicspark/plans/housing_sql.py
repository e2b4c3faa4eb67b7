"""Reference SQL (DuckDB dialect) stating what each housing query returns."""

_FILLED = """(SELECT h.* REPLACE (coalesce(h.PropertyAddress,
     CASE WHEN h.ParcelID IS NOT NULL THEN (SELECT min(o.PropertyAddress) FROM housing_records o
          WHERE o.ParcelID = h.ParcelID AND o.UniqueID <> h.UniqueID) END) AS PropertyAddress)
   FROM housing_records h)"""

_DEDUP_INPUT = f"""(SELECT f.* REPLACE (CAST(CAST(f.SaleDate AS DATE) AS TIMESTAMP) AS SaleDate) FROM {_FILLED} f)"""

# Part n from the right of an owner address split at dots (commas turned to dots).
def _part(n: int) -> str:
    parts = "string_split(replace(OwnerAddress, ',', '.'), '.')"
    item = f"{parts}[len({parts}) - {n - 1}]"
    return (f"CASE WHEN len({parts}) <= 4 AND len({parts}) >= {n} AND length({item}) BETWEEN 1 AND 128 "
            f"THEN {item} END")


STANDARDIZE_DATE_SQL = """
SELECT * REPLACE (CAST(CAST(SaleDate AS DATE) AS TIMESTAMP) AS SaleDate), CAST(SaleDate AS DATE) AS SaleDateConverted
FROM housing_records
"""

MISSING_ADDRESSES_SQL = "SELECT * FROM housing_records WHERE PropertyAddress IS NULL"

FILL_CANDIDATES_SQL = """
SELECT a.UniqueID AS a_UniqueID, a.ParcelID, b.UniqueID AS b_UniqueID, b.PropertyAddress AS b_PropertyAddress,
  coalesce(a.PropertyAddress, b.PropertyAddress) AS proposed_address
FROM housing_records a JOIN housing_records b ON a.ParcelID = b.ParcelID AND a.UniqueID <> b.UniqueID
WHERE a.PropertyAddress IS NULL
"""

FILL_FROM_SIBLINGS_SQL = f"SELECT * FROM {_FILLED}"

SPLIT_PROPERTY_ADDRESS_SQL = """
SELECT UniqueID, PropertyAddress,
  CASE WHEN strpos(PropertyAddress, ',') > 0 THEN substr(PropertyAddress, 1, strpos(PropertyAddress, ',') - 1)
       ELSE PropertyAddress END AS PropertySplitAddress,
  CASE WHEN strpos(PropertyAddress, ',') > 0 THEN substr(PropertyAddress, strpos(PropertyAddress, ',') + 1) END
    AS PropertySplitCity
FROM housing_records
"""

SPLIT_OWNER_ADDRESS_SQL = f"""
SELECT UniqueID, OwnerAddress, {_part(3)} AS OwnerSplitAddress, {_part(2)} AS OwnerSplitCity, {_part(1)} AS OwnerSplitState
FROM housing_records
"""

NORMALIZE_YES_NO_SQL = """
SELECT * REPLACE (CASE WHEN lower(rtrim(SoldAsVacant)) = 'y' THEN 'Yes'
                       WHEN lower(rtrim(SoldAsVacant)) = 'n' THEN 'No' ELSE SoldAsVacant END AS SoldAsVacant)
FROM housing_records
"""

SOLD_AS_VACANT_COUNTS_SQL = "SELECT SoldAsVacant, count(SoldAsVacant) AS value_count FROM housing_records GROUP BY 1"

FIND_DUPLICATES_SQL = f"""
SELECT * FROM (
  SELECT UniqueID, ParcelID, PropertyAddress, SalePrice, SaleDate, LegalReference,
    CAST(row_number() OVER (PARTITION BY ParcelID, PropertyAddress, SalePrice, SaleDate, LegalReference
                            ORDER BY UniqueID) AS INTEGER) AS row_num
  FROM {_DEDUP_INPUT}) WHERE row_num > 1
"""

REMOVE_DUPLICATE_SALES_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY ParcelID, PropertyAddress, SalePrice, SaleDate, LegalReference
                               ORDER BY UniqueID) AS rn
  FROM {_DEDUP_INPUT}) WHERE rn = 1
"""

CLEAN_HOUSING_SQL = f"""
SELECT f.* REPLACE (CAST(CAST(f.SaleDate AS DATE) AS TIMESTAMP) AS SaleDate,
    CASE WHEN lower(rtrim(SoldAsVacant)) = 'y' THEN 'Yes'
         WHEN lower(rtrim(SoldAsVacant)) = 'n' THEN 'No' ELSE SoldAsVacant END AS SoldAsVacant),
  CAST(f.SaleDate AS DATE) AS SaleDateConverted,
  CASE WHEN strpos(PropertyAddress, ',') > 0 THEN substr(PropertyAddress, 1, strpos(PropertyAddress, ',') - 1)
       ELSE PropertyAddress END AS PropertySplitAddress,
  CASE WHEN strpos(PropertyAddress, ',') > 0 THEN substr(PropertyAddress, strpos(PropertyAddress, ',') + 1) END
    AS PropertySplitCity,
  {_part(3)} AS OwnerSplitAddress, {_part(2)} AS OwnerSplitCity, {_part(1)} AS OwnerSplitState
FROM {_FILLED} f
"""

PARCEL_SALE_HISTORY_SQL = """
SELECT ParcelID, count(*) AS sales, min(SaleDate) AS first_sale, max(SaleDate) AS last_sale,
  arg_min(SalePrice, (SaleDate, UniqueID)) AS first_price, arg_max(SalePrice, (SaleDate, UniqueID)) AS last_price,
  arg_max(SalePrice, (SaleDate, UniqueID)) - arg_min(SalePrice, (SaleDate, UniqueID)) AS price_change
FROM housing_records GROUP BY ParcelID
"""

SALES_BY_CITY_YEAR_SQL = """
SELECT city, year, count(*) AS sales, CAST(quantile_disc(SalePrice, 0.5) AS BIGINT) AS median_price,
  CAST(sum(SalePrice) AS BIGINT) AS total_price
FROM (SELECT CASE WHEN strpos(PropertyAddress, ',') > 0
                  THEN upper(trim(string_split(PropertyAddress, ',')[-1])) END AS city,
             CAST(year(SaleDate) AS INTEGER) AS year, SalePrice FROM housing_records)
GROUP BY city, year
"""

PARCEL_ADDRESS_CONFLICTS_SQL = """
SELECT ParcelID, count(DISTINCT PropertyAddress) AS addresses, min(PropertyAddress) AS smallest_address,
  max(PropertyAddress) AS largest_address, count(*) FILTER (WHERE PropertyAddress IS NULL) AS missing
FROM housing_records GROUP BY ParcelID HAVING count(DISTINCT PropertyAddress) >= 2
"""

ASSESSMENT_RATIOS_SQL = """
WITH counted AS (SELECT *, TotalValue / SalePrice AS ratio FROM valued_sales WHERE SalePrice >= 100 AND TotalValue IS NOT NULL),
     middle AS (SELECT TaxDistrict, median(ratio) AS m FROM counted GROUP BY ALL)
SELECT c.TaxDistrict, count(*) AS sales, m AS median_ratio, 100 * avg(abs(ratio - m)) / nullif(m, 0) AS dispersion,
  avg(ratio) / nullif(sum(TotalValue) / sum(SalePrice), 0) AS price_differential
FROM counted c JOIN middle ON c.TaxDistrict IS NOT DISTINCT FROM middle.TaxDistrict GROUP BY c.TaxDistrict, m
"""
