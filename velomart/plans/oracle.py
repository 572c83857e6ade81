"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each statement reads the raw tables, registered as views under their own
names, and must return the same rows as the job of the same name.  They are
written independently of the Spark code and serve as its tests.
"""

# Text time to timestamp: ISO 'T' or a space between date and time; anything
# malformed or impossible gives NULL.
_TS = "try_strptime(regexp_replace({c}, '^(\\d{{4}}-\\d{{2}}-\\d{{2}}) ', '\\1T'), '%Y-%m-%dT%H:%M:%S')"


def _ts(c: str) -> str:
    return _TS.format(c=c)


CLEAN_ORDER_HEADER_SQL = f"""
SELECT * FROM (
  SELECT CAST(SalesOrderID AS BIGINT) AS sales_order_id,
         TRY_CAST(RevisionNumber AS INTEGER) AS revision_number,
         {_ts('OrderDate')} AS order_date,
         {_ts('DueDate')} AS due_date,
         {_ts('ShipDate')} AS ship_date,
         TRY_CAST(Status AS INTEGER) AS status,
         OnlineOrderFlag AS online_order_flag,
         SalesOrderNumber AS sales_order_number,
         PurchaseOrderNumber AS purchase_order_number,
         AccountNumber AS account_number,
         CustomerID AS customer_id,
         SalesPersonID AS sales_person_id,
         TerritoryID AS territory_id,
         BillToAddressID AS bill_to_address_id,
         ShipToAddressID AS ship_to_address_id,
         ShipMethodID AS ship_method_id,
         CreditCardID AS credit_card_id,
         CreditCardApprovalCode AS credit_card_approval_code,
         CurrencyRateID AS currency_rate_id,
         TRY_CAST(SubTotal AS DECIMAL(18,4)) AS sub_total,
         TRY_CAST(TaxAmt AS DECIMAL(18,4)) AS tax_amount,
         TRY_CAST(Freight AS DECIMAL(18,4)) AS freight,
         TRY_CAST(TotalDue AS DECIMAL(18,4)) AS total_due,
         rowguid AS row_guid,
         {_ts('ModifiedDate')} AS modified_at,
         extract_file AS source_file,
         extracted_at
  FROM order_header
) t
WHERE sales_order_id IS NOT NULL AND sales_order_number IS NOT NULL AND customer_id IS NOT NULL
  AND order_date IS NOT NULL AND modified_at IS NOT NULL
  AND coalesce(due_date IS NULL OR due_date >= order_date, false)
  AND coalesce(ship_date IS NULL OR ship_date >= order_date, false)
  AND coalesce(sub_total >= 0, false) AND coalesce(tax_amount >= 0, false)
  AND coalesce(freight >= 0, false) AND coalesce(total_due >= 0, false)
"""

CLEAN_ORDER_DETAIL_SQL = f"""
SELECT * FROM (
  SELECT SalesOrderID AS sales_order_id,
         SalesOrderDetailID AS sales_order_detail_id,
         CarrierTrackingNumber AS carrier_tracking_number,
         TRY_CAST(OrderQty AS INTEGER) AS order_quantity,
         ProductID AS product_id,
         SpecialOfferID AS special_offer_id,
         TRY_CAST(UnitPrice AS DECIMAL(18,4)) AS unit_price,
         TRY_CAST(UnitPriceDiscount AS DECIMAL(18,4)) AS unit_price_discount,
         TRY_CAST(LineTotal AS DECIMAL(18,4)) AS line_total,
         rowguid AS row_guid,
         {_ts('ModifiedDate')} AS modified_at,
         extract_file AS source_file,
         extracted_at
  FROM order_detail
) t
WHERE sales_order_id IS NOT NULL AND sales_order_detail_id IS NOT NULL AND product_id IS NOT NULL
  AND special_offer_id IS NOT NULL AND modified_at IS NOT NULL
  AND coalesce(order_quantity > 0, false) AND coalesce(unit_price >= 0, false)
  AND coalesce(line_total >= 0, false) AND coalesce(unit_price_discount BETWEEN 0 AND 1, false)
"""

CLEAN_PRODUCT_SQL = f"""
SELECT * FROM (
  SELECT ProductID AS product_id, ProductNumber AS product_number, Name AS product_name,
         MakeFlag AS make_flag, FinishedGoodsFlag AS finished_goods_flag, Color AS color,
         TRY_CAST(SafetyStockLevel AS INTEGER) AS safety_stock_level,
         TRY_CAST(ReorderPoint AS INTEGER) AS reorder_point,
         TRY_CAST(StandardCost AS DECIMAL(18,4)) AS standard_cost,
         TRY_CAST(ListPrice AS DECIMAL(18,4)) AS list_price,
         Size AS size, SizeUnitMeasureCode AS size_unit_measure_code,
         WeightUnitMeasureCode AS weight_unit_measure_code,
         TRY_CAST(Weight AS DECIMAL(18,4)) AS weight,
         TRY_CAST(DaysToManufacture AS INTEGER) AS days_to_manufacture,
         ProductLine AS product_line, Class AS class, Style AS style,
         ProductSubcategoryID AS product_subcategory_id, ProductModelID AS product_model_id,
         {_ts('SellStartDate')} AS sell_start_date,
         {_ts('SellEndDate')} AS sell_end_date,
         rowguid AS row_guid, {_ts('ModifiedDate')} AS modified_at,
         extract_file AS source_file, extracted_at
  FROM product
) t
WHERE product_id IS NOT NULL AND product_number IS NOT NULL AND modified_at IS NOT NULL
  AND coalesce(safety_stock_level >= 0, false) AND coalesce(reorder_point >= 0, false)
  AND coalesce(standard_cost >= 0, false) AND coalesce(list_price >= 0, false)
  AND coalesce(days_to_manufacture >= 0, false)
  AND coalesce(weight IS NULL OR weight >= 0, false)
  AND coalesce(sell_end_date IS NULL OR sell_start_date IS NULL OR sell_end_date >= sell_start_date, false)
"""

CLEAN_PRODUCT_SUBCATEGORY_SQL = f"""
SELECT * FROM (
  SELECT ProductSubcategoryID AS product_subcategory_id, ProductCategoryID AS product_category_id,
         Name AS product_subcategory_name, rowguid AS row_guid,
         {_ts('ModifiedDate')} AS modified_at, extract_file AS source_file, extracted_at
  FROM product_subcategory
) t
WHERE product_subcategory_id IS NOT NULL AND product_category_id IS NOT NULL AND modified_at IS NOT NULL
"""

CLEAN_PRODUCT_CATEGORY_SQL = f"""
SELECT * FROM (
  SELECT ProductCategoryID AS product_category_id, Name AS product_category_name, rowguid AS row_guid,
         {_ts('ModifiedDate')} AS modified_at, extract_file AS source_file, extracted_at
  FROM product_category
) t
WHERE product_category_id IS NOT NULL AND modified_at IS NOT NULL
"""

CLEAN_SALES_CUSTOMER_SQL = f"""
SELECT * FROM (
  SELECT CustomerID AS customer_id, PersonID AS person_id, StoreID AS store_id, TerritoryID AS territory_id,
         AccountNumber AS account_number, rowguid AS row_guid,
         {_ts('ModifiedDate')} AS modified_at, extract_file AS source_file, extracted_at
  FROM sales_customer
) t
WHERE customer_id IS NOT NULL AND modified_at IS NOT NULL
"""

CLEAN_STATE_PROVINCE_SQL = f"""
SELECT * FROM (
  SELECT StateProvinceID AS state_province_id, StateProvinceCode AS state_province_code,
         CountryRegionCode AS country_region_code, IsOnlyStateProvinceFlag AS is_only_state_province_flag,
         Name AS state_province_name, TerritoryID AS territory_id, rowguid AS row_guid,
         {_ts('ModifiedDate')} AS modified_at, extract_file AS source_file, extracted_at
  FROM state_province
) t
WHERE state_province_id IS NOT NULL AND country_region_code IS NOT NULL AND modified_at IS NOT NULL
"""

CLEAN_SALES_TERRITORY_SQL = f"""
SELECT * FROM (
  SELECT TerritoryID AS territory_id, Name AS territory_name, CountryRegionCode AS country_region_code,
         "Group" AS territory_group,
         TRY_CAST(SalesYTD AS DECIMAL(18,4)) AS sales_ytd,
         TRY_CAST(SalesLastYear AS DECIMAL(18,4)) AS sales_last_year,
         TRY_CAST(CostYTD AS DECIMAL(18,4)) AS cost_ytd,
         TRY_CAST(CostLastYear AS DECIMAL(18,4)) AS cost_last_year,
         rowguid AS row_guid, {_ts('ModifiedDate')} AS modified_at,
         extract_file AS source_file, extracted_at
  FROM sales_territory
) t
WHERE territory_id IS NOT NULL AND modified_at IS NOT NULL
  AND coalesce(sales_ytd >= 0, false) AND coalesce(sales_last_year >= 0, false)
  AND coalesce(cost_ytd >= 0, false) AND coalesce(cost_last_year >= 0, false)
"""

CLEAN_SPECIAL_OFFER_SQL = f"""
SELECT * FROM (
  SELECT SpecialOfferID AS special_offer_id, Description AS description,
         TRY_CAST(DiscountPct AS DECIMAL(10,4)) AS discount_pct,
         "Type" AS promotion_type, Category AS promotion_category,
         {_ts('StartDate')} AS start_date, {_ts('EndDate')} AS end_date,
         TRY_CAST(MinQty AS INTEGER) AS min_qty, TRY_CAST(MaxQty AS INTEGER) AS max_qty,
         rowguid AS row_guid, {_ts('ModifiedDate')} AS modified_at,
         extract_file AS source_file, extracted_at
  FROM special_offer
) t
WHERE special_offer_id IS NOT NULL AND modified_at IS NOT NULL
  AND coalesce(discount_pct BETWEEN 0 AND 1, false) AND coalesce(min_qty >= 0, false)
  AND coalesce(max_qty IS NULL OR max_qty >= min_qty, false) AND coalesce(end_date >= start_date, false)
"""

CLEAN_CURRENCY_RATE_SQL = f"""
SELECT * FROM (
  SELECT CurrencyRateID AS currency_rate_id, {_ts('CurrencyRateDate')} AS currency_rate_date,
         FromCurrencyCode AS from_currency_code, ToCurrencyCode AS to_currency_code,
         TRY_CAST(AverageRate AS DECIMAL(18,6)) AS average_rate,
         TRY_CAST(EndOfDayRate AS DECIMAL(18,6)) AS end_of_day_rate,
         {_ts('ModifiedDate')} AS modified_at, extract_file AS source_file, extracted_at
  FROM currency_rate
) t
WHERE currency_rate_id IS NOT NULL AND modified_at IS NOT NULL
  AND coalesce(length(from_currency_code) = 3, false) AND coalesce(length(to_currency_code) = 3, false)
  AND coalesce(average_rate > 0, false) AND coalesce(end_of_day_rate > 0, false)
"""

DIM_DATE_SQL = f"""
WITH h AS ({CLEAN_ORDER_HEADER_SQL}),
bounds AS (
  SELECT least(min(CAST(order_date AS DATE)), min(CAST(due_date AS DATE)), min(CAST(ship_date AS DATE))) AS lo,
         greatest(max(CAST(order_date AS DATE)), max(CAST(due_date AS DATE)), max(CAST(ship_date AS DATE))) AS hi
  FROM h
),
days AS (
  SELECT CAST(d AS DATE) AS d
  FROM bounds, range(CAST(lo - INTERVAL 365 DAY AS TIMESTAMP), CAST(hi + INTERVAL 366 DAY AS TIMESTAMP), INTERVAL 1 DAY) r(d)
)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS date,
       CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month, strftime(d, '%B') AS month_name,
       CAST(day(d) AS INTEGER) AS day, CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
       CAST(weekofyear(d) AS INTEGER) AS week_of_year
FROM days
"""

DIM_PROMOTION_SQL = f"""
WITH o AS ({CLEAN_SPECIAL_OFFER_SQL}),
latest AS (SELECT * FROM o WHERE extracted_at = (SELECT max(extracted_at) FROM o)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY special_offer_id
                               ORDER BY modified_at DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
  FROM latest
)
SELECT sha256('dim_promotion|' || CAST(special_offer_id AS VARCHAR)) AS promotion_key,
       special_offer_id, description, discount_pct, promotion_type, promotion_category,
       start_date, end_date, min_qty, max_qty, modified_at
FROM ranked WHERE rn = 1
"""

# Snapshot numbering shared by the Type 2 statements below: {src} is a
# cleansed snapshot source.
_SNAPS = """
snaps AS (
  SELECT ts, seq, lead(ts) OVER (ORDER BY seq) AS next_ts
  FROM (SELECT extracted_at AS ts, row_number() OVER (ORDER BY extracted_at) AS seq
        FROM (SELECT DISTINCT extracted_at FROM {src}))
)"""


def _key(namespace: str, id_col: str, time_col: str) -> str:
    return f"sha256('{namespace}|' || CAST({id_col} AS VARCHAR) || '|' || strftime({time_col}, '%Y-%m-%d %H:%M:%S'))"


def _history(staged: str, key: str, tracked: list[str], out: list[str]) -> str:
    """Versions from staged rows (one per key and snapshot number ``seq``)."""
    changed = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in tracked)
    return f"""
marked AS (
  SELECT *, CASE WHEN lag(seq) OVER w IS NULL OR lag(seq) OVER w <> seq - 1 OR {changed} THEN 1 ELSE 0 END AS chg
  FROM {staged} WINDOW w AS (PARTITION BY {key} ORDER BY seq)
),
numbered AS (SELECT *, sum(chg) OVER (PARTITION BY {key} ORDER BY seq ROWS UNBOUNDED PRECEDING) AS ver FROM marked),
spans AS (SELECT {key}, ver, min(seq) AS first_seq, max(seq) AS last_seq FROM numbered GROUP BY {key}, ver)
SELECT {", ".join("n." + c for c in out)}, f.ts AS valid_from, l.next_ts AS valid_to
FROM spans p
JOIN numbered n ON n.{key} = p.{key} AND n.seq = p.last_seq
JOIN snaps f ON f.seq = p.first_seq
JOIN snaps l ON l.seq = p.last_seq
"""


_TERRITORY_ATTRS = [
    "territory_name", "country_region_code", "territory_group",
    "sales_ytd", "sales_last_year", "cost_ytd", "cost_last_year",
]

DIM_SALES_TERRITORY_SQL = f"""
WITH t AS ({CLEAN_SALES_TERRITORY_SQL}),
h AS ({CLEAN_ORDER_HEADER_SQL}),
{_SNAPS.format(src="t")},
one AS (
  SELECT * FROM (
    SELECT t.*, s.seq, row_number() OVER (PARTITION BY t.territory_id, t.extracted_at
                                          ORDER BY t.modified_at DESC, t.source_file DESC) AS rn
    FROM t JOIN snaps s ON t.extracted_at = s.ts
  ) WHERE rn = 1
),
missing AS (
  SELECT DISTINCT h.territory_id, s.seq FROM h JOIN snaps s ON h.extracted_at <= s.ts
  WHERE h.territory_id IS NOT NULL
  EXCEPT SELECT territory_id, seq FROM one
),
staged AS (
  SELECT {_key('dim_sales_territory', 'territory_id', 'modified_at')} AS sales_territory_key, territory_id,
         {", ".join(_TERRITORY_ATTRS)}, modified_at, false AS is_late_arriving, seq
  FROM one
  UNION ALL
  SELECT sha256('dim_sales_territory|' || CAST(territory_id AS VARCHAR) || '|inferred'), territory_id,
         NULL, NULL, NULL, NULL, NULL, NULL, NULL, TIMESTAMP '1900-01-01', true, seq
  FROM missing
),
{_history("staged", "territory_id", _TERRITORY_ATTRS + ["modified_at"],
          ["sales_territory_key", "territory_id", *_TERRITORY_ATTRS, "modified_at", "is_late_arriving"])}
"""

_CURRENCY_ATTRS = ["currency_rate_date", "from_currency_code", "to_currency_code", "average_rate", "end_of_day_rate"]

DIM_CURRENCY_SQL = f"""
WITH r AS ({CLEAN_CURRENCY_RATE_SQL}),
h AS ({CLEAN_ORDER_HEADER_SQL}),
deliveries AS (SELECT DISTINCT extracted_at AS ts FROM r),
state AS (
  SELECT * FROM (
    SELECT d.ts, r.*, row_number() OVER (PARTITION BY d.ts, r.currency_rate_id
                                         ORDER BY r.modified_at DESC, r.extracted_at DESC) AS rn
    FROM deliveries d JOIN r ON r.extracted_at <= d.ts
  ) WHERE rn = 1
),
marked AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL
                 {"".join(f" OR {c} IS DISTINCT FROM lag({c}) OVER w" for c in _CURRENCY_ATTRS + ["modified_at"])}
            THEN 1 ELSE 0 END AS opens
  FROM state WINDOW w AS (PARTITION BY currency_rate_id ORDER BY ts)
),
real AS (
  SELECT {_key('dim_currency', 'currency_rate_id', 'modified_at')} AS currency_key, currency_rate_id,
         {", ".join(_CURRENCY_ATTRS)}, modified_at, false AS is_late_arriving, ts AS valid_from,
         lead(ts) OVER (PARTITION BY currency_rate_id ORDER BY ts) AS valid_to
  FROM marked WHERE opens = 1
),
wanted AS (
  SELECT currency_rate_id FROM h WHERE currency_rate_id IS NOT NULL
  UNION SELECT CAST(-1 AS BIGINT)
),
fake AS (
  SELECT sha256('dim_currency|' || CAST(currency_rate_id AS VARCHAR) || '|inferred') AS currency_key, currency_rate_id,
         CAST(NULL AS TIMESTAMP), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS DECIMAL(18,6)),
         CAST(NULL AS DECIMAL(18,6)), TIMESTAMP '1900-01-01', true, (SELECT min(extracted_at) FROM r),
         CAST(NULL AS TIMESTAMP)
  FROM wanted WHERE currency_rate_id NOT IN (SELECT currency_rate_id FROM r)
)
SELECT * FROM real UNION ALL SELECT * FROM fake
"""

_PRODUCT_OWN = [
    "product_number", "product_name", "make_flag", "finished_goods_flag", "color", "safety_stock_level",
    "reorder_point", "standard_cost", "list_price", "size", "size_unit_measure_code", "weight_unit_measure_code",
    "weight", "days_to_manufacture", "product_line", "class", "style", "product_subcategory_id",
    "product_model_id", "sell_start_date", "sell_end_date",
]
_PRODUCT_ATTRS = [*_PRODUCT_OWN, "product_subcategory_name", "product_category_id", "product_category_name"]


def _as_of(table: str, key: str, cols: list[str]) -> str:
    """Newest row per key among rows delivered by each snapshot."""
    return f"""
  SELECT {key}, seq, {", ".join(cols)} FROM (
    SELECT x.*, s.seq, row_number() OVER (PARTITION BY x.{key}, s.seq
                                          ORDER BY x.modified_at DESC, x.extracted_at DESC) AS rn
    FROM {table} x JOIN snaps s ON x.extracted_at <= s.ts
  ) WHERE rn = 1"""


DIM_PRODUCT_SQL = f"""
WITH p AS ({CLEAN_PRODUCT_SQL}),
sc AS ({CLEAN_PRODUCT_SUBCATEGORY_SQL}),
c AS ({CLEAN_PRODUCT_CATEGORY_SQL}),
l AS ({CLEAN_ORDER_DETAIL_SQL}),
{_SNAPS.format(src="p")},
one AS (
  SELECT * FROM (
    SELECT p.*, s.seq, row_number() OVER (PARTITION BY p.product_id, p.extracted_at
                                          ORDER BY p.modified_at DESC, p.source_file DESC) AS rn
    FROM p JOIN snaps s ON p.extracted_at = s.ts
  ) WHERE rn = 1
),
sub AS ({_as_of("sc", "product_subcategory_id", ["product_category_id", "product_subcategory_name", "modified_at AS sub_modified"])}),
cat AS ({_as_of("c", "product_category_id", ["product_category_name", "modified_at AS cat_modified"])}),
real AS (
  SELECT one.product_id, one.seq, {", ".join("one." + c for c in _PRODUCT_OWN)},
         sub.product_subcategory_name, sub.product_category_id, cat.product_category_name,
         greatest(one.modified_at, sub.sub_modified, cat.cat_modified) AS modified_at
  FROM one
  LEFT JOIN sub ON sub.product_subcategory_id = one.product_subcategory_id AND sub.seq = one.seq
  LEFT JOIN cat ON cat.product_category_id = sub.product_category_id AND cat.seq = one.seq
),
missing AS (
  SELECT DISTINCT l.product_id, s.seq FROM l JOIN snaps s ON l.extracted_at <= s.ts
  EXCEPT SELECT product_id, seq FROM real
),
staged AS (
  SELECT {_key('dim_product', 'product_id', 'modified_at')} AS product_key, product_id,
         {", ".join(_PRODUCT_ATTRS)}, modified_at, false AS is_late_arriving, seq
  FROM real
  UNION ALL BY NAME
  SELECT sha256('dim_product|' || CAST(product_id AS VARCHAR) || '|inferred') AS product_key, product_id,
         TIMESTAMP '1900-01-01' AS modified_at, true AS is_late_arriving, seq
  FROM missing
),
{_history("staged", "product_id", _PRODUCT_ATTRS + ["modified_at"],
          ["product_key", "product_id", *_PRODUCT_ATTRS, "modified_at", "is_late_arriving"])}
"""

_SURVEY = [
    ("TotalPurchaseYTD", "total_purchase_ytd", "DECIMAL(18,4)"),
    ("DateFirstPurchase", "date_first_purchase", "DATE"),
    ("BirthDate", "birth_date", "DATE"),
    ("MaritalStatus", "marital_status", None),
    ("YearlyIncome", "yearly_income", None),
    ("Gender", "gender", None),
    ("TotalChildren", "total_children", "INTEGER"),
    ("NumberChildrenAtHome", "number_children_at_home", "INTEGER"),
    ("Education", "education", None),
    ("Occupation", "occupation", None),
    ("HomeOwnerFlag", "home_owner_flag", "FLAG"),
    ("NumberCarsOwned", "number_cars_owned", "INTEGER"),
    ("CommuteDistance", "commute_distance", None),
]


def _survey_value(element: str, kind: str | None) -> str:
    raw = (
        f"nullif(trim(regexp_extract(Demographics, '<(?:[A-Za-z_][\\w.-]*:)?{element}>([^<]*)</', 1)), '')"
    )
    ok = (
        "(regexp_matches(Demographics, '^\\s*(<\\?xml[^>]*\\?>\\s*)?<([A-Za-z_][\\w.-]*:)?IndividualSurvey[\\s/>]')"
        " AND regexp_matches(Demographics, '</([A-Za-z_][\\w.-]*:)?IndividualSurvey\\s*>\\s*$'))"
    )
    value = f"CASE WHEN {ok} THEN {raw} END"
    if kind == "DATE":
        return f"CAST(try_strptime({value}, '%Y-%m-%dZ') AS DATE)"
    if kind == "FLAG":
        return f"CASE WHEN {value} IS NULL THEN NULL ELSE {value} = '1' END"
    if kind:
        return f"TRY_CAST({value} AS {kind})"
    return value


CLEAN_PERSON_SQL = f"""
SELECT * FROM (
  SELECT BusinessEntityID AS business_entity_id, PersonType AS person_type, NameStyle AS name_style,
         Title AS title, FirstName AS first_name, MiddleName AS middle_name, LastName AS last_name,
         Suffix AS suffix, TRY_CAST(EmailPromotion AS INTEGER) AS email_promotion,
         Demographics AS demographics_raw,
         {", ".join(f"{_survey_value(e, k)} AS {c}" for e, c, k in _SURVEY)},
         rowguid AS row_guid, {_ts('ModifiedDate')} AS modified_at, extract_file AS source_file, extracted_at
  FROM person
) t
WHERE business_entity_id IS NOT NULL AND modified_at IS NOT NULL
"""


def _le_double(hex_col: str, offset: int) -> str:
    """The little-endian double at byte ``offset`` (0-based) of a hex string."""
    digits = " || ".join(f"substr({hex_col}, {2 * (offset + 7 - i) + 1}, 2)" for i in range(8))
    bits = f"CAST(('0x' || {digits}) AS UBIGINT)"
    exponent = f"CAST((({bits}) >> 52) & 2047 AS INTEGER)"
    mantissa = f"(({bits}) & 4503599627370495)"
    sign = f"CASE WHEN (({bits}) >> 63) = 1 THEN -1.0 ELSE 1.0 END"
    return (
        f"CASE WHEN {exponent} = 2047 THEN NULL "
        f"WHEN {exponent} = 0 THEN {sign} * CAST({mantissa} AS DOUBLE) * pow(2.0, -1074) "
        f"ELSE {sign} * CAST({mantissa} + 4503599627370496 AS DOUBLE) * pow(2.0, {exponent} - 1075) END"
    )


CLEAN_ADDRESS_SQL = f"""
WITH a AS (
  SELECT *, CASE WHEN b IS NOT NULL AND octet_length(b) >= 22 AND substr(h, 1, 8) = 'E6100000' THEN h END AS ph
  FROM (SELECT *, hex(b) AS h FROM (SELECT *, try(from_base64(SpatialLocation)) AS b FROM address))
),
d AS (SELECT *, {_le_double('ph', 6)} AS lat0, {_le_double('ph', 14)} AS lon0 FROM a)
SELECT * FROM (
  SELECT AddressID AS address_id, AddressLine1 AS address_line_1, AddressLine2 AS address_line_2, City AS city,
         StateProvinceID AS state_province_id, PostalCode AS postal_code, SpatialLocation AS spatial_location_raw,
         CASE WHEN lat0 IS NOT NULL AND lon0 IS NOT NULL THEN lat0 END AS latitude,
         CASE WHEN lat0 IS NOT NULL AND lon0 IS NOT NULL THEN lon0 END AS longitude,
         rowguid AS row_guid, {_ts('ModifiedDate')} AS modified_at, extract_file AS source_file, extracted_at
  FROM d
) t
WHERE address_id IS NOT NULL AND modified_at IS NOT NULL
  AND (spatial_location_raw IS NULL OR (latitude IS NOT NULL AND longitude IS NOT NULL))
  AND (latitude IS NULL OR latitude BETWEEN -90 AND 90)
  AND (longitude IS NULL OR longitude BETWEEN -180 AND 180)
"""

_PERSON_ATTRS = [
    "person_type", "title", "first_name", "middle_name", "last_name", "suffix", "email_promotion", "birth_date",
    "marital_status", "yearly_income", "gender", "total_children", "number_children_at_home", "education",
    "occupation", "home_owner_flag", "number_cars_owned", "commute_distance",
]
_CUSTOMER_ATTRS = [
    "person_id", "store_id", "territory_id", "account_number", *_PERSON_ATTRS, "address_id", "address_line_1",
    "address_line_2", "city", "postal_code", "state_province_id", "state_province_code", "state_province_name",
    "country_region_code",
]

DIM_CUSTOMER_SQL = f"""
WITH cu AS ({CLEAN_SALES_CUSTOMER_SQL}),
pe AS ({CLEAN_PERSON_SQL}),
h AS ({CLEAN_ORDER_HEADER_SQL}),
ad AS ({CLEAN_ADDRESS_SQL}),
st AS ({CLEAN_STATE_PROVINCE_SQL}),
{_SNAPS.format(src="cu")},
one AS (
  SELECT * FROM (
    SELECT cu.*, s.seq, row_number() OVER (PARTITION BY cu.customer_id, cu.extracted_at
                                           ORDER BY cu.modified_at DESC, cu.source_file DESC) AS rn
    FROM cu JOIN snaps s ON cu.extracted_at = s.ts
  ) WHERE rn = 1
),
pone AS (
  SELECT * FROM (
    SELECT pe.*, row_number() OVER (PARTITION BY business_entity_id, extracted_at
                                    ORDER BY modified_at DESC, source_file DESC) AS rn
    FROM pe
  ) WHERE rn = 1
),
hv AS (SELECT h.*, s.seq FROM h JOIN snaps s ON h.extracted_at <= s.ts),
top_order AS (
  SELECT customer_id, seq, ship_to_address_id FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, seq
                                 ORDER BY sales_order_id DESC, modified_at DESC, extracted_at DESC) AS rn
    FROM hv WHERE customer_id IS NOT NULL
  ) WHERE rn = 1
),
hdr_time AS (SELECT customer_id, seq, max(modified_at) AS hdr_modified FROM hv GROUP BY customer_id, seq),
addr AS ({_as_of("ad", "address_id", ["address_line_1", "address_line_2", "city", "postal_code", "state_province_id", "modified_at AS address_modified"])}),
prov AS ({_as_of("st", "state_province_id", ["state_province_code", "state_province_name", "country_region_code", "modified_at AS state_modified"])}),
real AS (
  SELECT one.customer_id, one.seq, one.person_id, one.store_id, one.territory_id, one.account_number,
         {", ".join("pone." + c for c in _PERSON_ATTRS)},
         top_order.ship_to_address_id AS address_id, addr.address_line_1, addr.address_line_2, addr.city,
         addr.postal_code, addr.state_province_id, prov.state_province_code, prov.state_province_name,
         prov.country_region_code,
         greatest(one.modified_at, pone.modified_at, hdr_time.hdr_modified, addr.address_modified,
                  prov.state_modified) AS modified_at
  FROM one
  LEFT JOIN pone ON pone.business_entity_id = one.person_id AND pone.extracted_at = one.extracted_at
  LEFT JOIN top_order ON top_order.customer_id = one.customer_id AND top_order.seq = one.seq
  LEFT JOIN hdr_time ON hdr_time.customer_id = one.customer_id AND hdr_time.seq = one.seq
  LEFT JOIN addr ON addr.address_id = top_order.ship_to_address_id AND addr.seq = one.seq
  LEFT JOIN prov ON prov.state_province_id = addr.state_province_id AND prov.seq = one.seq
),
missing AS (
  SELECT DISTINCT customer_id, seq FROM hv WHERE customer_id IS NOT NULL
  EXCEPT SELECT customer_id, seq FROM real
),
staged AS (
  SELECT {_key('dim_customer', 'customer_id', 'modified_at')} AS customer_key, customer_id,
         {", ".join(_CUSTOMER_ATTRS)}, modified_at, false AS is_late_arriving, seq
  FROM real
  UNION ALL BY NAME
  SELECT sha256('dim_customer|' || CAST(customer_id AS VARCHAR) || '|inferred') AS customer_key, customer_id,
         TIMESTAMP '1900-01-01' AS modified_at, true AS is_late_arriving, seq
  FROM missing
),
{_history("staged", "customer_id", _CUSTOMER_ATTRS + ["modified_at"],
          ["customer_key", "customer_id", *_CUSTOMER_ATTRS, "modified_at", "is_late_arriving"])}
"""

def _pit(dim: str, key: str, sk: str, fact_key: str) -> str:
    """Surrogate key of the version valid at the order date (first version extends back)."""
    return f"""(
      SELECT d.{sk} FROM {dim} d
      WHERE d.{key} = {fact_key}
        AND (d.valid_from <= o.order_date
             OR d.valid_from = (SELECT min(valid_from) FROM {dim} x WHERE x.{key} = d.{key}))
        AND (d.valid_to IS NULL OR o.order_date < d.valid_to)
    )"""


FACT_INTERNET_SALES_SQL = f"""
WITH lines AS ({CLEAN_ORDER_DETAIL_SQL}),
headers AS ({CLEAN_ORDER_HEADER_SQL}),
dp AS ({DIM_PRODUCT_SQL}),
dc AS ({DIM_CUSTOMER_SQL}),
dt AS ({DIM_SALES_TERRITORY_SQL}),
dcur AS ({DIM_CURRENCY_SQL}),
dpr AS ({DIM_PROMOTION_SQL}),
l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sales_order_id, sales_order_detail_id
                                              ORDER BY modified_at DESC, extracted_at DESC) AS rn FROM lines)
  WHERE rn = 1
),
o AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sales_order_id
                                              ORDER BY modified_at DESC, extracted_at DESC) AS rn FROM headers)
  WHERE rn = 1 AND online_order_flag
),
staged AS (
  SELECT l.sales_order_id, l.sales_order_detail_id, o.sales_order_number,
         {_pit("dp", "product_id", "product_key", "l.product_id")} AS product_key,
         {_pit("dc", "customer_id", "customer_key", "o.customer_id")} AS customer_key,
         (SELECT promotion_key FROM dpr WHERE dpr.special_offer_id = l.special_offer_id) AS promotion_key,
         {_pit("dcur", "currency_rate_id", "currency_key", "coalesce(o.currency_rate_id, -1)")} AS currency_key,
         {_pit("dt", "territory_id", "sales_territory_key", "o.territory_id")} AS sales_territory_key,
         CAST(strftime(o.order_date, '%Y%m%d') AS INTEGER) AS order_date_key,
         CAST(strftime(o.due_date, '%Y%m%d') AS INTEGER) AS due_date_key,
         CAST(strftime(o.ship_date, '%Y%m%d') AS INTEGER) AS ship_date_key,
         l.order_quantity, l.unit_price, l.line_total AS sales_amount,
         CAST(l.unit_price * l.order_quantity AS DECIMAL(29,4)) AS sales_amount_before_discount,
         CAST(CAST(l.unit_price * l.order_quantity AS DECIMAL(29,4)) * l.unit_price_discount AS DECIMAL(38,6))
           AS discount_amount,
         greatest(l.modified_at, o.modified_at) AS modified_at
  FROM l JOIN o ON o.sales_order_id = l.sales_order_id
)
SELECT * FROM staged
WHERE product_key IS NOT NULL AND customer_key IS NOT NULL AND promotion_key IS NOT NULL
  AND currency_key IS NOT NULL AND sales_territory_key IS NOT NULL AND order_date_key IS NOT NULL
  AND due_date_key IS NOT NULL AND modified_at IS NOT NULL AND order_quantity > 0
  AND unit_price >= 0 AND sales_amount >= 0 AND sales_amount_before_discount >= 0 AND discount_amount >= 0
"""

def _unknown(expr: str, name: str, default: str = "Unknown") -> str:
    return f"coalesce(CAST({expr} AS VARCHAR), '{default}') AS {name}"


MART_ORDER_LINE_SQL = f"""
WITH f AS ({FACT_INTERNET_SALES_SQL}),
dp AS ({DIM_PRODUCT_SQL}),
dc AS ({DIM_CUSTOMER_SQL}),
dt AS ({DIM_SALES_TERRITORY_SQL}),
dcur AS ({DIM_CURRENCY_SQL}),
dpr AS ({DIM_PROMOTION_SQL}),
cal AS ({DIM_DATE_SQL})
SELECT f.sales_order_id, f.sales_order_detail_id, f.sales_order_number, f.product_key, p.product_id,
       {_unknown("p.product_name", "product_name")},
       {_unknown("p.product_category_name", "product_category_name")},
       {_unknown("p.product_subcategory_name", "product_subcategory_name")},
       {_unknown("p.product_line", "product_line")},
       {_unknown("p.class", "product_class")},
       {_unknown("p.style", "product_style")},
       {_unknown("p.color", "product_color")},
       f.customer_key, c.customer_id,
       coalesce(nullif(trim(concat_ws(' ', c.first_name, c.middle_name, c.last_name)), ''), 'Unknown') AS customer_name,
       {_unknown("c.yearly_income", "yearly_income")}, {_unknown("c.education", "education")},
       {_unknown("c.occupation", "occupation")}, {_unknown("c.gender", "gender")},
       {_unknown("c.marital_status", "marital_status")},
       CASE WHEN c.home_owner_flag IS NULL THEN 'Unknown' WHEN c.home_owner_flag THEN 'true' ELSE 'false' END
         AS home_owner_flag,
       {_unknown("c.commute_distance", "commute_distance")}, {_unknown("c.city", "customer_city")},
       {_unknown("c.state_province_name", "customer_state_province")},
       f.promotion_key, pr.special_offer_id,
       {_unknown("pr.description", "promotion_description")}, {_unknown("pr.promotion_type", "promotion_type")},
       {_unknown("pr.promotion_category", "promotion_category")},
       f.currency_key, cu.currency_rate_id,
       {_unknown("cu.from_currency_code", "from_currency_code", "Base")},
       {_unknown("cu.to_currency_code", "to_currency_code", "Base")},
       f.sales_territory_key, t.territory_id,
       {_unknown("t.territory_name", "territory_name")}, {_unknown("t.territory_group", "territory_group")},
       {_unknown("t.country_region_code", "territory_country_region_code")},
       f.order_date_key, od.date AS order_date, od.year AS order_year, od.quarter AS order_quarter,
       od.month AS order_month, od.month_name AS order_month_name,
       f.due_date_key, dd.date AS due_date, f.ship_date_key, sd.date AS ship_date,
       f.order_quantity, f.unit_price, f.sales_amount_before_discount AS gross_sales_amount,
       f.sales_amount AS net_sales_amount, f.discount_amount,
       CAST(f.discount_amount AS DOUBLE) / nullif(CAST(f.sales_amount_before_discount AS DOUBLE), 0) AS discount_rate
FROM f
LEFT JOIN dp p ON p.product_key = f.product_key
LEFT JOIN dc c ON c.customer_key = f.customer_key
LEFT JOIN dpr pr ON pr.promotion_key = f.promotion_key
LEFT JOIN dcur cu ON cu.currency_key = f.currency_key
LEFT JOIN dt t ON t.sales_territory_key = f.sales_territory_key
LEFT JOIN cal od ON od.date_key = f.order_date_key
LEFT JOIN cal dd ON dd.date_key = f.due_date_key
LEFT JOIN cal sd ON sd.date_key = f.ship_date_key
"""

_NINE = """count(*) AS order_line_count, count(DISTINCT sales_order_id) AS order_count,
       count(DISTINCT customer_id) AS customer_count, CAST(sum(order_quantity) AS BIGINT) AS order_quantity,
       sum(gross_sales_amount) AS gross_sales_amount, sum(net_sales_amount) AS net_sales_amount,
       sum(discount_amount) AS discount_amount,
       CAST(sum(net_sales_amount) AS DOUBLE) / nullif(CAST(count(DISTINCT sales_order_id) AS DOUBLE), 0)
         AS average_order_value,
       CAST(sum(discount_amount) AS DOUBLE) / nullif(CAST(sum(gross_sales_amount) AS DOUBLE), 0) AS discount_rate"""


def _mart(keys: list[str]) -> str:
    k = ", ".join(keys)
    return f"WITH m AS ({MART_ORDER_LINE_SQL}) SELECT {k}, {_NINE} FROM m GROUP BY {k}"


MART_MONTHLY_SQL = _mart(["order_year", "order_month", "order_month_name"])
MART_PRODUCT_SQL = _mart([
    "product_category_name", "product_subcategory_name", "product_id", "product_name", "product_line",
    "product_class", "product_style", "product_color",
])
MART_TERRITORY_SQL = _mart(["territory_country_region_code", "territory_group", "territory_id", "territory_name"])
MART_CUSTOMER_SEGMENTS_SQL = _mart([
    "yearly_income", "education", "occupation", "gender", "marital_status", "home_owner_flag", "commute_distance",
])

_ROLLUP = """CAST(sum(net_sales_amount) AS DECIMAL(28,4)) AS net_sales_amount, sum(gross_sales_amount) AS gross_sales_amount,
       sum(discount_amount) AS discount_amount, CAST(sum(order_quantity) AS BIGINT) AS order_quantity,
       CAST(sum(order_count) AS BIGINT) AS order_count,
       CAST(sum(net_sales_amount) AS DOUBLE) / nullif(CAST(sum(order_count) AS DOUBLE), 0) AS average_order_value,
       CAST(sum(discount_amount) AS DOUBLE) / nullif(CAST(sum(gross_sales_amount) AS DOUBLE), 0) AS discount_rate"""

_PRODUCT_KEYS = [
    "product_category_name", "product_subcategory_name", "product_id", "product_name", "product_line",
    "product_class", "product_style", "product_color",
]
_SEGMENT_KEYS = ["yearly_income", "education", "occupation", "gender", "marital_status", "home_owner_flag",
                 "commute_distance"]
_TERRITORY_KEYS = ["territory_country_region_code", "territory_group", "territory_id", "territory_name"]


def _asc(keys: list[str]) -> str:
    return ", ".join(f"{k} ASC NULLS FIRST" for k in keys)


_TOTALS = ("net_sales_amount, gross_sales_amount, discount_amount, order_quantity, order_count, "
           "customer_count, average_order_value, discount_rate")
_DISCOUNT_VIEW = "gross_sales_amount, discount_amount, net_sales_amount, discount_rate"
_TREND = ("order_year, order_month, order_month_name, make_date(order_year, order_month, 1) AS order_month_start_date, "
          + _TOTALS)

KPI_SUMMARY_SQL = f"""
WITH m AS ({MART_MONTHLY_SQL}), l AS ({MART_ORDER_LINE_SQL})
SELECT CAST(sum(net_sales_amount) AS DECIMAL(28,4)) AS net_sales_amount, sum(gross_sales_amount) AS gross_sales_amount,
       sum(discount_amount) AS discount_amount, CAST(sum(order_quantity) AS BIGINT) AS order_quantity,
       CAST(coalesce(sum(order_count), 0) AS BIGINT) AS order_count,
       (SELECT count(DISTINCT customer_id) FROM l) AS customer_count,
       CAST(sum(net_sales_amount) AS DOUBLE) / nullif(CAST(sum(order_count) AS DOUBLE), 0) AS average_order_value,
       CAST(sum(discount_amount) AS DOUBLE) / nullif(CAST(sum(gross_sales_amount) AS DOUBLE), 0) AS discount_rate
FROM m
"""
MONTHLY_TREND_SQL = f"WITH m AS ({MART_MONTHLY_SQL}) SELECT {_TREND} FROM m ORDER BY order_year, order_month"
YEARLY_SUMMARY_SQL = f"WITH m AS ({MART_MONTHLY_SQL}) SELECT order_year, {_ROLLUP} FROM m GROUP BY order_year ORDER BY order_year"
MONTHLY_DISCOUNT_IMPACT_SQL = f"""WITH m AS ({MART_MONTHLY_SQL})
SELECT order_year, order_month, order_month_name, make_date(order_year, order_month, 1) AS order_month_start_date,
       {_DISCOUNT_VIEW} FROM m ORDER BY order_year, order_month"""
CATEGORY_PERFORMANCE_SQL = f"""WITH m AS ({MART_PRODUCT_SQL})
SELECT product_category_name, {_ROLLUP}, count(DISTINCT product_id) AS product_count FROM m
GROUP BY product_category_name ORDER BY net_sales_amount DESC NULLS LAST, product_category_name"""
SUBCATEGORY_PERFORMANCE_SQL = f"""WITH m AS ({MART_PRODUCT_SQL})
SELECT product_category_name, product_subcategory_name, {_ROLLUP}, count(DISTINCT product_id) AS product_count FROM m
GROUP BY product_category_name, product_subcategory_name
ORDER BY net_sales_amount DESC NULLS LAST, product_category_name, product_subcategory_name"""
TOP_PRODUCTS_SQL = f"""WITH m AS ({MART_PRODUCT_SQL})
SELECT {", ".join(_PRODUCT_KEYS)}, {_TOTALS} FROM m
ORDER BY net_sales_amount DESC NULLS LAST, {_asc(_PRODUCT_KEYS)} LIMIT 25"""
HIGH_DISCOUNT_PRODUCTS_SQL = f"""WITH m AS ({MART_PRODUCT_SQL})
SELECT product_category_name, product_subcategory_name, product_id, product_name, net_sales_amount,
       gross_sales_amount, discount_amount, order_count, discount_rate
FROM m WHERE order_count >= 10
ORDER BY discount_rate DESC NULLS LAST, net_sales_amount DESC NULLS LAST, {_asc(_PRODUCT_KEYS)} LIMIT 25"""
TERRITORY_GROUP_PERFORMANCE_SQL = f"""WITH m AS ({MART_TERRITORY_SQL})
SELECT territory_group, {_ROLLUP}, CAST(sum(customer_count) AS BIGINT) AS territory_customer_count_sum FROM m
GROUP BY territory_group ORDER BY net_sales_amount DESC NULLS LAST, territory_group"""
TERRITORY_RANKING_SQL = f"""WITH m AS ({MART_TERRITORY_SQL})
SELECT {", ".join(_TERRITORY_KEYS)}, {_TOTALS} FROM m ORDER BY net_sales_amount DESC NULLS LAST, {_asc(_TERRITORY_KEYS)}"""
TERRITORY_DISCOUNTS_SQL = f"""WITH m AS ({MART_TERRITORY_SQL})
SELECT territory_country_region_code, territory_group, territory_name, {_DISCOUNT_VIEW} FROM m
ORDER BY discount_rate DESC NULLS LAST, net_sales_amount DESC NULLS LAST"""
INCOME_SEGMENTS_SQL = f"""WITH m AS ({MART_CUSTOMER_SEGMENTS_SQL})
SELECT yearly_income, {_ROLLUP}, CAST(sum(customer_count) AS BIGINT) AS segment_customer_count_sum FROM m
GROUP BY yearly_income ORDER BY net_sales_amount DESC NULLS LAST, yearly_income"""
EDUCATION_OCCUPATION_SQL = f"""WITH m AS ({MART_CUSTOMER_SEGMENTS_SQL})
SELECT education, occupation, {_ROLLUP}, CAST(sum(customer_count) AS BIGINT) AS segment_customer_count_sum FROM m
GROUP BY education, occupation ORDER BY net_sales_amount DESC NULLS LAST, education, occupation"""
TOP_SEGMENTS_SQL = f"""WITH m AS ({MART_CUSTOMER_SEGMENTS_SQL})
SELECT {", ".join(_SEGMENT_KEYS)}, {_TOTALS} FROM m
ORDER BY net_sales_amount DESC NULLS LAST, {_asc(_SEGMENT_KEYS)} LIMIT 50"""
SEGMENT_COMPARISON_SQL = f"""WITH m AS ({MART_CUSTOMER_SEGMENTS_SQL})
SELECT yearly_income, education, occupation, CAST(sum(net_sales_amount) AS DECIMAL(28,4)) AS net_sales_amount,
       sum(gross_sales_amount) AS gross_sales_amount, sum(discount_amount) AS discount_amount,
       CAST(sum(order_quantity) AS BIGINT) AS order_quantity, CAST(sum(order_count) AS BIGINT) AS order_count,
       CAST(sum(customer_count) AS BIGINT) AS customer_count
FROM m GROUP BY yearly_income, education, occupation"""
PRODUCT_DISCOUNT_RANKING_SQL = f"""WITH m AS ({MART_PRODUCT_SQL})
SELECT {", ".join(_PRODUCT_KEYS)}, {_DISCOUNT_VIEW} FROM m WHERE gross_sales_amount > 0
ORDER BY discount_rate DESC NULLS LAST, discount_amount DESC NULLS LAST, {_asc(_PRODUCT_KEYS)} LIMIT 25"""
TERRITORY_DISCOUNT_RANKING_SQL = f"""WITH m AS ({MART_TERRITORY_SQL})
SELECT {", ".join(_TERRITORY_KEYS)}, {_DISCOUNT_VIEW} FROM m WHERE gross_sales_amount > 0
ORDER BY discount_rate DESC NULLS LAST, discount_amount DESC NULLS LAST"""
AVERAGE_SELLING_PRICE_SQL = f"""WITH l AS ({MART_ORDER_LINE_SQL})
SELECT product_category_name, CAST(sum(net_sales_amount) AS DECIMAL(28,4)) AS net_sales_amount,
       CAST(sum(order_quantity) AS BIGINT) AS order_quantity,
       CAST(sum(net_sales_amount) AS DOUBLE) / nullif(CAST(sum(order_quantity) AS DOUBLE), 0) AS average_selling_price
FROM l GROUP BY product_category_name"""
DISCOUNTED_SALES_SQL = f"""WITH l AS ({MART_ORDER_LINE_SQL})
SELECT 'discounted' AS filter_name, {_NINE} FROM l WHERE discount_amount > 0
UNION ALL
SELECT 'high_discount' AS filter_name, {_NINE} FROM l WHERE discount_rate >= 0.15"""
SALES_GROWTH_SQL = f"""WITH m AS ({MART_MONTHLY_SQL}),
i AS (SELECT order_year, order_month, order_year * 12 + order_month - 1 AS idx, net_sales_amount FROM m)
SELECT i.order_year, i.order_month, i.net_sales_amount,
       pm.net_sales_amount AS prior_month_net_sales_amount,
       CAST(i.net_sales_amount - pm.net_sales_amount AS DOUBLE) / nullif(CAST(pm.net_sales_amount AS DOUBLE), 0)
         AS month_over_month_growth,
       py.net_sales_amount AS prior_year_net_sales_amount,
       CAST(i.net_sales_amount - py.net_sales_amount AS DOUBLE) / nullif(CAST(py.net_sales_amount AS DOUBLE), 0)
         AS year_over_year_growth
FROM i LEFT JOIN i pm ON pm.idx = i.idx - 1 LEFT JOIN i py ON py.idx = i.idx - 12
ORDER BY i.order_year, i.order_month"""
HIGH_DISCOUNT_LOW_SALES_SQL = f"""WITH m AS ({MART_PRODUCT_SQL})
SELECT {", ".join(_PRODUCT_KEYS)}, {_DISCOUNT_VIEW} FROM m WHERE discount_rate >= 0.10 AND net_sales_amount < 10000"""
FILTERED_REPORT_SQL = f"WITH t AS ({MONTHLY_TREND_SQL}) SELECT * FROM t WHERE order_year IN (2023) ORDER BY order_year, order_month"

_CUSTOMER_COLUMNS = ["customer_key", "customer_id", *_CUSTOMER_ATTRS, "modified_at", "is_late_arriving"]

RESOLVE_LATE_MEMBERS_SQL = f"""
WITH d AS ({DIM_CUSTOMER_SQL}),
n AS (
  SELECT d.*, {", ".join(f"lead({c}) OVER w AS next_{c}" for c in [c for c in _CUSTOMER_COLUMNS if c != "customer_id"])},
         lead(valid_from) OVER w AS next_from
  FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT {", ".join(
    "customer_id" if c == "customer_id" else
    f"CASE WHEN is_late_arriving AND next_from IS NOT NULL AND NOT next_is_late_arriving THEN next_{c} ELSE {c} END AS {c}"
    for c in _CUSTOMER_COLUMNS)}, valid_from, valid_to
FROM n
"""

_DETAIL_RULES = [
    ("discount_in_range", "unit_price_discount BETWEEN 0 AND 1"),
    ("line_total_non_negative", "line_total >= 0"),
    ("modified_at_required", "modified_at IS NOT NULL"),
    ("product_id_required", "product_id IS NOT NULL"),
    ("quantity_positive", "order_quantity > 0"),
    ("sales_order_detail_id_required", "sales_order_detail_id IS NOT NULL"),
    ("sales_order_id_required", "sales_order_id IS NOT NULL"),
    ("special_offer_id_required", "special_offer_id IS NOT NULL"),
    ("unit_price_non_negative", "unit_price >= 0"),
]

EXPECT_QUARANTINE_SQL = f"""
WITH typed AS (
  SELECT SalesOrderID AS sales_order_id, SalesOrderDetailID AS sales_order_detail_id,
         TRY_CAST(OrderQty AS INTEGER) AS order_quantity, ProductID AS product_id, SpecialOfferID AS special_offer_id,
         TRY_CAST(UnitPrice AS DECIMAL(18,4)) AS unit_price,
         TRY_CAST(UnitPriceDiscount AS DECIMAL(18,4)) AS unit_price_discount,
         TRY_CAST(LineTotal AS DECIMAL(18,4)) AS line_total, {_ts('ModifiedDate')} AS modified_at,
         extract_file AS source_file, extracted_at
  FROM order_detail
),
flagged AS (
  SELECT *, list_filter([{", ".join(f"CASE WHEN coalesce({rule}, false) THEN NULL ELSE '{name}' END" for name, rule in _DETAIL_RULES)}],
                        lambda x: x IS NOT NULL) AS failed_rules
  FROM typed
)
SELECT * FROM flagged WHERE len(failed_rules) > 0
"""

_STAR = f"""fact AS ({FACT_INTERNET_SALES_SQL}), dp AS ({DIM_PRODUCT_SQL}), dc AS ({DIM_CUSTOMER_SQL}),
dt AS ({DIM_SALES_TERRITORY_SQL}), dcur AS ({DIM_CURRENCY_SQL}), dpr AS ({DIM_PROMOTION_SQL}), cal AS ({DIM_DATE_SQL})"""
_MARTS = f"""ml AS ({MART_ORDER_LINE_SQL}), mm AS ({MART_MONTHLY_SQL}), mp AS ({MART_PRODUCT_SQL}),
mt AS ({MART_TERRITORY_SQL}), ms AS ({MART_CUSTOMER_SEGMENTS_SQL})"""
_MART_NAMES = [("mart_monthly", "mm"), ("mart_product", "mp"), ("mart_territory", "mt"), ("mart_customer_segments", "ms")]

AUDIT_FACT_GRAIN_SQL = f"""WITH {_STAR},
g AS (SELECT count(*) AS n FROM fact GROUP BY sales_order_id, sales_order_detail_id)
SELECT count(*) FILTER (WHERE n > 1) AS duplicate_grain_keys, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS excess_rows FROM g"""

AUDIT_MART_GRAIN_SQL = f"""WITH {_MARTS},
g AS (SELECT count(*) AS n FROM ml GROUP BY sales_order_id, sales_order_detail_id)
SELECT count(*) FILTER (WHERE n > 1) AS duplicate_grain_keys FROM g"""

AUDIT_MART_COUNT_SQL = f"""WITH {_STAR}, {_MARTS}
SELECT (SELECT count(*) FROM fact) AS fact_rows, (SELECT count(*) FROM ml) AS mart_rows,
       (SELECT count(*) FROM ml) - (SELECT count(*) FROM fact) AS difference"""

AUDIT_FACT_COUNT_SQL = f"""WITH {_STAR}, lines AS ({CLEAN_ORDER_DETAIL_SQL}), headers AS ({CLEAN_ORDER_HEADER_SQL}),
newest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sales_order_id
                          ORDER BY modified_at DESC, extracted_at DESC) AS rn FROM headers) WHERE rn = 1),
src AS (SELECT DISTINCT sales_order_id, sales_order_detail_id FROM lines
        WHERE sales_order_id IN (SELECT sales_order_id FROM newest WHERE online_order_flag))
SELECT (SELECT count(*) FROM src) AS source_lines, (SELECT count(*) FROM fact) AS fact_rows,
       (SELECT count(*) FROM src) - (SELECT count(*) FROM fact) AS difference"""

AUDIT_CALENDAR_COVERAGE_SQL = f"""WITH h AS ({CLEAN_ORDER_HEADER_SQL}), cal AS ({DIM_DATE_SQL})
{" UNION ALL ".join(
    f"SELECT '{r}' AS role, count(*) AS missing_dates FROM (SELECT DISTINCT CAST({r}_date AS DATE) AS d FROM h "
    f"WHERE {r}_date IS NOT NULL) x WHERE d NOT IN (SELECT date FROM cal)" for r in ["order", "due", "ship"])}"""

_TYPE2 = [("dim_customer", "dc", "customer_id"), ("dim_product", "dp", "product_id"),
          ("dim_currency", "dcur", "currency_rate_id"), ("dim_sales_territory", "dt", "territory_id")]

AUDIT_CURRENT_ROWS_SQL = f"""WITH {_STAR}
{" UNION ALL ".join(
    f"SELECT '{name}' AS dimension, CAST(coalesce(sum(n), 0) AS BIGINT) AS current_rows, "
    f"count(*) FILTER (WHERE n > 1) AS duplicate_current_keys "
    f"FROM (SELECT count(*) AS n FROM {alias} {'WHERE valid_to IS NULL' if name != 'dim_promotion' else ''} GROUP BY {key})"
    for name, alias, key in [_TYPE2[0], _TYPE2[1], ("dim_promotion", "dpr", "special_offer_id"), _TYPE2[2], _TYPE2[3]])}"""

AUDIT_SCD2_OVERLAP_SQL = f"""WITH {_STAR}
{" UNION ALL ".join(
    f"SELECT '{name}' AS dimension, "
    f"count(*) FILTER (WHERE nxt IS NOT NULL AND valid_to IS NOT NULL AND valid_to > nxt) AS reference_overlaps, "
    f"count(*) FILTER (WHERE nxt IS NOT NULL AND (valid_to IS NULL OR valid_to > nxt)) AS strict_overlaps "
    f"FROM (SELECT valid_to, lead(valid_from) OVER (PARTITION BY {key} ORDER BY valid_from) AS nxt FROM {alias})"
    for name, alias, key in _TYPE2)}"""


def _dupes(table: str, keys: str, where: str = "") -> str:
    return f"(SELECT count(*) FROM (SELECT count(*) AS n FROM {table} {where} GROUP BY {keys}) WHERE n > 1)"


AUDIT_UNIQUE_KEYS_SQL = f"""WITH {_STAR}
SELECT 'dim_date' AS table_name, {_dupes('cal', 'date_key')} AS duplicate_keys, {_dupes('cal', 'date_key')} AS duplicate_surrogate_keys
UNION ALL SELECT 'dim_promotion', {_dupes('dpr', 'special_offer_id')}, {_dupes('dpr', 'promotion_key')}
UNION ALL SELECT 'dim_product', {_dupes('dp', 'product_id', 'WHERE valid_to IS NULL')}, {_dupes('dp', 'product_key')}
UNION ALL SELECT 'dim_customer', {_dupes('dc', 'customer_id', 'WHERE valid_to IS NULL')}, {_dupes('dc', 'customer_key')}
UNION ALL SELECT 'dim_currency', {_dupes('dcur', 'currency_rate_id', 'WHERE valid_to IS NULL')}, {_dupes('dcur', 'currency_key')}
UNION ALL SELECT 'dim_sales_territory', {_dupes('dt', 'territory_id', 'WHERE valid_to IS NULL')}, {_dupes('dt', 'sales_territory_key')}
UNION ALL SELECT 'fact_internet_sales', {_dupes('fact', 'sales_order_id, sales_order_detail_id')},
                 {_dupes('fact', 'sales_order_id, sales_order_detail_id')}"""

_DISPLAY = [
    "product_name", "product_category_name", "product_subcategory_name", "product_line", "product_class",
    "product_style", "product_color", "customer_name", "yearly_income", "education", "occupation", "gender",
    "marital_status", "home_owner_flag", "commute_distance", "customer_city", "customer_state_province",
    "territory_name", "territory_group",
]
AUDIT_DISPLAY_FIELDS_SQL = f"""WITH {_MARTS}
{" UNION ALL ".join(f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM ml" for c in _DISPLAY)}"""

_LABELS = {
    "mart_monthly": ["order_year", "order_month", "order_month_name"],
    "mart_product": ["product_category_name", "product_subcategory_name", "product_name"],
    "mart_territory": ["territory_group", "territory_name", "territory_country_region_code"],
    "mart_customer_segments": _SEGMENT_KEYS,
}
AUDIT_GROUP_LABELS_SQL = f"""WITH {_MARTS}
{" UNION ALL ".join(
    f"SELECT '{name}' AS mart_name, count(*) FILTER (WHERE {' OR '.join(c + ' IS NULL' for c in _LABELS[name])}) "
    f"AS null_label_rows FROM {alias}" for name, alias in _MART_NAMES)}"""

AUDIT_MART_TOTALS_SQL = f"""WITH {_STAR}, {_MARTS}
SELECT (SELECT sum(sales_amount_before_discount) FROM fact) - (SELECT sum(gross_sales_amount) FROM ml) AS gross_difference,
       (SELECT sum(sales_amount) FROM fact) - (SELECT sum(net_sales_amount) FROM ml) AS net_difference,
       (SELECT sum(discount_amount) FROM fact) - (SELECT sum(discount_amount) FROM ml) AS discount_difference,
       CAST((SELECT sum(order_quantity) FROM fact) - (SELECT sum(order_quantity) FROM ml) AS BIGINT) AS quantity_difference"""

AUDIT_AGGREGATE_TOTALS_SQL = f"""WITH {_MARTS}
{" UNION ALL ".join(
    f"SELECT '{name}' AS mart_name, "
    f"CAST(coalesce((SELECT sum(order_line_count) FROM {a}), 0) - (SELECT count(*) FROM ml) AS BIGINT) AS line_count_difference, "
    f"CAST((SELECT sum(order_quantity) FROM {a}) - (SELECT sum(order_quantity) FROM ml) AS BIGINT) AS quantity_difference, "
    f"(SELECT sum(gross_sales_amount) FROM {a}) - (SELECT sum(gross_sales_amount) FROM ml) AS gross_difference, "
    f"(SELECT sum(net_sales_amount) FROM {a}) - (SELECT sum(net_sales_amount) FROM ml) AS net_difference, "
    f"(SELECT sum(discount_amount) FROM {a}) - (SELECT sum(discount_amount) FROM ml) AS discount_difference"
    for name, a in _MART_NAMES)}"""


def _rate_checks(alias: str) -> str:
    pairs = [("average_order_value", "net_sales_amount", "order_count"),
             ("discount_rate", "discount_amount", "gross_sales_amount")]
    mism, zero, null = [], [], []
    for ratio, num, den in pairs:
        d = f"CAST({den} AS DOUBLE)"
        e = f"(CAST({num} AS DOUBLE) / {d})"
        nz = f"coalesce({d} <> 0, false)"
        mism.append(f"({nz} AND {ratio} IS NOT NULL AND abs({ratio} - {e}) > 1e-9 * greatest(abs({e}), 1e-300))")
        zero.append(f"(NOT {nz} AND {ratio} IS NOT NULL)")
        null.append(f"({nz} AND {ratio} IS NULL)")
    return (f"count(*) FILTER (WHERE {' OR '.join(mism)}) AS formula_mismatches, "
            f"count(*) FILTER (WHERE {' OR '.join(zero)}) AS zero_divisor_non_null, "
            f"count(*) FILTER (WHERE {' OR '.join(null)}) AS null_with_divisor FROM {alias}")


AUDIT_RATES_SQL = f"""WITH {_MARTS}
{" UNION ALL ".join(f"SELECT '{name}' AS mart_name, {_rate_checks(a)}" for name, a in _MART_NAMES)}"""

AUDIT_FOREIGN_KEYS_SQL = f"""WITH {_STAR}
{" UNION ALL ".join(
    f"SELECT '{fk}' AS key_name, count(*) FILTER (WHERE {fk} IS NULL OR {fk} NOT IN (SELECT {dk} FROM {d})) AS orphan_rows FROM fact"
    for fk, d, dk in [("product_key", "dp", "product_key"), ("customer_key", "dc", "customer_key"),
                      ("promotion_key", "dpr", "promotion_key"), ("currency_key", "dcur", "currency_key"),
                      ("sales_territory_key", "dt", "sales_territory_key"),
                      ("order_date_key", "cal", "date_key"), ("due_date_key", "cal", "date_key")])}
UNION ALL SELECT 'ship_date_key', count(*) FILTER (WHERE ship_date_key IS NOT NULL
                                                   AND ship_date_key NOT IN (SELECT date_key FROM cal)) FROM fact"""

AUDIT_MEASURES_SQL = f"""WITH {_STAR}, lines AS ({CLEAN_ORDER_DETAIL_SQL}),
src AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sales_order_id, sales_order_detail_id
                       ORDER BY modified_at DESC, extracted_at DESC) AS rn FROM lines) WHERE rn = 1),
j AS (SELECT f.order_quantity, f.unit_price, f.sales_amount, s.order_quantity AS s_q, s.unit_price AS s_p,
             s.line_total AS s_t, s.sales_order_id IS NOT NULL AS found
      FROM fact f LEFT JOIN src s USING (sales_order_id, sales_order_detail_id))
{" UNION ALL ".join(
    f"SELECT '{m}' AS measure_name, count(*) FILTER (WHERE found) AS compared_rows, "
    f"CAST(max(CASE WHEN found THEN abs({m} - {s}) END) AS DECIMAL(18,4)) AS max_abs_difference, "
    f"count(*) FILTER (WHERE NOT found) AS unmatched_rows FROM j"
    for m, s in [("order_quantity", "s_q"), ("unit_price", "s_p"), ("sales_amount", "s_t")])}"""

_REPORTED = {
    "kpi_summary": KPI_SUMMARY_SQL, "monthly_trend": MONTHLY_TREND_SQL, "yearly_summary": YEARLY_SUMMARY_SQL,
    "category_performance": CATEGORY_PERFORMANCE_SQL, "subcategory_performance": SUBCATEGORY_PERFORMANCE_SQL,
    "top_products": TOP_PRODUCTS_SQL, "territory_group_performance": TERRITORY_GROUP_PERFORMANCE_SQL,
    "territory_ranking": TERRITORY_RANKING_SQL, "income_segments": INCOME_SEGMENTS_SQL,
    "education_occupation": EDUCATION_OCCUPATION_SQL, "top_segments": TOP_SEGMENTS_SQL,
}

AUDIT_REPORTS_SQL = f"""WITH {_MARTS}, kpi AS ({KPI_SUMMARY_SQL}),
{", ".join(f"r_{n} AS ({q})" for n, q in _REPORTED.items())},
tot AS (SELECT sum(net_sales_amount) AS n, sum(gross_sales_amount) AS g, sum(discount_amount) AS d,
               sum(order_quantity) AS q, sum(order_count) AS o FROM mm),
empty AS (SELECT {" + ".join(f"(CASE WHEN (SELECT count(*) FROM r_{n}) = 0 THEN 1 ELSE 0 END)" for n in _REPORTED)} AS e)
SELECT 'kpi_net' AS check_name, CAST(coalesce(kpi.net_sales_amount - tot.n, 0) AS DECIMAL(38,6)) AS difference FROM kpi, tot
UNION ALL SELECT 'kpi_gross', CAST(coalesce(kpi.gross_sales_amount - tot.g, 0) AS DECIMAL(38,6)) FROM kpi, tot
UNION ALL SELECT 'kpi_discount', CAST(coalesce(kpi.discount_amount - tot.d, 0) AS DECIMAL(38,6)) FROM kpi, tot
UNION ALL SELECT 'kpi_quantity', CAST(coalesce(kpi.order_quantity - tot.q, 0) AS DECIMAL(38,6)) FROM kpi, tot
UNION ALL SELECT 'kpi_orders', CAST(coalesce(kpi.order_count - tot.o, 0) AS DECIMAL(38,6)) FROM kpi, tot
UNION ALL SELECT 'kpi_customers', CAST(kpi.customer_count - (SELECT count(DISTINCT customer_id) FROM ml) AS DECIMAL(38,6)) FROM kpi
UNION ALL SELECT 'empty_reports', CAST(e AS DECIMAL(38,6)) FROM empty"""

# One branch per report: its groups as text, exact counts of the wide mart and summed counts of the report's mart.
def _exact(report: str, mart: str, by: list[str]) -> str:
    keys = ", ".join(by)
    group = f"GROUP BY {keys}" if by else ""
    pair = " AND ".join(f"e.{k} IS NOT DISTINCT FROM s.{k}" for k in by) or "true"
    names = [f"CAST(e.{k} AS VARCHAR)" for k in by] + ["CAST(NULL AS VARCHAR)"] * (3 - len(by))
    head = f"{keys}, " if by else ""
    return f"""SELECT '{report}' AS report_name, {names[0]} AS group_1, {names[1]} AS group_2, {names[2]} AS group_3,
  {', '.join('e.' + c for c in _EXACT_COLUMNS)}, coalesce(s.o, 0) AS summed_order_count, coalesce(s.c, 0) AS summed_customer_count,
  CAST(e.net_sales_amount AS DOUBLE) / nullif(CAST(s.o AS DOUBLE), 0) AS summed_average_order_value
FROM (SELECT {head}{_NINE} FROM ml {group}) e
JOIN (SELECT {head}CAST(sum(order_count) AS BIGINT) AS o, CAST(sum(customer_count) AS BIGINT) AS c FROM {mart} {group}) s ON {pair}"""


_EXACT_COLUMNS = ["order_line_count", "order_count", "customer_count", "order_quantity", "gross_sales_amount", "net_sales_amount",
                  "discount_amount", "average_order_value", "discount_rate"]
MART_ORDER_LINE_EXACT_METRICS_SQL = f"WITH {_MARTS} " + " UNION ALL ".join([
    _exact("kpi_summary", "mm", []),
    _exact("yearly_summary", "mm", ["order_year"]),
    _exact("category_performance", "mp", ["product_category_name"]),
    _exact("subcategory_performance", "mp", ["product_category_name", "product_subcategory_name"]),
    _exact("territory_group_performance", "mt", ["territory_group"]),
    _exact("income_segments", "ms", ["yearly_income"]),
    _exact("education_occupation", "ms", ["education", "occupation"]),
    _exact("segment_comparison", "ms", ["yearly_income", "education", "occupation"]),
])

# Every delivery month is restaged from scratch.
SALES_RESTATEMENT_SQL = f"""WITH d AS ({CLEAN_ORDER_DETAIL_SQL}), h AS ({CLEAN_ORDER_HEADER_SQL}),
months AS (SELECT DISTINCT CAST(date_trunc('month', extracted_at) AS DATE) AS m
           FROM (SELECT extracted_at FROM order_detail UNION ALL SELECT extracted_at FROM order_header)),
l AS (SELECT m, sales_order_id, line_total FROM months JOIN d ON date_trunc('month', d.extracted_at) <= m
      QUALIFY row_number() OVER (PARTITION BY m, sales_order_id, sales_order_detail_id
                                 ORDER BY modified_at DESC, extracted_at DESC, line_total DESC) = 1),
o AS (SELECT m, sales_order_id, online_order_flag, order_date FROM months JOIN h ON date_trunc('month', h.extracted_at) <= m
      QUALIFY row_number() OVER (PARTITION BY m, sales_order_id ORDER BY modified_at DESC, extracted_at DESC,
                                 online_order_flag DESC NULLS LAST, order_date DESC) = 1),
s AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, m, count(*) AS n, sum(line_total) AS net
      FROM l JOIN o USING (m, sales_order_id) WHERE online_order_flag GROUP BY ALL),
g AS (SELECT f.order_month, months.m, coalesce(s.n, 0) AS n, coalesce(s.net, 0) AS net
      FROM (SELECT order_month, min(m) AS first FROM s GROUP BY ALL) f JOIN months ON months.m >= f.first
      LEFT JOIN s ON s.order_month = f.order_month AND s.m = months.m)
SELECT order_month, m AS delivery_month, n AS order_line_count, net AS net_sales_amount,
       net - coalesce(lag(net) OVER (PARTITION BY order_month ORDER BY m), 0) AS change_amount FROM g"""

CUSTOMER_CONTACTS_SQL = f"""WITH c AS ({DIM_CUSTOMER_SQL})
SELECT customer_id, account_number, title, first_name, last_name,
       (SELECT first(EmailAddress ORDER BY EmailAddressID DESC) FROM email_address e WHERE e.BusinessEntityID = c.person_id
          AND e.extracted_at = (SELECT max(extracted_at) FROM email_address) AND EmailAddressID IS NOT NULL
          AND {_ts('ModifiedDate')} IS NOT NULL) AS email_address,
       email_promotion, city, postal_code, country_region_code,
       (SELECT max(Name) FROM country_region r WHERE r.CountryRegionCode = c.country_region_code
          AND r.extracted_at = (SELECT max(extracted_at) FROM country_region)
          AND {_ts('ModifiedDate')} IS NOT NULL) AS country_region_name
FROM c WHERE valid_to IS NULL AND person_id IS NOT NULL"""

CUSTOMER_RETENTION_SQL = f"""WITH l AS (SELECT *, date_trunc('month', order_date) AS m FROM ({MART_ORDER_LINE_SQL}) WHERE customer_id IS NOT NULL),
f AS (SELECT customer_id, min(m) AS cohort FROM l GROUP BY ALL),
n AS (SELECT cohort, count(*) AS size FROM f GROUP BY ALL)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(datediff('month', cohort, m) AS INTEGER) AS months_since_first,
       any_value(size) AS cohort_customers, count(DISTINCT customer_id) AS active_customers, count(DISTINCT sales_order_id) AS order_count,
       sum(net_sales_amount) AS net_sales_amount, count(DISTINCT customer_id) / CAST(any_value(size) AS DOUBLE) AS retention_rate
FROM l JOIN f USING (customer_id) JOIN n USING (cohort) GROUP BY cohort, m"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""WITH l AS (SELECT DISTINCT sales_order_id AS o, product_id AS p FROM ({MART_ORDER_LINE_SQL}) WHERE product_id IS NOT NULL),
n AS (SELECT p, count(*) AS n FROM l GROUP BY p)
SELECT a.p AS product_id_a, b.p AS product_id_b, count(*) AS order_count, any_value(na.n) AS order_count_a, any_value(nb.n) AS order_count_b,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT o) FROM l) / (any_value(na.n) * any_value(nb.n)) AS lift
FROM l a JOIN l b ON a.o = b.o AND a.p < b.p JOIN n na ON na.p = a.p JOIN n nb ON nb.p = b.p GROUP BY a.p, b.p"""


_RELEASED_COLUMNS = """sales_order_id, sales_order_detail_id, order_quantity, product_id, special_offer_id, unit_price,
  unit_price_discount, line_total, modified_at, source_file, extracted_at"""

QUARANTINE_RETRY_SQL = f"""
WITH q AS ({EXPECT_QUARANTINE_SQL}),
shares AS (
  SELECT * REPLACE (CAST(round(unit_price_discount / 100.0, 4) AS DECIMAL(18,4)) AS unit_price_discount)
  FROM (SELECT * REPLACE (CAST(unit_price_discount AS DECIMAL(18,4)) AS unit_price_discount) FROM q)
  WHERE unit_price_discount > 1 AND unit_price_discount <= 100
),
repaired AS (
  SELECT * REPLACE (TRY_CAST(round(
    unit_price * CAST(1 - unit_price_discount AS DECIMAL(5,4)) * CAST(order_quantity AS DECIMAL(10,0)), 4) AS DECIMAL(18,4)) AS line_total)
  FROM shares
)
SELECT {_RELEASED_COLUMNS} FROM repaired WHERE {" AND ".join(rule for _, rule in _DETAIL_RULES)}
"""


def _with_real_keys(dim: str, member: str, key: str) -> str:
    """A history's keys and intervals, a placeholder with the key of the real version after it."""
    return f"""SELECT {member}, valid_from, valid_to,
  CASE WHEN is_late_arriving AND NOT lead(is_late_arriving) OVER w THEN lead({key}) OVER w ELSE {key} END AS {key}
  FROM {dim} WINDOW w AS (PARTITION BY {member} ORDER BY valid_from)"""


def _rebooked(dimension: str, history: str, member: str, key: str, line_member: str) -> str:
    return f"""SELECT f.sales_order_id, f.sales_order_detail_id, '{dimension}' AS dimension_name, {line_member} AS member_id,
  f.{key} AS placeholder_key, {_pit(history, member, key, line_member)} AS member_key
  FROM f JOIN o USING (sales_order_id) JOIN l ON l.sales_order_id = f.sales_order_id AND l.sales_order_detail_id = f.sales_order_detail_id"""


LATE_MEMBER_FACT_REPAIR_SQL = f"""
WITH f AS ({FACT_INTERNET_SALES_SQL}),
o AS (SELECT * FROM ({CLEAN_ORDER_HEADER_SQL})
      QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY modified_at DESC, extracted_at DESC) = 1),
l AS (SELECT * FROM ({CLEAN_ORDER_DETAIL_SQL})
      QUALIFY row_number() OVER (PARTITION BY sales_order_id, sales_order_detail_id ORDER BY modified_at DESC, extracted_at DESC) = 1),
dc AS ({DIM_CUSTOMER_SQL}), dp AS ({DIM_PRODUCT_SQL}), ds AS ({DIM_SALES_TERRITORY_SQL}),
rc AS ({_with_real_keys("dc", "customer_id", "customer_key")}),
rp AS ({_with_real_keys("dp", "product_id", "product_key")}),
rs AS ({_with_real_keys("ds", "territory_id", "sales_territory_key")}),
booked AS (
  {_rebooked("dim_customer", "rc", "customer_id", "customer_key", "o.customer_id")}
  UNION ALL {_rebooked("dim_product", "rp", "product_id", "product_key", "l.product_id")}
  UNION ALL {_rebooked("dim_sales_territory", "rs", "territory_id", "sales_territory_key", "o.territory_id")}
)
SELECT * FROM booked WHERE member_key <> placeholder_key
"""


ORACLE_SQL: dict[str, str] = {
    "quarantine_retry": QUARANTINE_RETRY_SQL,
    "late_member_fact_repair": LATE_MEMBER_FACT_REPAIR_SQL,
    "mart_order_line_exact_metrics": MART_ORDER_LINE_EXACT_METRICS_SQL,
    "sales_restatement": SALES_RESTATEMENT_SQL,
    "customer_contacts": CUSTOMER_CONTACTS_SQL,
    "customer_retention": CUSTOMER_RETENTION_SQL,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
    "clean_order_header": CLEAN_ORDER_HEADER_SQL,
    "clean_order_detail": CLEAN_ORDER_DETAIL_SQL,
    "clean_product": CLEAN_PRODUCT_SQL,
    "clean_product_subcategory": CLEAN_PRODUCT_SUBCATEGORY_SQL,
    "clean_product_category": CLEAN_PRODUCT_CATEGORY_SQL,
    "clean_sales_customer": CLEAN_SALES_CUSTOMER_SQL,
    "clean_state_province": CLEAN_STATE_PROVINCE_SQL,
    "clean_sales_territory": CLEAN_SALES_TERRITORY_SQL,
    "clean_special_offer": CLEAN_SPECIAL_OFFER_SQL,
    "clean_currency_rate": CLEAN_CURRENCY_RATE_SQL,
    "dim_date": DIM_DATE_SQL,
    "dim_promotion": DIM_PROMOTION_SQL,
    "dim_sales_territory": DIM_SALES_TERRITORY_SQL,
    "dim_currency": DIM_CURRENCY_SQL,
    "dim_product": DIM_PRODUCT_SQL,
    "clean_person": CLEAN_PERSON_SQL,
    "clean_address": CLEAN_ADDRESS_SQL,
    "dim_customer": DIM_CUSTOMER_SQL,
    "fact_internet_sales": FACT_INTERNET_SALES_SQL,
    "mart_order_line": MART_ORDER_LINE_SQL,
    "mart_monthly": MART_MONTHLY_SQL,
    "mart_product": MART_PRODUCT_SQL,
    "mart_territory": MART_TERRITORY_SQL,
    "mart_customer_segments": MART_CUSTOMER_SEGMENTS_SQL,
    "kpi_summary": KPI_SUMMARY_SQL,
    "monthly_trend": MONTHLY_TREND_SQL,
    "yearly_summary": YEARLY_SUMMARY_SQL,
    "monthly_discount_impact": MONTHLY_DISCOUNT_IMPACT_SQL,
    "category_performance": CATEGORY_PERFORMANCE_SQL,
    "subcategory_performance": SUBCATEGORY_PERFORMANCE_SQL,
    "top_products": TOP_PRODUCTS_SQL,
    "high_discount_products": HIGH_DISCOUNT_PRODUCTS_SQL,
    "territory_group_performance": TERRITORY_GROUP_PERFORMANCE_SQL,
    "territory_ranking": TERRITORY_RANKING_SQL,
    "territory_discounts": TERRITORY_DISCOUNTS_SQL,
    "income_segments": INCOME_SEGMENTS_SQL,
    "education_occupation": EDUCATION_OCCUPATION_SQL,
    "top_segments": TOP_SEGMENTS_SQL,
    "segment_comparison": SEGMENT_COMPARISON_SQL,
    "product_discount_ranking": PRODUCT_DISCOUNT_RANKING_SQL,
    "territory_discount_ranking": TERRITORY_DISCOUNT_RANKING_SQL,
    "average_selling_price": AVERAGE_SELLING_PRICE_SQL,
    "discounted_sales": DISCOUNTED_SALES_SQL,
    "sales_growth": SALES_GROWTH_SQL,
    "high_discount_low_sales": HIGH_DISCOUNT_LOW_SALES_SQL,
    "filtered_report": FILTERED_REPORT_SQL,
    "resolve_late_members": RESOLVE_LATE_MEMBERS_SQL,
    "audit_fact_grain": AUDIT_FACT_GRAIN_SQL,
    "audit_mart_grain": AUDIT_MART_GRAIN_SQL,
    "audit_mart_count": AUDIT_MART_COUNT_SQL,
    "audit_fact_count": AUDIT_FACT_COUNT_SQL,
    "audit_calendar_coverage": AUDIT_CALENDAR_COVERAGE_SQL,
    "audit_current_rows": AUDIT_CURRENT_ROWS_SQL,
    "audit_scd2_overlap": AUDIT_SCD2_OVERLAP_SQL,
    "audit_unique_keys": AUDIT_UNIQUE_KEYS_SQL,
    "audit_display_fields": AUDIT_DISPLAY_FIELDS_SQL,
    "audit_group_labels": AUDIT_GROUP_LABELS_SQL,
    "audit_mart_totals": AUDIT_MART_TOTALS_SQL,
    "audit_aggregate_totals": AUDIT_AGGREGATE_TOTALS_SQL,
    "audit_rates": AUDIT_RATES_SQL,
    "audit_foreign_keys": AUDIT_FOREIGN_KEYS_SQL,
    "audit_measures": AUDIT_MEASURES_SQL,
    "audit_reports": AUDIT_REPORTS_SQL,
    "expect_quarantine": EXPECT_QUARANTINE_SQL,
    # Jobs that build the same table another way: one snapshot or load at a
    # time, or from streams of delivered files.
    "scd2_replay_product": DIM_PRODUCT_SQL,
    "stream_cleanse_order_detail": CLEAN_ORDER_DETAIL_SQL,
    "fact_incremental_upsert": FACT_INTERNET_SALES_SQL,
}
