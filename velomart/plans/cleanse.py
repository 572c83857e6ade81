"""Cleansing jobs: type, rename and rule-filter each raw source.

Every job is one projection plus one filter, so it runs unchanged on a batch
DataFrame or a stream.  The column mappings and rules are plain data below;
:func:`clean` applies a spec, :func:`quarantine` returns the rejected rows
with the names of the rules they broke, and :func:`rule_metrics` counts
passed and failed rows per rule in one scan.

Conventions for every source: text times parse as ``yyyy-MM-ddTHH:mm:ss``
(a space is also accepted) and malformed or impossible ones become NULL;
money becomes ``decimal(18,4)``, ids ``bigint`` and counts ``int``; strings
pass unchanged.  ``modified_at`` is required everywhere, and ``source_file``
and ``extracted_at`` carry the delivered file and its write time.  Repeated
rows are kept: choosing the newest row per key is the job of the layers
that need one row per key.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.functions.geo import with_point
from velomart.functions.parse import parse_date
from velomart.functions.xml import survey_fields
from velomart.operators.conform import Field, conform_columns
from velomart.operators.quality import expect_drop, expect_metrics, expect_quarantine

MONEY = "decimal(18,4)"
RATE = "decimal(18,6)"


def _tail(guid: bool = True) -> list[Field]:
    cols = [Field("rowguid", "row_guid")] if guid else []
    return cols + [
        Field("ModifiedDate", "modified_at", "timestamp"),
        Field("extract_file", "source_file"),
        Field("extracted_at", "extracted_at", "keep"),
    ]


@dataclass(frozen=True)
class CleanSpec:
    """How one raw source becomes its typed table."""

    source: str
    fields: list[Field]
    rules: dict[str, str]
    derive: tuple = field(default=())


def _required(*cols: str) -> dict[str, str]:
    return {f"{c}_required": f"{c} IS NOT NULL" for c in cols}


def _non_negative(*cols: str) -> dict[str, str]:
    return {f"{c}_non_negative": f"{c} >= 0" for c in cols}


# The survey XML children, in document order, and their column names.
SURVEY_ROOT = "IndividualSurvey"
SURVEY_FIELDS = [
    ("TotalPurchaseYTD", "total_purchase_ytd"),
    ("DateFirstPurchase", "date_first_purchase"),
    ("BirthDate", "birth_date"),
    ("MaritalStatus", "marital_status"),
    ("YearlyIncome", "yearly_income"),
    ("Gender", "gender"),
    ("TotalChildren", "total_children"),
    ("NumberChildrenAtHome", "number_children_at_home"),
    ("Education", "education"),
    ("Occupation", "occupation"),
    ("HomeOwnerFlag", "home_owner_flag"),
    ("NumberCarsOwned", "number_cars_owned"),
    ("CommuteDistance", "commute_distance"),
]
SURVEY_DATE = "yyyy-MM-dd'Z'"


def _typed_survey(values: dict) -> dict:
    """Types for the shredded survey text; values that do not convert are NULL."""
    out = {}
    for element, column in SURVEY_FIELDS:
        v = values[element]
        if column == "total_purchase_ytd":
            out[column] = v.try_cast(MONEY)
        elif column in ("date_first_purchase", "birth_date"):
            out[column] = parse_date(v, SURVEY_DATE)
        elif column in ("total_children", "number_children_at_home", "number_cars_owned"):
            out[column] = v.try_cast("int")
        elif column == "home_owner_flag":
            out[column] = F.when(v.isNotNull(), v == "1")
        else:
            out[column] = v
    return out


def _derive_person(df: DataFrame) -> DataFrame:
    raw = survey_fields("demographics_raw", SURVEY_ROOT, [e for e, _ in SURVEY_FIELDS])
    typed = _typed_survey(raw)
    head = [c for c in df.columns if c not in ("row_guid", "modified_at", "source_file", "extracted_at")]
    return df.select(
        *head,
        *[typed[c].alias(c) for _, c in SURVEY_FIELDS],
        "row_guid",
        "modified_at",
        "source_file",
        "extracted_at",
    )


def _derive_address(df: DataFrame) -> DataFrame:
    head = [c for c in df.columns if c not in ("row_guid", "modified_at", "source_file", "extracted_at")]
    return with_point(df, "spatial_location_raw").select(
        *head,
        "latitude",
        "longitude",
        "row_guid",
        "modified_at",
        "source_file",
        "extracted_at",
    )


SPECS: dict[str, CleanSpec] = {
    "order_header": CleanSpec(
        "order_header",
        [
            Field("SalesOrderID", "sales_order_id", "bigint"),
            Field("RevisionNumber", "revision_number", "int"),
            Field("OrderDate", "order_date", "timestamp"),
            Field("DueDate", "due_date", "timestamp"),
            Field("ShipDate", "ship_date", "timestamp"),
            Field("Status", "status", "int"),
            Field("OnlineOrderFlag", "online_order_flag", "boolean"),
            Field("SalesOrderNumber", "sales_order_number"),
            Field("PurchaseOrderNumber", "purchase_order_number"),
            Field("AccountNumber", "account_number"),
            Field("CustomerID", "customer_id", "bigint"),
            Field("SalesPersonID", "sales_person_id", "bigint"),
            Field("TerritoryID", "territory_id", "bigint"),
            Field("BillToAddressID", "bill_to_address_id", "bigint"),
            Field("ShipToAddressID", "ship_to_address_id", "bigint"),
            Field("ShipMethodID", "ship_method_id", "bigint"),
            Field("CreditCardID", "credit_card_id", "bigint"),
            Field("CreditCardApprovalCode", "credit_card_approval_code"),
            Field("CurrencyRateID", "currency_rate_id", "bigint"),
            Field("SubTotal", "sub_total", MONEY),
            Field("TaxAmt", "tax_amount", MONEY),
            Field("Freight", "freight", MONEY),
            Field("TotalDue", "total_due", MONEY),
            *_tail(),
        ],
        {
            **_required("sales_order_id", "sales_order_number", "customer_id", "order_date", "modified_at"),
            "due_date_not_before_order_date": "due_date IS NULL OR due_date >= order_date",
            "ship_date_not_before_order_date": "ship_date IS NULL OR ship_date >= order_date",
            **_non_negative("sub_total", "tax_amount", "freight", "total_due"),
        },
    ),
    "order_detail": CleanSpec(
        "order_detail",
        [
            Field("SalesOrderID", "sales_order_id", "bigint"),
            Field("SalesOrderDetailID", "sales_order_detail_id", "bigint"),
            Field("CarrierTrackingNumber", "carrier_tracking_number"),
            Field("OrderQty", "order_quantity", "int"),
            Field("ProductID", "product_id", "bigint"),
            Field("SpecialOfferID", "special_offer_id", "bigint"),
            Field("UnitPrice", "unit_price", MONEY),
            Field("UnitPriceDiscount", "unit_price_discount", MONEY),
            Field("LineTotal", "line_total", MONEY),
            *_tail(),
        ],
        {
            **_required(
                "sales_order_id", "sales_order_detail_id", "product_id", "special_offer_id", "modified_at"
            ),
            "quantity_positive": "order_quantity > 0",
            "unit_price_non_negative": "unit_price >= 0",
            "line_total_non_negative": "line_total >= 0",
            "discount_in_range": "unit_price_discount BETWEEN 0 AND 1",
        },
    ),
    "person": CleanSpec(
        "person",
        [
            Field("BusinessEntityID", "business_entity_id", "bigint"),
            Field("PersonType", "person_type"),
            Field("NameStyle", "name_style", "boolean"),
            Field("Title", "title"),
            Field("FirstName", "first_name"),
            Field("MiddleName", "middle_name"),
            Field("LastName", "last_name"),
            Field("Suffix", "suffix"),
            Field("EmailPromotion", "email_promotion", "int"),
            Field("Demographics", "demographics_raw"),
            *_tail(),
        ],
        _required("business_entity_id", "modified_at"),
        derive=(_derive_person,),
    ),
    "email_address": CleanSpec(
        "email_address",
        [
            Field("BusinessEntityID", "business_entity_id", "bigint"),
            Field("EmailAddressID", "email_address_id", "bigint"),
            Field("EmailAddress", "email_address"),
            *_tail(),
        ],
        _required("business_entity_id", "email_address_id", "modified_at"),
    ),
    "address": CleanSpec(
        "address",
        [
            Field("AddressID", "address_id", "bigint"),
            Field("AddressLine1", "address_line_1"),
            Field("AddressLine2", "address_line_2"),
            Field("City", "city"),
            Field("StateProvinceID", "state_province_id", "bigint"),
            Field("PostalCode", "postal_code"),
            Field("SpatialLocation", "spatial_location_raw"),
            *_tail(),
        ],
        {
            **_required("address_id", "modified_at"),
            "point_decodes": "spatial_location_raw IS NULL OR (latitude IS NOT NULL AND longitude IS NOT NULL)",
            "latitude_in_range": "latitude IS NULL OR latitude BETWEEN -90 AND 90",
            "longitude_in_range": "longitude IS NULL OR longitude BETWEEN -180 AND 180",
        },
        derive=(_derive_address,),
    ),
    "state_province": CleanSpec(
        "state_province",
        [
            Field("StateProvinceID", "state_province_id", "bigint"),
            Field("StateProvinceCode", "state_province_code"),
            Field("CountryRegionCode", "country_region_code"),
            Field("IsOnlyStateProvinceFlag", "is_only_state_province_flag", "boolean"),
            Field("Name", "state_province_name"),
            Field("TerritoryID", "territory_id", "bigint"),
            *_tail(),
        ],
        _required("state_province_id", "country_region_code", "modified_at"),
    ),
    "country_region": CleanSpec(
        "country_region",
        [
            Field("CountryRegionCode", "country_region_code"),
            Field("Name", "country_region_name"),
            *_tail(guid=False),
        ],
        _required("country_region_code", "modified_at"),
    ),
    "product": CleanSpec(
        "product",
        [
            Field("ProductID", "product_id", "bigint"),
            Field("ProductNumber", "product_number"),
            Field("Name", "product_name"),
            Field("MakeFlag", "make_flag", "boolean"),
            Field("FinishedGoodsFlag", "finished_goods_flag", "boolean"),
            Field("Color", "color"),
            Field("SafetyStockLevel", "safety_stock_level", "int"),
            Field("ReorderPoint", "reorder_point", "int"),
            Field("StandardCost", "standard_cost", MONEY),
            Field("ListPrice", "list_price", MONEY),
            Field("Size", "size"),
            Field("SizeUnitMeasureCode", "size_unit_measure_code"),
            Field("WeightUnitMeasureCode", "weight_unit_measure_code"),
            Field("Weight", "weight", MONEY),
            Field("DaysToManufacture", "days_to_manufacture", "int"),
            Field("ProductLine", "product_line"),
            Field("Class", "class"),
            Field("Style", "style"),
            Field("ProductSubcategoryID", "product_subcategory_id", "bigint"),
            Field("ProductModelID", "product_model_id", "bigint"),
            Field("SellStartDate", "sell_start_date", "timestamp"),
            Field("SellEndDate", "sell_end_date", "timestamp"),
            *_tail(),
        ],
        {
            **_required("product_id", "product_number", "modified_at"),
            **_non_negative(
                "safety_stock_level", "reorder_point", "standard_cost", "list_price", "days_to_manufacture"
            ),
            "weight_null_or_non_negative": "weight IS NULL OR weight >= 0",
            "sell_end_not_before_start": (
                "sell_end_date IS NULL OR sell_start_date IS NULL OR sell_end_date >= sell_start_date"
            ),
        },
    ),
    "product_subcategory": CleanSpec(
        "product_subcategory",
        [
            Field("ProductSubcategoryID", "product_subcategory_id", "bigint"),
            Field("ProductCategoryID", "product_category_id", "bigint"),
            Field("Name", "product_subcategory_name"),
            *_tail(),
        ],
        _required("product_subcategory_id", "product_category_id", "modified_at"),
    ),
    "product_category": CleanSpec(
        "product_category",
        [
            Field("ProductCategoryID", "product_category_id", "bigint"),
            Field("Name", "product_category_name"),
            *_tail(),
        ],
        _required("product_category_id", "modified_at"),
    ),
    "sales_customer": CleanSpec(
        "sales_customer",
        [
            Field("CustomerID", "customer_id", "bigint"),
            Field("PersonID", "person_id", "bigint"),
            Field("StoreID", "store_id", "bigint"),
            Field("TerritoryID", "territory_id", "bigint"),
            Field("AccountNumber", "account_number"),
            *_tail(),
        ],
        _required("customer_id", "modified_at"),
    ),
    "sales_territory": CleanSpec(
        "sales_territory",
        [
            Field("TerritoryID", "territory_id", "bigint"),
            Field("Name", "territory_name"),
            Field("CountryRegionCode", "country_region_code"),
            Field("Group", "territory_group"),
            Field("SalesYTD", "sales_ytd", MONEY),
            Field("SalesLastYear", "sales_last_year", MONEY),
            Field("CostYTD", "cost_ytd", MONEY),
            Field("CostLastYear", "cost_last_year", MONEY),
            *_tail(),
        ],
        {
            **_required("territory_id", "modified_at"),
            **_non_negative("sales_ytd", "sales_last_year", "cost_ytd", "cost_last_year"),
        },
    ),
    "special_offer": CleanSpec(
        "special_offer",
        [
            Field("SpecialOfferID", "special_offer_id", "bigint"),
            Field("Description", "description"),
            Field("DiscountPct", "discount_pct", "decimal(10,4)"),
            Field("Type", "promotion_type"),
            Field("Category", "promotion_category"),
            Field("StartDate", "start_date", "timestamp"),
            Field("EndDate", "end_date", "timestamp"),
            Field("MinQty", "min_qty", "int"),
            Field("MaxQty", "max_qty", "int"),
            *_tail(),
        ],
        {
            **_required("special_offer_id", "modified_at"),
            "discount_in_range": "discount_pct BETWEEN 0 AND 1",
            "min_qty_non_negative": "min_qty >= 0",
            "max_qty_null_or_at_least_min": "max_qty IS NULL OR max_qty >= min_qty",
            "end_not_before_start": "end_date >= start_date",
        },
    ),
    "special_offer_product": CleanSpec(
        "special_offer_product",
        [
            Field("SpecialOfferID", "special_offer_id", "bigint"),
            Field("ProductID", "product_id", "bigint"),
            *_tail(),
        ],
        _required("special_offer_id", "product_id", "modified_at"),
    ),
    "currency_rate": CleanSpec(
        "currency_rate",
        [
            Field("CurrencyRateID", "currency_rate_id", "bigint"),
            Field("CurrencyRateDate", "currency_rate_date", "timestamp"),
            Field("FromCurrencyCode", "from_currency_code"),
            Field("ToCurrencyCode", "to_currency_code"),
            Field("AverageRate", "average_rate", RATE),
            Field("EndOfDayRate", "end_of_day_rate", RATE),
            *_tail(guid=False),
        ],
        {
            **_required("currency_rate_id", "modified_at"),
            "from_currency_code_length_3": "length(from_currency_code) = 3",
            "to_currency_code_length_3": "length(to_currency_code) = 3",
            "average_rate_positive": "average_rate > 0",
            "end_of_day_rate_positive": "end_of_day_rate > 0",
        },
    ),
}

# The twelve sources the sales model reads, in the order a run cleans them.
MODEL_SOURCES = [
    "order_header",
    "order_detail",
    "person",
    "address",
    "product",
    "product_subcategory",
    "product_category",
    "sales_customer",
    "state_province",
    "sales_territory",
    "special_offer",
    "currency_rate",
]


#: What stored rows carry beside a source's own columns: when they were landed and when cleansed.
STAMPS = ["ingested_at", "processed_at"]


def typed(raw: DataFrame, source: str, strict: bool = False, stamped: bool = False) -> DataFrame:
    """Typed and renamed columns of ``source``, before any rule.

    With ``stamped``, landed rows keep their ingestion time.
    """
    spec = SPECS[source]
    landed = [Field("ingested_at", "ingested_at", "keep")] if stamped and "ingested_at" in raw.columns else []
    df = conform_columns(raw, [*spec.fields, *landed], strict=strict)
    for step in spec.derive:
        df = step(df)
    return df


def clean(raw: DataFrame, source: str, strict: bool = False) -> DataFrame:
    """Rows of ``source`` that pass every rule, typed and renamed."""
    return expect_drop(typed(raw, source, strict), SPECS[source].rules)


def quarantine(raw: DataFrame, source: str) -> DataFrame:
    """Rows of ``source`` that break a rule, with ``failed_rules``."""
    return expect_quarantine(typed(raw, source), SPECS[source].rules)


def rule_metrics(raw: DataFrame, source: str) -> DataFrame:
    """Passed and failed counts per rule of ``source``."""
    return expect_metrics(typed(raw, source), SPECS[source].rules, source)


def stored_form(raw: DataFrame, source: str) -> DataFrame:
    """Cleansed rows as they are stored, with their ingestion time (if landed) and processing time."""
    rows = expect_drop(typed(raw, source, stamped=True), SPECS[source].rules)
    return rows.withColumn("processed_at", F.current_timestamp().cast("timestamp_ntz"))
