"""Declared schemas for all sources. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Metadata key for a column's maximum length in a stored raw table.
MAX_LENGTH = "max_length"

# String columns of the four CRM exports, in file order, with their maximum lengths in characters.
EXPORT_MAX_LENGTHS = {
    "opportunities": {
        "opportunity_id": 50,
        "sales_agent": 100,
        "product": 100,
        "account": 100,
        "deal_stage": 50,
        "engage_date": 20,
        "close_date": 20,
        "close_value": 20,
    },
    "accounts": {
        "account": 100,
        "sector": 100,
        "year_established": 10,
        "revenue": 50,
        "employees": 20,
        "office_location": 100,
        "subsidiary_of": 100,
    },
    "products": {"product": 100, "series": 100, "sales_price": 20},
    "sales_teams": {"sales_agent": 100, "manager": 100, "regional_office": 100},
}
EXPORTS = tuple(EXPORT_MAX_LENGTHS)

# Each dimension's natural key column, which has the same name in the dimension and on a deal.
DIMENSION_NAME_COLUMNS = {
    "products": "product",
    "accounts": "account",
    "sales_teams": "sales_agent",
}

# Each feed's event ID and event time columns.
FEEDS = {
    "opportunity_changes": ("change_id", "changed_at"),
    "bookings": ("booking_id", "booked_at"),
}


def _build_string_fields(*names: str) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


_FIELDS = {
    **{
        export: _build_string_fields(*max_lengths)
        for export, max_lengths in EXPORT_MAX_LENGTHS.items()
    },
    "opportunity_changes": [
        StructField("change_id", LongType()),
        *_build_string_fields(
            *EXPORT_MAX_LENGTHS["opportunities"], "expected_close_date"
        ),
        StructField("is_deleted", BooleanType()),
        StructField("changed_at", TimestampType()),
        StructField("received_at", TimestampType()),
    ],
    "bookings": [
        StructField("booking_id", LongType()),
        *_build_string_fields("opportunity_id", "account"),
        StructField("amount", DecimalType(14, 2)),
        StructField("contract_months", IntegerType()),
        StructField("booked_at", TimestampType()),
        StructField("received_at", TimestampType()),
    ],
    "quotas": _build_string_fields(
        "sales_agent", "quota_quarter", "quota_amount", "revised_on"
    ),
    "forecast_calls": [
        StructField("call_id", LongType()),
        *_build_string_fields("manager", "forecast_quarter"),
        StructField("forecast_amount", LongType()),
        StructField("submitted_at", TimestampType()),
    ],
    "territories": _build_string_fields("territory", "office_location", "sector"),
    "name_reviews": [
        StructField("review_id", LongType()),
        *_build_string_fields("dimension", "typed_name"),
        StructField("is_accepted", BooleanType()),
        StructField("reviewed_at", TimestampType()),
    ],
}
SCHEMAS = {source: StructType(fields) for source, fields in _FIELDS.items()}
