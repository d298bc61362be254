"""Schemas for the source tables and the quote mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from quotelens.errors import SchemaError

DIALOGS = "object_id bigint, split_entityid string, startedat timestamp_ntz"
PHRASES = (
    "object_id bigint, dialog_entityid bigint, startedat timestamp_ntz, speakertype string, "
    "text string, loadedat timestamp_ntz"
)
REPLIES = (
    "reply_id bigint, dialog_id bigint, asked_at timestamp_ntz, model_name string, "
    "reply string, error_text string"
)
HTTP_EXCHANGES = (
    "exchange_id bigint, dialog_id bigint, sent_at timestamp_ntz, status_code int, "
    "latency_ms int, body string"
)
QUOTE_TYPES = (
    "transfer_country string, transfer_commission double, competitor_bank string, "
    "fx_control_cost string, transfer_currency string, exchange_rate string"
)
MART = f"dialog_id bigint, {QUOTE_TYPES}"
QUOTE_HISTORY = f"{MART}, run_date date"

# Identifies one delivery of a phrase; rows with the same key are duplicates.
DELIVERY_KEY = ("object_id", "loadedat")

# Field names of a quote record, shared by the prompt and the mart.
REQUIRED_FIELDS = ("transfer_country", "transfer_commission", "competitor_bank")
OPTIONAL_FIELDS = ("fx_control_cost", "transfer_currency", "exchange_rate")
QUOTE_FIELDS = (*REQUIRED_FIELDS, *OPTIONAL_FIELDS)
MART_COLUMNS = ("dialog_id", *QUOTE_FIELDS)
MART_REQUIRED = ("dialog_id", *REQUIRED_FIELDS)


def as_struct(schema: str | StructType) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def validate_columns(df: DataFrame, schema: str | StructType, table_name: str) -> None:
    """Raise a ``SchemaError`` listing any ``schema`` columns missing or mistyped in ``df``."""
    actual_types = dict(df.dtypes)
    errors = []
    for field in as_struct(schema):
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, expected {expected_type}"
            )
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
