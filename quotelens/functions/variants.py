"""Typed accessors for JSON parsed as VARIANT, without the implicit coercion of a cast.

Each accessor returns null on a JSON type mismatch, so "1.5" is never accepted as a number and
300 is never accepted as a name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant types produced by Spark's parser, mapped to their standard JSON type names.
_NUMBER_KINDS = ("BIGINT", "DECIMAL", "DOUBLE")
_JSON_TYPES = {
    "STRING": "string",
    **dict.fromkeys(_NUMBER_KINDS, "number"),
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}

# Decimals in this range are formatted without scientific notation, matching JSON encoders.
_PLAIN_RANGE = (1e-6, 1e21)
_PLAIN_FORMAT = "0.0" + "#" * 23


def get_path(value: Column | str, path: str) -> Column:
    """Return the JSON value at a path such as ``$.choices[0]``; keys are case-sensitive."""
    return F.try_variant_get(value, path, "variant")


def json_type(value: Column) -> Column:
    """Return the JSON type: 'string', 'number', 'boolean', 'null', 'array' or 'object'."""
    type_map = F.create_map(
        *(F.lit(type_name) for pair in _JSON_TYPES.items() for type_name in pair)
    )
    return type_map[_strip_precision(_kind(value))]


def as_array(value: Column | str) -> Column:
    """Return a JSON array as an array of variants."""
    return _cast(value, "array<variant>")


def as_object(value: Column | str, keys: Sequence[str]) -> Column:
    """Return the given keys of a JSON object as a struct of variants; missing keys are null."""
    return _cast(value, f"struct<{', '.join(f'{key}: variant' for key in keys)}>")


def as_map(value: Column | str) -> Column:
    """Return a JSON object as a map of keys to variants."""
    return _cast(value, "map<string, variant>")


def is_string(value: Column) -> Column:
    """Return whether the value is a JSON string; false for null."""
    return _kind(value).eqNullSafe("STRING")


def as_string(value: Column) -> Column:
    """Return the decoded value of a JSON string."""
    return F.when(is_string(value), _cast(value, "string"))


def as_integer(value: Column) -> Column:
    """Return a JSON number as a bigint if it has no fraction or exponent and fits in 64 bits."""
    return F.when(_kind(value) == "BIGINT", _cast(value, "bigint"))


def as_number(value: Column) -> Column:
    """Return any JSON number as a double."""
    return F.when(_is_number(_kind(value)), _cast(value, "double"))


def as_text(value: Column) -> Column:
    """Decode a JSON string or format a number: 300, 2.0, 1.50 become '300', '2.0', '1.5'."""
    variant_type = _kind(value)
    text = _cast(value, "string")
    number = _cast(value, "double")
    magnitude = F.abs(number)
    formatted = (
        F.when((magnitude >= 2.0**63) & variant_type.endswith(",0)"), text)
        .when(
            magnitude.between(*_PLAIN_RANGE),
            F.call_function("format_number", number, F.lit(_PLAIN_FORMAT)),
        )
        .otherwise(number.cast("string"))
    )
    return F.when(variant_type.isin("STRING", "BIGINT"), text).when(
        _is_number(variant_type), formatted
    )


def _cast(value: Column | str, data_type: str) -> Column:
    return F.try_variant_get(value, "$", data_type)


def _kind(value: Column) -> Column:
    # schema_of_variant recurses into objects and arrays, so deep nesting would overflow the stack
    # and crash the executor. Only pass it scalars.
    return (
        F.when(_cast(value, "struct<>").isNotNull(), "OBJECT")
        .when(as_array(value).isNotNull(), "ARRAY")
        .otherwise(F.schema_of_variant(value))
    )


def _is_number(variant_type: Column) -> Column:
    return _strip_precision(variant_type).isin(*_NUMBER_KINDS)


def _strip_precision(variant_type: Column) -> Column:
    return F.substring_index(variant_type, "(", 1)
