"""Strict JSON parsing of untrusted text in the JVM.

Spark's parsers ignore trailing content after a complete value. To detect it, the text is parsed as
the first element of an array whose second element is a sentinel: the hash of the text. If the
sentinel is parsed in that position, the parser consumed the whole text as one value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelens.functions.variants import get_path

DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"


def with_json(df: DataFrame, output_col: str, text: Column) -> DataFrame:
    """Add a variant column that is null unless ``text`` is exactly one standard JSON value.

    Trailing text or commas, single quotes and NaN are rejected; malformed input never fails the
    job. Enables ``DUPLICATE_KEYS_SETTING`` on the session so duplicate keys keep the last value.
    """
    df.sparkSession.conf.set(DUPLICATE_KEYS_SETTING, True)
    sentinel = F.xxhash64("_text")
    wrapped = F.concat(
        F.lit("["), "_text", F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    parsed = _with_column_evaluated_once(
        _with_column_evaluated_once(df, "_text", text),
        "_pair",
        F.try_parse_json(wrapped),
    )
    is_valid = F.try_variant_get("_pair", "$[1]", "bigint") == sentinel
    return parsed.withColumn(
        output_col, F.when(is_valid, get_path("_pair", "$[0]"))
    ).drop("_text", "_pair")


def with_record(df: DataFrame, text_col: str, schema: str) -> DataFrame:
    """Add a ``record`` struct; null unless ``text_col`` is one JSON object matching ``schema``."""
    sentinel = F.xxhash64(text_col)
    wrapped = F.concat(
        F.lit('{"pair":['),
        text_col,
        F.lit(',{"_seal":'),
        sentinel.cast("string"),
        F.lit("}]}"),
    )
    wrapper_schema = f"pair array<struct<{schema}, _seal bigint>>, _unfit string"
    options = {"columnNameOfCorruptRecord": "_unfit", "allowSingleQuotes": "false"}
    parsed = _with_column_evaluated_once(
        df, "_parsed", F.from_json(wrapped, wrapper_schema, options)
    )
    is_valid = F.isnull("_parsed._unfit") & (
        F.get("_parsed.pair", 1)["_seal"] == sentinel
    )
    return parsed.withColumn("record", F.when(is_valid, F.get("_parsed.pair", 0))).drop(
        "_parsed"
    )


def _with_column_evaluated_once(
    df: DataFrame, output_col: str, expr: Column
) -> DataFrame:
    # The optimizer inlines a column's expression into every filter on it, unless it is a generator.
    return df.withColumn(output_col, F.explode(F.array(expr)))
