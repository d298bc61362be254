"""Canonical name lookups against the alias dictionary."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.functions.text import normalize_name, is_missing
from quotelens.operators.joins import join_skewed

# Maps each name column in the mart to its kind in the alias dictionary.
NAME_KINDS = {
    "transfer_country": "country",
    "competitor_bank": "bank",
    "transfer_currency": "currency",
}


def normalize_aliases(aliases: DataFrame) -> DataFrame:
    """Deduplicate by ``kind`` and normalized ``spelling``, keeping the minimum ``canonical``.

    The dictionary is maintained by hand and has duplicates and conflicts that would fan out joins.
    """
    grouped = aliases.groupBy("kind", normalize_name("spelling").alias("spelling"))
    return grouped.agg(F.min("canonical").alias("canonical"))


def with_canonical(
    df: DataFrame, aliases: DataFrame, kind: str, input_col: str, output_col: str
) -> DataFrame:
    """Add the canonical name for ``input_col`` as ``output_col``; null for an unknown spelling."""
    kind_aliases = normalize_aliases(aliases).filter(F.col("kind") == kind)
    lookup = kind_aliases.select(
        F.col("spelling").alias("_folded"), F.col("canonical").alias(output_col)
    )
    normalized = df.withColumn("_folded", normalize_name(input_col))
    return join_skewed(normalized, lookup, ["_folded"], "left").drop("_folded")


def with_canonical_names(records: DataFrame, aliases: DataFrame) -> DataFrame:
    """Canonicalize each name column, leaving unknown names unchanged.

    Aliases are not resolved transitively. ``n_matched`` counts the names found in the dictionary.
    """
    records = records.withColumn("n_matched", F.lit(0))
    for column in [name for name in NAME_KINDS if name in records.columns]:
        resolved = with_canonical(
            records, aliases, NAME_KINDS[column], column, "_official"
        )
        records = resolved.withColumns(
            {
                column: F.coalesce("_official", column),
                "n_matched": F.col("n_matched") + F.isnotnull("_official").cast("int"),
            }
        ).drop("_official")
    return records


def unpivot_names(
    records: DataFrame, column_kinds: Mapping[str, str], *passthrough_cols: str
) -> DataFrame:
    """Unpivot non-missing names into rows of ``kind``, ``name`` and normalized ``spelling``.

    ``column_kinds`` maps each column to unpivot to its kind.
    """
    entries = [
        F.struct(F.lit(kind).alias("kind"), F.col(column).alias("name"))
        for column, kind in column_kinds.items()
    ]
    names = records.select(*passthrough_cols, F.inline(F.array(*entries)))
    return names.filter(~is_missing("name")).withColumn(
        "spelling", normalize_name("name")
    )
