"""Validate raw records and split them into accepted quotes and quarantined records."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.operators.rules import QuoteRules, accepted_records, rejected_records
from quotelens.sources.scratch import stage
from quotelens.sources.sinks import write_parquet


class RoutedRecords(NamedTuple):
    """All records with their validation verdicts, plus the quote and quarantine tables."""

    judged: DataFrame
    quotes: DataFrame
    quarantine: DataFrame


def route_records(
    records: DataFrame, rules: QuoteRules, output_path: str
) -> RoutedRecords:
    """Write accepted records to ``output_path/quotes`` and the rest to ``output_path/quarantine``.

    Quotes use the mart schema. Quarantined records keep their original values, plus a ``reason``.
    """
    validated_df = stage(rules(records.withColumn("original", F.struct("*"))), "judged")
    return RoutedRecords(
        validated_df.drop("original"),
        write_parquet(accepted_records(validated_df), f"{output_path}/quotes"),
        write_parquet(
            rejected_records(validated_df, "original.*"), f"{output_path}/quarantine"
        ),
    )
