"""Validation rules for the quote records extracted by the model.

A check takes records and returns them with the mart's columns cast to their final types and a
``verdict``: 'accepted', or the rejection reason.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelens.functions.numbers import parse_commission_percent, is_finite
from quotelens.functions.text import is_missing, fill_missing
from quotelens.functions.variants import as_number, is_string
from quotelens.operators.names import with_canonical_names
from quotelens.operators.replies import reply_records
from quotelens.operators.salvage import repair_replies
from quotelens.schemas import MART_COLUMNS, OPTIONAL_FIELDS, QUOTE_FIELDS
from quotelens.settings import Market

ACCEPTED = "accepted"

RecordCheck = Callable[[DataFrame], DataFrame]


def check_types(records: DataFrame) -> DataFrame:
    """Accept reply records that already match the mart schema, without changing their values.

    Bank and country must be JSON strings and the commission a finite JSON number.
    """
    fields = F.col("fields")
    typed = records.withColumn(
        "transfer_commission", as_number(fields["transfer_commission"])
    )
    verdict = (
        F.when(~is_string(fields["competitor_bank"]), "bank_not_text")
        .when(~is_string(fields["transfer_country"]), "country_not_text")
        .when(is_finite(F.col("transfer_commission")), ACCEPTED)
        .otherwise("commission_not_number")
    )
    return typed.withColumn("verdict", verdict)


@dataclass(frozen=True)
class MarketCheck:
    """``check_types`` plus market exclusions, for a model that already outputs canonical names."""

    market: Market

    def __call__(self, records: DataFrame) -> DataFrame:
        reason = F.when(F.col("verdict") == ACCEPTED, exclusion_reason(self.market))
        return check_types(records).withColumn("verdict", F.coalesce(reason, "verdict"))


@dataclass(frozen=True)
class QuoteRules:
    """Check that enforces the prompt's business rules on records with string fields.

    A quote requires a bank, a country and a parseable commission; own-bank and domestic quotes are
    excluded. Names are canonicalized first, so the exclusions also cover aliases of ``own_bank``.
    """

    market: Market
    aliases: DataFrame

    def __call__(self, records: DataFrame) -> DataFrame:
        parsed = records.withColumn(
            "transfer_commission",
            parse_commission_percent(F.col("transfer_commission")),
        ).withColumn("verdict", missing_field_reason())
        canonicalized = with_canonical_names(parsed, self.aliases).drop("n_matched")
        verdict = F.coalesce("verdict", exclusion_reason(self.market), F.lit(ACCEPTED))
        return with_defaults(canonicalized.withColumn("verdict", verdict))


def missing_field_reason() -> Column:
    """Return the rejection reason for a missing field, or null. Expects a parsed commission."""
    return (
        F.when(is_missing("competitor_bank"), "missing_bank")
        .when(is_missing("transfer_country"), "missing_country")
        .when(F.isnull("transfer_commission"), "no_commission")
    )


def exclusion_reason(market: Market) -> Column:
    """Return 'own_bank' or 'domestic' for excluded records, else null. Expects canonical names."""
    is_own_bank = F.col("competitor_bank") == market.own_bank
    is_domestic = F.col("transfer_country") == market.home_country
    return F.when(is_own_bank, "own_bank").when(is_domestic, "domestic")


def with_defaults(records: DataFrame) -> DataFrame:
    """Fill missing optional fields with the mart's placeholder."""
    return records.withColumns(
        {name: fill_missing(F.col(name)) for name in OPTIONAL_FIELDS}
    )


def has_id_mismatch() -> Column:
    """Return whether the model's ``echoed_id`` differs from ``dialog_id`` (null-safe)."""
    return ~F.trim("echoed_id").eqNullSafe(F.col("dialog_id").cast("string"))


def judge_replies(
    replies: DataFrame, check: RecordCheck = check_types, salvage: bool = False
) -> DataFrame:
    """Validate replies, returning one row per array element with the request's ``dialog_id``.

    Each row has the mart's columns, the ``verdict``, the element's ``pos``, the ``wrong_echo`` flag
    and, if rejected, the element's JSON as ``element_text``. With ``salvage``, the complete leading
    elements of a malformed reply are also included.
    """
    validated = check(reply_records(repair_replies(replies) if salvage else replies))
    verdict = F.when(F.col("is_object"), F.col("verdict")).otherwise("not_an_object")
    return validated.withColumn("verdict", verdict).select(
        *replies.drop("reply").columns,
        "pos",
        *QUOTE_FIELDS,
        "verdict",
        (F.col("is_object") & has_id_mismatch()).alias("wrong_echo"),
        F.when(F.col("verdict") != ACCEPTED, F.to_json("element")).alias(
            "element_text"
        ),
    )


def accepted_records(validated: DataFrame) -> DataFrame:
    """Return the accepted records, projected to the mart's columns."""
    return validated.filter(F.col("verdict") == ACCEPTED).select(*MART_COLUMNS)


def rejected_records(validated: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of the rejected records, with their verdict as ``reason``."""
    verdict = F.col("verdict")
    return validated.filter(verdict != ACCEPTED).select(
        *columns, verdict.alias("reason")
    )
