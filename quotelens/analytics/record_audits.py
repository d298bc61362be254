"""Validate model-extracted records against their source calls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelens.functions.text import is_missing
from quotelens.operators.dialogs import filter_by_calls, phrases_with_text
from quotelens.operators.joins import join_skewed
from quotelens.operators.mentions import SpellingDictionary, find_mentions_by_key
from quotelens.operators.names import normalize_aliases, unpivot_names
from quotelens.operators.rules import has_id_mismatch
from quotelens.sources.scratch import stage

_GROUNDED_FIELD_KINDS = {"competitor_bank": "bank", "transfer_country": "country"}


def find_echoed_id_mismatches(records: DataFrame, calls: DataFrame) -> DataFrame:
    """Find records with a wrong echoed id, classified as 'missing', 'unknown' or 'other_dialog'.

    Trusting the echoed id would attribute 'other_dialog' records to the wrong call. Ids are
    compared as strings, so model output cannot cause an overflow or a cast failure.
    """
    mismatched = records.filter(has_id_mismatch()).withColumn(
        "echo", F.trim("echoed_id")
    )
    call_ids = calls.select(
        F.col("dialog_id").cast("string").alias("echo"),
        F.col("dialog_id").alias("other_dialog_id"),
    )
    mismatch_type = (
        F.when(is_missing("echo"), "missing")
        .when(F.isnotnull("other_dialog_id"), "other_dialog")
        .otherwise("unknown")
    )
    return join_skewed(mismatched, call_ids, ["echo"], "left").select(
        "record_id",
        "dialog_id",
        "echoed_id",
        mismatch_type.alias("problem"),
        "other_dialog_id",
    )


def check_grounding(
    records: DataFrame, phrases: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Flag whether each record's bank and country appear in its call; null for a missing name.

    A name is grounded if a phrase mentions it verbatim or by any alias of its canonical form.
    Phrases are searched in place for the dictionary's spellings. Names missing from the dictionary
    are searched for only in the calls they were extracted from. Individual records are never
    joined to phrases.
    """
    claims = stage(_extract_claims(records, aliases), "claims")
    dictionary = SpellingDictionary(
        aliases.select("spelling", _label("kind", "canonical").alias("label"))
    )
    unknown = claims.filter("is_unknown").select("dialog_id", "spelling").distinct()

    call_phrases = filter_by_calls(phrases_with_text(phrases), records).select(
        "dialog_id", "text"
    )
    alias_matches = dictionary.search(call_phrases).select(
        "dialog_id", F.explode("labels").alias("label")
    )
    verbatim_matches = find_mentions_by_key(
        call_phrases, unknown.withColumn("label", _verbatim_label()), "dialog_id"
    )
    mentions = alias_matches.union(verbatim_matches).distinct()
    claims_with_mentions = join_skewed(
        claims.withColumn("label", F.explode("labels")),
        mentions.withColumn("is_heard", F.lit(True)),
        ["dialog_id", "label"],
        "left",
    )
    grounding_flags = claims_with_mentions.groupBy("record_id").agg(
        *(
            F.bool_or(F.when(F.col("kind") == kind, F.isnotnull("is_heard"))).alias(
                f"{kind}_heard"
            )
            for kind in _GROUNDED_FIELD_KINDS.values()
        )
    )
    return records.select("record_id", "dialog_id").join(
        grounding_flags, "record_id", "left"
    )


def _extract_claims(records: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return one row per record and extracted name, with the mention ``labels`` that confirm it."""
    names = unpivot_names(records, _GROUNDED_FIELD_KINDS, "record_id", "dialog_id")
    resolved = join_skewed(
        names, normalize_aliases(aliases), ["kind", "spelling"], "left"
    )
    is_unknown = F.isnull("canonical")
    # A known name is already an alias of its canonical form, so it needs no verbatim label.
    labels = F.array(
        _label("kind", F.coalesce("canonical", "name")),
        F.when(is_unknown, _verbatim_label()),
    )
    return resolved.select(
        "record_id",
        "dialog_id",
        "kind",
        "spelling",
        is_unknown.alias("is_unknown"),
        F.array_compact(labels).alias("labels"),
    )


def _label(kind: Column | str, name: Column | str) -> Column:
    return F.concat_ws(":", kind, name)


def _verbatim_label() -> Column:
    return _label(F.lit("written"), "spelling")
