"""Rendering prompts from transcripts."""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelens.functions.prompts import ID_PLACEHOLDER, TEXT_PLACEHOLDER, render_prompt
from quotelens.operators.joins import MAX_BROADCAST_BYTES, join_skewed

_BLOCK_BYTES = 2**20
_ROW_OVERHEAD_BYTES = 64


def with_prompt(transcripts: DataFrame, template: str) -> DataFrame:
    """Replace each transcript with its rendered ``prompt`` and the length, ``prompt_chars``."""
    return _with_prompt_chars(transcripts.withColumn("prompt", prompt_from(template)))


def with_each_prompt(
    transcripts: DataFrame,
    templates: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Like ``with_prompt``, but cross join transcripts with ``template_name, template_text`` rows.

    Templates are hashed into buckets, whose number depends on their total size, and each
    transcript is replicated to every bucket. Uses a broadcast join if the templates fit
    ``max_broadcast_bytes``, and a shuffle join otherwise.
    """
    row_bytes = F.octet_length(F.concat_ws("", "template_name", "template_text"))
    total_bytes = templates.agg(F.sum(row_bytes + _ROW_OVERHEAD_BYTES)).first()[0] or 1
    n_buckets = math.ceil(total_bytes / _BLOCK_BYTES)
    bucketed_templates = templates.select(
        F.pmod(F.hash("template_name"), F.lit(n_buckets)).alias("_block"),
        "template_name",
        F.split("template_text", re.escape(TEXT_PLACEHOLDER)).alias("_pieces"),
    )
    if total_bytes <= max_broadcast_bytes:
        bucketed_templates = F.broadcast(bucketed_templates)

    def substitute_id(fragment: Column) -> Column:
        return F.replace(
            fragment, F.lit(ID_PLACEHOLDER), F.col("dialog_id").cast("string")
        )

    prompt = F.call_function(
        "array_join", F.transform("_pieces", substitute_id), "full_dialog_text"
    )
    replicated = transcripts.withColumn(
        "_block", F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))
    )
    pairs = join_skewed(replicated, bucketed_templates, ["_block"])
    return _with_prompt_chars(
        pairs.select(*transcripts.columns, "template_name", prompt.alias("prompt"))
    )


def prompt_from(template: str) -> Column:
    """Render ``template`` with each row's ``dialog_id`` and ``full_dialog_text``."""
    return render_prompt(template, F.col("dialog_id"), F.col("full_dialog_text"))


def _with_prompt_chars(prompts: DataFrame) -> DataFrame:
    length = F.length("prompt").cast("bigint")
    return prompts.withColumn("prompt_chars", length).drop("full_dialog_text")
