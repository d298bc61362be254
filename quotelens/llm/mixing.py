"""Mix sources to target weights using weighted sampling without replacement.

A source whose target exceeds its size is repeated for full epochs. The remainder is sampled with
the method of Efraimidis and Spirakis ("Weighted random sampling with a reservoir", 2006): each
document gets an exponential key divided by its quality, and documents are selected in ascending
key order until the target is met. Keys are hash-based, so reruns and retries are deterministic.

Only keys and sizes are sorted, in evenly sized range partitions regardless of source size. This
yields one cutoff key per source, which is then joined to the documents. No Python runs in tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelens.operators.joins import join_skewed
from quotelens.operators.ordering import with_row_number, with_running_total
from quotelens.sources.scratch import stage

MAX_EPOCHS = 3

_QUALITY_RANGE = (1e-9, 1e9)


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    n_words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    return F.coalesce(n_words, F.lit(0)).cast("bigint")


def prose_ratio(text: Column) -> Column:
    """Score quality as the fraction of characters other than ASCII digits, punctuation or symbols."""
    n_symbols = F.regexp_count(text, F.lit(r"[\x21-\x40\x5B-\x60\x7B-\x7E]"))
    return 1 - F.try_divide(n_symbols, F.length(text))


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, assigning weights round-robin in code point order, nulls last."""
    sources = docs.select(F.col("source").cast("string")).distinct()
    sources = stage(sources.withColumn("is_null", F.isnull("source")), "sources")
    numbered = with_row_number(sources, [], ["is_null", "source"], "number")
    weight_index = ((F.col("number") - 1) % len(cycle)).cast("int")
    return numbered.select(
        "source", F.get(F.lit(list(cycle)), weight_index).alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    quality: Column,
    budget_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Compute each row's copy count, returning ``document, size, source_size, target, copies``.

    ``docs`` requires ``doc_id`` and ``source``; ``document`` wraps all its columns in a struct to
    avoid name collisions. ``budget_share`` of the total size is allocated to sources by their
    ``weight`` in ``weights``. Each target is capped at ``max_epochs`` times the source size, and
    the excess is redistributed. Documents are never split, so a source misses its target by at
    most half a document.

    Null is treated as a regular source. Sources missing from ``weights`` get no allocation, and
    duplicate weight entries are summed. Null or negative sizes count as 0. Rows with null, NaN or
    non-positive quality are sampled last. Rows with the same id, size and quality share a sampling
    key and count as one document.
    """
    keyed = _with_sampling_keys(docs, size, quality, seed)
    key_sizes = stage(
        keyed.groupBy("group", "key").agg(F.sum("size").alias("size")), "draws"
    )
    sources = _compute_source_targets(key_sizes, weights, budget_share, max_epochs)
    plan = stage(
        sources.join(_compute_key_cutoffs(key_sizes, sources), "group", "left"), "mix"
    )
    is_sampled = F.coalesce(F.col("key") <= F.col("cutoff"), F.lit(False))
    copies = (F.col("epochs") + is_sampled.cast("int")).alias("copies")
    return join_skewed(keyed, plan, ["group"]).select(
        "document", "size", "source_size", "target", copies
    )


def expand_mix_plan(plan: DataFrame) -> DataFrame:
    """Expand a ``plan_mix`` result by repeating each document ``copies`` times."""
    repeated = plan.select("document", F.explode(F.array_repeat(F.lit(0), "copies")))
    return repeated.select("document.*")


def _source_group_key() -> Column:
    # Wrap the source in a struct to make the join key null-safe.
    return F.struct(F.col("source").cast("string").alias("source")).alias("group")


def _with_sampling_keys(
    docs: DataFrame, size: Column, quality: Column, seed: int
) -> DataFrame:
    lower, upper = map(F.lit, _QUALITY_RANGE)
    quality = F.least(F.greatest(F.nanvl(quality.cast("double"), lower), lower), upper)
    sized = docs.select(
        F.struct("*").alias("document"),
        _source_group_key(),
        F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
        quality.alias("quality"),
    )
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "document.doc_id", "size"), 11
    )
    return sized.withColumn("key", -F.log((hash_bits + 1) / 2.0**53) / F.col("quality"))


def _compute_source_targets(
    key_sizes: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size, target and full epochs, plus a running total of source sizes."""
    weight = F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    weights = weights.groupBy(_source_group_key()).agg(F.sum(weight).alias("weight"))
    source_sizes = key_sizes.groupBy("group").agg(F.sum("size").alias("source_size"))
    sources = source_sizes.join(weights, "group", "left").fillna({"weight": 0.0})
    sources = stage(
        sources.withColumn("cap", F.col("source_size") * max_epochs), "sources"
    )

    target = F.least(
        "cap", F.col("weight") * _compute_size_per_weight(sources, budget_share)
    )
    epochs = F.coalesce(F.floor(F.try_divide(target, "source_size")), F.lit(0)).cast(
        "int"
    )
    sources = sources.withColumns({"target": target, "epochs": epochs})
    running_totals = with_running_total(
        sources, [], ["group"], F.col("source_size"), "stop"
    )
    return stage(running_totals, "targets")


def _compute_size_per_weight(sources: DataFrame, budget_share: float) -> float:
    """Compute the size per unit of weight after redistributing the excess from capped sources."""
    rate = 0.0
    while True:
        is_capped = F.col("cap") <= F.col("weight") * rate
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("cap")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (new_rate := (budget_share * total_size - capped_size) / uncapped_weight)
            <= rate
        ):
            return rate
        rate = new_rate


def _compute_key_cutoffs(key_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the largest sampling key per source that brings it closer to its target."""
    running_totals = with_running_total(
        key_sizes, [], ["group", "key"], F.col("size"), "reach"
    )
    source_running_total = F.col("reach") - (F.col("stop") - F.col("source_size"))
    remainder = F.col("target") - F.col("epochs") * F.col("source_size")
    is_closer_to_target = source_running_total - F.col("size") / 2 < remainder
    sampled = join_skewed(running_totals, sources, ["group"]).filter(
        is_closer_to_target
    )
    return sampled.groupBy("group").agg(F.max("key").alias("cutoff"))
