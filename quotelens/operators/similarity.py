"""Edit-distance joins that avoid an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelens.operators.joins import join_skewed


def fuzzy_join_spellings(
    names: DataFrame, spellings: DataFrame, max_edits: int
) -> DataFrame:
    """Join ``name`` to each ``spelling`` of its ``kind`` within ``max_edits``, adding ``n_edits``.

    Each spelling is split into ``max_edits + 1`` segments. A matching name must contain one of
    them unchanged at a nearby position (Li, Deng, Wang and Feng, "Pass-Join", 2011), so only pairs
    that share such a segment are compared. A pair that shares several produces duplicate rows.
    """
    segment_ids = F.explode(F.sequence(F.lit(0), F.lit(max_edits)))
    offsets = F.explode(F.sequence(F.lit(-max_edits), F.lit(max_edits)))
    length, segment_id, shift, length_diff = map(
        F.col, ("_length", "_piece", "_shift", "_surplus")
    )

    def get_start(segment_index: Column) -> Column:
        return (length * segment_index / (max_edits + 1)).cast("int")

    start = get_start(segment_id)
    width = get_start(segment_id + 1) - get_start(segment_id)
    inverted_index = (
        spellings.withColumn("_length", F.length("spelling"))
        .withColumn("_piece", segment_ids)
        .withColumn("_text", F.substr("spelling", start + 1, width))
    )
    probes = (
        names.withColumn("_surplus", offsets)
        .withColumn("_length", F.length("name") - length_diff)
        .withColumn("_piece", segment_ids)
        .withColumn("_shift", offsets)
        .filter(
            (F.abs(shift) <= segment_id)
            & (F.abs(length_diff - shift) <= max_edits - segment_id)
        )
        .withColumn("_text", F.substr("name", start + shift + 1, width))
    )
    return (
        join_skewed(probes, inverted_index, ["_length", "_piece", "_text", "kind"])
        .withColumn("n_edits", F.levenshtein("name", "spelling"))
        .filter(F.col("n_edits") <= max_edits)
        .drop("_length", "_piece", "_text", "_shift", "_surplus")
    )


def one_edit_links(names: DataFrame, name_col: str, node_id: Column) -> DataFrame:
    """Return ``source, target`` edges connecting exactly the names reachable by single edits.

    ``node_id`` identifies a name in the edges. Two names are one edit apart if and only if they
    share a pattern "prefix, any one character or none, suffix". Names that share a pattern link to
    its minimum node ID rather than pairwise, so the edge count is linear in the number of names.
    """
    split_pos = F.col("_cut")
    patterns = (
        names.select(name_col, node_id.alias("source"))
        .withColumn("_cut", F.explode(F.sequence(F.lit(0), F.length(name_col))))
        .withColumn("_gap", F.explode(F.array(F.lit(0), F.lit(1))))
        .filter(split_pos + F.col("_gap") <= F.length(name_col))
        .select(
            "source",
            F.unhex(F.md5(F.left(name_col, split_pos))).alias("_prefix"),
            F.unhex(F.md5(F.substr(name_col, split_pos + F.col("_gap") + 1))).alias(
                "_suffix"
            ),
        )
    )
    keys = ["_prefix", "_suffix"]
    targets = patterns.groupBy(keys).agg(
        F.min("source").alias("target"), F.count("*").alias("_n")
    )
    edges = join_skewed(patterns, targets.filter(F.col("_n") > 1), keys)
    return edges.filter(F.col("source") != F.col("target")).select("source", "target")
