"""Reports for maintaining the alias dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.analytics.quotes import BANK
from quotelens.operators.graphs import connected_components, resolve_chains
from quotelens.operators.joins import join_skewed
from quotelens.operators.names import (
    NAME_KINDS,
    normalize_aliases,
    unpivot_names,
    with_canonical,
)
from quotelens.operators.picks import first_per_key
from quotelens.operators.similarity import fuzzy_join_spellings, one_edit_links
from quotelens.sources.scratch import stage


def find_unknown_names(
    records: DataFrame, aliases: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Find names missing from the dictionary, with their counts and closest known match."""
    known = normalize_aliases(aliases)
    counts = unpivot_names(records, NAME_KINDS).groupBy("kind", "spelling").count()
    unknown = stage(counts, "names").join(known, ["kind", "spelling"], "left_anti")
    unknown = unknown.withColumnRenamed("spelling", "name")
    candidates = fuzzy_join_spellings(unknown.select("kind", "name"), known, max_edits)
    best_matches = first_per_key(candidates, ["kind", "name"], ["n_edits", "canonical"])
    return unknown.join(best_matches, ["kind", "name"], "left").select(
        "kind",
        F.col("name").alias("folded_name"),
        F.col("count").alias("n_records"),
        F.col("canonical").alias("suggestion"),
        "n_edits",
    )


def cluster_bank_spellings(records: DataFrame) -> DataFrame:
    """Cluster bank names connected by single edits, naming each cluster by its most frequent name.

    This needs no dictionary, so it also finds competitors that have no entry yet.
    """
    counts = (
        unpivot_names(records, {BANK: "bank"})
        .groupBy(F.col("spelling").alias("folded_name"))
        .agg(F.count("*").alias("n_records"))
    )
    # Negate the count so a component's minimum node is its most frequent name, which typos link to.
    node = F.struct((-F.col("n_records")).alias("rarity"), "folded_name")
    names = stage(counts.withColumn("node", node), "names")
    components = connected_components(
        one_edit_links(names, "folded_name", F.col("node"))
    )
    members = names.join(components, "node", "left").select(
        "folded_name",
        "n_records",
        F.coalesce("root.folded_name", "folded_name").alias("cluster_name"),
    )
    clusters = members.groupBy("cluster_name").agg(
        F.count("*").alias("cluster_size"), F.sum("n_records").alias("cluster_records")
    )
    return join_skewed(members, clusters, ["cluster_name"]).select(
        *members.columns, "cluster_size", "cluster_records"
    )


def resolve_successor_names(history: DataFrame, aliases: DataFrame) -> DataFrame:
    """Resolve each bank name in the mart to its final name through aliases, renames and mergers.

    A name whose rename chain contains a cycle has ``in_loop`` set and a null ``final_name``.
    """
    bank_counts = stage(
        history.groupBy(BANK).agg(F.count("*").alias("n_rows")), "banks"
    )
    canonical_names = aliases.filter(F.col("kind") == "bank").select("canonical")
    names = (
        bank_counts.select(F.col(BANK).alias("source"))
        .union(canonical_names)
        .distinct()
    )
    edges = with_canonical(names, aliases, "bank", "source", "target")
    resolved = resolve_chains(edges.filter(F.col("target") != F.col("source")))
    is_final = F.isnull("source")
    return bank_counts.join(resolved, F.col(BANK) == F.col("source"), "left").select(
        BANK,
        "n_rows",
        F.when(is_final, F.col(BANK)).otherwise(F.col("target")).alias("final_name"),
        F.when(is_final, 0).otherwise(F.col("n_steps")).cast("int").alias("n_steps"),
        F.coalesce("in_loop", F.lit(False)).alias("in_loop"),
    )
