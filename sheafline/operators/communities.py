"""Modularity-based community detection on the co-author network, to identify research groups.

As in the Leiden method (Traag, Waltman and van Eck, 2019), individual authors first move between
groups while modularity improves. Disconnected groups are then split, and whole groups are merged
level by level until no merge yields a gain. All steps operate on the bipartite graph of groups and
papers, and each level keeps only the papers that still span multiple groups.

A paper with k authors adds an edge of weight 1/(k-1) between each pair of them. An author's
weighted ``degree`` therefore equals their number of co-authored papers. A group's ``volume`` is the
sum of its members' degrees, and ``all_ties`` is the total volume of the network.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheafline.operators.graphs import connected_components
from sheafline.operators.network import AuthorNetwork, component_labels
from sheafline.operators.skew import skew_join_without_broadcast, top_row_per_key
from sheafline.sources.scratch import ScratchTables


def detect_communities(
    network: AuthorNetwork,
    min_merge_gain: float = 0.05,
    min_modularity_gain: float = 0.001,
) -> DataFrame:
    """Return each author's ``community`` and its size, labelled by its first author in name order.

    Every community is connected. A group merges into a larger one if the edge weight between them
    exceeds the expected weight by more than ``min_merge_gain`` times its own volume, and no such
    pair remains in the result. Unlike with plain modularity, this threshold does not fall as the
    network grows, so communities stay cohesive in a large catalogue.

    Before merging, individual authors are reassigned until an iteration improves modularity by no
    more than ``min_modularity_gain``.
    """
    scratch = ScratchTables(network.authors.sparkSession, "communities")
    mentions = network.joint_mentions
    singletons = mentions.groupBy("node").agg(
        F.count("*").alias("degree"), F.col("node").alias("group")
    )
    members = scratch.save(singletons)
    all_ties = max(mentions.count(), 1)

    modularity = -math.inf
    while True:
        new_members = scratch.save(_reassign_authors(mentions, members, all_ties))
        new_modularity = _modularity(mentions, new_members, all_ties)
        if new_modularity <= modularity + min_modularity_gain:
            break
        members, modularity = new_members, new_modularity
    members = scratch.save(_split_disconnected_groups(mentions, members))

    # Track merges at the group level and join the mapping back to the authors once, at the end.
    paper_groups = _count_authors_by_paper_group(mentions, members)
    volumes = _compute_group_volumes(members)
    group_mapping = volumes.select("group", F.col("group").alias("origin"))
    while True:
        paper_groups = scratch.save(_get_cross_group_papers(paper_groups, volumes))
        merges = connected_components(
            _find_best_merges(paper_groups, all_ties, min_merge_gain)
        )
        if merges.isEmpty():
            break
        group_mapping = _apply_merges(group_mapping, merges)
        paper_groups = _apply_merges(paper_groups, merges)
        groups = paper_groups.select("group", "former", "volume").distinct()
        volumes = groups.groupBy("group").agg(F.sum("volume").alias("volume"))
    members = skew_join_without_broadcast(
        members.withColumnRenamed("group", "origin"), group_mapping, ["origin"]
    )
    labels = members.select("node", F.col("group").alias("community"))
    return network.name_groups(labels, "community")


def _to_decimal(weight: Column) -> Column:
    """Cast a weight to decimal so that sums do not depend on row order."""
    return weight.cast("decimal(18,6)")


def _compute_group_volumes(members: DataFrame) -> DataFrame:
    return members.groupBy("group").agg(F.sum("degree").alias("volume"))


def _count_authors_by_paper_group(mentions: DataFrame, members: DataFrame) -> DataFrame:
    """Count each group's authors on each paper, as the column ``present``."""
    grouped = skew_join_without_broadcast(mentions, members, ["node"]).groupBy(
        "paper", "n_authors", "group"
    )
    return grouped.agg(F.count("*").alias("present"))


def _modularity(mentions: DataFrame, members: DataFrame, all_ties: int) -> float:
    """Compute the fraction of edge weight within groups, minus the fraction expected at random."""
    present = F.col("present")
    volume = F.col("volume").cast("decimal(18,0)")
    internal_weight = F.sum(
        _to_decimal(present * (present - 1) / (F.col("n_authors") - 1))
    )
    sum_of_squares = (
        _compute_group_volumes(members).agg(F.sum(volume * volume)).scalar()
    )
    observed, expected = (
        _count_authors_by_paper_group(mentions, members)
        .agg(internal_weight)
        .select("*", sum_of_squares)
        .first()
    )
    return float(observed or 0) / all_ties - float(expected or 0) / all_ties**2


def _reassign_authors(
    mentions: DataFrame, members: DataFrame, all_ties: int
) -> DataFrame:
    """Move each author to the group that dominates most of their papers, weighted by author share.

    A paper's dominant group is the one whose author count most exceeds that expected by volume.
    """
    expected_share = F.col("volume") / all_ties
    paper_groups = skew_join_without_broadcast(
        _count_authors_by_paper_group(mentions, members),
        _compute_group_volumes(members),
        ["group"],
    )
    dominant_groups = top_row_per_key(
        paper_groups,
        ["paper"],
        F.col("present") - F.col("n_authors") * expected_share,
        "group",
    )
    votes = (
        skew_join_without_broadcast(
            mentions.drop("n_authors"), dominant_groups, ["paper"]
        )
        .groupBy("node", "group", "volume")
        .agg(F.sum(_to_decimal(F.col("present") / F.col("n_authors"))).alias("votes"))
    )
    score = F.col("votes") - F.col("degree") * expected_share
    candidates = skew_join_without_broadcast(
        votes, members.select("node", "degree"), ["node"]
    )
    return top_row_per_key(candidates, ["node"], score, "group").select(
        "node", "degree", "group"
    )


def _split_disconnected_groups(mentions: DataFrame, members: DataFrame) -> DataFrame:
    """Split each group into its connected components, using only edges within the group."""
    group_mentions = skew_join_without_broadcast(mentions, members, ["node"])
    group_mentions = group_mentions.withColumn("paper", F.struct("paper", "group"))
    components = skew_join_without_broadcast(
        members, component_labels(group_mentions), ["node"], "left"
    )
    return components.select(
        "node", "degree", F.coalesce("component", "node").alias("group")
    )


def _get_cross_group_papers(paper_groups: DataFrame, volumes: DataFrame) -> DataFrame:
    """Return one row per (paper, group) for papers spanning multiple groups, with group volumes."""
    author_counts = paper_groups.groupBy("paper", "n_authors", "group").agg(
        F.sum("present").alias("present")
    )
    return skew_join_without_broadcast(
        author_counts.where(F.col("present") < F.col("n_authors")), volumes, ["group"]
    )


def _find_best_merges(
    paper_groups: DataFrame, all_ties: int, min_merge_gain: float
) -> DataFrame:
    """Return an edge from each group ``a`` to the larger group ``b`` with the highest merge gain.

    To account for more than ``min_merge_gain`` of another group's edge weight, a group must exceed
    that share of the co-authors on at least one of its papers. Few groups per paper do, which
    avoids generating all group pairs on large papers. The weak edges on those papers are joined in
    afterwards, for the candidate pairs only.
    """
    sort_key = F.struct("volume", "group")
    share = F.col("present") / (F.col("n_authors") - 1)
    sources = paper_groups.select(
        "paper", "n_authors", sort_key.alias("small"), "present"
    )
    targets = paper_groups.select(
        "paper", sort_key.alias("large"), share.alias("share")
    )
    strong_edges = skew_join_without_broadcast(
        sources, targets.where(F.col("share") > min_merge_gain), ["paper"]
    )
    strong_edges = strong_edges.where(F.col("small") < F.col("large"))

    large_paper_sources = sources.where(1 / (F.col("n_authors") - 1) <= min_merge_gain)
    candidates = skew_join_without_broadcast(
        large_paper_sources, strong_edges.select("small", "large").distinct(), ["small"]
    )
    weak_edges = skew_join_without_broadcast(
        candidates, targets.where(F.col("share") <= min_merge_gain), ["paper", "large"]
    )

    edge_weight = F.sum(_to_decimal(F.col("present") * F.col("share")))
    gain = edge_weight / F.col("small.volume") - F.col("large.volume") / all_ties
    return (
        strong_edges.unionByName(weak_edges)
        .groupBy("small", "large")
        .agg(gain.alias("gain"))
        .where(F.col("gain") > min_merge_gain)
        .groupBy(F.col("small.group").alias("a"))
        .agg(F.max_by("large.group", F.struct("gain", "large.group")).alias("b"))
    )


def _apply_merges(df: DataFrame, merges: DataFrame) -> DataFrame:
    """Update ``group`` to the merged group, keeping the previous value in ``former``."""
    joined = skew_join_without_broadcast(
        df, merges.withColumnRenamed("node", "group"), ["group"], "left"
    )
    updated_columns = {
        "former": F.col("group"),
        "group": F.coalesce("component", "group"),
    }
    return joined.withColumns(updated_columns).drop("component")
