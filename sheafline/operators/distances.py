"""Shortest-path distances in the co-author network.

A breadth-first search expands from one author, one level per iteration, and typically covers a real
network in one or two dozen iterations. A long chain would need one iteration per edge, so if the
search runs longer, the remaining graph is split into connected components. If all reachable
components are small, each is finished in memory by a single task.
"""

import itertools
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheafline.operators.graphs import compute_depths_in_memory
from sheafline.operators.network import AuthorNetwork, Relay, component_labels
from sheafline.operators.skew import skew_join
from sheafline.sources.scratch import ScratchTables, materialize

_RINGS_BETWEEN_CHECKS = 32
_MAX_TAIL_MENTIONS = 1_000_000


def distances(network: AuthorNetwork, origin: str | None = None) -> DataFrame:
    """Return each author's shortest distance in hops from ``origin``, or null if unreachable.

    The origin defaults to the author with the most papers.
    """
    if origin is None:
        start = network.authors.orderBy(F.desc("n_papers"), "author").limit(1)
    else:
        start = network.authors.where(F.col("author") == origin)
    reachable = _breadth_first_search(network.joint_mentions, start)
    return network.authors.join(reachable, "node", "left").select("author", "distance")


def _breadth_first_search(mentions: DataFrame, start: DataFrame) -> DataFrame:
    """Return the ``distance`` of each reachable ``node``. Each iteration writes only its frontier.

    Mentions of already expanded authors are pruned whenever they make up half of those remaining.
    """
    frontiers = ScratchTables(start.sparkSession, "distances")
    prev_frontier = frontier = frontiers.save(
        start.select("node", "n_papers", F.lit(0).alias("distance"))
    )
    n_mentions = mentions.count()
    n_visited_mentions = _count_mentions(frontier)
    with ExitStack() as stack:
        relay = stack.enter_context(Relay(mentions))
        for depth in itertools.count(1):
            neighbours = relay.send(
                frontier, F.col("distance") + 1, at_paper=F.min, at_author=F.min
            )
            # A visited neighbour can only be in the current or the previous frontier.
            unvisited = neighbours.join(
                frontier.union(prev_frontier), "node", "left_anti"
            )
            prev_frontier, frontier = frontier, frontiers.save(
                unvisited.withColumnRenamed("received", "distance")
            )
            if not (n_frontier_mentions := _count_mentions(frontier)):
                return frontiers.read_all().drop("n_papers")

            should_check_components = depth % _RINGS_BETWEEN_CHECKS == 0
            if should_check_components or 2 * n_visited_mentions >= n_mentions:
                visited = (
                    frontiers.read_all()
                    .where(F.col("distance") < depth)
                    .drop("n_papers")
                )
                mentions = materialize(
                    skew_join(mentions, visited, ["node"], "left_anti"), "mentions"
                )
                stack.close()
                relay = stack.enter_context(Relay(mentions))
                n_mentions, n_visited_mentions = mentions.count(), 0
            n_visited_mentions += n_frontier_mentions
            if should_check_components:
                components = _find_frontier_components(mentions, frontier)
                if components.where(F.col("size") > _MAX_TAIL_MENTIONS).isEmpty():
                    return visited.union(_search_frontier_components(components, depth))


def _count_mentions(authors: DataFrame) -> int:
    return authors.agg(F.sum("n_papers")).first()[0] or 0


def _find_frontier_components(mentions: DataFrame, frontier: DataFrame) -> DataFrame:
    """Return the mentions in each connected component that contains a frontier author.

    Rows carry the component's ID (``part``) and ``size``. Only frontier authors have a ``distance``.
    """
    labelled = skew_join(mentions, component_labels(mentions), ["node"], "left")
    component_mentions = skew_join(
        labelled, frontier.select("node", "distance"), ["node"], "left"
    ).select(F.coalesce("component", "node").alias("part"), "node", "paper", "distance")
    frontier_components = (
        component_mentions.groupBy("part")
        .agg(F.count("*").alias("size"), F.count("distance").alias("on_ring"))
        .where(F.col("on_ring") > 0)
    )
    return materialize(
        skew_join(component_mentions, frontier_components, ["part"]), "tails"
    )


def _search_frontier_components(
    components: DataFrame, frontier_depth: int
) -> DataFrame:
    """Finish the search in memory within each component. The result includes the frontier."""
    author = F.col("node").cast("string")
    paper = F.concat(F.lit("paper "), "paper")

    def make_edge(src: Column, dst: Column) -> Column:
        return F.struct(src.alias("via"), dst.alias("node"))

    # Frontier authors attach to the root (null source). Co-authors are two edges apart, via a paper.
    author_parent = F.when(F.col("distance").isNull(), paper)
    edges = components.select(
        "part",
        F.inline(F.array(make_edge(author, paper), make_edge(author_parent, author))),
    )
    return (
        compute_depths_in_memory(edges, ["part"])
        .where(F.col("depth") % 2 == 1)
        .select(
            F.col("node").try_cast("bigint"),
            (frontier_depth + F.floor(F.col("depth") / 2))
            .cast("int")
            .alias("distance"),
        )
    )
