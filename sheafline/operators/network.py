"""The co-author network.

The network is stored as a bipartite author-paper graph rather than as author pairs. A paper with a
thousand authors therefore takes a thousand rows, and every step is a join followed by an
aggregation that supports map-side partial aggregation.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheafline.operators.catalogue import get_current_papers, distinct_names
from sheafline.operators.graphs import connected_components, with_surrogate_key
from sheafline.operators.skew import skew_join_without_broadcast
from sheafline.sources.scratch import ScratchTables

_PAPERS_PER_SHARD = 10_000

Aggregate = Callable[[str], Column]


@dataclass(frozen=True)
class AuthorNetwork:
    """Authors and their mentions on papers, with surrogate keys for authors and papers.

    ``authors`` has the columns ``node``, ``author`` and ``n_papers``. ``mentions`` has the author's
    ``node`` and ``n_papers``, plus the ``paper`` and its ``n_authors``.
    """

    authors: DataFrame
    mentions: DataFrame

    @classmethod
    def of(cls, store: DataFrame) -> "AuthorNetwork":
        """Build the network from the current row of each stored paper."""
        scratch = ScratchTables(store.sparkSession, "network")
        papers = get_current_papers(store, "authors").withColumn(
            "authors", distinct_names("authors")
        )
        paper_authors = (
            with_surrogate_key(papers, "paper_id", "paper")
            .withColumn("n_authors", F.size("authors"))
            .select("paper", "n_authors", F.explode("authors").alias("author"))
        )
        authors = paper_authors.groupBy("author").agg(F.count("*").alias("n_papers"))
        authors = scratch.save(with_surrogate_key(authors, "author", "node"))
        mentions = skew_join_without_broadcast(paper_authors, authors, ["author"]).drop(
            "author"
        )
        return cls(authors, scratch.save(mentions))

    @property
    def joint_mentions(self) -> DataFrame:
        """The mentions on papers with more than one author."""
        return self.mentions.where(F.col("n_authors") > 1)

    def name_groups(self, labels: DataFrame, group: str) -> DataFrame:
        """Return each author with their group's lexicographically first author name and its size.

        ``labels`` maps nodes to a numeric label in the column ``group``. An unlabelled author forms
        a singleton group.
        """
        label = F.coalesce(group, "node").alias("label")
        members = skew_join_without_broadcast(
            self.authors, labels, ["node"], "left"
        ).select("author", label)
        groups = members.groupBy("label").agg(
            F.min("author").alias(group), F.count("*").alias(f"{group}_size")
        )
        return skew_join_without_broadcast(members, groups, ["label"]).drop("label")


class Relay:
    """Iterative message passing from authors, through their papers, to their co-authors.

    The mentions are partitioned once by author and once by paper and then persisted, so each
    iteration shuffles only the values. Partitions lost with an executor are recomputed from the
    materialized table. To limit skew, an author with very many papers is split into shards, and
    their value is replicated to each shard.
    """

    def __init__(self, mentions: DataFrame):
        # Spark has already scaled the file count to the size of the table.
        parallelism = mentions.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(len(mentions.inputFiles()), parallelism)

        def partition_and_persist(df: DataFrame, *keys: str) -> DataFrame:
            return (
                df.repartition(n_partitions, *keys)
                .sortWithinPartitions(*keys)
                .persist()
            )

        self._n_shards = F.ceil(F.col("n_papers") / _PAPERS_PER_SHARD)
        shard = F.pmod(F.xxhash64("paper"), self._n_shards).alias("shard")
        self._by_author = partition_and_persist(
            mentions.select("node", shard, "paper"), "node", "shard"
        )
        self._by_paper = partition_and_persist(
            mentions.select("paper", "node", "n_papers"), "paper"
        )

    def __enter__(self) -> "Relay":
        return self

    def __exit__(self, *_: object) -> None:
        self._by_author.unpersist()
        self._by_paper.unpersist()

    def send(
        self,
        authors: DataFrame,
        value: Column,
        at_paper: Aggregate,
        at_author: Aggregate,
    ) -> DataFrame:
        """Propagate ``value`` from ``authors`` to every author on their papers.

        Values are aggregated per paper with ``at_paper``, then per author with ``at_author`` into
        ``received``. Both the input and the output have the columns ``node`` and ``n_papers``.
        """
        shards = F.explode(F.sequence(F.lit(0), self._n_shards - 1)).alias("shard")
        messages = authors.select("node", shards, value.alias("value"))
        return (
            self._by_author.join(messages, ["node", "shard"])
            .groupBy("paper")
            .agg(at_paper("value").alias("value"))
            .join(self._by_paper, "paper")
            .groupBy("node", "n_papers")
            .agg(at_author("value").alias("received"))
        )


def component_labels(mentions: DataFrame) -> DataFrame:
    """Return a numeric ``component`` label for each ``node`` that shares a paper with another."""
    # Linking a paper's authors to one representative gives the same components as linking all pairs.
    min_nodes = mentions.groupBy("paper").agg(F.min("node").alias("b"))
    edges = skew_join_without_broadcast(mentions, min_nodes, ["paper"]).select(
        F.col("node").alias("a"), "b"
    )
    return connected_components(edges)


def components(network: AuthorNetwork) -> DataFrame:
    """Return each author's connected ``component`` and its size.

    A component is identified by its lexicographically first author name.
    """
    return network.name_groups(component_labels(network.joint_mentions), "component")
