"""Jobs that analyze the authors of stored papers and their co-author network."""

from pyspark.sql import DataFrame, SparkSession

from sheafline.operators import network, ranking
from sheafline.operators.communities import detect_communities
from sheafline.operators.distances import distances
from sheafline.operators.persons import resolve_author_identities
from sheafline.sources.tables import read_table


def _load_author_network(spark: SparkSession, sf_dir: str) -> network.AuthorNetwork:
    return network.AuthorNetwork.of(read_table(spark, sf_dir, "stored_papers"))


def coauthor_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the connected components of the co-author network."""
    return network.components(_load_author_network(spark, sf_dir))


def collaboration_distance(
    spark: SparkSession, sf_dir: str, *, origin: str | None = None
) -> DataFrame:
    """Compute each author's co-author distance from ``origin`` (default: the most prolific)."""
    return distances(_load_author_network(spark, sf_dir), origin)


def author_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank authors by their centrality in the author-paper network."""
    return ranking.author_rank(_load_author_network(spark, sf_dir))


def author_communities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect densely connected communities (research groups) in the co-author network."""
    return detect_communities(_load_author_network(spark, sf_dir))


def disambiguate_authors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve author mentions to people, merging spelling variants and separating namesakes."""
    return resolve_author_identities(read_table(spark, sf_dir, "stored_papers"))
