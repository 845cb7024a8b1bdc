"""Author name disambiguation: resolve author mentions to persons.

Mentions with identical attributes are collapsed into one *profile*. Profiles with the same name are
matched by grouping on shared evidence, which avoids pairwise comparison even for very common names.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheafline.functions import names
from sheafline.functions.text import filter_non_blank
from sheafline.operators.catalogue import get_current_papers, primary_subject
from sheafline.operators.graphs import (
    connected_components,
    mark_four_cycles,
    single_bit,
    with_surrogate_key,
)
from sheafline.operators.once import with_column_once
from sheafline.operators.skew import skew_join
from sheafline.sources.scratch import ScratchTables, materialize

# Weight of each kind of shared evidence when an initial matches several given names.
EVIDENCE_WEIGHTS = {"affiliation": 4, "colleague": 2, "subject": 1}

_NAME_KEY = ["short_name", "given"]

# A large family of teams is split into chunks of about this size before bundles are assigned.
_TEAMS_PER_CHUNK = 4096


def resolve_author_identities(store: DataFrame) -> DataFrame:
    """Return one row per author mention in the current papers, with ``person_id`` and ``person_name``.

    Name matching ignores case, accents and TeX markup. An initial is expanded to the given name
    with the strongest shared evidence. Mentions of a name then resolve to one person if they are
    transitively linked by shared affiliations, co-authors or subjects, so namesakes in other fields
    stay separate. A subject does not count as a link if the name has several affiliations in it. A
    surname that only occurs with one given name and one affiliation is considered rare, and a
    single paper in another field is then attributed to the same person.

    The id is the person's first mention, formatted as ``PAPER#POSITION``. Byline fragments that
    contain no name, such as a lone "Jr.", are dropped.
    """
    scratch = ScratchTables(store.sparkSession, "persons")
    mentions = scratch.save(_extract_mentions(store))
    profiles = scratch.save(_build_profiles(mentions))
    evidence = scratch.save(_extract_evidence(profiles))
    expanded = scratch.save(_expand_initials(profiles, evidence))
    nodes = scratch.save(_cluster_by_subject(expanded))
    person_map = skew_join(
        nodes,
        connected_components(_build_match_edges(nodes, evidence)),
        ["node"],
        "left",
    )
    person_map = person_map.select(
        "traits", F.coalesce("component", "node").alias("person")
    )
    resolved = skew_join(mentions, person_map, ["traits"])

    has_given_name = F.col("traits.given").isNotNull().alias("spelt_out")
    mention_id = F.concat_ws("#", "paper_id", "author_pos")
    spellings = resolved.groupBy("person", "spelling", has_given_name).agg(
        F.count("*").alias("uses"), F.min(mention_id).alias("mention")
    )
    persons = spellings.groupBy("person").agg(
        F.min("mention").alias("person_id"),
        F.max_by("spelling", F.struct("spelt_out", "uses", "spelling")).alias(
            "person_name"
        ),
    )
    return skew_join(resolved, persons, ["person"]).select(
        "paper_id", "author_pos", "author", "person_id", "person_name"
    )


def _extract_mentions(store: DataFrame) -> DataFrame:
    """Return each mention with a ``traits`` struct of its name parts, affiliation, subject and team.

    ``team`` is a hash of the distinct names on the paper, or null if there is only one.
    """

    def build_mention(author: Column, index: Column) -> Column:
        name = F.get("names", index)
        return F.struct(
            index.alias("author_pos"),
            author.alias("author"),
            names.short_name(name).alias("short_name"),
            names.given_names(name).alias("given"),
            names.affiliation(author).alias("affiliation"),
        )

    members = F.sort_array(F.array_distinct(filter_non_blank("mentions.short_name")))
    team_hash = F.when(F.size(members) > 1, F.xxhash64(members))

    papers = get_current_papers(store, "authors", "categories").withColumn(
        "subject", primary_subject()
    )
    papers = with_column_once(
        papers, "names", F.transform("authors", names.folded_name)
    )
    papers = with_column_once(papers, "mentions", F.transform("authors", build_mention))
    return (
        with_column_once(papers, "team", team_hash)
        .select("paper_id", "subject", "team", F.inline("mentions"))
        .where(F.trim("short_name") != "")
        .select(
            "paper_id",
            "author_pos",
            "author",
            names.strip_affiliation(F.col("author")).alias("spelling"),
            F.struct(*_NAME_KEY, "affiliation", "subject", "team").alias("traits"),
        )
    )


def _build_profiles(mentions: DataFrame) -> DataFrame:
    """Aggregate mentions to one row per distinct ``traits``, with the surrogate key ``profile``."""
    mention_counts = mentions.groupBy("traits").agg(F.count("*").alias("n_mentions"))
    return with_surrogate_key(mention_counts, "traits", "profile").select(
        "*", "traits.*"
    )


def _extract_evidence(profiles: DataFrame) -> DataFrame:
    """Return one row per profile and hashed evidence value (``clue``).

    Two profiles with the same name share ``colleague`` evidence if their teams have another name in
    common, regardless of team size.
    """
    members = profiles.where(F.col("team").isNotNull()).select(
        "profile", *_NAME_KEY, "team", F.xxhash64("short_name").alias("a")
    )
    members = materialize(
        skew_join(members, _assign_team_bundles(members), ["team"]), "collaborators"
    )
    edges = members.groupBy("a", "b", "family").agg(F.bit_or("bit").alias("bits"))
    marked = skew_join(mark_four_cycles(edges), members, ["a", "b"])
    marked = marked.where(F.col("bits").bitwiseAND(F.col("bit")) != 0)

    def unpivot_evidence(df: DataFrame, **column_by_kind: str) -> DataFrame:
        structs = (
            F.struct(F.lit(kind), F.when(F.col(column).isNotNull(), F.xxhash64(column)))
            for kind, column in column_by_kind.items()
        )
        return df.select(
            "profile", *_NAME_KEY, F.inline(F.array(*structs)).alias("kind", "clue")
        )

    attributes = unpivot_evidence(
        profiles, subject="subject", affiliation="affiliation"
    )
    coauthors = unpivot_evidence(members, colleague="family").union(
        unpivot_evidence(marked, colleague="mark")
    )
    return attributes.where(F.col("clue").isNotNull()).union(coauthors)


def _assign_team_bundles(members: DataFrame) -> DataFrame:
    """Assign each ``team`` a ``family``, bundle ``b`` and ``bit``, given its member name hashes ``a``.

    Teams with the same two most frequent names form a family. Any two teams in a family have a
    common co-author for every name they share, so they need no comparison. They are compared with
    other teams in bundles of 64 using a bitmask. This keeps the many near-duplicate teams of a
    large collaboration cheap to process.
    """
    members = members.select("team", "a").distinct()
    with_counts = skew_join(members, members.groupBy("a").count(), ["a"])
    top_names = F.slice(
        F.sort_array(F.collect_list(F.struct("count", "a")), asc=False), 1, 2
    )
    teams = with_counts.groupBy("team").agg(F.xxhash64(top_names).alias("family"))

    chunk = F.pmod("team", F.ceil(F.col("count") / _TEAMS_PER_CHUNK))
    index = F.row_number().over(Window.partitionBy("family", chunk).orderBy("team")) - 1
    indexed = skew_join(teams, teams.groupBy("family").count(), ["family"]).withColumn(
        "place", index
    )
    bundle = F.xxhash64("family", chunk, F.shiftright("place", 6)).alias("b")
    return indexed.select(
        "team", "family", bundle, single_bit(F.col("place") % 64).alias("bit")
    )


def _expand_initials(profiles: DataFrame, evidence: DataFrame) -> DataFrame:
    """Fill in the best-supported given name, if any, for profiles that only have an initial.

    An evidence value counts only if it occurs with exactly one given name for that initial and
    surname.
    """
    candidates = (
        evidence.where(F.col("given").isNotNull())
        .groupBy("short_name", "kind", "clue")
        .agg(F.min("given").alias("guess"), F.max("given").alias("other_guess"))
        .where(F.col("guess") == F.col("other_guess"))
    )
    weight = F.coalesce(
        *(F.when(F.col("kind") == kind, w) for kind, w in EVIDENCE_WEIGHTS.items())
    )
    best_matches = (
        skew_join(
            evidence.where(F.col("given").isNull()),
            candidates,
            ["short_name", "kind", "clue"],
        )
        .groupBy("profile", "guess")
        .agg(F.sum(weight).alias("support"))
        .groupBy("profile")
        .agg(F.max_by("guess", F.struct("support", "guess")).alias("guess"))
    )
    joined = profiles.join(best_matches, "profile", "left")
    return joined.withColumn("given", F.coalesce("given", "guess")).drop("guess")


def _cluster_by_subject(profiles: DataFrame) -> DataFrame:
    """Add ``node``, shared by profiles with the same name and subject unless affiliations conflict.

    If a rare surname has a single mention in a subject, that mention is assigned to the node of the
    surname's most frequent subject.
    """
    key = [*_NAME_KEY, "subject"]
    subject_groups = profiles.groupBy(*key).agg(
        F.min("profile").alias("node"),
        F.sum("n_mentions").alias("n_mentions"),
        F.min("affiliation").alias("one_place"),
        F.max("affiliation").alias("other_place"),
        names.surname(F.col("short_name")).alias("surname"),
    )
    is_rare = (
        (F.min("short_name") == F.max("short_name"))
        & F.min("given").eqNullSafe(F.max("given"))
        & F.min("one_place").eqNullSafe(F.max("other_place"))
    )
    main_node = F.max_by("node", F.struct("n_mentions", "node"))
    main_nodes = subject_groups.groupBy("surname").agg(
        F.when(is_rare, main_node).alias("home")
    )

    is_rare_singleton = F.col("home").isNotNull() & (F.col("n_mentions") == 1)
    is_unambiguous = F.col("subject").isNotNull() & F.col("one_place").eqNullSafe(
        F.col("other_place")
    )
    node = F.when(is_rare_singleton, F.col("home")).when(is_unambiguous, F.col("node"))
    nodes = skew_join(subject_groups, main_nodes, ["surname"]).select(
        *key, node.alias("node")
    )
    return skew_join(profiles, nodes, key).withColumn(
        "node", F.coalesce("node", "profile")
    )


def _build_match_edges(profiles: DataFrame, evidence: DataFrame) -> DataFrame:
    """Build edges between nodes with the same name that share an affiliation or a co-author."""
    name_flags = profiles.groupBy(*_NAME_KEY).agg(
        (F.min("node") < F.max("node")).alias("split")
    )
    ambiguous = skew_join(
        profiles.select("profile", *_NAME_KEY, "node"),
        name_flags.where("split"),
        _NAME_KEY,
    )
    strong_evidence = evidence.where(F.col("kind") != "subject").select(
        "profile", "clue"
    )
    candidates = (
        skew_join(strong_evidence, ambiguous, ["profile"])
        .select(*_NAME_KEY, "clue", "node")
        .distinct()
    )
    min_nodes = candidates.groupBy(*_NAME_KEY, "clue").agg(F.min("node").alias("b"))
    return skew_join(candidates, min_nodes, [*_NAME_KEY, "clue"]).select(
        F.col("node").alias("a"), "b"
    )
