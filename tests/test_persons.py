"""Tests for author name disambiguation. All names and institutions are fictional."""

from collections import defaultdict

from sheafline.operators import persons
from sheafline.operators.persons import resolve_author_identities
from sheafline.sources.scratch import materialize
from tests.support.compare import collect_rows
from tests.support.tables import make_df, papers

# Each entry is (true identity of the first author, paper category, author list).
BYLINES = [
    ("Jörg", "optics.A", ["Jörg Möller"]),
    ("Jörg", "optics.B", ["Jörg Möller (North Lab)", "Ida Vane"]),
    ("Jörg", "optics.A", ["JORG MOLLER"]),
    ("Jörg", "optics.A", ['J. M\\"oller', "I. Vane"]),
    ("Jörg", "logic.A", ["J. Möller (North Lab)"]),
    ("Jörg", None, ["Jorg P. Moller", "Jr.", "Ida Vane"]),
    ("Jana", "optics.A", ["Jana Möller", "Uwe Roth"]),
    ("Jana", "optics.A", ["J. Möller", None, "Uwe Roth"]),
    ("Wei of the south", "cells.A", ["Wei Tan (South Lab)", "Ola Berg"]),
    ("Wei of the south", "cells.A", ["Wei Tan", "Ola Berg"]),
    ("Wei of the west", "cells.A", ["Wei Tan (West Lab)", "Eva Lind"]),
    ("Wei of the west", "cells.B", ["W. Tan", "Eva Lind"]),
    ("Wei of the stars", "stars.A", ["Wei Tan", "Max Holm"]),
    ("Wei of the stars", "stars.B", ["Wei Tan", " "]),
    ("Runa", "cells.A", ["Runa Quist"]),
    ("Runa", "cells.A", ["Runa Quist"]),
    ("Runa", "logic.A", ["R. Quist"]),
    ("Jana of the stars", "stars.A", ["Jana Möller"]),
    ("one team", "stars.A", ["The Alder Collaboration"]),
    ("other team", "stars.A", ["The Birch Collaboration"]),
]


def test_merges_name_variants_and_separates_same_name_authors(spark):
    paper_rows = [
        {
            "paper_id": f"{i:02d}",
            "set_spec": spec,
            "categories": [category],
            "authors": authors,
        }
        for i, (_, category, authors) in enumerate(BYLINES)
        for spec in ("a", "b")
    ]
    rows = collect_rows(
        resolve_author_identities(make_df(spark, "stored_papers", paper_rows))
    )

    true_identities = defaultdict(set)
    for row in rows:
        if row["author_pos"] == 0:
            true_identities[row["person_id"], row["person_name"]].add(
                BYLINES[int(row["paper_id"])][0]
            )
    assert true_identities == {
        ("00#0", "Jörg Möller"): {"Jörg"},
        ("06#0", "Jana Möller"): {"Jana"},
        ("08#0", "Wei Tan"): {"Wei of the south"},
        ("10#0", "Wei Tan"): {"Wei of the west"},
        ("12#0", "Wei Tan"): {"Wei of the stars"},
        ("14#0", "Runa Quist"): {"Runa"},
        ("17#0", "Jana Möller"): {"Jana of the stars"},
        ("18#0", "The Alder Collaboration"): {"one team"},
        ("19#0", "The Birch Collaboration"): {"other team"},
    }
    valid_names = [
        name
        for *_, authors in BYLINES
        for name in authors
        if name not in (None, " ", "Jr.")
    ]
    assert sorted(row["author"] for row in rows) == sorted(valid_names)


def test_one_shared_coauthor_links_mentions_in_large_collaborations(spark):
    def make_paper(category, *lead_authors):
        filler_authors = [f"Ann {category}{i}" for i in range(500)]
        authors = [*lead_authors, *filler_authors]
        return {
            "paper_id": category,
            "set_spec": "a",
            "categories": [category],
            "authors": authors,
        }

    paper_rows = [
        make_paper("cells", "Wei Tan", "Ola Berg"),
        make_paper("logic", "Wei Tan", "Eva Lind"),
        make_paper("optics", "W. Tan", "O. Berg"),
        make_paper("stars", "Wen Tan"),
    ]
    first_authors_df = resolve_author_identities(
        make_df(spark, "stored_papers", paper_rows)
    ).where("author_pos = 0")
    assert dict(first_authors_df.select("paper_id", "person_id").collect()) == {
        "cells": "cells#0",
        "logic": "logic#0",
        "optics": "cells#0",
        "stars": "stars#0",
    }


def test_evidence_scales_linearly_with_mentions_in_large_collaborations(spark):
    def count_evidence_rows(n_papers):
        names = [f"Ann Name{i}" for i in range(300)]
        author_lists = (
            names[:omitted] + names[omitted + 1 :] for omitted in range(n_papers)
        )
        mentions_df = persons._extract_mentions(
            make_df(spark, "stored_papers", papers(*author_lists))
        )
        return persons._extract_evidence(
            materialize(persons._build_profiles(mentions_df), "profiles")
        ).count()

    assert count_evidence_rows(100) <= 2.1 * count_evidence_rows(50) < 10 * 100 * 300


def test_indirect_coauthor_does_not_merge_same_name_authors(spark):
    core_authors = ["Ada Alm", "Bo Birk"]
    bylines = [
        ("physics", ["Wei Wang (Oslo)", *core_authors]),
        ("biology", ["Wei Wang (Lima)", "Yan Yew"]),
        ("physics", [*core_authors, "Yan Yew"]),
        *(("physics", [*core_authors, f"Ann Name{i}"]) for i in range(3)),
    ]

    def count_wang_identities(*extra_bylines):
        paper_rows = [
            {
                "paper_id": str(i),
                "set_spec": "a",
                "categories": [category],
                "authors": authors,
            }
            for i, (category, authors) in enumerate([*bylines, *extra_bylines])
        ]
        mentions_df = resolve_author_identities(
            make_df(spark, "stored_papers", paper_rows)
        )
        return (
            mentions_df.where("person_name = 'Wei Wang'")
            .select("person_id")
            .distinct()
            .count()
        )

    assert count_wang_identities() == 2
    assert (
        count_wang_identities(("physics", ["Wei Wang", *core_authors, "Yan Yew"])) == 1
    )
