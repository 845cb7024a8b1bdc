"""Fixtures for the sample, edge-case and empty corpus directories."""

import pytest

from tests.llm.corpus import apply_random_edits, random_text, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    """Write a corpus with nulls in all columns, empty and huge texts, ties, duplicate rows/IDs."""
    long_text = random_text(120_000, "long")
    # The password and the key are fake.
    suffix = f" MIT License token = 'made-up-1' you idiot {random_text(30, 'item')}"
    documents = [
        (1, None, "a"),
        *[(2, "", None)] * 2,
        (3, " \t\r\n\x0b\x0c", "a"),
        (None, random_text(60, "nameless") + " Apache License", "a"),
        (None, None, None),
        *[(4, random_text(70, "twice") + " mit license MIT-LICENSE " + "ab12" * 8, "b")]
        * 2,
        (5, random_text(80, "one"), "b"),
        (5, random_text(80, "other"), "b"),
        (6, apply_random_edits(random_text(80, "one"), 1, 0), "b"),
        (-7, random_text(80, "other").upper(), "c"),
        (8, long_text + suffix, "c"),
        (9, long_text, "c"),
        (10, "É é 漢字 😀\x00 ſecret=abcdefg <|endoftext|> don't", "c"),
        (11, "two words", "c"),
        (12, "Two\n\nWORDS ", "c"),
        (13, "x" * 200_000, "c"),
        (14, "a b\na b\n \n \na b\r\n# <*> " + "la " * 90, "c"),
        (2**62, random_text(55, "last"), "d"),
    ]
    large_payload = "é" * 500
    pages = [
        (1, None, None),
        (2, "", "http://example.org/a\r\nWARC-Type: revisit"),
        *[
            (page_id, large_payload, "http://example.org/é")
            for page_id in (3, 4, 5, 5, None)
        ],
        *[(page_id, "x" * 999, "") for page_id in (6, 7)],
        (None, "\r\n\r\nWARC/1.1\r\n", None),
        (8, long_text, "http://example.org/long"),
    ]
    # These chat turns are synthetic.
    conversations = [
        *[(1, 0, "user", "Hello?")] * 3,
        (1, 0, "assistant", "Hello"),
        (1, 0, "user", "Also me."),
        (1, 7, "assistant", long_text + "!\x0b\n"),
        *[(2, None, None, None)] * 2,
        (3, None, "assistant", "Alone."),
        *[
            (None, turn, role, "Again.")
            for turn, role in enumerate(["system", "user", "user"])
        ],
        (4, -5, "tool", "Result."),
        (4, 2**40, "", "é"),
        (4, 2**41, "system", " \t"),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        conversations=conversations,
        documents=documents,
        pages=pages,
        labels=[(None, 1), (1, None), (4, 0), (4, 0), (6, 0), (11, 1), (999, 1)],
        benchmark=[
            (1, None),
            (2, ""),
            *[(3, random_text(30, "item"))] * 2,
            (None, random_text(20, "unused")),
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    """Write every corpus table with no rows."""
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def any_corpus(request):
    """Parametrize a test over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)
