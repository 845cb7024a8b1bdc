"""Helpers for building small test corpora from a synthetic vocabulary."""

import random
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq

VOCABULARY = [
    "".join(letters) for letters in product("klmnprsvz", "aeiou", "lmnrt", "aioü")
]

# Column names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = "key row score toxicity secrets token_ids n_words hash shard host kept _key _sieve_word"

SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()},
    "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "html": pa.string(), "url": pa.string()},
    "conversations": {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    },
}


def random_text(n_words, seed):
    """Generate ``n_words`` random words, deterministically for a given seed."""
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n_words))


def apply_random_edits(text, n_edits, seed):
    """Apply ``n_edits`` random word substitutions, insertions or deletions to the text."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        pos, (n_old, n_new) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[pos : pos + n_old] = rng.choices(VOCABULARY, k=n_new)
    return " ".join(words)


def _table(table_name, rows):
    schema = SCHEMAS[table_name]
    table = pa.Table.from_pylist(
        [dict(zip(schema, row)) for row in rows], pa.schema(schema)
    )
    for column in [*CONFLICTING_COLUMNS.split(), "dotted.name"]:
        table = table.append_column(column, pa.array(["x"] * len(rows), pa.string()))
    return table


def make_df(spark, rows, table_name="documents"):
    """Create a DataFrame, filling omitted fields with null and adding the conflicting columns."""
    return spark.createDataFrame(_table(table_name, list(rows)))


def write_corpus(corpus_dir, **tables):
    """Write all tables, built as in :func:`make_df` and empty by default; return the directory."""
    for table_name in SCHEMAS:
        pq.write_table(
            _table(table_name, tables.get(table_name, [])),
            corpus_dir / f"{table_name}.parquet",
        )
    return str(corpus_dir)


def read_rows(corpus_dir, table_name, *columns):
    """Read the given columns of a table as tuples, without Spark."""
    table = pq.read_table(f"{corpus_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]
