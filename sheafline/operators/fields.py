"""Profiling of the fields present in records, regardless of name or nesting depth.

``from_xml`` only reads fields declared in a schema, so each body is parsed once with Python's XML
parser instead. Each batch is pre-aggregated by run and path, and values are shuffled only as
digests. The task function is a closure so that executors do not need to import this package.
"""

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sheafline.functions.text import WHITESPACE
from sheafline.operators import bodies
from sheafline.operators.skew import skew_join
from sheafline.protocol import GET_RECORD, LIST_RECORDS
from sheafline.sources.scratch import materialize

# Sentinel path used to count the records themselves.
_RECORD_ROOT_PATH = ""

_SUM_COLUMNS = ("n_records", "n_occurrences", "n_blank")
_FIELD_STATS_SCHEMA = pa.schema(
    {
        "harvest_id": pa.int64(),
        "path": pa.string(),
        **dict.fromkeys([*_SUM_COLUMNS, "max_per_record"], pa.int64()),
        "digests": pa.list_(pa.binary()),
    }
)


def profile_fields(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Profile record fields, returning one row per endpoint and ``path``.

    ``responses`` must be deduplicated. A path is relative to the record and ``/``-separated, with
    namespace prefixes removed and attributes prefixed by ``@``. ``n_records`` counts the records
    containing the path, ``record_share`` is their fraction of the endpoint's records, and
    ``max_per_record`` is the most occurrences in a single record. ``n_blank`` counts those of the
    ``n_occurrences`` with no text or children, and ``n_distinct`` counts distinct trimmed values.
    Bodies whose status is not ok and unknown runs are excluded.
    """
    record_responses = bodies.filter_by_verb(responses, LIST_RECORDS, GET_RECORD)
    stats = _compute_field_stats(
        record_responses.where(F.col("body").rlike(bodies.ROOT_START_PATTERN))
    )
    endpoint_stats = skew_join(
        stats, runs.select("harvest_id", "base_url"), ["harvest_id"]
    )

    # Exploding the digests repeats the counts, so sum only the first row of each exploded array.
    is_first = F.coalesce("at", F.lit(0)) == 0
    profile = (
        endpoint_stats.select("*", F.posexplode_outer("digests").alias("at", "digest"))
        .groupBy("base_url", "path")
        .agg(
            *(
                F.sum(F.when(is_first, F.col(name))).alias(name)
                for name in _SUM_COLUMNS
            ),
            F.max("max_per_record").alias("max_per_record"),
            F.count_distinct("digest").alias("n_distinct"),
        )
    )
    profile = materialize(profile, "field-profile")
    is_total = F.col("path") == _RECORD_ROOT_PATH
    totals = profile.where(is_total).select(
        "base_url", F.col("n_records").alias("n_all")
    )
    return skew_join(profile.where(~is_total), totals, ["base_url"]).select(
        "base_url",
        "path",
        "n_records",
        (F.col("n_records") / F.col("n_all")).alias("record_share"),
        "n_occurrences",
        "n_blank",
        "max_per_record",
        "n_distinct",
    )


def _compute_field_stats(responses: DataFrame) -> DataFrame:
    """Compute counts and distinct value ``digests`` per run and path within each Arrow batch."""

    def local_name(name: str) -> str:
        return name.rpartition(":")[2]

    def find_children(parent: Element, name: str) -> list[Element]:
        return [child for child in parent if local_name(child.tag) == name]

    def parse_records(body: str, verb: str) -> list[Element]:
        # Undeclared namespace prefixes are accepted, consistent with the other decoders.
        builder = TreeBuilder()
        parser = expat.ParserCreate()
        parser.StartElementHandler, parser.EndElementHandler = (
            builder.start,
            builder.end,
        )
        parser.CharacterDataHandler, parser.buffer_text = builder.data, True
        try:
            parser.Parse(body, True)
        except expat.ExpatError:
            return []
        root = builder.close()
        verb_elements = (
            [] if find_children(root, "error") else find_children(root, verb)
        )
        return [
            record
            for parent in verb_elements
            for record in find_children(parent, "record")
        ]

    def iter_fields(record: Element) -> Iterator[tuple[str, str, bool]]:
        """Yield ``(path, value, has_children)`` for each element and attribute of a record."""
        stack = [(local_name(child.tag), child) for child in record]
        while stack:
            path, element = stack.pop()
            text_parts = [element.text, *(child.tail for child in element)]
            yield path, "".join(filter(None, text_parts)), len(element) > 0
            for name, value in element.items():
                if name.partition(":")[0] != "xmlns":
                    yield f"{path}/@{local_name(name)}", value, False
            stack += [(f"{path}/{local_name(child.tag)}", child) for child in element]

    def aggregate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = defaultdict(Counter)
        digests = defaultdict(set)
        for run_id, verb, body in zip(*batch.to_pydict().values(), strict=True):
            for record in parse_records(body, verb):
                path_counts = Counter([_RECORD_ROOT_PATH])
                for path, value, has_children in iter_fields(record):
                    path_counts[path] += 1
                    if value := value.strip(WHITESPACE):
                        digests[run_id, path].add(
                            hashlib.sha256(value.encode()).digest()[:16]
                        )
                    elif not has_children:
                        counts[run_id, path]["n_blank"] += 1
                for path, n in path_counts.items():
                    stats = counts[run_id, path]
                    stats["n_records"] += 1
                    stats["n_occurrences"] += n
                    stats["max_per_record"] = max(stats["max_per_record"], n)
        rows = [
            {
                "harvest_id": run_id,
                "path": path,
                "n_blank": 0,
                **stats,
                "digests": [*digests[run_id, path]],
            }
            for (run_id, path), stats in counts.items()
        ]
        return pa.RecordBatch.from_pylist(rows, _FIELD_STATS_SCHEMA)

    sanitized = responses.select("harvest_id", "verb", F.make_valid_utf8("body"))
    return sanitized.mapInArrow(
        lambda batches: map(aggregate_batch, batches),
        from_arrow_schema(_FIELD_STATS_SCHEMA),
    )
