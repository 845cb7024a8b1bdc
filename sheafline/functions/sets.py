"""OAI-PMH set hierarchy helpers. ``a:b`` is a child of ``a``, whereas ``ab`` is unrelated."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ":"


def belongs_to_set(set_specs: Column | str, target_set: Column) -> Column:
    """Check whether a record's sets include the target set or any descendant. Never null."""
    prefix = F.concat(target_set, F.lit(SEPARATOR))
    has_match = F.exists(
        set_specs, lambda spec: (spec == target_set) | spec.startswith(prefix)
    )
    return has_match.eqNullSafe(True)


def depth(set_spec: Column | str) -> Column:
    """Return the number of ancestors of a set."""
    return F.regexp_count(set_spec, F.lit(SEPARATOR))


def lineage(set_spec: Column | str) -> Column:
    """Return a set's ancestors, starting at the root, followed by the set itself."""
    parts = F.split(set_spec, SEPARATOR)
    return F.transform(
        parts, lambda _, i: F.array_join(F.slice(parts, 1, i + 1), SEPARATOR)
    )
