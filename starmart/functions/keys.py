"""Surrogate keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(name_column: str, *qualifiers: str) -> Column:
    """Return a deterministic 32-character MD5 hash of the columns; null only if ``name_column`` is.

    Qualifiers are length-prefixed so that different combinations never produce the same hash input.
    This distinguishes ``("a-b", "c")`` from ``("a", "b-c")``, and null from any string.
    """
    parts = [
        f"coalesce(concat(octet_length({column}), ':', {column}), '-')"
        for column in qualifiers
    ]
    return F.expr(f"md5({' || '.join([*parts, name_column])})")
