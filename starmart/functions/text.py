"""Text cleaning and parsing helpers."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode space separators (the highest is U+3000). Excludes tabs and line breaks.
SPACE_SEPARATORS = "".join(
    c for c in map(chr, range(0x3001)) if unicodedata.category(c) == "Zs"
)

_INTEGER_PATTERN = r"^[+-]?\d+\z"
_STANDARD_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)\z"
)
_ZONED_TIMESTAMP_PATTERN = (
    r"^(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)"
    r"(?::?(?<second>\d\d)(?:[.,](?<fraction>\d+))?)?"
    r"(?<zone>Z|[+-]\d\d(?::?\d\d)?)\z"
)


def strip_spaces(column: str) -> Column:
    """Strip leading and trailing Unicode space separators from a column."""
    return F.expr(_strip_spaces_sql(column))


def trim_to_null(column: str) -> Column:
    """Trim space separators from a column, returning null if the result is empty."""
    return F.expr(trim_to_null_sql(column))


def trim_to_null_sql(column: str) -> str:
    """Return the SQL equivalent of :func:`trim_to_null`, for use in views."""
    return f"nullif({_strip_spaces_sql(column)}, '')"


def folded(text: Column | str) -> Column:
    """Normalize text to uppercase letters and digits for matching. Accents are preserved."""
    return F.regexp_replace(F.upper(text), r"[^\p{L}\p{Nd}]+", "")


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer, or return null if invalid. Unlike a plain cast, rejects whitespace."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_zoned_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a zone offset, returning null for any other input.

    A plain cast would interpret a timestamp without an offset in the session time zone.
    """
    extended_format = F.regexp_replace(
        text, _ZONED_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:${second}.${fraction}0${zone}"
    )
    with_seconds = F.replace(extended_format, F.lit(":."), F.lit(":00."))
    normalized = F.when(text.rlike(_STANDARD_TIMESTAMP_PATTERN), text).when(
        text.rlike(_ZONED_TIMESTAMP_PATTERN), with_seconds
    )
    return normalized.try_cast("timestamp_ltz")


def sql_string(value: str) -> str:
    """Quote and escape a value as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _strip_spaces_sql(column: str) -> str:
    # ASCII fast path: trimming a character set is much slower, and ASCII has only the plain space.
    is_ascii = f"length({column}) = octet_length({column})"
    return f"if({is_ascii}, trim({column}), btrim({column}, '{SPACE_SEPARATORS}'))"
