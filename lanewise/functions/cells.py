"""Parsers for raw string columns. Missing or malformed values become null instead of raising an error.

Each parser takes the name of a string column.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.functions.numbers import finite

# Null markers found in raw exports, and placeholders that still mean null after a name is normalised.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")
PLACEHOLDERS = ("", "nan", "none")
# Every character with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
PREFIX_DIGITS = 5
MAX_PREFIX = 999_999_999

_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2})?"
)


def text(name: str) -> Column:
    """Return the raw value unchanged, or null if it is missing."""
    return F.expr(f"if({_is_in_sql(f'`{name}`', MISSING_TOKENS)}, NULL, `{name}`)")


def stripped(name: str) -> Column:
    """Trim leading and trailing Unicode whitespace. Missing values become null."""
    return F.expr(_trim_sql(name))


def lower_name(name: str) -> Column:
    """Trim and lowercase an ID or city name. Placeholders become null."""
    return F.expr(_null_if_in_sql(f"lower({_trim_sql(name)})", PLACEHOLDERS))


def upper_name(name: str) -> Column:
    """Trim and uppercase a state. Placeholders become null."""
    return F.expr(
        _null_if_in_sql(f"upper({_trim_sql(name)})", map(str.upper, PLACEHOLDERS))
    )


def category(name: str, default: str = "unknown") -> Column:
    """Trim and lowercase a category, filling missing values with ``default``."""
    return F.coalesce(F.lower(stripped(name)), F.lit(default))


def number(name: str) -> Column:
    """Parse a finite double with optional sign, decimal point and exponent. ``12,50`` and ``inf`` become null."""
    return finite(
        F.expr(f"try_cast({_extract_match_sql(name, _NUMBER_PATTERN)} AS double)")
    )


def timestamp(name: str) -> Column:
    """Parse ``yyyy-MM-dd``, optionally followed by a space or ``T`` and ``HH:mm:ss``, as ``timestamp_ntz``."""
    return F.expr(
        f"try_cast({_extract_match_sql(name, _TIMESTAMP_PATTERN)} AS timestamp_ntz)"
    )


def postal_prefix(name: str) -> Column:
    """Parse an integer postal prefix and zero-pad it to at least five digits: ``1234.0`` becomes ``01234``."""
    value = f"try_cast({_extract_match_sql(name, _NUMBER_PATTERN)} AS double)"
    digits = f"string(try_cast({value} AS bigint))"
    padded = f"if({value} < {10**PREFIX_DIGITS}, lpad({digits}, {PREFIX_DIGITS}, '0'), {digits})"
    return F.expr(
        f"if({value} = least(greatest(rint({value}), 0), {MAX_PREFIX}), {padded}, NULL)"
    )


def _is_in_sql(expr: str, tokens: Iterable[str]) -> str:
    return f"{expr} IN ({', '.join(map(repr, tokens))})"


def _null_if_in_sql(expr: str, tokens: Iterable[str]) -> str:
    """Build SQL that returns ``expr``, or null if it is in ``tokens``.

    Uses array indexing because an ``if`` would evaluate ``expr`` twice.
    """
    return f"get(array({expr}), int({_is_in_sql(expr, tokens)}))"


def _trim_sql(name: str) -> str:
    """Build SQL that trims Unicode whitespace and maps missing values to null.

    Trimming by a character set is slow, so it is skipped for values that start and end with visible ASCII.
    """
    column = f"`{name}`"
    is_trimmed = f"ascii({column}) BETWEEN 33 AND 126 AND ascii(right({column}, 1)) BETWEEN 33 AND 126"
    trimmed = (
        f"btrim({column}, '{''.join(_escape_unicode(char) for char in WHITE_SPACE)}')"
    )
    return f"CASE WHEN {_is_in_sql(column, MISSING_TOKENS)} THEN NULL WHEN {is_trimmed} THEN {column} ELSE {trimmed} END"


def _escape_unicode(char: str) -> str:
    return rf"\u{ord(char):04x}"


def _extract_match_sql(name: str, pattern: str) -> str:
    """Build SQL that returns the trimmed value if it fully matches ``pattern``, otherwise an empty string.

    Spark's casts alone are too lenient: they accept ``1d`` as a number and ``2018`` as a timestamp.
    """
    return rf"regexp_extract(`{name}`, r'^\p{{IsWhite_Space}}*+({pattern})\p{{IsWhite_Space}}*+\z', 1)"


def natural_sort_key(value: Column) -> Column:
    """Build a sort key for strings: nulls first, then other text, then timestamps, then numbers with NaN last."""
    is_number = value.rlike(
        r"(?i)^\s*[+-]?(\d+\.?\d*|\.\d+|nan|inf|infinity)(e[+-]?\d+)?\s*$"
    )
    number = F.when(is_number, value).try_cast("double")
    time = F.when(value.rlike(r"^\s*\d{4}-\d"), value).try_cast("timestamp_ntz")
    # Integers beyond double precision, such as nanosecond timestamps, use the raw string as a tiebreaker.
    is_exact = (F.abs(number) < 2.0**53) | time.isNotNull()
    return F.struct(
        number.alias("number"),
        time.alias("time"),
        F.when(is_exact, None).otherwise(value).alias("text"),
    )
