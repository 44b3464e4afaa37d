"""Text helpers shared by the cleansing rules, joins and checks.

The source systems compare text ignoring case and trailing spaces, so every
business-key comparison in the warehouse goes through :func:`match_key`.  Stored
values are never rewritten by it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_key(c: Column | str) -> Column:
    """Comparison form of a text key: trailing spaces removed, upper-cased."""
    return F.upper(F.rtrim(col_of(c)))


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing space characters only (tabs are kept)."""
    return F.trim(col_of(c))


def normalized_code(c: Column | str) -> Column:
    """A code trimmed of spaces and upper-cased, as the decoders read it."""
    return F.upper(F.trim(col_of(c)))


def is_untrimmed(c: Column | str) -> Column:
    """True when a value has a leading or trailing space; NULL for NULL."""
    c = col_of(c)
    return c != F.trim(c)


def is_blank(c: Column | str) -> Column:
    """True when a string is empty or holds only spaces."""
    return F.trim(col_of(c)) == F.lit("")


def empty_to_null(c: Column | str) -> Column:
    c = col_of(c)
    return F.when(c != F.lit(""), c)
