"""Column expressions for cleaning text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskpulse.functions.rules import MISSING_TOKENS

# Leading or trailing Unicode whitespace (tabs, no-break spaces, ideographic space ...).
_EDGE_WHITESPACE = r"(?U)^\s+|\s+$"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_missing(c: Column | str, tokens=MISSING_TOKENS) -> Column:
    """NULL for NULL, empty text or an exact missing-value token; the text otherwise."""
    c = col_(c)
    return F.when(~(c.isin(*tokens) | (c == F.lit(""))), c)


def is_missing(c: Column | str, tokens=MISSING_TOKENS) -> Column:
    """True when the text is NULL, empty or an exact missing-value token."""
    c = col_(c)
    return c.isNull() | (c == F.lit("")) | c.isin(*tokens)


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace, as Python's str.strip() does."""
    return F.regexp_replace(col_(c), _EDGE_WHITESPACE, "")


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and other whitespace stay."""
    return F.btrim(col_(c), F.lit(" "))


def trim_to_null(c: Column | str) -> Column:
    """Space-trimmed text, with an empty result turned into NULL."""
    t = trim_spaces(c)
    return F.when(t != F.lit(""), t)


def canonical_status(c: Column | str, statuses) -> Column:
    """Canonical spelling of a status matched without edge whitespace and ignoring case.

    Statuses outside the list come back stripped and lower-cased.
    """
    s = F.lower(strip_whitespace(c))
    # One lookup, so that the text is stripped once and not once for every status.
    spellings = {name.lower(): name for name in reversed(statuses)}
    names = F.create_map(*[F.lit(x) for pair in spellings.items() for x in pair])
    return F.coalesce(F.try_element_at(names, s), s)
