"""Cleaning and formatting rules as Column expressions.

Every rule is a composition of built-in functions (regular expressions,
``try_*`` conversions, ``sha2``), so it runs inside whole-stage codegen with
no Python in the hot path. ANSI mode stays on; conversions that may fail use
the ``try_`` forms and give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (tabs, no-break spaces included).
EDGE_WHITE_SPACE = r"(?U)^\s+|\s+$"
# ASCII digits, optionally followed by ".0", between Unicode white space.
PLAIN_INT = r"(?U)\A\s*+([0-9]++)(?:\.0)?\s*+\z"
# A date written exactly as yyyy-MM-dd.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A word is a maximal run of Unicode letters.
WORD = r"\p{L}+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _firm_edges(text: Column) -> Column:
    """Whether the first and last character lie in ranges without white space; false for an empty text."""
    def firm(char: Column) -> Column:
        return char.between("!", "~") | char.between("\u00a1", "\u167f")

    return firm(F.substring(text, 1, 1)) & firm(F.substring(text, -1, 1))


def strip_unicode(c) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL.

    Few texts have any, so the first and last character are compared before
    the whole text is searched.
    """
    text = _col(c)
    return F.when(_firm_edges(text), text).otherwise(F.regexp_replace(text, EDGE_WHITE_SPACE, ""))


def blank_to_null(c) -> Column:
    """Strip, then turn an empty result into NULL. Case and inner text kept."""
    text = _col(c)
    stripped = F.regexp_replace(text, EDGE_WHITE_SPACE, "")
    return F.when(_firm_edges(text), text).otherwise(F.when(stripped != "", stripped))


def plain_int(c, to: str = "bigint") -> Column:
    """ASCII digits with an optional '.0', white space around them ignored; else NULL.

    Most values are digits alone and need no search; for the others, one search
    checks the value and takes its digits.
    """
    text = _col(c)
    only_digits = (F.ltrim(text, F.lit("0123456789")) == "") & (text != "")
    return F.when(only_digits, text).otherwise(F.regexp_extract(text, PLAIN_INT, 1)).try_cast(to)


def strict_date(c) -> Column:
    """A date written exactly yyyy-MM-dd that names a real day; else NULL."""
    raw = _col(c)
    return F.when(raw.rlike(ISO_DATE), raw.try_cast("date"))


def email_digest(c) -> Column:
    """First 12 lowercase hex characters of the SHA-256 of the UTF-8 text."""
    return F.substring(F.sha2(_col(c), 256), 1, 12)


def registration_number(c) -> Column:
    """'FR' and the id zero-padded to at least 11 digits, never truncated."""
    return F.format_string("FR%011d", _col(c))


def word_array(c) -> Column:
    """Words (maximal runs of Unicode letters) of a text, each lowercased."""
    return F.transform(F.regexp_extract_all(_col(c), F.lit(WORD), 0), lambda w: F.lower(w))


def quarter_start(year: Column, quarter: Column) -> Column:
    return F.make_date(year, (quarter - 1) * 3 + 1, F.lit(1))


def quarter_end(year: Column, quarter: Column) -> Column:
    return F.last_day(F.make_date(year, quarter * 3, F.lit(1)))
