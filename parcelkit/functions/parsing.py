"""Typed readings of the text columns the roll and the history arrive with.

Every reader is a Column expression: a regular expression decides whether the
text is acceptable, and ``try_cast`` turns it into the typed value. Text that
does not match gives NULL, never an error, so one bad value cannot stop a load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money: optional sign, digits, optional point and digits, white space around it allowed.
PLAIN_DECIMAL = r"^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$"
# Years and counts: digits only, white space around it allowed.
PLAIN_DIGITS = r"^\s*([0-9]+)\s*$"

MONEY_TYPE = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _matched(text: Column, pattern: str) -> Column:
    """The first group of ``pattern`` in ``text``, NULL when it does not match."""
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, 1))


def money(c: Column | str) -> Column:
    """Money text as DECIMAL(18,2), rounded half up to cents.

    Commas, words, exponents, empty text and NULL give NULL. Values too large for
    DECIMAL(18,2) also give NULL.
    """
    return _matched(_col(c), PLAIN_DECIMAL).try_cast(MONEY_TYPE)


def measure(c: Column | str) -> Column:
    """A measure (area, room count, ...) as DOUBLE from plain decimal text."""
    return _matched(_col(c), PLAIN_DECIMAL).try_cast("double")


def year(c: Column | str) -> Column:
    """A year as INT from digits-only text; '2023.0', '' and words give NULL."""
    return _matched(_col(c), PLAIN_DIGITS).try_cast("int")


def whole_number(c: Column | str) -> Column:
    """An INT from digits-only text (``year_built`` in the typed roll; '0' stays 0)."""
    return year(c)


def year_from_decimal(c: Column | str) -> Column:
    """A year as INT from digits or decimal text ('1958.0' is 1958); 0 counts as unknown."""
    value = _matched(_col(c), PLAIN_DECIMAL).try_cast("decimal(38,6)").try_cast("int")
    return F.when(value != 0, value)


def trimmed(c: Column | str) -> Column:
    """Text with surrounding white space removed; NULL stays NULL."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def normalized_text(c: Column | str) -> Column:
    """Upper case, runs of white space collapsed to one space, trimmed (address search)."""
    return trimmed(F.regexp_replace(F.upper(_col(c)), r"\s+", " "))


def failed(text: Column, typed: Column) -> Column:
    """1 when text is present but its typed reading is NULL, else 0 (for counting)."""
    return F.when(text.isNotNull() & typed.isNull(), 1).otherwise(0)


def strict_json(text: Column | str) -> Column:
    """The VARIANT of a text that is exactly one JSON document, else NULL.

    The parser stops after the first document and ignores what follows. With the text as the
    first element of an array that ends in a mark, anything that follows moves or breaks the mark.
    """
    marked = F.try_parse_json(F.concat(F.lit("["), F.col(text) if isinstance(text, str) else text, F.lit(',"#end"]')))
    alone = (F.try_variant_get(marked, "$[1]", "string") == "#end") & F.try_variant_get(marked, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(marked, "$[0]", "variant"))
