"""Cleaning and parsing of manually entered or unvalidated text."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from throngmeter.functions.columns import as_column

# ASCII whitespace, the Unicode separators and the byte order mark.
WHITE_SPACE = (
    "\t\n\v\f\r \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000\ufeff"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace. Spark's ``trim`` only removes plain spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_comment(line: Column | str) -> Column:
    """Return whether the first non-whitespace character of a line is ``#``."""
    return strip(line).startswith("#")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def parse_integer(text: Column | str) -> Column:
    """Parse ASCII digits with an optional minus sign as a 64-bit integer. Return null for any other input."""
    text = as_column(text)
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))


def parse_flag(text: Column | str) -> Column:
    """Parse ``1`` as true and ``0`` as false. Return null for any other input."""
    text = as_column(text)
    return F.when(text.isin("0", "1"), text == "1")
