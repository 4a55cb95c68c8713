"""Parsing of the text timestamps and dates found in the raw extracts.

Spark's casts accept too much (``2021`` or ``10:00:00`` become timestamps), so every parse
first checks the full shape of the text with one regular expression; within that shape Spark's
own casts read the value exactly, and the whole expression stays in generated code.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, functions as F

# An existing calendar date, optionally followed by "T" or one space and HH:MM[:SS[.fraction]],
# optionally followed by "Z" or an offset +HH:MM / -HH:MM.
TIMESTAMP_TEXT_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}"
    r"(?:[T ](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)?(?:Z|[+-](?:0\d|1[0-8]):[0-5]\d)?)?\z"
)
# YYYY-MM-DD alone.
DATE_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
# A date, one space and HH:MM:SS with hours 00-23.
STRICT_TIMESTAMP_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2} (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"

# The instant given to orders whose placement time cannot be read.
PLACEHOLDER_TS = _dt.datetime(1970, 1, 1)
PLACEHOLDER_DATE = _dt.date(1970, 1, 1)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _date_part(c: Column) -> Column:
    """The first ten characters as a date, NULL when that day does not exist. Callers have
    already checked the ``YYYY-MM-DD`` shape, so Spark's fast date cast is exact here."""
    return F.substring(c, 1, 10).try_cast("date")


def parse_iso_date(col: Column | str) -> Column:
    """``YYYY-MM-DD`` as a date; any other text (or a date that does not exist) gives NULL."""
    c = _c(col)
    return F.when(c.rlike(DATE_TEXT_PATTERN), _date_part(c))


def is_strict_date_text(col: Column | str) -> Column:
    """True when the text is an existing calendar date ``YYYY-MM-DD``."""
    return parse_iso_date(col).isNotNull()


def is_strict_timestamp_text(col: Column | str) -> Column:
    """True when the text is an existing date, one space and ``HH:MM:SS``."""
    c = _c(col)
    return c.rlike(STRICT_TIMESTAMP_TEXT_PATTERN) & _date_part(c).isNotNull()


def parse_utc_text(col: Column | str) -> Column:
    """Read a text instant leniently as UTC; unreadable text or NULL gives NULL.

    Accepted: an existing date, optionally followed by ``T`` or a space and
    ``HH:MM[:SS[.fraction]]``, optionally followed by ``Z`` or ``+HH:MM``/``-HH:MM``. Without an
    offset the time is UTC (the session zone); a date alone is midnight. Fractions beyond
    microseconds are cut. The regular expression fixes the exact shape first, because Spark's
    cast alone would also accept texts such as ``2021`` or ``10:00:00``; within that shape the
    cast (a hand-written parser, much cheaper than a formatter) reads exactly these rules and
    returns NULL for days that do not exist.
    """
    c = _c(col)
    return F.when(c.rlike(TIMESTAMP_TEXT_PATTERN), c.try_cast("timestamp"))


def parse_placed_at(col: Column | str) -> Column:
    """The order placement instant: the lenient UTC reading, or 1970-01-01 00:00:00 UTC."""
    return F.coalesce(parse_utc_text(col), F.lit(PLACEHOLDER_TS).cast("timestamp"))
