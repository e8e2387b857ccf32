"""Parsing date text into ``timestamp_ntz`` values."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date layouts accepted in permit exports: ISO date, ISO date with a time of
# day, and US month/day/year with or without leading zeros.
PERMIT_DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "M/d/yyyy")

# Month headers of the wide price table, e.g. ``January_2012``, plus the
# spaced and ISO spellings other exports use.
MONTH_HEADER_FORMATS = ("MMMM_yyyy", "MMMM yyyy", "yyyy-MM-dd", "yyyy-MM")


def _has_time(fmt: str) -> bool:
    """True when a datetime pattern has hour, minute, second or am/pm fields."""
    return any(ch in fmt for ch in "HhKkmsSa")


def _worth_parsing(c: Column, fmt: str) -> Column:
    """``c`` where its digits and separators could be of a layout made of numbers, else NULL.

    Text of another layout would not parse either, but a failed parse raises and drops
    an error inside Spark, which costs many times a successful one.
    """
    if not re.fullmatch(r"(?!.*MMM)(?:yyyy|MM?|dd?|HH?|mm|ss|[-/: _])+", fmt):
        return c
    return F.when(c.cast("string").rlike("^" + re.sub("[A-Za-z]+", "[+-]?[0-9]+", fmt) + "$"), c)


def _parse_one(c: Column, fmt: str) -> Column:
    """Parse with one layout straight to a wall-clock ``timestamp_ntz``.

    Date-only layouts go through ``try_to_date``, which involves no time
    zone, so a date whose midnight does not exist in the session zone still
    parses to that midnight.  Layouts with a time of day are validated with
    ``try_to_timestamp`` and then read by ``to_timestamp_ntz``, which keeps
    the written clock time.
    """
    c = _worth_parsing(c, fmt)
    if not _has_time(fmt):
        return F.try_to_date(c, fmt).cast("timestamp_ntz")
    return F.when(F.try_to_timestamp(c, F.lit(fmt)).isNotNull(),
                  F.to_timestamp_ntz(c, F.lit(fmt)))


def parse_timestamp(col: Column | str, formats: Sequence[str] = PERMIT_DATE_FORMATS) -> Column:
    """Parse text with the first matching layout; anything else gives NULL.

    Impossible calendar dates (``2/30/2019``) and junk (``TBD``, the empty
    text) give NULL rather than an error, and the result does not depend on
    which layout the first row happens to use.  A column that already holds
    dates or timestamps keeps its values, time of day included.
    """
    c = F.col(col) if isinstance(col, str) else col
    # As a function over an array the layouts stay out of the stage's one generated method,
    # which would grow too large for the JVM to compile and then run interpreted.
    out = F.transform(F.array(c), lambda text: F.coalesce(*[_parse_one(text, fmt) for fmt in formats]))[0]
    # The type is known when the query is planned, so only one branch remains.
    return F.when(F.typeof(c).isin("date", "timestamp", "timestamp_ntz"), c.try_cast("timestamp_ntz")) \
        .otherwise(out.cast("timestamp_ntz"))


def parses(col: Column | str, formats: Sequence[str] = PERMIT_DATE_FORMATS) -> Column:
    """True where the text parses under ``formats``."""
    return parse_timestamp(col, formats).isNotNull()


def year_start(year: int) -> Column:
    """Midnight of 1 January of ``year`` as a ``timestamp_ntz`` literal."""
    return F.lit(f"{year:04d}-01-01 00:00:00").cast("timestamp_ntz")


def in_years(col: Column | str, start: int | None = None, end: int | None = None) -> Column:
    """Inclusive year range written as a half-open timestamp range.

    ``year(c) BETWEEN a AND b`` hides the column inside a function; a plain
    range on the column itself is what Parquet filters and statistics can use.
    NULL timestamps fail the test and drop.
    """
    c = F.col(col) if isinstance(col, str) else col
    cond = c.isNotNull()
    if start is not None:
        cond = cond & (c >= year_start(start))
    if end is not None:
        cond = cond & (c < year_start(end + 1))
    return cond
