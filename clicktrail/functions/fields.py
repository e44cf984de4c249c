"""Scalar rules of the action log, written as Spark column expressions.

These are the per-value decisions every job makes the same way: what counts
as an integer, what counts as absent, how an id list splits, and how a rate is
printed.  They are plain `Column` builders so that they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer as the log writes it: an optional sign, then ASCII digits only.
# Spark's own cast also accepts blanks and other forms, so the shape is checked first;
# `\z` anchors at the very end, where `$` would also accept a trailing line break.
STRICT_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

# Spark's own cast to a date also accepts other forms, such as a year alone.
CALENDAR_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# The text that marks an absent keyword or id list (case-sensitive).
ABSENT_TEXT = "null"

# The click id that marks "no click".
NO_CLICK = -1


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_long(c: str | Column) -> Column:
    """The BIGINT value of a text that is an optional sign and ASCII digits within
    the signed 64-bit range, else NULL.  Never raises."""
    text = _col(c)
    return F.when(text.rlike(STRICT_INTEGER_PATTERN), text.try_cast("bigint"))


def is_strict_long(c: str | Column) -> Column:
    """True when `strict_long` gives a value; False (never NULL) otherwise."""
    return F.coalesce(strict_long(c).isNotNull(), F.lit(False))


def calendar_date(c: str | Column) -> Column:
    """The DATE of a text that is a calendar date written `YYYY-MM-DD`, else NULL.  Never raises."""
    text = _col(c)
    return F.when(text.rlike(CALENDAR_DATE_PATTERN), text.try_cast("date"))


def absent_text(c: str | Column) -> Column:
    """True when a keyword or list field is absent: SQL NULL or exactly `null`."""
    text = _col(c)
    return text.isNull() | (text == F.lit(ABSENT_TEXT))


def id_list(c: str | Column) -> Column:
    """A present comma list as an array of its untrimmed entries, empty entries
    dropped and repeats kept; NULL when the field is absent."""
    text = _col(c)
    return F.when(~absent_text(text), F.array_remove(F.split(text, ",", -1), ""))


def percent_text(rate: str | Column) -> Column:
    """A rate printed as a percentage with two decimals, half-even rounding and
    no leading zero: 0.005 -> `.50%`, 0.03125 -> `3.12%`, 1.0 -> `100.00%`.

    Spark's `format_number` with a pattern uses the JVM's decimal formatter,
    which rounds half-even, in a fixed locale with `.` as separator.
    """
    return F.call_function("format_number", _col(rate), F.lit(".00%"))
