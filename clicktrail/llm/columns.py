"""Column expressions on texts shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words of mixing and duplicate search: everything between ASCII white space.
SPACED_WORD = r"[^\x20\x09-\x0D]+"
# What separates words of letters and digits; characters beyond ASCII belong to words.
NOT_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
KELVIN_SIGN = "K"


def full_text(text: Column) -> Column:
    """The text; a null one is empty."""
    return F.coalesce(text, F.lit(""))


def word_count(text: Column) -> Column:
    """The number of words between white space."""
    return F.regexp_count(full_text(text), F.lit(SPACED_WORD)).cast("long")


def alphanumeric_words(text: Column) -> Column:
    """Lower-case words of letters and digits, in order.

    Letters beyond ASCII may be lower-cased too.  The Kelvin sign, the only one
    whose lower case is an ASCII letter, is first swapped for another letter,
    so a word equals an ASCII word only if A-Z alone made the difference.
    """
    lowered = F.lower(F.replace(full_text(text), F.lit(KELVIN_SIGN), F.lit("å")))
    return F.array_remove(F.split(lowered, NOT_ALPHANUMERIC), "")
