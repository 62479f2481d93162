"""Word splitting shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_SPACE = r"[\x20\x09-\x0D]+"
# Everything that is not a letter, digit or non-ASCII character.
NON_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def space_words(text: Column) -> Column:
    """The text's words between ASCII white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), ASCII_SPACE), "")


def letter_words(text: Column) -> Column:
    """The text's runs of letters, digits and non-ASCII characters, in their own case."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), NON_WORD), "")


def ascii_lower(s: Column) -> Column:
    """Lower-case A-Z only. ``lower`` is far faster and tells whether there is anything to do."""
    return F.when(F.lower(s) == s, s).otherwise(F.translate(s, UPPER, UPPER.lower()))
