"""Column expressions on whole texts.

Words are runs of anything but ASCII white space; terms are runs of letters and
digits, where every character beyond ASCII counts as a letter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
BETWEEN_WORDS = r"[\x20\x09-\x0D]+"
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BETWEEN_TERMS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def whole_text(text: Column) -> Column:
    """The text, or an empty string where it is null."""
    return F.coalesce(text, F.lit(""))


def text_hash(text: Column) -> Column:
    """A 64-bit hash of the whole text, which tells rows that share an id apart."""
    return F.xxhash64(whole_text(text))


def words(text: Column) -> Column:
    """The words of a text in order. Splitting takes time in proportion to the text; extracting matches takes far more."""
    return F.array_remove(F.split(text, BETWEEN_WORDS), "")


def word_count(text: Column) -> Column:
    """Number of words as a long; 0 for a null text."""
    return F.regexp_count(whole_text(text), F.lit(WORD)).cast("long")


def terms(text: Column) -> Column:
    """The terms of a text in order, as they are written; none for a null text."""
    return F.array_remove(F.split(whole_text(text), BETWEEN_TERMS), "")


def ascii_lower(text: Column) -> Column:
    """The text with A-Z as a-z; other letters stay as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
