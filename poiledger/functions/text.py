"""Text normalization and tokenization for string matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(text: Column) -> Column:
    """Trim spaces and apply Unicode lowercasing. Return null for blank text."""
    return F.when(is_not_blank(text), F.lower(F.trim(text)))


def is_not_blank(text: Column) -> Column:
    """Whether the text contains a non-space character. Never null."""
    return (F.trim(text) != "").eqNullSafe(True)


def split_words(text: Column) -> Column:
    """Split the text into lowercase alphanumeric tokens."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def character_ngrams(text: Column, length: int) -> Column:
    """Return the distinct n-grams of ``length`` code points, or an empty array if the text is shorter."""
    # The lookahead captures each n-gram and the dot advances one character, so the text is scanned only once.
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))."), 1)
    )


def percent_decode(path: Column) -> Column:
    """Decode a percent-encoded URI path, preserving literal plus signs."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
