"""Column expressions for cleaning and splitting review text.

All of these are built-in JVM expressions (regular expressions, ``split``,
higher-order ``filter``), so they stay inside whole-stage code generation and
never ship text to Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expression classes used below.
ASCII_PUNCT = r"\p{Punct}"
ASCII_SPACE = r"[\t\n\x0B\f\r ]"
PUNCT_AND_DIGITS = r"[\p{P}\p{Punct}0-9]"

# Stop words used by the review-token and term-count jobs, in the order given.
REVIEW_STOP_WORDS = (
    "the a an and i to was it of for is in my with this that we but they on you had not so"
).split()


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_punctuation(col: Column | str) -> Column:
    """Delete ASCII punctuation without inserting a space (``don't`` -> ``dont``)."""
    return F.regexp_replace(_c(col), ASCII_PUNCT, "")


def normalize_words(col: Column | str) -> Column:
    """Delete Unicode and ASCII punctuation and ASCII digits, then lower-case."""
    return F.lower(F.regexp_replace(_c(col), PUNCT_AND_DIGITS, ""))


def split_words(col: Column | str) -> Column:
    """Split at every ASCII white-space character and drop the empty pieces."""
    return F.array_remove(F.split(_c(col), ASCII_SPACE), "")


def tokenize(col: Column | str) -> Column:
    """Lower-case, then split at ASCII white space; empty tokens dropped."""
    return split_words(F.lower(_c(col)))


def remove_stop_words(tokens: Column | str, stop_words: Sequence[str]) -> Column:
    """Drop tokens equal to a stop word; order and repeats of the rest are kept."""
    stops = F.array(*[F.lit(w) for w in stop_words]) if stop_words else F.array().cast("array<string>")
    return F.filter(_c(tokens), lambda t: ~F.array_contains(stops, t))


def clean_tokens(col: Column | str, stop_words: Sequence[str] = REVIEW_STOP_WORDS) -> Column:
    """Strip ASCII punctuation, lower-case, split, drop empties and stop words."""
    return remove_stop_words(tokenize(strip_punctuation(col)), stop_words)


def split_lines(col: Column | str) -> Column:
    """Split text at line feeds."""
    return F.split(_c(col), "\n")
