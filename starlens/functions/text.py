"""Text cleaning and tokenising as column expressions (JVM-side, code-generated).

Two tokenisers are used throughout:

* raw tokens: maximal runs of characters other than ASCII whitespace, with no case
  folding or punctuation stripping;
* cleaned words: the line is lower-cased, every character outside the word
  alphabet becomes a space, and the result is split on spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The word alphabet of the cleaned word count: ASCII lower-case letters, digits,
# five French accented letters (à ç é è ê) and the space. Anything else, including
# ô, î, ù, apostrophes and tabs, becomes a space.
WORD_ALPHABET = "a-z0-9àçéèê "
NOT_WORD_CHAR = f"[^{WORD_ALPHABET}]"

# ASCII whitespace that separates raw tokens: space, tab, newline, carriage return,
# form feed and vertical tab.
WHITESPACE_RUN = "[ \\t\\n\\r\\f\\x0B]+"
NON_WHITESPACE = "[^ \\t\\n\\r\\f\\x0B]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_line(line: Column | str, alphabet: str = WORD_ALPHABET) -> Column:
    """Lower-case a line and replace characters outside ``alphabet`` with spaces."""
    return F.regexp_replace(F.lower(_col(line)), f"[^{alphabet}]", " ")


def clean_words(line: Column | str, alphabet: str = WORD_ALPHABET) -> Column:
    """Array of cleaned words of a line; empty tokens are dropped."""
    parts = F.split(normalize_line(line, alphabet), " +")
    return F.filter(parts, lambda w: w != F.lit(""))


def raw_tokens(line: Column | str) -> Column:
    """Array of raw tokens of a line: runs of non-whitespace, nothing else changed."""
    parts = F.split(_col(line), WHITESPACE_RUN)
    return F.filter(parts, lambda w: w != F.lit(""))


def is_blank(line: Column | str) -> Column:
    """True when a line holds no non-whitespace character."""
    return ~_col(line).rlike(NON_WHITESPACE)
