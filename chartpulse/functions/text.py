"""Text column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace as Python's str.isspace sees it: Java's Unicode \s plus
# the information separators U+001C..U+001F.
WHITESPACE = r"\s\x{1c}-\x{1f}"
_WS = f"[{WHITESPACE}]"
_NOT_WS = f"[^{WHITESPACE}]"

# 'http' or 'www' and the non-whitespace run after it (at least one character).
_URL = f"(?U)(?:http|www){_NOT_WS}+"
_EDGE_WS = f"(?U)^{_WS}+|{_WS}+$"


def has_text(col: Column) -> Column:
    """True when the string is not NULL and holds a non-whitespace character."""
    return F.coalesce(col.rlike(f"(?U){_NOT_WS}"), F.lit(False))


def unicode_trim(col: Column) -> Column:
    """Strip leading and trailing Unicode whitespace (``trim`` only strips spaces)."""
    return F.regexp_replace(col, _EDGE_WS, "")


def clean_title(col: Column) -> Column:
    """Normalise a title for text encoding.

    Lower-case by Unicode rules, drop URLs (``http``/``www`` plus the following
    non-whitespace), drop non-ASCII characters, keep only ASCII letters, digits
    and whitespace, collapse whitespace runs to one space and trim. Non-ASCII
    characters go before the letter filter, so accented letters are removed
    rather than transliterated. NULL gives the empty string.
    """
    s = unicode_trim(F.lower(F.coalesce(col, F.lit(""))))
    s = F.regexp_replace(s, _URL, "")
    s = F.regexp_replace(s, r"[^\x{00}-\x{7f}]", "")
    s = F.regexp_replace(s, f"(?U)[^a-z0-9{WHITESPACE}]", "")
    s = F.regexp_replace(s, f"(?U){_WS}+", " ")
    return unicode_trim(s)


def title_words(col: Column) -> Column:
    """The words of a title in order: lower case by Unicode rules, without URLs and combining marks, cut at all but letters and digits."""
    s = F.regexp_replace(unicode_trim(F.lower(F.coalesce(col, F.lit("")))), _URL, "")
    return F.filter(F.split(F.regexp_replace(s, r"\p{M}+", ""), r"[^\p{L}\p{Nd}]+"), lambda w: w != "")
