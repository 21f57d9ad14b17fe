"""Column expressions for splitting text into tokens and lines.

Tokens are maximal runs of characters other than the six ASCII white-space
characters below. Everything else, no-break space, dashes and punctuation
included, belongs to a token, and case is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The separators between tokens: space, tab, line feed, vertical tab, form feed, carriage return.
TOKEN_SEPARATORS = "[ \\t\\n\\x0B\\f\\r]+"

# The cut of a line as a literal backslash followed by one or more letters s;
# what a doubly escaped "\\s+" pattern means to the regex engine.
BACKSLASH_S_RUN = "\\\\s+"

# Unicode white space for "blank" tests: Java's \s in Unicode mode covers the
# no-break space, vertical tab and the other space separators.
UNICODE_SPACE_CLASS = "(?U)\\s"


def split_tokens(text: Column, pattern: str = TOKEN_SEPARATORS) -> Column:
    """Array of the pieces of ``text`` between matches of ``pattern``; empty pieces are kept."""
    return F.split(text, pattern)


def is_blank(text: Column) -> Column:
    """True when ``text`` holds nothing but Unicode white space (the empty string included)."""
    return ~text.rlike("(?U)\\S")


def strip_one_cr(text: Column) -> Column:
    """``text`` without one trailing carriage return, the residue of CRLF line endings."""
    return F.regexp_replace(text, "\\r\\z", "")


def code_points(text: Column) -> Column:
    """Length of ``text`` in Unicode code points."""
    return F.char_length(text)
