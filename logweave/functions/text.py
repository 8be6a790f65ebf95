"""Message search text.

A search text ``q`` is a case-insensitive ``LIKE`` pattern wrapped in ``%``:
``%`` and ``_`` are wildcards and a backslash makes the next character
literal.  Before an ordinary character a backslash just means that character,
which Spark's ``LIKE`` would refuse, so such backslashes are dropped first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Escapes to keep (a backslash before %, _ or a backslash) versus escapes to
# drop (a backslash before any other character), matched left to right.
_ESCAPE_PAIRS = r"(?s)(\\[%_\\])|\\(.)"


def like_pattern(q: str) -> str:
    """The ``LIKE`` pattern Spark should use for the search text ``q``."""
    wrapped = "%" + q + "%"
    out = []
    i = 0
    while i < len(wrapped):
        ch = wrapped[i]
        if ch == "\\" and i + 1 < len(wrapped):
            nxt = wrapped[i + 1]
            out.append(ch + nxt if nxt in "%_\\" else nxt)
            i += 2
            continue
        out.append(ch)
        i += 1
    return "".join(out)


def like_pattern_column(q: Column) -> Column:
    """:func:`like_pattern` for search texts held in a column."""
    wrapped = F.concat(F.lit("%"), q, F.lit("%"))
    return F.regexp_replace(wrapped, _ESCAPE_PAIRS, "$1$2")


def lower_case(text: Column) -> Column:
    """Lower case character by character: a final sigma and a dotted capital I
    map to one fixed letter each, whatever stands around them."""
    return F.lower(F.translate(text, "\N{GREEK CAPITAL LETTER SIGMA}\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}", "\N{GREEK SMALL LETTER SIGMA}i"))


# A search text has a wildcard when, after ordinary characters and escape
# pairs, an unescaped % or _ follows; or when it ends in a lone backslash,
# which escapes the appended %.
_HAS_WILDCARD = r"(?s)^(?:[^\\%_]|\\.)*(?:[%_]|\\$)"


def plain_needle(q: Column) -> Column:
    """For a search text without wildcards, the lower-cased literal it looks
    for (escapes removed); NULL when the text has wildcards.

    Such texts match exactly when the lower-cased message contains the needle,
    which needs no regular expression per row.
    """
    literal = F.regexp_replace(q, r"(?s)\\(.)", "$1")
    return F.when(~q.rlike(_HAS_WILDCARD), lower_case(literal))


def message_matches(message: Column, q: str | Column) -> Column:
    """Case-insensitive ``LIKE`` of the message against search text ``q``."""
    pattern = F.lit(like_pattern(q)) if isinstance(q, str) else like_pattern_column(q)
    return F.like(lower_case(message), lower_case(pattern))
