"""Splitting text the way byte-level BPE vocabularies expect it.

A text is first cut at white space into chunks (a word with the space before
it, or a run of white space), then a chunk into pretokens: contractions,
letters, numbers and other signs, each with at most one leading space.  No
pretoken crosses a chunk, so whatever is known of a chunk holds in every text.
"""

from __future__ import annotations

import re

import regex

# Unicode White_Space.  Python's own \s also takes U+001C to U+001F.
SPACE = (
    "\t-\r \x85\xa0\N{OGHAM SPACE MARK}\N{EN QUAD}-\N{HAIR SPACE}\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}"
    "\N{NARROW NO-BREAK SPACE}\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)

CHUNK = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")

# The published split pattern of the vocabulary.
PRETOKEN = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
    rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
