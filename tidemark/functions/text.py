"""Tokenizing and number parsing as column expressions (all JVM-side).

Token rules follow the classic Java ``String.split`` behaviour that the jobs'
word counts are defined by: every single separator character ends a token, so
two separators in a row make an empty token and a leading separator makes an
empty first token; trailing empty tokens are dropped; a non-empty line made
only of separators has no tokens, while the empty line is one empty token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The space character alone, as a regular-expression character class.
SPACE = "[ ]"
# The six ASCII white-space characters: space, tab, line feed, vertical tab,
# form feed and carriage return.
ASCII_WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"

# An optional sign followed by ASCII digits only, up to the very end of the text.
WHOLE_NUMBER = "^[+-]?[0-9]+\\z"


def split_tokens(line: Column, separator: str = SPACE) -> Column:
    """Array of tokens of ``line`` split at each single ``separator`` character.

    ``separator`` is a regular-expression character class.  The result is null
    for a null line.  ``\\z`` anchors at the very end of the text, so a final
    line terminator is never mistaken for the end.
    """
    stripped = F.regexp_replace(line, f"{separator}+\\z", "")
    only_separators = (F.length(line) > 0) & (F.length(stripped) == 0)
    return (
        F.when(line.isNull(), F.lit(None))
        .when(only_separators, F.array().cast("array<string>"))
        .otherwise(F.split(stripped, separator, -1))
    )


def split_words(text: Column, separator: str = ASCII_WHITESPACE) -> Column:
    """Array of non-empty tokens: runs of separators act as one.

    Only leading or trailing separators can leave an empty token, and
    ``array_remove`` drops them without a per-element lambda.
    """
    return F.array_remove(F.split(text, f"{separator}+", -1), "")


def fields(line: Column) -> Column:
    """Fields of a ``"key number ..."`` line split at single spaces."""
    stripped = F.regexp_replace(line, "[ ]+\\z", "")
    # An empty or all-space line has one empty field (or none): both lack a
    # second field, which is all that matters to the parsers.
    return F.split(stripped, "[ ]", -1)


def whole_number(text: Column) -> Column:
    """``text`` as a signed 64-bit integer, or null unless it is a plain
    optional sign plus ASCII digits that fit in 64 bits."""
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast("bigint"))
