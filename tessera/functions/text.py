"""Column expressions for splitting text into tokens.

All of these are built-in Spark SQL expressions, so they run inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII white-space characters: space, tab, newline, vertical tab,
# form feed and carriage return (Java regular-expression syntax).
ASCII_SPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"
ASCII_SPACES = " \t\n\x0b\f\r"


def _empty() -> Column:
    return F.array().cast("array<string>")


def _split_dropping_trailing(text: Column, stripped: Column, sep_class: str) -> Column:
    """Split at every separator, keep leading and interior empty tokens and
    drop trailing ones; '' gives [''], separators only give [], null gives [].

    ``stripped`` is the text without its trailing separators.
    """
    return (
        F.when(text.isNull(), _empty())
        .when((stripped == "") & (text != ""), _empty())
        .otherwise(F.split(stripped, sep_class, -1))
    )


def tokens(text: Column | str) -> Column:
    """Lower-case, then split at each ASCII white-space character.

    Punctuation, no-break and ideographic spaces stay inside tokens.
    """
    c = F.col(text) if isinstance(text, str) else text
    low = F.lower(c)
    return _split_dropping_trailing(low, F.rtrim(low, F.lit(ASCII_SPACES)), ASCII_SPACE_CLASS)


def space_words(text: Column | str, sep: str = " ") -> Column:
    """Split at each occurrence of the literal ``sep`` (a space by default),
    keeping case and all other white space inside the words."""
    c = F.col(text) if isinstance(text, str) else text
    sep_class = re.escape(sep)
    # trimming takes single characters and is faster than a regular expression
    stripped = F.rtrim(c, F.lit(sep)) if len(sep) == 1 else F.regexp_replace(c, f"{sep_class}+\\z", "")
    return _split_dropping_trailing(c, stripped, sep_class)


def tokens_sql(text_sql: str) -> str:
    """The same rule as :func:`tokens`, as a SQL string, for use in a
    ``SQLTransformer`` stage that is saved with a fitted model."""
    cls = ASCII_SPACE_CLASS.replace("\\", "\\\\")
    low = f"lower({text_sql})"
    stripped = f"rtrim(' \\t\\n\\u000B\\u000C\\r', {low})"
    return (
        f"CASE WHEN {text_sql} IS NULL THEN CAST(array() AS array<string>) "
        f"WHEN {stripped} = '' AND {low} != '' THEN CAST(array() AS array<string>) "
        f"ELSE split({stripped}, '{cls}', -1) END"
    )


def drop_null_elements(words: Column | str) -> Column:
    """A token list with null elements removed; a null list becomes []."""
    c = F.col(words) if isinstance(words, str) else words
    return F.coalesce(F.filter(c, lambda x: x.isNotNull()), _empty())
