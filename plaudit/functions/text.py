"""Text tokenization: *tokens* for the classifier, *terms* for search and lexicon lookups."""

from __future__ import annotations

import re
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tab, line feed, vertical tab, form feed and carriage return are delimiters like spaces. Non-breaking spaces are not.
_OTHER_WHITE_SPACE = "\t\n\x0b\f\r"
_TERM_PATTERN = r"[\p{L}\p{N}]+"


def tokens(text: Column) -> Column:
    """Lowercase the text and split it on each whitespace character, keeping punctuation attached.

    Leading and interior empty tokens are kept and trailing ones are dropped, matching MLlib's
    ``Tokenizer``. Unlike ``Tokenizer``, this is locale-independent and returns an empty array for
    null text instead of failing.
    """
    normalized = text
    for character in _OTHER_WHITE_SPACE:
        normalized = F.replace(normalized, F.lit(character), F.lit(" "))
    is_whitespace_only = text.rlike(r"\A\s++\z")
    return F.when(
        ~is_whitespace_only, F.split(F.lower(F.rtrim(normalized)), " ")
    ).otherwise(F.array().cast("array<string>"))


def terms(text: Column) -> Column:
    """Extract runs of Unicode letters and numbers from the lowercased text. Null text yields an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(_TERM_PATTERN), 0
    )


def _build_not_in_sql(col_name: str, words: Collection[str]) -> str:
    """Build a ``NOT IN`` predicate (a hash-set lookup) as SQL text, so a list of any length takes one Py4J call."""
    escaped = (
        re.sub(r"\W", lambda match: f"\\U{ord(match[0]):08X}", word) for word in words
    )
    return f"{col_name} NOT IN ('" + "', '".join(escaped) + "')" if words else "true"


def is_not_stop_word(col_name: str, stop_words: Collection[str]) -> Column:
    """Return whether the word in column ``col_name`` is not a stop word."""
    return F.expr(_build_not_in_sql(col_name, stop_words))


def remove_stop_words(words: Column, stop_words: Collection[str]) -> Column:
    """Remove stop words from an array of words, preserving order and duplicates."""
    return F.call_function(
        "filter", words, F.expr(f"word -> {_build_not_in_sql('word', stop_words)}")
    )
