"""Counts and shares that tell prose from junk, computed over whole texts in SQL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.llm.arrays import WORD_PATTERN, total, window_hashes, split_words
from plaudit.operators.scaling import with_column_computed_once

REPEAT_WINDOW = 5


def _count_characters(characters: str) -> Column:
    """Counts within ``marks``, the little that is left of a text without its lower-case letters and spaces."""
    return F.length(F.regexp_replace("marks", f"[^{characters}]+", ""))


def _with_repeated_windows(rows: DataFrame) -> DataFrame:
    """Add ``repeats``, the rising positions of the word windows that occur more than once."""
    windows = F.col("windows")
    ranked = F.col("ranked")
    rows = with_column_computed_once(
        rows, "windows", window_hashes(F.col("words"), REPEAT_WINDOW)
    )
    numbered = F.transform(
        windows, lambda window, at: F.struct(window.alias("hash"), at.alias("at"))
    )
    has_repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    rows = with_column_computed_once(
        rows, "ranked", F.when(has_repeats, F.sort_array(numbered))
    )

    def equals_neighbour(entry: Column, rank: Column) -> Column:
        return (F.get(ranked, rank - 1)["hash"] == entry["hash"]) | (
            F.get(ranked, rank + 1)["hash"] == entry["hash"]
        )

    return with_column_computed_once(
        rows, "repeats", F.sort_array(F.filter(ranked, equals_neighbour)["at"])
    )


def text_counts(rows: DataFrame, repeats: bool = True) -> DataFrame:
    """Replace ``text`` by its counts, all of type long. A null text counts as an empty one.

    ``n_words``, ``n_distinct_words``, and ``n_echoes``, the words equal to the one before them.
    ``word_chars``, the code points in words, of which ``n_symbols`` are one of ``#*$%&|<>``,
    ``n_capitals`` upper-case letters, ``n_shouts`` one of ``!?`` and ``n_digits`` digits.
    ``n_lines``, the lines with a word, of which ``n_dup_lines`` equal an earlier one.
    With ``repeats``, ``n_repeat_words``: the words in five-word windows that occur twice or more.
    """
    kept = [name for name in rows.columns if name != "text"]
    words = F.col("words")
    lines = F.col("lines")
    starts = F.col("repeats")
    rows = with_column_computed_once(
        rows.fillna({"text": ""}), "words", split_words(F.col("text"))
    )
    rows = with_column_computed_once(
        rows,
        "lines",
        F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
    )
    rows = with_column_computed_once(
        rows, "marks", F.regexp_replace("text", r"[\p{Ll} ]+", "")
    )
    counts = {
        "n_words": F.size(words),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_echoes": F.size(
            F.filter(words, lambda word, at: word == F.get(words, at - 1))
        ),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": _count_characters("#*$%&|<>"),
        "n_capitals": _count_characters(r"\p{Lu}"),
        "n_shouts": _count_characters("!?"),
        "n_digits": _count_characters("0-9"),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
    }
    if repeats:
        rows = _with_repeated_windows(rows)
        width = F.lit(REPEAT_WINDOW)
        newly_covered = F.transform(
            starts, lambda at, rank: F.least(at - F.get(starts, rank - 1), width)
        )
        counts["n_repeat_words"] = F.zeroifnull(total(newly_covered))
    return rows.select(
        *kept, *(count.cast("long").alias(name) for name, count in counts.items())
    )


def safe_ratio(part: str, whole: str) -> Column:
    """One count as a share of another; 0 if there is nothing to count."""
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def junk_ratios() -> dict[str, Column]:
    """Shares from 0 to 1 over the columns of :func:`text_counts`. Higher means more like junk."""
    return {
        "symbols": safe_ratio("n_symbols", "word_chars"),
        "capitals": safe_ratio("n_capitals", "word_chars"),
        "shouts": safe_ratio("n_shouts", "word_chars"),
        "digits": safe_ratio("n_digits", "word_chars"),
        "echoes": safe_ratio("n_echoes", "n_words"),
        "duplicate_lines": safe_ratio("n_dup_lines", "n_lines"),
    }
