"""Word, symbol and repetition counts for a text column, computed with built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW_WORDS = 8
_WHITESPACE_CHARS = r"\x20\x09-\x0D"


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def _count_characters(text: Column, pattern: str) -> Column:
    return F.length(
        F.array_join(F.regexp_extract_all(text, F.lit(f"{pattern}+"), 0), "")
    )


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return F.size(values) - F.size(F.array_distinct(values))


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by windows with the given start positions, which must be in ascending order."""
    new_word_counts = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS)),
    )
    return F.aggregate(new_word_counts, F.lit(0), lambda acc, words: acc + words)


def _find_repeated_positions(ordered: Column) -> Column:
    """Return the sorted positions of duplicate windows, given the windows ordered by hash."""

    def is_duplicate(window: Column, i: Column) -> Column:
        return window["hash"].isin(
            F.get(ordered, i - 1)["hash"], F.get(ordered, i + 1)["hash"]
        )

    return F.sort_array(F.filter(ordered, is_duplicate)["place"])


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated window. Texts without one skip the cost of sorting their windows."""

    def count_from_hashes(hashes: Column) -> Column:
        ordered = F.sort_array(
            F.transform(
                hashes, lambda hash_, i: F.struct(hash_.alias("hash"), i.alias("place"))
            )
        )
        return F.when(
            _count_duplicates(hashes) > 0,
            _let(_let(ordered, _find_repeated_positions), _count_covered_words),
        ).otherwise(0)

    window_starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    window_hashes = F.transform(
        window_starts,
        lambda i: F.xxhash64(*(words[i + offset] for offset in range(WINDOW_WORDS))),
    )
    return F.when(
        F.size(words) > WINDOW_WORDS, _let(window_hashes, count_from_hashes)
    ).otherwise(0)


def text_statistics(text: Column) -> Column:
    """Return a struct of counts, all 0 for null or blank text. Words are split on ASCII whitespace.

    * ``n_words``, ``word_chars``: words, and their total length in code points
    * ``n_symbols``: characters among ``#*$%&|<>``
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line
    * ``n_repeat_words``: words in eight-word windows that occur more than once, including the first occurrence
    * ``n_lines``: non-blank lines
    * ``n_capitals``: uppercase letters
    """
    text = F.coalesce(text, F.lit(""))

    def build_statistics(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        columns = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": _count_characters(text, "[#*$%&|<>]"),
            "n_dup_lines": _count_duplicates(lines),
            "n_repeat_words": _let(words, _count_repeated_words),
            "n_lines": F.size(lines),
            "n_capitals": _count_characters(text, r"\p{Lu}"),
        }
        return F.struct(
            *(column.cast("long").alias(name) for name, column in columns.items())
        )

    words = F.array_remove(F.split(text, f"[{_WHITESPACE_CHARS}]+"), "")
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )
    return _let(F.struct(words.alias("words"), lines.alias("lines")), build_statistics)
