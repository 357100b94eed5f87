"""Document-level text statistics for quality filtering, using built-in expressions with no shuffle or Python UDFs.

A word is a run of characters other than ASCII whitespace (space, and tab to carriage return). Null text has no words.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

# Maps each ratio to its (numerator, denominator) columns. A ratio is zero when its denominator is zero.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "upper_case_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def _count_matching_characters(pattern: str) -> Column:
    return F.regexp_count("text", F.lit(pattern))


def _sorted_trigrams(words: Column) -> Column:
    """Return all word trigrams with their positions, sorted so that duplicates are adjacent."""
    count = F.greatest(F.size(words) - 2, F.lit(0))
    shifted = [
        F.slice(words, start, count).alias(name)
        for start, name in enumerate(("a", "b", "c"), 1)
    ]
    return F.sort_array(
        F.arrays_zip(
            *shifted, F.slice(F.sequence(F.lit(0), count), 1, count).alias("at")
        )
    )


def _count_words_in_repeats(trigrams: Column) -> Column:
    """Count the words covered by trigrams that occur more than once."""

    def equals_previous(i: Column) -> Column:
        current, previous = trigrams[i], trigrams[i - 1]
        return (
            (current["c"] == previous["c"])
            & (current["b"] == previous["b"])
            & (current["a"] == previous["a"])
        )

    def get_word_positions(i: Column) -> Column:
        return F.array(
            *(
                trigrams[i - lag]["at"] + offset
                for lag in (0, 1)
                for offset in (0, 1, 2)
            )
        )

    duplicates = F.filter(F.sequence(F.lit(1), F.size(trigrams) - 1), equals_previous)
    return F.when(F.size(trigrams) < 2, 0).otherwise(
        F.size(F.array_distinct(F.flatten(F.transform(duplicates, get_word_positions))))
    )


def with_statistics(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add per-document counts and ``RATIOS``, replacing any existing columns with the same names.

    ``word_chars`` counts code points in words, ``n_lines`` counts non-blank lines, ``n_dup_lines`` counts those that
    duplicate an earlier line, and ``n_repeat_words`` counts words in trigrams that occur more than once.
    """
    split_df = documents.select(
        F.struct("*").alias("row"), F.coalesce(text_column, F.lit("")).alias("text")
    ).withColumns(
        {
            "words": F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
            "lines": F.filter(
                F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": _count_matching_characters(SYMBOL_PATTERN),
        "n_upper": _count_matching_characters(r"\p{Lu}"),
        "n_digits": _count_matching_characters("[0-9]"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_words_in_repeats(F.col("windows")),
    }
    # A single-row generator prevents the optimizer from copying these expressions into every downstream filter.
    counts_generator = F.inline(
        F.array(
            F.struct(
                *(count.cast("long").alias(name) for name, count in counts.items())
            )
        )
    )
    counts_df = split_df.withColumn("windows", _sorted_trigrams(F.col("words"))).select(
        "row", counts_generator
    )
    passthrough_columns = [
        F.col("row")[name].alias(name)
        for name in documents.columns
        if name.lower() not in counts | RATIOS
    ]
    ratios = [
        (F.col(numerator) / F.greatest(denominator, F.lit(1))).alias(name)
        for name, (numerator, denominator) in RATIOS.items()
    ]
    return counts_df.select(*passthrough_columns, *counts, *ratios)
