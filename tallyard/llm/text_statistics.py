"""Language-agnostic text statistics for quality filtering."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyard.functions.columns import let

_SHORT_WORD_CHARS = 3


def text_statistics(text: Column, names: Sequence[str] | None = None) -> Column:
    """Return the statistics of a non-null text as a struct of doubles, treating 0/0 as 0.

    Most statistics need a pass over the text, so use ``names`` to compute only the required ones.
    """

    def build_struct(parsed: Column) -> Column:
        columns = _build_statistic_columns(
            text, parsed["chars"], parsed["words"], parsed["lines"]
        )
        selected_names = columns if names is None else names
        return F.struct(
            *(columns[name].cast("double").alias(name) for name in selected_names)
        )

    parsed_text = F.struct(
        F.length(text).alias("chars"),
        F.array_remove(F.split(text, r"\s+"), "").alias("words"),
        F.array_remove(F.split(text, "\n"), "").alias("lines"),
    )
    return let(parsed_text, build_struct)


def _build_statistic_columns(
    text: Column, n_chars: Column, words: Column, lines: Column
) -> dict[str, Column]:
    n_words, n_lines = F.size(words), F.size(lines)
    bigram_hashes = F.transform(
        words, lambda word, i: F.xxhash64(word, F.get(words, i + 1))
    )
    consecutive_repeats = F.filter(words, lambda word, i: word == F.get(words, i + 1))
    short_words = F.filter(words, lambda word: F.length(word) <= _SHORT_WORD_CHARS)
    return {
        "words": n_words,
        "chars_per_word": _safe_ratio(n_chars, n_words),
        "words_per_line": _safe_ratio(n_words, n_lines),
        "stops_per_word": _safe_ratio(
            n_chars - F.length(F.replace(text, F.lit("."))), n_words
        ),
        "symbol_share": _safe_ratio(
            F.regexp_count(text, F.lit(r"[^\p{L}\s.,\p{N}\p{M}]")), n_chars
        ),
        "capital_share": _safe_ratio(F.regexp_count(text, F.lit(r"\p{Lu}")), n_chars),
        "digit_share": _safe_ratio(F.regexp_count(text, F.lit("[0-9]")), n_chars),
        "short_word_share": _safe_ratio(F.size(short_words), n_words),
        "stutter_share": _safe_ratio(F.size(consecutive_repeats), n_words),
        "distinct_pair_share": _safe_ratio(
            F.size(F.array_distinct(bigram_hashes)), n_words
        ),
        "distinct_line_share": _safe_ratio(F.size(F.array_distinct(lines)), n_lines),
    }


def _safe_ratio(numerator: Column, denominator: Column) -> Column:
    return numerator / F.greatest(denominator, F.lit(1))
