"""Tokenization and mention matching.

A token is a non-empty substring delimited by spaces (U+0020 only). A text mentions a word if one of
its tokens equals the word exactly, so neither ``Java,`` nor ``java`` is a mention of ``Java``.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that can be part of a language name, as in "JavaScript", "C++" and "C#".
_NAME_CHARACTER = "[A-Za-z0-9+#]"


def tokens(text: Column | str) -> Column:
    """Tokenize ``text``, preserving order and duplicates. Null text yields an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), " "), "")


def distinct_tokens(text: Column | str) -> Column:
    """Return the distinct tokens in ``text``."""
    return F.array_distinct(tokens(text))


def mentions(text: Column | str, word: str) -> Column:
    """Return whether ``text`` contains ``word`` as a token."""
    return (
        _pad_with_spaces(text).contains(f" {word} ")
        if _is_valid_token(word)
        else F.lit(False)
    )


def all_mentions(text: Column | str, words: Sequence[str]) -> Column:
    """Extract the tokens in ``text`` that match a short list of ``words``, including duplicates.

    A single regex scan avoids allocating strings for non-matching tokens.
    """
    pattern = f" {_build_alternation_pattern(filter(_is_valid_token, words))}(?= )"
    return F.regexp_extract_all(_pad_with_spaces(text), F.lit(pattern), 1)


def distinct_mentions(text: Column | str, words: Sequence[str]) -> Column:
    """Extract the distinct tokens in ``text`` that match a short list of ``words``."""
    return F.array_distinct(all_mentions(text, words))


def extract_loose_matches(text: Column | str, words: Sequence[str]) -> Column:
    """Extract the distinct loose matches of ``words`` in ``text``, joined by newlines.

    For these words, ``loosely_mentions`` gives the same result on this string as on the full text.
    """
    pattern = f"(?i)(?<!{_NAME_CHARACTER})(?={_build_alternation_pattern(words)}(?!{_NAME_CHARACTER}))"
    return F.array_join(
        F.array_distinct(F.regexp_extract_all(text, F.lit(pattern), 1)), "\n"
    )


def loosely_mentions(text: Column | str, word: str) -> Column:
    """Return whether ``word`` occurs other than within a longer name, ignoring ASCII case."""
    pattern = f"(?i)(?<!{_NAME_CHARACTER}){_escape_regex(word)}(?!{_NAME_CHARACTER})"
    return F.regexp_like(text, F.lit(pattern))


def remove_tokens_containing(text: Column | str, words: Sequence[str]) -> Column:
    """Remove tokens that contain any of ``words`` from ``text``, ignoring ASCII case."""
    pattern = (
        f"(?i) [^ ]*?{_build_alternation_pattern(filter(_is_valid_token, words))}[^ ]*+"
    )
    return F.regexp_replace(_pad_with_spaces(text), pattern, "")


def _pad_with_spaces(text: Column | str) -> Column:
    return F.concat(F.lit(" "), F.coalesce(text, F.lit("")), F.lit(" "))


def _is_valid_token(word: str) -> bool:
    return word != "" and " " not in word


def _escape_regex(word: str) -> str:
    return "".join(
        c if c.isascii() and c.isalnum() else f"\\x{{{ord(c):x}}}" for c in word
    )


def _build_alternation_pattern(words: Iterable[str]) -> str:
    """Build a regex that captures the longest matching word, failing fast on the first letter."""
    longest_first = sorted(words, key=len, reverse=True)
    if not longest_first:
        return "((?!))"
    first_chars = _escape_regex("".join(sorted({word[0] for word in longest_first})))
    return f"(?=[{first_chars}])({'|'.join(map(_escape_regex, longest_first))})"
