"""Extraction of personal identifiers (PII), candidate values and context patterns from a text."""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Container, Iterable, Iterator, Mapping
from functools import cached_property
from itertools import compress, count, filterfalse, groupby
from typing import NamedTuple

import regex

BASE_KINDS = ("email", "ip", "card", "phone")
# The kind assigned to identifiers detected by context rather than by format.
LEARNED_KIND = "identifier"
# The last token of every base identifier contains one of these characters.
SEED_CHARACTERS = "[0-9@]"

Pattern = tuple[str, ...]
# Selects a subset of a text's distinct words.
WordFilter = Callable[[set[str]], set[str]]
_SLOT_PLACEHOLDER = "_"
_LINE_BREAK = "\n"

# The lookbehinds and possessive quantifiers do not affect the matches. They keep the search linear
# by preventing retries inside a run of characters after a match failed at its start.
_EMAIL = regex.compile(
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
)
_IP = regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = regex.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = regex.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SEED_CHARACTER = regex.compile(SEED_CHARACTERS)
_FROM_SEED_CHARACTER = regex.compile(rf"{SEED_CHARACTERS}[^\n]*")
_TOKEN = regex.compile(r"([\w@+][\w.@+/-]*(?<![./-])|\n)")
_DIGITS = regex.compile(r"\p{N}+")
_CODE_GROUP = regex.compile(r"\+?\p{Lu}*+\d[\p{Lu}\d./-]*")
_BLANK = regex.compile(r"\p{Zs}")
_GROUP_GAP = regex.compile(r"\)?[\p{Zs}-]?\(?")
_INNER_GAP = regex.compile(r"['\u2019#$%&*!?^~]+")


class Mention(NamedTuple):
    """A code point span with its normalized value (see ``normalize_value``) and context patterns."""

    kind: str
    start: int
    end: int
    value: str
    patterns: list[str]


def find_base_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield ``(kind, start, end)`` for each base kind's leftmost matches that pass validation."""
    rules = (
        (_EMAIL, bool),
        (_IP, _is_ip_address),
        (_CARD, _is_card),
        (_PHONE, _is_phone),
    )
    for kind, (matcher, is_valid) in zip(BASE_KINDS, rules, strict=True):
        yield from (
            (kind, *match.span())
            for match in matcher.finditer(text)
            if is_valid(match[0])
        )


def mentions(text: str) -> list[Mention]:
    """Return the seed mentions in ``text``: base spans, plus matches hidden by an adjacent span."""
    if not (spans := _find_seed_spans(text)):
        return []
    tokens, seeds = _TokenizedText(text), []
    for kind, start, end in spans:
        patterns = tokens.patterns(*tokens.touching(start, end))
        seeds.append(
            Mention(kind, start, end, normalize_value(text[start:end]), patterns)
        )
    return seeds


def normalize_value(value: str) -> str:
    """Lowercase the tokens of ``value`` and join them with single spaces."""
    return " ".join(word for word in _TokenizedText(value).words if word != _LINE_BREAK)


def could_end_seed(words: set[str]) -> set[str]:
    """Return the ``words`` that could be the last token of a base identifier."""
    return {
        word for word in words if not word.isalpha() and _SEED_CHARACTER.search(word)
    }


def find_phrases(
    text: str, ngram_sizes: Iterable[int], last_word_filter: WordFilter
) -> list[Mention]:
    """Return n-grams whose last word passes the filter, except those fully covered by seeds."""
    if not (last_words := last_word_filter(_distinct_words(text))):
        return []
    tokens, phrases = _TokenizedText(text), []
    words = tokens.words
    for stop in compress(count(1), map(last_words.__contains__, words)):
        for first in (stop - size for size in ngram_sizes if size <= stop):
            if _LINE_BREAK not in words[first:stop] and not all(
                tokens.taken[first:stop]
            ):
                span = tokens.span(first, stop)
                value = " ".join(words[first:stop])
                phrases.append(
                    Mention(LEARNED_KIND, *span, value, tokens.patterns(first, stop))
                )
    return phrases


def get_lookup_word(pattern: Pattern) -> str:
    """Return the word that ``fillers`` uses as the lookup key for ``pattern``."""
    return pattern[1] if pattern[0] == _SLOT_PLACEHOLDER else pattern[0]


def fillers(
    text: str, patterns_by_word: Mapping[str, Container[Pattern]] | None = None
) -> Iterator[tuple[Pattern, str]]:
    """Yield ``(pattern, slot value)`` for each pattern match whose value is not a seed.

    ``patterns_by_word`` holds the patterns to match, keyed by ``get_lookup_word`` so that all other
    words can be skipped. By default, all patterns are matched.
    Any token can fill a slot. The value extends away from the pattern's words over continuation
    tokens: further digit groups, capitalized words of a name, or parts joined by a symbol.
    """
    tokens = _TokenizedText(text)
    context, words = tokens.context[2:], tokens.words
    positions = range(len(words))
    for idx in (
        positions
        if patterns_by_word is None
        else compress(positions, map(patterns_by_word.get, context))
    ):
        word, next_word, (_, stop) = context[idx], context[idx + 1], tokens.run(idx + 1)
        is_selected = (
            _is_within_line
            if patterns_by_word is None
            else patterns_by_word[word].__contains__
        )
        for pattern in (word, _SLOT_PLACEHOLDER), (
            word,
            _SLOT_PLACEHOLDER,
            context[stop],
        ):
            if is_selected(pattern) and not tokens.taken[idx + 1]:
                yield pattern, " ".join(words[idx + 1 : stop])
        if (
            is_selected(pattern := (word, next_word, _SLOT_PLACEHOLDER))
            and not tokens.taken[idx + 2]
        ):
            yield pattern, " ".join(words[idx + 2 : tokens.run(idx + 2)[1]])
        if (
            is_selected(pattern := (_SLOT_PLACEHOLDER, word, next_word))
            and idx > 0
            and not tokens.taken[idx - 1]
        ):
            yield pattern, " ".join(words[tokens.run(idx - 1)[0] : idx])


class _TokenizedText:
    """A tokenized text. Line breaks are also tokens, and patterns and values never cross them."""

    def __init__(self, text: str):
        self._text = text
        self._written: list[str] = []
        # Indices of tokens that are not plain, space-delimited alphabetic words.
        self._irregular: set[int] = set()
        for is_alpha, segments in groupby(_split_on_separators(text), str.isalpha):
            if is_alpha:
                self._written += segments
            else:
                first = len(self._written)
                self._written += _TOKEN.findall(" ".join(segments))
                self._irregular.update(range(first, len(self._written)))
        self.words = list(map(str.lower, self._written))
        # Cache the last run and line: slots are accessed in text order, so lookups often repeat.
        self._last_run = 0, 0
        self._last_line, self._gaps = None, []

    @cached_property
    def context(self) -> list[str]:
        """The generalized tokens used in patterns, padded with two line breaks on each side."""
        context = [_LINE_BREAK, _LINE_BREAK, *self.words, _LINE_BREAK, _LINE_BREAK]
        for idx in self._irregular:
            context[idx + 2] = _generalize_token(self.words[idx])
        return context

    @cached_property
    def taken(self) -> bytearray:
        """A mask that flags line breaks, seed tokens and an end-of-text sentinel."""
        mask = bytearray(len(self.words)) + b"\1"
        for idx in self._breaks:
            mask[idx] = True
        for _, start, end in _find_seed_spans(self._text):
            first, stop = self.touching(start, end)
            mask[first:stop] = b"\1" * (stop - first)
        return mask

    @cached_property
    def _stands_alone(self) -> list[bool]:
        """A mask of unmergeable tokens: plain lowercase words, line breaks and the end sentinel."""
        is_standalone = [*map(str.islower, self._written), True]
        for idx in self._irregular:
            is_standalone[idx] = self.words[idx] == _LINE_BREAK
        return is_standalone

    @cached_property
    def _breaks(self) -> list[int]:
        return sorted(idx for idx in self._irregular if self.words[idx] == _LINE_BREAK)

    @cached_property
    def _lines(self) -> list[str]:
        return self._text.split(_LINE_BREAK)

    @cached_property
    def _offsets(self) -> tuple[list[int], list[int]]:
        # No separator character can start a token, so the next match is the token itself.
        starts, ends, end = [], [], 0
        for token in self._written:
            starts.append(start := self._text.find(token, end))
            ends.append(end := start + len(token))
        return starts, ends

    def span(self, first: int, stop: int) -> tuple[int, int]:
        """Convert a token range to a code point span."""
        starts, ends = self._offsets
        return starts[first], ends[stop - 1]

    def touching(self, start: int, end: int) -> tuple[int, int]:
        """Return the range of tokens that overlap a code point span."""
        starts, ends = self._offsets
        return bisect_right(ends, start), bisect_left(starts, end)

    def patterns(self, first: int, stop: int) -> list[str]:
        """Return a range's context patterns: one or two tokens before, two after, one each side."""
        before = self.context[first : first + 2]
        after = self.context[stop + 2 : stop + 4]
        around = before[1], _SLOT_PLACEHOLDER, after[0]
        patterns = (
            (*before, _SLOT_PLACEHOLDER),
            (before[1], _SLOT_PLACEHOLDER),
            (_SLOT_PLACEHOLDER, *after),
            around,
        )
        return [" ".join(pattern) for pattern in patterns if _LINE_BREAK not in pattern]

    def run(self, at: int) -> tuple[int, int]:
        """Return the token range of the value that contains token index ``at``."""
        if self._stands_alone[at]:
            return at, at + 1
        first, stop = self._last_run
        if not first <= at < stop:
            first, stop = at, at + 1
            while self._is_linked(first):
                first -= 1
            while self._is_linked(stop):
                stop += 1
            self._last_run = first, stop
        return first, stop

    def _is_linked(self, at: int) -> bool:
        """Return whether a token belongs to the same value as the previous token."""
        if at == 0 or self._stands_alone[at - 1] or self._stands_alone[at]:
            return False
        is_continuation = _is_continuation(
            self._written[at - 1], self._gap_before(at), self._written[at]
        )
        return is_continuation and not any(self.taken[at - 1 : at + 1])

    def _gap_before(self, at: int) -> str:
        line_idx = bisect_left(self._breaks, at)
        if line_idx != self._last_line:
            # The split alternates separators and tokens, starting and ending with a separator.
            self._last_line, self._gaps = (
                line_idx,
                _TOKEN.split(self._lines[line_idx])[::2],
            )
        return self._gaps[at - self._breaks[line_idx - 1] - 1 if line_idx else at]


def _split_on_separators(text: str) -> list[str]:
    """Split ``text`` on the most common separators. Alphabetic segments are complete tokens."""
    return text.replace("\n", " \n ").replace(", ", " ").replace(". ", " ").split(" ")


def _distinct_words(text: str) -> set[str]:
    """Return the distinct lowercase tokens of ``text``. Cheaper than full, ordered tokenization."""
    # Sigma is the only character whose lowercase form depends on context outside its token.
    if "\N{GREEK CAPITAL LETTER SIGMA}" in text:
        return set(_TokenizedText(text).words)
    words = set(_split_on_separators(text.lower()))
    non_alpha_segments = list(filterfalse(str.isalpha, words))
    words.difference_update(non_alpha_segments)
    words.update(_TOKEN.findall(" ".join(non_alpha_segments)))
    return words


def _find_seed_spans(text: str) -> list[tuple[str, int, int]]:
    """Find seed spans, scanning only lines with a seed character since no match crosses lines."""
    spans = []
    for match in _FROM_SEED_CHARACTER.finditer(text):
        line_start = text.rfind(_LINE_BREAK, 0, match.start()) + 1
        line_spans = _find_seed_spans_in_line(text[line_start : match.end()])
        spans += [
            (kind, line_start + start, line_start + end)
            for kind, start, end in line_spans
        ]
    return spans


def _find_seed_spans_in_line(line: str) -> list[tuple[str, int, int]]:
    if not (spans := list(find_base_spans(line))):
        return []
    # A number adjacent to an address merges into one overlong match, so rescan between the spans.
    extra_spans, offset = [], 0
    for start, end in [*sorted(span[1:] for span in spans), (len(line), len(line))]:
        if _SEED_CHARACTER.search(segment := line[offset:start]):
            extra_spans += [
                (LEARNED_KIND, offset + lo, offset + hi)
                for _, lo, hi in find_base_spans(segment)
            ]
        offset = max(offset, end)
    return spans + extra_spans


def _is_within_line(pattern: Pattern) -> bool:
    return _LINE_BREAK not in pattern


def _is_continuation(prev_token: str, separator: str, token: str) -> bool:
    if separator in (", ", ". ") or _LINE_BREAK in (prev_token, token):
        return False
    if prev_token[0].isupper() and token[0].isupper() and _BLANK.fullmatch(separator):
        return True
    if _CODE_GROUP.fullmatch(prev_token) and _CODE_GROUP.fullmatch(token):
        return bool(_GROUP_GAP.fullmatch(separator) or _INNER_GAP.fullmatch(separator))
    return bool(_INNER_GAP.fullmatch(separator))


def _generalize_token(word: str) -> str:
    """Replace numbers and addresses with ``0`` for use in a pattern."""
    if word == _LINE_BREAK or word.isalpha():
        return word
    return (
        _DIGITS.sub("0", word)
        if "@" not in word and any(map(str.isalpha, word))
        else "0"
    )


def _is_ip_address(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = [int(digit) for digit in reversed(match) if digit.isdigit()]
    luhn_doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 14 <= len(digits) <= 19 and (sum(digits[::2]) + sum(luhn_doubled)) % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= sum(map(str.isdigit, match)) <= 15
