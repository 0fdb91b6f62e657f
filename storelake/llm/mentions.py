"""Extract identifier mentions from a single text: seeds, candidates and their context words."""

import hashlib
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex

from storelake.llm.words import extract_words

CONTEXT_WORDS = 2
_CONTEXT_CHARS = 80


class Span(NamedTuple):
    """A code point range with an exclusive end. ``kind`` is None for unclassified candidates."""

    kind: str | None
    start: int
    end: int


class Pattern(NamedTuple):
    """An identifier's ``left`` or ``right`` context words, or its character ``shape``."""

    side: str
    words: str


class _SeedRule(NamedTuple):
    kind: str
    form: "regex.Pattern"
    is_valid: Callable[[str], bool]


def _digits(value: str) -> list[int]:
    return [int(char) for char in value if char in string.digits]


def _is_ip_address(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(value: str) -> bool:
    """Return whether the value has 12 to 19 digits and passes the Luhn check."""
    digits = _digits(value)
    doubled = [sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]]
    return 12 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


# The lookbehinds do not affect what matches. They stop a failed match from being retried at every
# later character of the same token, which would take quadratic time on very long tokens.
_SEED_RULES = (
    _SeedRule(
        "email",
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+"
        ),
        lambda value: True,
    ),
    _SeedRule(
        "ip", regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip_address
    ),
    _SeedRule("card", regex.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card_number),
    _SeedRule(
        "phone",
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 9 <= len(_digits(value)) <= 15,
    ),
)
SEED_KINDS = tuple(rule.kind for rule in _SEED_RULES)

_CANDIDATE = regex.compile(
    r"""
    (?<![\w.+@/-])
    (?:
        # an address spelled out to get past filters
        [\w.+-]++ \ ? [\[(]at[\])] \ ? [\w-]++ (?: (?: \. | \ ?[\[(]dot[\])]\ ? ) [\w-]++ )+
        # nine or more digits in a row, which need no neighbour to be an identifier
      | \+? [0-9]{9} \w*+
        # six or more digits in groups
      | [+(]{0,2} [0-9] (?: (?! \ [0-9]{9} ) [ ()./-]{0,2} [0-9] ){5,}+ \w*+
        # a word with a digit, an at sign or an underscore
      | (?= [\w.+/-]*? [0-9@_] ) (?= [0-9.+@/_-]*+ \p{L} ) [\w@] [\w.+@/-]{3,} \w
    )
    """,
    regex.VERBOSE | regex.IGNORECASE,
)
# Every seed and candidate contains at least one of these bytes.
_IDENTIFIER_HINT_BYTES = (string.digits + "@_([").encode()
_SHAPES = str.maketrans(
    string.digits + string.ascii_lowercase + string.ascii_uppercase,
    "9" * 10 + "a" * 26 + "A" * 26,
)


def _may_contain_identifier(text: str) -> bool:
    encoded = text.encode()
    return len(encoded.translate(None, _IDENTIFIER_HINT_BYTES)) < len(encoded)


def find_seed_spans(text: str) -> list[Span]:
    """Return spans that pass a seed rule's regex and validator, sorted by start and rule order."""
    if not _may_contain_identifier(text):
        return []
    seeds = [
        Span(rule.kind, *match.span())
        for rule in _SEED_RULES
        for match in rule.form.finditer(text)
        if rule.is_valid(match[0])
    ]
    return sorted(seeds, key=lambda span: span.start)


def extract_mentions(text: str) -> list[tuple]:
    """Return (kind, start, end, value digest, patterns) for each seed and candidate.

    A candidate is any possible identifier outside the seed spans, including adjacent numbers that
    the seed rules miss because they run together. A candidate that matches a seed regex but fails
    validation gets no shape pattern, so it can only be classified by its context.
    """
    if not _may_contain_identifier(text):
        return []
    spans, cursor = find_seed_spans(text), 0
    for _, start, end in [*spans, (None, len(text), len(text))]:
        spans += [
            Span(None, *match.span())
            for match in _CANDIDATE.finditer(text, cursor, start)
        ]
        cursor = max(cursor, end)

    mentions = []
    for span in spans:
        value = text[span.start : span.end]
        patterns = list(_context_patterns(text, span))
        if span.kind or not _fails_validation(value):
            patterns.append(Pattern("shape", value.translate(_SHAPES)))
        digest = hashlib.blake2b(value.lower().encode(), digest_size=16).digest()
        mentions.append((*span, digest, patterns))
    return mentions


def _fails_validation(value: str) -> bool:
    results = [
        rule.is_valid(value) for rule in _SEED_RULES if rule.form.fullmatch(value)
    ]
    return bool(results) and not any(results)


def _context_patterns(text: str, span: Span) -> Iterator[Pattern]:
    """Yield the one- and two-word contexts on each side of a span, within the same line."""
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start].rpartition("\n")[2]
    after = text[span.end : span.end + _CONTEXT_CHARS].partition("\n")[0]
    left = extract_words(before)
    right = extract_words(after)
    for width in range(1, CONTEXT_WORDS + 1):
        if width <= len(left):
            yield Pattern("left", b" ".join(left[-width:]).decode())
        if width <= len(right):
            yield Pattern("right", b" ".join(right[:width]).decode())
