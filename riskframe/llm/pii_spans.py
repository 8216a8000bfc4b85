"""Match definite and candidate PII spans, and extract their features for classification.

Offsets are in code points, and end offsets are exclusive. Every pattern runs in time linear in the text length.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "ssn", "secret")
SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"
CONTEXT_CHARS = 32


class Span(NamedTuple):
    """A character range in a text and the kind of PII it contains."""

    kind: str
    start: int
    end: int


class Pattern(NamedTuple):
    """A regular expression compatible with both RE2 and the ``regex`` module.

    A match cannot start right after a character in ``lead`` unless the previous match ends there. For expressions
    that start with a run of those characters, this avoids rescanning long runs without changing the matches.
    """

    kind: str
    expression: str
    lead: str = ""
    accepts: Callable[[str], bool] = bool

    def find(self, texts: pa.Array) -> Iterator[tuple[int, Span]]:
        """Yield ``(row, span)`` for leftmost, non-overlapping matches that pass ``accepts``. RE2 prefilters rows."""
        guard = rf"(?:\G|(?<!{self.lead}))" if self.lead else ""
        compiled = regex.compile(guard + self.expression, regex.ASCII)
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, self.expression)
        ).tolist():
            for match in compiled.finditer(texts[row].as_py(), concurrent=False):
                if self.accepts(match[compiled.groups]):
                    yield row, Span(self.kind, *match.span(compiled.groups))


def extract_digits(value: str) -> list[int]:
    """Return the ASCII digits in ``value`` as integers."""
    return [int(char) for char in value if char in string.digits]


def passes_luhn(digits: Sequence[int]) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    return (
        sum(digits[-1::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def iban_remainder(value: str) -> int:
    """Return the IBAN mod-97 remainder, which is 1 when the check digits are valid."""
    chars = regex.findall("[A-Za-z0-9]", value)
    remainder = 0
    for number in (int(char, 36) for char in chars[4:] + chars[:4]):
        remainder = (remainder * (10 if number < 10 else 100) + number) % 97
    return remainder


def _is_ip(value: str) -> bool:
    return all(
        (len(octet), octet) <= (3, "255")
        for octet in (octet.lstrip("0") for octet in value.split("."))
    )


def _is_card(value: str) -> bool:
    digits = extract_digits(value)
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(value: str) -> bool:
    return 9 <= len(extract_digits(value)) <= 15


# Matches of these patterns are always treated as PII, regardless of the classifier.
BASE_PATTERNS = (
    Pattern(
        "email",
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        "[A-Za-z0-9._%+-]",
    ),
    Pattern("ip", r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", "[0-9]", _is_ip),
    Pattern("card", r"[0-9](?:[ -]?[0-9])+", accepts=_is_card),
    Pattern("phone", r"\+[0-9][ ().0-9-]+[0-9]", accepts=_is_phone),
)

# High-recall, low-precision patterns whose matches may overlap. A capture group, if present, defines the span.
_AT = r" ?(?:@|[\[({](?i:at)[\])}]| AT ) ?"
_DOT = r"(?:\.| ?[\[({](?i:dot)[\])}] ?| DOT )"
CANDIDATE_PATTERNS = (
    Pattern("email", rf"[\w.%+-]+{_AT}[\w-]+(?:{_DOT}[\w-]+)*", r"[\w.%+-]"),
    Pattern("ip", r"\b[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}\b"),
    Pattern("ip", r"\b\d{1,3}(?:(?:\[\.\]|\.)\d{1,3}){3}\b"),
    Pattern("card", r"\d(?:[ .\-]{0,2}\d){11,24}"),
    Pattern("card", r"\b\d{4}(?:[ .\-]?\d{4}){3}\b"),
    Pattern("phone", r"[+(]?\d(?:[ ().\-/]{0,2}\d){5,24}"),
    Pattern("phone", r"(?:\+\d{1,3} )?\(?\b\d{3}\)?[ .\-]\d{3}[ .\-]\d{4}\b"),
    Pattern("iban", r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
    Pattern("ssn", r"\b\d{3}[ \-]?\d{2}[ \-]?\d{4}\b"),
    Pattern(
        "secret",
        r"""(?i:password|passwd|pwd|secret|token|key)["']? ?[=:] ?["']?([^\s"']{5,}[^\s"'.,;])""",
    ),
    Pattern(
        "secret", r"\b(?:[A-Z0-9]{16,}|[a-z]{2,4}[_-][A-Za-z0-9]{20,}|[0-9a-f]{32,})\b"
    ),
)

# Context keywords that indicate the kind of a nearby value. The last two groups indicate non-PII values.
CUES = {
    "email": ("email", "mail", "write", "contact"),
    "ip": ("ip", "host", "address", "client", "server"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "ssn": ("ssn", "social", "security", "taxpayer"),
    "secret": ("password", "passwd", "pwd", "secret", "token", "key", "bearer"),
    "reference": (
        "order",
        "invoice",
        "isbn",
        "ref",
        "serial",
        "tracking",
        "sku",
        "doi",
        "ticket",
    ),
    "figure": (
        "version",
        "build",
        "commit",
        "checksum",
        "sha",
        "date",
        "total",
        "price",
        "pages",
        "score",
    ),
}

_PUNCTUATION_CHARS = " -.:()/@[_+"
_CHARACTER_CLASSES = tuple(
    map(frozenset, (string.digits, string.ascii_lowercase, string.ascii_uppercase))
)


def extract_span_features(text: str, span: Span, pattern_idx: int) -> list[float]:
    """Return a candidate span's features: the one-hot encoded source pattern, then format and context features."""
    value = text[span.start : span.end]
    before = text[max(0, span.start - CONTEXT_CHARS) : span.start]
    after = text[span.end : span.end + 2]
    return [
        *(pattern_idx == idx for idx in range(len(CANDIDATE_PATTERNS))),
        *_extract_format_features(value),
        *_extract_context_features(span, before, after),
    ]


def _extract_format_features(value: str) -> list[float]:
    counts = Counter(value)
    digits = extract_digits(value)
    groups = regex.findall("[0-9]+", value) or [""]
    class_ratios = [
        sum(n for char, n in counts.items() if char in char_class) / len(value)
        for char_class in _CHARACTER_CLASSES
    ]
    return [
        len(value),
        len(digits),
        *class_ratios,
        *(counts[char] for char in _PUNCTUATION_CHARS),
        -sum(n / len(value) * math.log2(n / len(value)) for n in counts.values()),
        len(groups),
        len(groups[0]),
        len(groups[-1]),
        min(map(len, groups)),
        max(map(len, groups)),
        _is_ip(".".join(groups)),
        sum(len(group) == 4 and group[:2] in ("19", "20") for group in groups),
        digits[0] if digits else -1,
        passes_luhn(digits),
        iban_remainder(value) == 1,
        "::" in value,
        value[-1].isalpha(),
        "dot" in value.lower(),
    ]


def _extract_context_features(span: Span, before: str, after: str) -> list[float]:
    words_by_distance = regex.findall(r"\p{L}+", before.lower())[::-1]

    def score_cue_proximity(*groups: str) -> float:
        distances = (
            distance
            for distance, word in enumerate(words_by_distance, 1)
            if any(word in CUES[name] for name in groups)
        )
        return 1 / next(distances, math.inf)

    return [
        score_cue_proximity(span.kind),
        score_cue_proximity(*(kind for kind in KINDS if kind != span.kind)),
        score_cue_proximity("reference", "figure"),
        before.rstrip(" \"'").endswith((":", "=")),
        before.endswith(("$", "€", "£", "#", "/")),
        before[-1:].isalnum(),
        before.rstrip()[-1:].isdigit(),
        after.lstrip()[:1].isdigit(),
        after[:1].isalnum()
        or after[:1] in (".", "-", ":", "(")
        and after[1:].isalnum(),
    ]
