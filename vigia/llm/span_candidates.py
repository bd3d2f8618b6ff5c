"""Find candidate PII spans: definite base matches and lower-confidence heuristic matches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    *BASE_KINDS,
    "secret",
    "bank_account",
    "national_id",
    "birth_date",
    "address",
    "name",
)

CONTEXT_CHARACTERS = 40

# Honorifics and street types in English, Spanish, French and German.
TITLES = "Mr|Mrs|Ms|Miss|Dr|Dra|Prof|Sr|Sra|Srta|Mme|Mlle|Herr|Frau"
_STREET_SUFFIXES = "Street|St|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane|Drive|Way"
_STREET_PREFIXES = "Calle|Avenida|Av|Calzada|Paseo|Rue"
# Prefixes of well-known API keys and access tokens.
KEY_PREFIXES = "AIza|AKIA|ghp_|github_pat_|glpat-|sk-|sk_live_|xoxb-"

_CAPITALISED_WORD = r"\p{Lu}\p{Ll}{1,30}"


class Candidate(NamedTuple):
    """A span with code point offsets and surrounding context; `base` marks definite PII."""

    kind: str
    start: int
    end: int
    base: bool
    text: str
    before: str
    after: str


class _SpanMatcher(NamedTuple):
    """A regex `pattern` that only runs on texts matching `hint`, a much faster Arrow prefilter."""

    kind: str
    hint: str
    pattern: str
    is_base: Callable[[str], bool] | None = None


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in `text`."""
    return "".join(filter("0123456789".__contains__, text))


def is_ip(text: str) -> bool:
    """Return whether every octet of a dotted number is at most 255."""
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def is_card(text: str) -> bool:
    """Return whether `text` has 13 to 19 digits that pass the Luhn check."""
    digits = extract_digits(text)[::-1]
    if not 13 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    return (sum(map(int, digits[::2])) + sum(doubled)) % 10 == 0


def is_phone(text: str) -> bool:
    """Return whether `text` has the digit count of an international phone number (9 to 15)."""
    return 9 <= len(extract_digits(text)) <= 15


# (*SKIP) resumes the search after a failed run instead of retrying from each of its characters.
# This gives the same matches in linear time.
_SPAN_MATCHERS = (
    _SpanMatcher(
        "email",
        "@",
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        bool,
    ),
    _SpanMatcher(
        "ip", r"[0-9]\.[0-9]+\.[0-9]", r"[0-9]++(*SKIP)(?:\.[0-9]++){3}", is_ip
    ),
    _SpanMatcher("card", r"(?:[0-9][ -]?){13}", r"[0-9](?:[ -]?[0-9])++", is_card),
    _SpanMatcher("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", is_phone),
    _SpanMatcher(
        "email",
        r"[\[(](?:at|arroba)[\])]",
        r"\b[\w.+-]{1,64} ?[\[(](?:at|arroba)[\])] ?[\w-]{1,63}"
        r"(?:(?:\.| ?[\[(](?:dot|punto)[\])] ?)[\w-]{1,63}){1,8}",
    ),
    _SpanMatcher(
        "card",
        r"(?:[0-9][ -]?){13}",
        r"\b(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})\b",
    ),
    _SpanMatcher(
        "phone",
        r"[0-9]{3}[ .-][0-9]{4}|\b[0-9]{10}\b",
        r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\) ?|\b[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{4}\b"
        r"|\b[0-9]{10}\b",
    ),
    _SpanMatcher(
        "secret",
        rf"[0-9][A-Za-z]|[A-Za-z][0-9]|{KEY_PREFIXES}",
        rf"\b(?=[A-Za-z0-9_-]{{20}})(?={KEY_PREFIXES}|[A-Za-z_-]{{0,64}}[0-9])"
        r"(?=[0-9_-]{0,64}[A-Za-z])[A-Za-z0-9_-]+",
    ),
    _SpanMatcher(
        "secret",
        r"(?i)(?:password|passwd|pwd|contraseña|passwort)[\"']? ?[:=]",
        r"(?i)(?:password|passwd|pwd|contraseña|passwort)[\"']? ?[:=] ?[\"']?\K[^\s\"']{6,}",
    ),
    _SpanMatcher(
        "bank_account",
        r"[A-Z]{2}[0-9]{2}|[0-9]{10}",
        r"\b(?:[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
        r"|[0-9]{10,12}|[0-9]{18})\b",
    ),
    _SpanMatcher(
        "national_id",
        r"[0-9]{3}-?[0-9]{2}-?[0-9]{4}|[A-Z]{4}[0-9]{6}",
        r"\b(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{9}|[A-Z]{4}[0-9]{6}[A-Z0-9]{3,8})\b",
    ),
    _SpanMatcher(
        "birth_date",
        r"[0-9][/.-][0-9]{1,2}[/.-][0-9]",
        r"\b(?:[0-9]{1,2}[/.-][0-9]{1,2}[/.-][0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2})\b",
    ),
    _SpanMatcher(
        "address",
        rf" (?:{_STREET_SUFFIXES})\b|\b(?:{_STREET_PREFIXES})\b",
        rf"\b[0-9]{{1,5}}(?: {_CAPITALISED_WORD}){{1,3}} (?:{_STREET_SUFFIXES})\b"
        rf"|\b(?:{_STREET_PREFIXES})\.?(?: \p{{L}}{{1,30}}){{1,4}},? #?[0-9]{{1,5}}\b",
    ),
    _SpanMatcher(
        "name",
        rf"\p{{Lu}}\p{{Ll}}+ \p{{Lu}}\p{{Ll}}|\b(?:{TITLES})\. ",
        rf"\b(?:(?:{TITLES})\.? \K{_CAPITALISED_WORD}(?: {_CAPITALISED_WORD}){{0,3}}"
        rf"|{_CAPITALISED_WORD}(?: (?!(?:{TITLES})\b){_CAPITALISED_WORD}){{1,3}})\b",
    ),
)


def find_candidates(texts: pa.Array) -> Iterator[list[Candidate]]:
    """Scan each text in full and yield its list of candidate spans.

    Base matches are the leftmost non-overlapping matches of each kind; those that fail validation
    are dropped without a retry. Spans are deduplicated by kind, start and end.
    """
    hint_masks = {
        hint: pc.match_substring_regex(texts, hint).to_numpy(zero_copy_only=False)
        for hint in {matcher.hint for matcher in _SPAN_MATCHERS}
    }
    search_fns = [regex.compile(matcher.pattern).finditer for matcher in _SPAN_MATCHERS]
    for value, matcher_mask in zip(
        texts, np.transpose([hint_masks[m.hint] for m in _SPAN_MATCHERS])
    ):
        candidates: dict[tuple[str, int, int], Candidate] = {}
        text = value.as_py() if matcher_mask.any() else ""
        for matcher_index in np.flatnonzero(matcher_mask):
            kind, _, _, is_base = _SPAN_MATCHERS[matcher_index]
            for match in search_fns[matcher_index](text):
                start, end = match.span()
                if (kind, start, end) not in candidates and (
                    not is_base or is_base(match[0])
                ):
                    before = text[max(start - CONTEXT_CHARACTERS, 0) : start]
                    after = text[end : end + CONTEXT_CHARACTERS]
                    candidates[kind, start, end] = Candidate(
                        kind, start, end, bool(is_base), match[0], before, after
                    )
        yield list(candidates.values())
