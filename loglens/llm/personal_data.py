"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

Every span has a kind, code-point offsets and a score from 0 to 1. E-mail addresses, IP
addresses, card numbers and international phone numbers are kept whenever their pattern
and check hold; a telling word shortly before one only raises its score. Two further kinds
need more evidence: bank accounts (IBAN) must pass their mod-97 check, and phone numbers
without a country prefix need such a word before them.

Patterns never restart inside a run they have rejected, so a text takes time in proportion
to its length however long its runs of digits or letters are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed.
PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "iban", "local_phone")
#: Code points before a span in which a context word counts.
CONTEXT_REACH = 40

_EMAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_EMAIL_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_LOCAL_PHONE = re.compile(r"(?<![\w+.-])(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[ /.-][0-9]{2,5}){2,4}(?![\w-])")
#: Words that make a following span of the kind likelier, in English, German, French and Spanish.
_CONTEXT = {
    "email": re.compile(r"(?i)\b(e-?mail|mail|contact|kontakt|correo|courriel|write)\b"),
    "ip": re.compile(r"(?i)\b(ip|host|server|address|adresse|client)\b"),
    "card": re.compile(r"(?i)\b(card|credit|visa|mastercard|karte|carte|tarjeta|payment)\b"),
    "phone": re.compile(r"(?i)\b(phone|tel|call|mobile|cell|fax|telefon|handy|téléphone|teléfono|móvil)\b"),
    "iban": re.compile(r"(?i)\b(iban|account|bank|konto|compte|cuenta)\b"),
}
_CONTEXT["local_phone"] = _CONTEXT["phone"]
_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "local_phone": 0.3}
_CONTEXT_BONUS = 0.3
_LEAST_SCORE = {"local_phone": 0.5}


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def personal_data(text: Column) -> Column:
    """Array of spans (kind, start, end, score) of a text column, by start and then kind; empty for a null or empty text."""

    @F.pandas_udf("array<struct<kind: string, start: int, end: int, score: double>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[span._asdict() for span in spans(t)] if t else [] for t in texts], dtype="object")

    return find(text)


def spans(text: str) -> list[Span]:
    """The spans of one text. Spans of the two further kinds give way to any pattern span they overlap."""
    found = [(kind, start, end) for kind, find in _FINDERS.items() for start, end in find(text)]
    taken = sorted((start, end) for _, start, end in found)
    for kind, pattern, check in (("iban", _IBAN, _valid_iban), ("local_phone", _LOCAL_PHONE, _has_phone_digits)):
        more = [m.span() for m in pattern.finditer(text) if check(m[0])] if any(map(str.isdigit, text)) else []
        free = _without_overlap(more, taken)
        found += [(kind, start, end) for start, end in free]
        taken = sorted(taken + free)
    scored = [Span(kind, start, end, _scored(text, kind, start)) for kind, start, end in found]
    return sorted((s for s in scored if s.score >= _LEAST_SCORE.get(s.kind, 0)), key=lambda s: (s.start, KINDS.index(s.kind)))


def _scored(text: str, kind: str, start: int) -> float:
    near = _CONTEXT[kind].search(text[max(0, start - CONTEXT_REACH) : start])
    return min(1.0, round(_SCORE[kind] + _CONTEXT_BONUS * bool(near), 2))


def _without_overlap(spans: list[tuple[int, int]], taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    free, k = [], 0
    for start, end in spans:
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        if k == len(taken) or taken[k][0] >= end:
            free.append((start, end))
    return free


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each @ with a dotted host after it, extended over the name before it, but not into the last match."""
    last, at = 0, text.find("@")
    while at >= 0:
        end = at + 1
        if host := _EMAIL_HOST.match(text, at):
            start = at
            while start > last and text[start - 1] in _EMAIL_NAME:
                start -= 1
            if start < at:
                yield start, host.end()
                last = end = host.end()
        at = text.find("@", end)


def _ips(text: str) -> Iterator[tuple[int, int]]:
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            yield m.span()


def _cards(text: str) -> Iterator[tuple[int, int]]:
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and passes_luhn(m[0].replace(" ", "").replace("-", "")):
            yield m.span()


def _phones(text: str) -> Iterator[tuple[int, int]]:
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= _digit_count(m[0]) <= 15:
            yield m.span()


_FINDERS = {"email": _emails, "ip": _ips, "card": _cards, "phone": _phones}


def passes_luhn(digits: str) -> bool:
    """Whether 14 to 19 digits pass the Luhn check."""
    if not 14 <= len(digits) <= 19:
        return False
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _valid_iban(text: str) -> bool:
    """Whether 15 to 34 characters, the first four moved to the end and letters read as 10 to 35, leave 1 modulo 97."""
    code = text.replace(" ", "")
    return 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _digit_count(text: str) -> int:
    return sum(c.isdigit() for c in text)


def _has_phone_digits(text: str) -> bool:
    return 8 <= _digit_count(text) <= 12
