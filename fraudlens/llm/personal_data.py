"""Personal data in texts: patterns propose spans, checksums confirm them, context adjusts a score.

E-mail addresses, IP addresses, payment cards (Luhn), phone numbers and bank accounts (IBAN, mod 97
and the country's length) are reported whenever their form is valid. US social security numbers have
no checksum and look like ordinary codes, so the words around them decide as well.
"""

from __future__ import annotations

import hashlib
import re
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone", "iban", "ssn"]
BASE_KINDS = KINDS[:4]
#: An address is found from its right part; the local part is what precedes it.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])([A-Z]{2})[0-9]{2}")
#: Characters of an IBAN by country.
IBAN_LENGTHS = {country: n for n, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items()
    for country in countries.split()}
#: What follows the check digits, by length; the entry None is for countries without a known length.
_ACCOUNT = {n: re.compile(rf"(?: ?[A-Z0-9]){{{n - 4}}}(?![A-Za-z0-9])") for n in {*IBAN_LENGTHS.values()}}
_ACCOUNT[None] = re.compile(r"(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
_DIGIT = re.compile("[0-9]")
#: Score of a valid form, what a context word on either side adds, and the words.
CONTEXT = {
    "iban": (0.75, 0.2, re.compile(r"\b(?:iban|account|konto|bank|compte|cuenta)\b", re.I)),
    "ssn": (0.3, 0.5, re.compile(r"\b(?:ssn|social security)\b", re.I)),
}
CONTEXT_CHARS = 50
#: What an IBAN of a country without a known length loses.
UNKNOWN_COUNTRY = 0.15


class Span(NamedTuple):
    start: int
    kind: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Whether a number's last digit is its Luhn check digit."""
    doubled = (sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an IBAN without spaces has the remainder 1."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> list[tuple[int, int]]:
    found, free = [], 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        if start < m.start():
            found.append((start, m.end()))
            free = m.end()
    return found


def _accounts(text: str) -> list[tuple[int, int, float]]:
    """Start, end and score of the bank accounts in a text, without context."""
    found, free = [], 0
    for m in _IBAN.finditer(text):
        size = IBAN_LENGTHS.get(m[1])
        rest = _ACCOUNT[size].match(text, m.end()) if m.start() >= free else None
        if rest and mod97(text[m.start():rest.end()].replace(" ", "")):
            free = rest.end()
            found.append((m.start(), free, CONTEXT["iban"][0] - (0 if size else UNKNOWN_COUNTRY)))
    return found


def find_spans(text: str, min_score: float = 0.7) -> list[Span]:
    """All confirmed spans of a text by start and kind; ends are exclusive."""
    spans = [Span(a, 0, b, 1.0) for a, b in _emails(text)] if "@" in text else []
    if not _DIGIT.search(text):
        return spans
    digits = lambda m: "".join(c for c in m[0] if "0" <= c <= "9")
    if "." in text:
        spans += [Span(m.start(), 1, m.end(), 1.0) for m in _IP.finditer(text)
                  if all(len(q := p.lstrip("0")) <= 3 and int(q or 0) <= 255 for p in m[0].split("."))]
    spans += [Span(m.start(), 2, m.end(), 1.0) for m in _CARD.finditer(text) if 12 <= len(d := digits(m)) <= 19 and luhn(d)]
    if "+" in text:
        spans += [Span(m.start(), 3, m.end(), 1.0) for m in _PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
    numbers = [(m.start(), m.end(), CONTEXT["ssn"][0]) for m in _SSN.finditer(text)]
    for kind, found in (("iban", _accounts(text)), ("ssn", numbers)):
        _, more, words = CONTEXT[kind]
        for start, end, base in found:
            near = words.search(text, max(0, start - CONTEXT_CHARS), start) or words.search(text, end, end + CONTEXT_CHARS)
            if (score := base + more * bool(near)) >= min_score:
                spans.append(Span(start, KINDS.index(kind), end, score))
    return sorted(spans)


def described(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in spans)


def personal_data(text: Column, min_score: float = 0.7) -> Column:
    """Array of the text's spans as structs of kind, start, end (exclusive, code points) and score."""
    @F.pandas_udf("array<struct<kind:string,start:long,end:long,score:double>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[(KINDS[s.kind], s.start, s.end, s.score) for s in find_spans(t or "", min_score)] for t in texts])

    return spans(text)


def scan(documents: DataFrame, min_score: float = 0.7) -> DataFrame:
    """Personal data of each document: counts, all spans, and a digest of those of the base kinds.

    Returns doc_id, n_email, n_ip, n_card, n_phone, base_sha256 and spans (`kind:start:end` by start,
    comma-joined). Null texts count as empty; an empty text has no spans; repeated rows are scanned each.
    """
    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
    def summary(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            spans = find_spans(text or "", min_score)
            base = [s for s in spans if s.kind < len(BASE_KINDS)]
            counts = [sum(s.kind == k for s in base) for k in range(len(BASE_KINDS))]
            rows.append((*counts, hashlib.sha256(described(base).encode()).hexdigest(), described(spans)))
        return pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])

    return documents.select("doc_id", summary("text").alias("_found")).select("doc_id", "_found.*")
