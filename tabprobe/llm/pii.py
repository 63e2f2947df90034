"""Personal data in text: patterns propose spans, checksums confirm them, context adjusts a score."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame

from tabprobe.llm.rows import id_and_text

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NUMBER_GROUPS = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
#: Characters of an account number by its country.
IBAN_LENGTHS = {
    code: int(n)
    for n, codes in (
        part.split(":")
        for part in "15:NO 16:BE 18:DK,FI,FK,FO,GL,NL,SD 19:MK,SI 20:AT,BA,EE,KZ,LT,LU,MN,XK 21:CH,HR,LI,LV "
        "22:BG,BH,CR,DE,GB,GE,IE,ME,RS,VA 23:AE,GI,IL,IQ,OM,SO,TL 24:AD,CZ,ES,MD,PK,RO,SA,SE,SK,TN,VG 25:LY,PT,ST "
        "26:IS,TR 27:BI,DJ,FR,GR,IT,MC,MR,SM 28:AL,AZ,BY,CY,DO,GT,HN,HU,LB,NI,PL,SV 29:BR,EG,PS,QA,UA "
        "30:JO,KW,MU,YE 31:MT,SC 32:LC 33:RU".split()
    )
    for code in codes.split(",")
}
NOT_DIGIT = re.compile(r"[^0-9]+")

KINDS = ("email", "ip", "card", "phone", "iban")
#: Confidence in a confirmed span before its context is read.
BASE_SCORE = {"email": 0.9, "ip": 0.5, "card": 0.7, "phone": 0.6, "iban": 0.8}
#: Words shortly before a span that speak for the kind, and words that speak for something else.
FOR_WORDS = {
    "email": ("mail", "contact", "write"),
    "ip": ("ip", "host", "server", "address"),
    "card": ("card", "visa", "mastercard", "credit", "payment"),
    "phone": ("phone", "tel", "call", "mobile", "fax"),
    "iban": ("iban", "account", "bank", "konto"),
}
AGAINST_WORDS = {
    "email": ("example",),
    "ip": ("version", "release", "section"),
    "card": ("order", "isbn", "tracking", "serial"),
    "phone": ("part", "serial", "sku"),
    "iban": ("serial", "licence"),
}
CONTEXT_CHARS = 40
CONTEXT_STEP = 0.2
WORD = re.compile(r"[a-z]+")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """The Luhn checksum of a digit string."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def mod97(account: str) -> bool:
    """The mod-97 checksum of an international account number without spaces."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each @ with the run of local-part characters before it; reads every character once."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    """Four dotted numbers at a time; a longer chain holds several."""
    for chain in NUMBER_GROUPS.finditer(text):
        at, parts = chain.start(), chain.group().split(".")
        for k in range(0, len(parts) - 3, 4):
            four = parts[k : k + 4]
            end = at + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
                yield at, end
            at = end + 1


def _digits(pattern: re.Pattern, text: str, least: int, most: int) -> Iterator[tuple[int, int, str]]:
    for m in pattern.finditer(text):
        digits = NOT_DIGIT.sub("", m.group())
        if least <= len(digits) <= most:
            yield m.start(), m.end(), digits


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers without the upper-case words or numbers that follow them.

    A number ends where its country's length says; without a known length, at the
    last group that makes the checksum right.
    """
    m = IBAN.search(text)
    while m:
        ends = [m.start() + i for i in range(1, len(m[0]) + 1) if i == len(m[0]) or m[0][i] == " "]
        length = IBAN_LENGTHS.get(m[0][:2])
        for end in reversed(ends):
            account = text[m.start() : end].replace(" ", "")
            if (len(account) == length if length else len(account) >= 12) and mod97(account):
                yield m.start(), end
                break
        else:
            end = m.start() + 4
        m = IBAN.search(text, end)


def _score(text: str, kind: str, start: int) -> float:
    near = set(WORD.findall(text[max(0, start - CONTEXT_CHARS) : start].lower()))
    step = any(w in near for w in FOR_WORDS[kind]) - any(w in near for w in AGAINST_WORDS[kind])
    return round(min(1.0, max(0.0, BASE_SCORE[kind] + CONTEXT_STEP * step)), 2)


def find_spans(text: str) -> list[Span]:
    """Confirmed spans of a text in the order of KINDS, then by start, as code points."""
    found = [("email", s, e) for s, e in _emails(text)]
    found += [("ip", s, e) for s, e in _addresses(text)]
    found += [("card", s, e) for s, e, digits in _digits(CARD, text, 13, 19) if luhn(digits)]
    found += [("phone", s, e) for s, e, _ in _digits(PHONE, text, 9, 15)]
    found += [("iban", s, e) for s, e in _accounts(text)]
    return [Span(kind, s, e, _score(text, kind, s)) for kind, s, e in found]


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, an array of (kind, start, end, score).

    Emails, IP addresses, card numbers (Luhn), phone numbers and IBANs (mod 97)
    are reported with half-open code point spans. The score is the kind's own
    confidence, moved by words within 40 characters before the span; spans are
    kept whatever their score, so a caller chooses the cut. A null or empty text
    has no spans; rows that repeat an id are each reported; other columns are ignored.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            spans = [[s._asdict() for s in find_spans(t)] for t in b["text"]]
            yield pd.DataFrame({"doc_id": b["doc_id"], "spans": spans})

    kind = "doc_id long, spans array<struct<kind: string, start: int, end: int, score: double>>"
    return id_and_text(docs, id_col, text_col).mapInPandas(scan, kind)
