"""Personal data in texts by anchor expansion.

One Aho-Corasick pass finds the anchors: at-signs, URL schemes, digits, plus signs and
cues such as "iban". At each anchor a small parser expands to the full address or number
and validates it, so the rest of the text is never looked at twice.

Kinds: ``email``, ``ip`` (IPv4), ``card`` (12 to 19 digits passing the Luhn check),
``phone`` (international, 9 to 15 digits), ``login`` (user and password in a URL) and
``iban`` (account number passing its check digits, after a cue).
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.words import slices

KINDS = ("email", "ip", "card", "phone", "login", "iban")
CUES = ("iban", "IBAN", "Iban")

LOCAL = re.compile(r"[A-Za-z0-9._%+-]*")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOGIN = re.compile(r"[^\s/:@?#\x00-\x20]+:[^\s/@?#\x00-\x20]+(?=@)")
ACCOUNT = re.compile(r"[\x20:=#.]{0,4}([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
SHORTEST_ACCOUNT = 15

Span = tuple[str, int, int]


@lru_cache(maxsize=1)
def anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for anchor, kind in [("@", "@"), ("+", "+"), ("://", "/"), *((c, "i") for c in CUES), *((d, "0") for d in "0123456789")]:
        found.add_word(anchor, kind)
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def iban_valid(account: str) -> bool:
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def account_in(text: str) -> str | None:
    """The longest valid account number that ``text`` begins with and that ends at a blank or with the text."""
    while len(account := text.replace(" ", "")) >= SHORTEST_ACCOUNT:
        if iban_valid(account):
            return text
        text = text.rpartition(" ")[0]
    return None


def only_digits(text: str) -> str:
    return "".join(DIGITS.findall(text))


def find_personal_data(text: str | None) -> list[Span]:
    """Spans (kind, start, end) in code points, the end exclusive, by start and then in the order of ``KINDS``.

    Spans of one kind never overlap: the leftmost stands, and text used by a candidate that
    fails its validation isn't tried again. A null or empty text has none."""
    spans: list[Span] = []
    if not text:
        return spans
    used = dict.fromkeys(KINDS, 0)  # per kind, where the last candidate ended
    ip_failed = 0
    for at, anchor in anchors().iter(text):
        if anchor == "0":
            if at >= used["card"]:
                m = CARD.match(text, at)
                used["card"] = m.end() if m else at + 1
                if m and 12 <= len(digits := only_digits(m[0])) <= 19 and luhn(digits):
                    spans.append(("card", at, m.end()))
            if at >= max(used["ip"], ip_failed):
                if m := IP.match(text, at):
                    used["ip"] = m.end()
                    if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split("."))):
                        spans.append(("ip", at, m.end()))
                else:  # no later digit of this run can begin one either
                    ip_failed = DIGITS.match(text, at).end()
        elif anchor == "@":
            begin = at
            while begin > used["email"] and LOCAL.fullmatch(text, begin - 1, begin):
                begin -= 1
            if begin < at and (m := DOMAIN.match(text, at + 1)):
                used["email"] = m.end()
                spans.append(("email", begin, m.end()))
        elif anchor == "+":
            if at >= used["phone"] and (m := PHONE.match(text, at)):
                used["phone"] = m.end()
                if 9 <= len(only_digits(m[0])) <= 15:
                    spans.append(("phone", at, m.end()))
        elif anchor == "/":
            if m := LOGIN.match(text, at + 1):
                spans.append(("login", at + 1, m.end()))
        elif m := ACCOUNT.match(text, at + 1):
            if account := account_in(m[1]):
                spans.append(("iban", m.start(1), m.start(1) + len(account)))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def joined(spans: Iterable[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``, its id, the number of spans of each kind (``n_email``, ...), all spans as text, and a digest of those of the four common kinds."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = [find_personal_data(x) for x in part["text"].to_pylist()]
                counts = [pa.array([sum(s[0] == kind for s in spans) for spans in rows], pa.int64()) for kind in KINDS]
                digests = [hashlib.sha256(joined(s for s in spans if s[0] in KINDS[:4]).encode()).hexdigest() for spans in rows]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *counts, pa.array(digests, pa.string()), pa.array(map(joined, rows), pa.string())], names)

    names = ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"]
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    kind_of_id = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(find, f"doc_id {kind_of_id}, {', '.join(f'n_{kind} long' for kind in KINDS)}, base_sha256 string, spans string")
