"""Personal data: patterns propose spans, checksums confirm them, and words nearby adjust their score.

Addresses, card numbers that pass the Luhn check and international phone
numbers are told by their form alone. Others look like any number: shorter
card numbers, national phone numbers and identity numbers count only beside
words such as "visa", "call" or "ssn", and account numbers (IBAN) once their
mod-97 check holds.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table
from tidewater.workspace import ship_with_udfs

ship_with_udfs(__name__)

#: Found by their form alone, whatever stands around them.
CERTAIN = ("email", "ip", "card", "phone")
KINDS = (*CERTAIN, "iban", "short_card", "local_phone", "identity")
SPANS = "spans ARRAY<STRUCT<kind: STRING, start: INT, end: INT, score: DOUBLE>>"
#: Spans that need more than their form are reported from this score on.
LEAST_SCORE = 0.5
_SCORES = dict(zip(KINDS, (0.9, 0.6, 0.9, 0.7, 0.9, 0.3, 0.3, 0.3), strict=True))
_NEARBY, _BONUS = 40, 0.3
_CARD_WORDS, _PHONE_WORDS = "card|visa|amex|credit|debit|karte|tarjeta|carte", "phone|call|tel|fax|mobile|cell|anruf|llama"
_CONTEXT = {
    kind: re.compile(rf"\b(?:{words})", re.IGNORECASE)
    for kind, words in {
        "email": "mail|contact|write to",
        "ip": "ip|address|host|server|login",
        "card": _CARD_WORDS,
        "phone": _PHONE_WORDS,
        "iban": "iban|account|bank|konto|compte|cuenta",
        "short_card": _CARD_WORDS,
        "local_phone": _PHONE_WORDS,
        "identity": "ssn|social security|identity|passport|tax id",
    }.items()
}
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+])\(?0?[0-9]{2,4}\)?[\x20./-][0-9]{3,4}[\x20.-]?[0-9]{3,4}(?![0-9])")
_IDENTITY = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_ANY_DIGIT = re.compile(r"[0-9]")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Whether the check digits of an IBAN, written without spaces, are right."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _only_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of e-mail addresses, found from each ``@`` outwards, so that long runs of letters are read once."""
    free, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        start = at
        while domain and start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def _proposals(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans that pass the checks of their kind; those of one kind do not overlap."""
    yield from (("email", *span) for span in _emails(text))
    if not _ANY_DIGIT.search(text):
        return
    for m in _IP.finditer(text):
        parts = (p.lstrip("0") for p in m[0].split("."))
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            yield "ip", *m.span()
    for m in _DIGITS.finditer(text):
        digits = _only_digits(m[0]) if m.end() - m.start() < 40 else ""
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            yield "card" if len(digits) >= 16 else "short_card", *m.span()
    if "+" in text:
        yield from (("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_only_digits(m[0])) <= 15)
    yield from (("iban", *m.span()) for m in _IBAN.finditer(text) if passes_mod_97(m[0].replace(" ", "")))
    yield from (("local_phone", *m.span()) for m in _LOCAL_PHONE.finditer(text))
    yield from (("identity", *m.span()) for m in _IDENTITY.finditer(text))


def find_personal_data(text: str | None) -> list[tuple[str, int, int, float]]:
    """Kind, start, end (exclusive) and score (0 to 1) of personal data in ``text``, by kind and then by start.

    Kinds that need words nearby are left out where a certain kind was found or the score stays low.
    """
    proposed = list(_proposals(text or ""))
    certain = sorted((start, end) for kind, start, end in proposed if kind in CERTAIN)
    starts, reach = [start for start, _ in certain], list(accumulate((end for _, end in certain), max))
    found = []
    for kind, start, end in proposed:
        near = f"{text[max(0, start - _NEARBY) : start]}\n{text[end : end + _NEARBY]}"
        score = round(min(1.0, _SCORES[kind] + _BONUS * bool(_CONTEXT[kind].search(near))), 2)
        before = bisect_left(starts, end)
        inside = before > 0 and reach[before - 1] > start
        if kind in CERTAIN or (score >= LEAST_SCORE and (kind == "iban" or not inside)):
            found.append((kind, start, end, score))
    return sorted(found, key=lambda x: (KINDS.index(x[0]), x[1]))


def with_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``personal_data``: a struct of ``spans`` (kind, start, end, score), in code points.

    A column of that name is replaced, all others pass through. Null and empty texts have no spans.
    """

    @F.pandas_udf(SPANS)
    def personal_data(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"spans": [find_personal_data(t) for t in texts]})

    return docs.withColumn("personal_data", personal_data("text"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data in every document: counts of the certain kinds, a digest of their spans, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = with_personal_data(docs).select("doc_id", F.col("personal_data.spans").alias("s"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind):
        return F.size(F.filter("s", lambda x: x["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *(count(k).alias(f"n_{k}") for k in CERTAIN),
        F.sha2(joined(F.filter("s", lambda x: x["kind"].isin(*CERTAIN))), 256).alias("base_sha256"),
        joined("s").alias("spans"),
        F.col("s").alias("scored_spans"),
    )
