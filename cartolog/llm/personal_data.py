"""Find personal data in whole texts: patterns propose, checksums confirm, context scores.

Regular expressions propose spans.  Validators drop those that cannot be real
(Luhn for payment cards, mod-97 for bank accounts, ranges for addresses and
national numbers).  Kinds that a pattern alone cannot settle start with a low
score, which words such as "tel" or "SSN" close before the span raise above
the threshold.

Kinds with ``base`` true need no context: email, ip, card, phone (with country
code).  Further kinds: iban, ssn, local_phone.  Positions count code points,
the end is exclusive.

Defined results: a null or empty text has no spans.  Matches of one kind never
overlap; a match that fails its check is dropped, and the search goes on after
it.  Further kinds give way to base spans that they overlap.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, IntegerType, StringType, StructType

KINDS = ("email", "ip", "card", "phone", "iban", "ssn", "local_phone")
SPAN_TYPE = ArrayType(StructType().add("kind", StringType()).add("start", IntegerType()).add("end", IntegerType()).add("score", DoubleType()).add("base", BooleanType()))
#: Spans that score less are dropped.
THRESHOLD = 0.5
#: Characters before a span in which context words count.
CONTEXT = 40

_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGIT = re.compile(r"[0-9]")
# Possessive repeats and the look-behind keep these linear on long runs of digits.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+().-])\(?0?[0-9]{2,4}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9-])")

_PHONE_WORDS = re.compile(r"\b(?:tel|telephone|phone|mobile|cell|call|fax|telefon|handy|téléphone|portable|teléfono|móvil)\b", re.IGNORECASE)
_SSN_WORDS = re.compile(r"\b(?:ssn|social security|tax id)\b", re.IGNORECASE)


def luhn(digits: str) -> bool:
    """Whether the digits pass the Luhn check of payment cards."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an international bank account number has a valid check number."""
    rest = 0
    for c in account[4:] + account[:4]:
        rest = int(f"{rest}{int(c, 36)}") % 97
    return rest == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        low = at
        while low > end and (text[low - 1] in "._%+-" or text[low - 1].isascii() and text[low - 1].isalnum()):
            low -= 1
        domain = _DOMAIN.match(text, at + 1) if low < at else None
        if domain:
            end = domain.end()
            yield low, end
        at = text.find("@", max(at + 1, end))


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def find_spans(text: str | None) -> list[tuple[str, int, int, float, bool]]:
    """All spans of one text by start, then in the order of KINDS."""
    if not text:
        return []
    found = [("email", a, b, 1.0, True) for a, b in _emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                found.append(("ip", m.start(), m.end(), 1.0, True))
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m[0])) <= 19 and luhn(d):
                found.append(("card", m.start(), m.end(), 1.0, True))
        if "+" in text:
            for m in _PHONE.finditer(text):
                if 10 <= len(_digits(m[0])) <= 15:
                    found.append(("phone", m.start(), m.end(), 1.0, True))
        base = list(found)
        for kind, pattern, words, start_score in (("iban", _IBAN, None, 0.0), ("ssn", _SSN, _SSN_WORDS, 0.3), ("local_phone", _LOCAL_PHONE, _PHONE_WORDS, 0.2)):
            for m in pattern.finditer(text):
                a, b = m.span()
                score = start_score
                if kind == "iban":
                    score = 0.9 if mod_97(m[0].replace(" ", "")) else 0.0
                elif words.search(text, max(0, a - CONTEXT), a):
                    score += 0.5
                if score >= THRESHOLD and not any(a < y and x < b for _, x, y, _, _ in base):
                    found.append((kind, a, b, score, False))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


@pandas_udf(SPAN_TYPE)
def personal_data(texts: pd.Series) -> pd.Series:
    """Column of spans for a column of texts."""
    return pd.Series([[dict(zip(("kind", "start", "end", "score", "base"), s, strict=True)) for s in find_spans(t)] for t in texts], dtype=object)


@pandas_udf(StringType())
def redacted(texts: pd.Series) -> pd.Series:
    """The texts with each span replaced by its kind, as ``<EMAIL>``; null stays null."""

    def clean(text):
        out, end = [], 0
        for kind, a, b, _, _ in find_spans(text):
            if a >= end:
                out += [text[end:a], f"<{kind.upper()}>"]
            end = max(end, b)
        return text if text is None or not out else "".join(out) + text[end:]

    return texts.map(clean)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: (id, spans), ``spans`` as in SPAN_TYPE."""
    return docs.select(id_col, personal_data(text_col).alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def redact_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows and columns, with personal data in the texts replaced."""
    return docs.withColumn(text_col, redacted(text_col))
