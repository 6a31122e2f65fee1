"""Find personal data in text: cheap anchors first, then a local parser around each.

One Aho-Corasick pass finds at-signs, digits, schemes and identifier cues. Each anchor is
expanded over the characters that its kind may hold, and the span is checked there: digits by the
Luhn sum, address parts by their range, accounts by their length. Text without anchors is never
looked at again, and no character is parsed twice for a kind, however long the text is.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqlake.session import read_table

Span = tuple[int, int, int]

#: Kinds in the order in which spans with one start are listed. The last two come from cues.
KINDS = ("email", "ip", "card", "phone", "login", "secret")
BASE_KINDS = 4

#: Words that announce an identifier; the value follows after ``:``, ``=``, ``#`` or "is".
CUES = ("account", "api_key", "apikey", "iban", "passport", "passwd", "password", "secret", "ssn", "token")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+")
_LOGIN = re.compile(r"[^\s/?#@:]+:[^\s/?#@]+@")
_VALUE = re.compile(r"""[ \t]*(?:[:=#]|is\b|no\.?\b)[ \t]*["']?([A-Za-z0-9][A-Za-z0-9_+/-]{5,})""", re.IGNORECASE)

_AT, _DIGIT, _PLUS, _SCHEME, _CUE = range(5)


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    found.add_word("@", (_AT, 1))
    found.add_word("+", (_PLUS, 1))
    found.add_word("://", (_SCHEME, 3))
    for digit in "0123456789":
        found.add_word(digit, (_DIGIT, 1))
    for cue in CUES:
        for form in {cue, cue.upper(), cue.capitalize()}:
            found.add_word(form, (_CUE, len(form)))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    """Whether the last digit is right for the others."""
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _left_of(text: str, at: int, least: int) -> int:
    """Where the run of mail characters that ends before ``at`` begins, not before ``least``."""
    while at > least:
        low = max(least, at - 64)
        begin = low + len(text[low:at].rstrip(_LOCAL))
        if begin > low:
            return begin
        at = low
    return at


def _addresses(text: str, begin: int, end: int) -> list[Span]:
    """Every four numbers of a dotted run of digits, if none is over 255."""
    parts, at, out = text[begin:end].split("."), begin, []
    for i in range(0, len(parts) - 3, 4):
        four = parts[i : i + 4]
        size = sum(map(len, four)) + 3
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in four):
            out.append((at, 1, at + size))
        at += size + 1
    return out


def find_spans(text: str) -> list[Span]:
    """All personal data in a text as (start, index of kind, end), sorted; end is exclusive.

    Spans of one kind never overlap and are found from the left. A login is the user and password
    in an address, a secret the value after a cue such as ``token =`` that has a digit.
    """
    spans: list[Span] = []
    mail_end = dotted_end = digits_end = phone_end = value_end = 0
    for last, (anchor, size) in _anchors().iter(text):
        at = last + 1 - size
        if anchor == _DIGIT:
            if at >= dotted_end:
                dotted_end = _DOTTED.match(text, at).end()
                if dotted_end - at >= 7:
                    spans += _addresses(text, at, dotted_end)
            if at >= digits_end:
                digits_end = _DIGITS.match(text, at).end()
                if digits_end - at >= 14:
                    digits = text[at:digits_end].replace(" ", "").replace("-", "")
                    if 14 <= len(digits) <= 19 and luhn(digits):
                        spans.append((at, 2, digits_end))
        elif anchor == _AT:
            begin = _left_of(text, at, mail_end)
            if begin < at and (domain := _DOMAIN.match(text, at + 1)):
                mail_end = domain.end()
                spans.append((begin, 0, mail_end))
        elif anchor == _PLUS:
            if at >= phone_end and (number := _PHONE.match(text, at)):
                end = at + len(number[0].rstrip(" ().-"))
                if end - at >= 4:
                    phone_end = end
                    if 10 <= sum(map(str.isdigit, text[at:end])) <= 15:
                        spans.append((at, 3, end))
        elif anchor == _SCHEME:
            if login := _LOGIN.match(text, at + 3):
                spans.append((at + 3, 4, login.end() - 1))
        elif at >= value_end and (value := _VALUE.match(text, at + size)) and any(map(str.isdigit, value[1])):
            value_end = value.end()
            spans.append((value.start(1), 5, value_end))
    return sorted(spans)


def listed(spans: list[Span]) -> str:
    """Spans as comma-joined kind:start:end."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


_COUNTS = [f"n_{kind}" for kind in KINDS[:BASE_KINDS]]
_FOUND = T.StructType([T.StructField(name, T.LongType()) for name in _COUNTS] + [T.StructField(name, T.StringType()) for name in ("base_sha256", "spans")])


@F.arrow_udf(_FOUND)
def personal_data(texts: pa.Array) -> pa.Array:
    """Counts and spans of personal data in each text; a null text is empty."""
    rows = []
    for text in texts:
        spans = find_spans(text.as_py() or "")
        base = [span for span in spans if span[1] < BASE_KINDS]
        kinds = [kind for _, kind, _ in base]
        rows.append((*map(kinds.count, range(BASE_KINDS)), hashlib.sha256(listed(base).encode()).hexdigest(), listed(spans)))
    columns = [pa.array(column, pa.int64() if i < BASE_KINDS else pa.string()) for i, column in enumerate(zip(*rows))]
    return pa.StructArray.from_arrays(columns, _FOUND.names)


def mask(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in angle brackets; overlapping spans join."""
    out, done = [], 0
    for start, kind, end in spans:
        if start >= done:
            out += [text[done:start], f"<{KINDS[kind]}>"]
        done = max(done, end)
    return "".join(out) + text[done:]


@F.arrow_udf(T.StringType())
def masked(texts: pa.Array) -> pa.Array:
    """Each text without its personal data; null stays null."""
    return pa.array([None if text is None else mask(text, find_spans(text)) for text in texts.to_pylist()], pa.string())


def find_personal_data(documents: DataFrame) -> DataFrame:
    """One row for each document: doc_id, counts of the base kinds, their digest, and all spans.

    Positions count code points. Empty and null texts have no spans and the digest of no text.
    """
    return documents.select("doc_id", personal_data("text").alias("found")).select("doc_id", "found.*")


def found_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(read_table(spark, folder, "documents"))
