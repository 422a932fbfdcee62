"""Find personal data in texts: addresses, phone and card numbers, and accounts.

One Aho-Corasick pass over a text finds the anchors, short strings without which
there is no personal data: at-signs, a plus or a dot beside a digit, two digits in
a row, URL schemes, and words such as "account" or "iban". At each anchor a small
parser walks outwards to the limits of the value and checks it (ranges, lengths,
check digits). Text between anchors is never looked at again.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import texts
from tidemark.sources.tables import read_table

# In this order where two start at the same place. The first four are the base kinds.
KINDS = ("email", "ip", "card", "phone", "iban", "account", "login")
BASE_KINDS = KINDS[:4]
ACCOUNT_CUES = ("account", "acct", "customer id", "user id", "member id", "passport", "konto", "compte", "cuenta")
SCHEMES = ("http://", "https://", "ftp://", "ssh://")
_DIGITS = "0123456789"

# What follows an anchor. Texts are in lower case by then.
_DOMAIN = re.compile(r"@[a-z0-9-]+(?:\.[a-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)+")
_SPACED = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"iban[ \t]*[:=]?[ \t]*([a-z]{2}[0-9]{2}(?: ?[a-z0-9]){11,30})(?![a-z0-9])")
_ACCOUNT = re.compile(r"[ \t]*(?:number|no\.?|nr\.?|#)?[ \t]*[:=#]?[ \t]*([a-z]{0,3}[0-9]{6,20})(?![a-z0-9])")
_LOGIN = re.compile(r"([a-z0-9._%+-]+)(?::[^\s/@]*)?@[a-z0-9.-]+")
_LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyz0123456789._%+-")

_FOUND = "array<struct<kind:string,start:int,end:int>>"
_FOUND_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


@cache
def anchors() -> ahocorasick.Automaton:
    """Every anchor with what it announces and its length."""
    found = ahocorasick.Automaton()
    found.add_word("@", ("email", 1))
    for a in _DIGITS:
        found.add_word(f"+{a}", ("phone", 2))
        for b in _DIGITS:
            found.add_word(f"{a}.{b}", ("ip", 3))
            for gap in ("", " ", "-"):
                found.add_word(f"{a}{gap}{b}", ("card", 2 + len(gap)))
    found.add_word("iban", ("iban", 4))
    for cue in ACCOUNT_CUES:
        found.add_word(cue, ("account", len(cue)))
    for scheme in SCHEMES:
        found.add_word(scheme, ("login", len(scheme)))
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def valid_iban(value: str) -> bool:
    """Whether the ISO 7064 check digits are right."""
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def _byte_sized(number: str) -> bool:
    number = number.lstrip("0")
    return len(number) <= 3 and int(number or "0") <= 255


def _email(text: str, at: int, done: int) -> Iterator[tuple[int, int, bool]]:
    start = at
    while start > done and text[start - 1] in _LOCAL_PART:
        start -= 1
    domain = _DOMAIN.match(text, at) if start < at else None
    if domain:
        yield start, domain.end(), True


def _ip(text: str, at: int, done: int) -> Iterator[tuple[int, int, bool]]:
    """Numbers joined by dots, four at a time."""
    while at > done and text[at - 1] in _DIGITS:
        at -= 1
    end = _DOTTED.match(text, at).end()
    numbers = text[at:end].split(".")
    for k in range(0, len(numbers), 4):
        four = numbers[k:k + 4]
        length = sum(map(len, four)) + 3
        yield at, min(at + length, end), len(four) == 4 and all(map(_byte_sized, four))
        at += length + 1


def _card(text: str, at: int, done: int) -> Iterator[tuple[int, int, bool]]:
    end = _SPACED.match(text, at).end()
    digits = text[at:end].replace(" ", "").replace("-", "") if end - at <= 37 else ""
    yield at, end, 14 <= len(digits) <= 19 and passes_luhn(digits)


def _phone(text: str, at: int, done: int) -> Iterator[tuple[int, int, bool]]:
    found = _PHONE.match(text, at)
    if found:
        yield at, found.end(), 10 <= sum(c in _DIGITS for c in found[0]) <= 15


def _iban(text: str, at: int, done: int) -> Iterator[tuple[int, int, bool]]:
    found = _IBAN.match(text, at)
    value = found[1] if found else ""
    while len(value) >= 15 and not valid_iban(value.replace(" ", "")):
        value = value.rpartition(" ")[0]  # the words after it also look like parts of it
    if len(value) >= 15:
        yield found.start(1), found.start(1) + len(value), True


def _account(text: str, at: int, done: int) -> Iterator[tuple[int, int, bool]]:
    found = _ACCOUNT.match(text, at + next(len(cue) for cue in ACCOUNT_CUES if text.startswith(cue, at)))
    if found:
        yield found.start(1), found.end(1), True


def _login(text: str, at: int, done: int) -> Iterator[tuple[int, int, bool]]:
    found = _LOGIN.match(text, text.index("//", at) + 2)
    if found:
        yield found.start(1), found.end(1), True


_PARSERS = {"email": _email, "ip": _ip, "card": _card, "phone": _phone, "iban": _iban, "account": _account,
            "login": _login}


def personal_spans(text: str) -> list[tuple[int, str, int]]:
    """Start, kind and end of every piece of personal data, in order.

    Matches of a kind don't overlap, and one that fails its check still uses up
    its text. Of the later kinds, only those outside all base spans are kept.
    """
    done, found = dict.fromkeys(KINDS, 0), []
    for last, (kind, length) in anchors().iter(text):
        at = last + 1 - length
        if at >= done[kind]:
            for start, end, valid in _PARSERS[kind](text, at, done[kind]):
                done[kind] = end
                if valid:
                    found.append((start, KINDS.index(kind), end))
    found.sort()
    base = [span for span in found if span[1] < len(BASE_KINDS)]
    starts, ends = [span[0] for span in base], [0, *accumulate((span[2] for span in base), max)]
    return [(start, KINDS[kind], end) for start, kind, end in found
            if kind < len(BASE_KINDS) or ends[bisect_left(starts, end)] <= start]


def _located(column: pa.Array) -> pa.Array:
    rows = []
    for text in texts(column):
        # Folding bytes changes A-Z only, so positions stay those of the original text.
        spans = personal_spans(text.lower().decode(errors="replace"))
        rows.append([{"kind": kind, "start": start, "end": end} for start, kind, end in spans])
    return pa.array(rows, _FOUND_ARROW)


def find_personal_data(text: Column) -> Column:
    """All spans of personal data in a text: kind, start and end in code points, in order; none if it is null."""
    return F.arrow_udf(_located, _FOUND)(text)


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of spans that overlap, the first counts."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def replace(done: Column, span: Column) -> Column:
        before = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        new = F.struct(span["end"].alias("at"), F.concat(done["text"], before, F.lit("["), span["kind"], F.lit("]")).alias("text"))
        return F.when(span["start"] >= done["at"], new).otherwise(done)

    return F.aggregate(spans, start, replace, lambda done: F.concat(
        done["text"], F.substring(text, done["at"] + 1, F.length(text))))


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how much personal data of each kind it has, and where."""
    found = read_table(spark, root, "documents").select("doc_id", find_personal_data(F.col("text")).alias("spans"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    kinds = F.col("spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
