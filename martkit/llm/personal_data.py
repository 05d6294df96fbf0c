"""Find personal data by expanding from anchors.

One Aho-Corasick automaton finds at-signs, plus signs, digits, address schemes and identifier cues
(such as ``account`` or ``token =``).  Small deterministic parsers expand each anchor to the left and right and
validate what they find:

- ``email``: a local part and a dotted domain;
- ``ip``: four dotted numbers, each at most 255;
- ``card``: 14 to 19 digits, single spaces or hyphens between them, with a valid Luhn sum;
- ``phone``: a plus sign and 10 to 15 digits with usual separators;
- ``address``: a URL that carries a user name (``scheme://user:word@host``), ``tel:`` and ``sip:`` addresses;
- ``account``: the whole value after an identifier cue, if it has at least four digits; capitals and digits may stand in
  groups with single spaces between them.

Within a kind, spans are leftmost and do not overlap; a candidate that fails validation is
skipped whole.  Positions count characters, end exclusive.  Null and empty texts have no spans.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from martkit.llm import text as tx

KINDS = ("email", "ip", "card", "phone", "address", "account")
BASE_KINDS = KINDS[:4]
CUES = ("account", "acct", "iban", "passport", "ssn", "token", "password", "secret", "api_key", "apikey")
SCHEMES = ("://", "tel:", "sip:")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
PHONE = re.compile(r"[0-9][\x20().0-9-]+[0-9]")
AUTHORITY = re.compile(r"[^\s/@:]+(?::[^\s/@]*)?@[A-Za-z0-9.-]+")
DIRECT = re.compile(r"\+?[A-Za-z0-9.@-]{5,}")
#: A further group of a printed number has a digit, or is a bank's four letters before one that has.
GROUP = r"\x20(?=[A-Z-]*[0-9]|[A-Z]{4}\x20[0-9])[A-Z0-9-]*[A-Z0-9](?!-?[A-Za-z0-9_])"
GROUPED = rf"(?=[A-Z0-9_\x20-]{{6}})(?=[A-Z_-]*[0-9])[A-Z0-9_-]{{2,}}(?:{GROUP})+"
VALUE = re.compile(
    rf"(?=[^A-Za-z0-9_-]|(?:no|number|id)\b)(?:\s?(?:no|number|id)\b)?[\s:=#.]{{0,4}}[\"']?({GROUPED}|[A-Za-z0-9_-]{{6,}})"
)

SPAN = StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())])


@cache
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for c in "0123456789":
        automaton.add_word(c, ("digit", 1))
    automaton.add_word("@", ("at", 1))
    automaton.add_word("+", ("plus", 1))
    for scheme in SCHEMES:
        automaton.add_word(scheme, ("scheme", len(scheme)))
    for cue in CUES:
        for form in (cue, cue.upper(), cue.capitalize()):
            automaton.add_word(form, ("cue", len(form)))
    automaton.make_automaton()
    return automaton


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _ips(text: str, runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out, chain = [], []
    for a, b in runs:
        if chain and not (a == chain[-1][1] + 1 and text[a - 1] == "."):
            chain = []
        chain.append((a, b))
        if len(chain) == 4:
            if all(len(n := text[x:y].lstrip("0")) <= 3 and int(n or 0) <= 255 for x, y in chain):
                out.append((chain[0][0], b))
            chain = []
    return out


def _cards(text: str, runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out, start, digits = [], 0, ""
    for i, (a, b) in enumerate(runs):
        if not digits:
            start = a
        digits += text[a:b]
        if i + 1 < len(runs) and runs[i + 1][0] == b + 1 and text[b] in " -":
            continue
        if 14 <= len(digits) <= 19 and _luhn(digits):
            out.append((start, b))
        digits = ""
    return out


def _account(text: str, start: int, end: int) -> tuple[int, int] | None:
    if start and text[start - 1].isalnum():
        return None
    m = VALUE.match(text, end)
    return m.span(1) if m and m.start(1) > end and sum(c in "0123456789" for c in m[1]) >= 4 else None


def _address(text: str, start: int, end: int) -> tuple[int, int] | None:
    if text[start] == ":":
        at = start
        while at and text[at - 1].isascii() and text[at - 1].isalpha():
            at -= 1
        m = AUTHORITY.match(text, end) if at < start else None
        return (at, m.end()) if m else None
    m = None if start and text[start - 1].isalnum() else DIRECT.match(text, end)
    return (start, m.end()) if m and any(c in "0123456789@" for c in m[0]) else None


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """All personal data of one text as (kind, start, end), by start and then kind."""
    found: list[tuple[str, int, int]] = []
    runs: list[tuple[int, int]] = []
    reached = dict.fromkeys(KINDS, 0)
    first, last = -1, -1
    for at, (what, size) in _anchors().iter(text):
        span = kind = None
        if what == "digit":
            if at != last:
                if last >= 0:
                    runs.append((first, last))
                first = at
            last = at + 1
        elif what == "at":
            start = at
            while start > reached["email"] and text[start - 1] in LOCAL:
                start -= 1
            m = DOMAIN.match(text, at + 1) if start < at else None
            kind, span = "email", (start, m.end()) if m else None
        elif what == "plus":
            m = PHONE.match(text, at + 1)
            kind, span = "phone", (at, m.end()) if m and 10 <= sum(c in "0123456789" for c in m[0]) <= 15 else None
        else:
            kind, parse = ("account", _account) if what == "cue" else ("address", _address)
            span = parse(text, at - size + 1, at + 1)
        if span and span[0] >= reached[kind]:
            reached[kind] = span[1]
            found.append((kind, *span))
    if last >= 0:
        runs.append((first, last))
        found += [("ip", *s) for s in _ips(text, runs)] + [("card", *s) for s in _cards(text, runs)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span replaced by its kind in angle brackets; of overlapping spans the first names both."""
    out, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            out += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join(out) + text[at:]


def find_personal_data(
    docs: DataFrame, text: str = "text", *, redacted: str | None = "redacted_text", carry: list[str] | None = None
) -> DataFrame:
    """Add ``personal_data``, the spans of each text, and the redacted text (None leaves it out)."""
    new = [StructField("personal_data", ArrayType(SPAN))] + ([StructField(redacted, StringType())] if redacted else [])
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def compute(part: pa.RecordBatch, _: tx.Texts) -> list:
        texts = [t or "" for t in part.column(text).to_pylist()]
        spans = [find_spans(t) for t in texts]
        out = [pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in s] for s in spans], kind)]
        return out + ([pa.array([redact(t, s) for t, s in zip(texts, spans, strict=True)])] if redacted else [])

    return tx.text_columns(docs, new, compute, text, carry)


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Number and position of personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"), redacted=None, carry=["doc_id"])

    def of(*kinds: str) -> F.Column:
        return F.filter("personal_data", lambda s: s["kind"].isin(*kinds))

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(listed(of(*BASE_KINDS)), 256).alias("base_sha256"),
        listed(F.col("personal_data")).alias("spans"),
    )
