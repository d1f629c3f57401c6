"""Find personal data by anchors, and mask it.

An Aho-Corasick automaton passes over each text once and stops only at what
can begin or sit inside personal data: at-signs, schemes, plus signs, digits
and words that announce an identifier.  A small parser for each kind then reads
outward from the anchor, finds the borders and checks them.  Text without
anchors costs nothing more than the pass.

Kinds, each leftmost first and without overlaps inside the kind:

* ``email``: local part, at-sign, and a host name of two labels or more;
* ``ip``: four dotted numbers, none above 255;
* ``card``: 14 to 19 digits, single spaces or hyphens between them allowed, that pass the Luhn check;
* ``phone``: a plus sign and 10 to 15 digits with the usual separators;
* ``url``: a scheme and what follows it up to white space or a quote;
* ``account``: the identifier that follows a word such as account number; the secret that follows one such as
  password or token, up to its closing quote or white space; access keys in the common providers' formats; and
  IBANs anywhere, in groups or not, that have their country's length and pass the mod 97 check;
* ``local_phone``: ten digits as North America writes them, without a plus sign: 415-555-0100 or (415) 555-0100.

A secret holds a digit, unless a colon or equals sign after a word for a password, or an equals sign after any such
word, leaves no doubt.
"""

from __future__ import annotations

import functools
import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlens.llm.buffers import text_slices
from tickerlens.llm.staging import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "url", "account", "local_phone")
MASKED_KINDS = (*BASE_KINDS, "account", "local_phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGITS = re.compile(r"[0-9]++")
_IP = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_ADDRESS = re.compile(r"[^\s\"'<>]+")
_LOCAL_PHONE = re.compile(
    r"(?:1[\x20.-])?(?:\([2-9][0-9]{2}\)\x20?|[2-9][0-9]{2}([.-]))[2-9][0-9]{2}(?(1)\1|[.-])[0-9]{4}(?![0-9A-Za-z]|[.-][0-9])"
)
# Between the word and its value: words such as "number" or "is", then perhaps a sign of assignment and a quote.
_LEAD = re.compile(
    r"(?:[\x20_-]{0,2}(?:(?i:numbers?|num|no|nr|id|code|key|is|was)\b\.?|\((?i:iban|no\.?|number)\)))*+"
    r"(?:[\"']?\x20{0,2}(:=|=>|[:=#]))?\x20{0,4}([\"']?)"
)
_GROUPED = re.compile(r"(?=(?:[\x20-]?[0-9]){8})[0-9]{2,}(?:[\x20-][0-9]{2,})++(?![A-Za-z0-9_/+-])")
_IDENTIFIER = re.compile(r"[A-Za-z0-9][A-Za-z0-9_/+-]{5,}")
_QUOTED = {quote: re.compile(f"[^{quote}\\n]{{6,}}(?={quote})") for quote in "\"'"}
# An unquoted secret ends at white space, at a quote that closes something around it, or at a tag.
_SECRET = re.compile(r"(?![A-Za-z]+://)(?:[^\s\"'<]|[\"'](?=[^\s\"',;:)\]}>])|<(?!/?[A-Za-z]))+")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?:[\x20-]?[A-Z0-9]){11,30}")

# Words that announce an account number, a password or another secret.
ACCOUNT_CUES = ("iban", "account", "acct", "passport", "ssn")
PASSWORD_CUES = ("password", "passwd", "api_key", "apikey")
SECRET_CUES = ("token", "secret")

# How common access keys begin, and what follows.
KEY_FORMATS = {
    "AKIA": r"[0-9A-Z]{16}",
    "AIza": r"[0-9A-Za-z_-]{35}",
    "eyJ": r"(?<![0-9A-Za-z_-]eyJ)[0-9A-Za-z_-]{8,}+\.eyJ[0-9A-Za-z_-]{8,}+\.[0-9A-Za-z_-]{8,}",
    "ghp_": r"[0-9A-Za-z]{36}",
    "gho_": r"[0-9A-Za-z]{36}",
    "ghs_": r"[0-9A-Za-z]{36}",
    "github_pat_": r"[0-9A-Za-z_]{22,}",
    "glpat-": r"[0-9A-Za-z_-]{20,}",
    "sk_live_": r"[0-9A-Za-z]{16,}",
    "xoxb-": r"[0-9A-Za-z-]{10,}",
    "xoxp-": r"[0-9A-Za-z-]{10,}",
}
_KEYS = {start: re.compile(f"{start}{rest}(?![0-9A-Za-z])") for start, rest in KEY_FORMATS.items()}

# Characters of an IBAN by country.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR",
        27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}

Span = tuple[str, int, int]


@functools.cache
def anchors() -> ahocorasick.Automaton:
    """The automaton over all anchors; each gives the parser to use and its own length."""
    found = ahocorasick.Automaton()
    for word in "0123456789":
        found.add_word(word, ("number", 1))
    for cue in (*ACCOUNT_CUES, *PASSWORD_CUES, *SECRET_CUES):
        for word in {cue, cue.capitalize(), cue.upper()}:
            found.add_word(word, ("account", len(word)))
    for word, parser in (("@", "email"), ("+", "phone"), ("://", "url"), *((start, "key") for start in KEY_FORMATS)):
        found.add_word(word, (parser, len(word)))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    """Whether a digit string passes the Luhn check."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def iban_end(text: str, at: int) -> int | None:
    """Where the IBAN that begins at ``at`` ends, if there is a valid one."""
    found, length = _IBAN.match(text, at), IBAN_LENGTHS.get(text[at : at + 2])
    if not found or not length:
        return None
    places = [i for i in range(at, found.end()) if text[i] not in " -"][:length]
    end = places[-1] + 1
    if len(places) < length or text[end : end + 1].isalnum():
        return None
    code = "".join(text[i] for i in places)
    return end if int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1 else None


def value_span(text: str, cue: str, at: int, plain_until: int) -> tuple[int, int, bool]:
    """(start, end, whether it counts) of the value that follows ``cue``, which ends at ``at``; an empty one if there is none.

    No digit lies between ``at`` and ``plain_until``, so a value that needs one is not read again there.
    """
    lead = _LEAD.match(text, at)
    sign, quote, start = lead[1], lead[2], lead.end()
    if found := _GROUPED.match(text, start):
        return start, found.end(), True
    if cue in ACCOUNT_CUES:
        found = _IDENTIFIER.match(text, start)
        return (start, found.end(), any(map(str.isdigit, found[0]))) if found else (start, start, False)
    plain = sign in ("=", ":=", "=>") or (sign == ":" and cue in PASSWORD_CUES)
    if start < plain_until and not plain or not sign and not text[start : start + 1].isalnum():
        return start, start, False
    found = (_QUOTED[quote].match(text, start) if sign and quote else None) or _SECRET.match(text, start)
    if not found:
        return start, start, False
    value = found[0] if sign and quote else found[0].rstrip(".,;:)]}")
    return start, start + len(value), len(value) >= 6 and (plain or any(map(str.isdigit, value)))


def personal_spans(text: str) -> list[Span]:
    """(kind, start, end) of all personal data in ``text``, in code points, by start and then by kind."""
    spans: list[Span] = []
    free = dict.fromkeys(KINDS, 0)  # where each kind may begin again
    plain_until = 0  # no digit lies between the last value that failed for want of one and here
    for last, (parser, length) in anchors().iter(text):
        at = last - length + 1
        if parser == "number":
            if at - 2 >= free["account"] and text[at - 2 : at] in IBAN_LENGTHS and not text[at - 3 : at - 2].isalnum() and (end := iban_end(text, at - 2)):
                free["account"] = end
                spans.append(("account", at - 2, end))
            start = at - (text[at - 1 : at] == "(")
            if start >= max(free["local_phone"], free["account"]) and not (before := text[start - 1 : start]).isalnum() and before not in ("-", ".", "+"):
                if found := _LOCAL_PHONE.match(text, start):
                    free["local_phone"] = found.end()
                    spans.append(("local_phone", start, found.end()))
            if at >= free["ip"]:
                if found := _IP.match(text, at):
                    free["ip"] = found.end()
                    if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in found.groups()):
                        spans.append(("ip", at, found.end()))
                else:
                    free["ip"] = _DIGITS.match(text, at).end()
            if at >= free["card"]:
                found = _CARD.match(text, at)
                free["card"] = found.end() if found else at + 1
                if found and found.end() - at >= 14:
                    digits = found[0].replace(" ", "").replace("-", "")
                    if 14 <= len(digits) <= 19 and luhn(digits):
                        spans.append(("card", at, found.end()))
        elif parser == "email":
            start = at
            while start > free["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (found := _HOST.match(text, at + 1)):
                free["email"] = found.end()
                spans.append(("email", start, found.end()))
        elif parser == "phone":
            if at >= free["phone"] and (found := _PHONE.match(text, at)):
                free["phone"] = found.end()
                if 10 <= sum(map(str.isdigit, found[0])) <= 15:
                    free["local_phone"] = found.end()
                    spans.append(("phone", at, found.end()))
        elif parser == "url":
            start = at
            while start > free["url"] and text[start - 1].isalpha() and text[start - 1].isascii():
                start -= 1
            if start < at and (found := _ADDRESS.match(text, at + 3)):
                free["url"] = found.end()
                spans.append(("url", start, found.end()))
        elif at >= free["account"] and not text[at - 1 : at].isalnum():
            if parser == "key":
                found = _KEYS[text[at : last + 1]].match(text, at)
                start, end, counts = at, found.end() if found else at, bool(found)
            else:
                start, end, counts = value_span(text, text[at : last + 1].lower(), last + 1, plain_until)
                plain_until = plain_until if counts else max(plain_until, end)
            if counts:
                free["account"] = end
                spans.append(("account", start, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def masked(text: str, kinds: tuple[str, ...] = MASKED_KINDS) -> str:
    """``text`` with each span of ``kinds`` replaced by its kind in brackets; of overlapping spans the first names the mask."""
    out, done = [], 0
    for kind, start, end in personal_spans(text):
        if kind in kinds and end > done:
            if start >= done:
                out += [text[done:start], f"[{kind.upper()}]"]
            done = end
    return "".join([*out, text[done:]])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) with the spans of every whole text of ``docs`` as an array of (kind, start, end).

    A null or empty text has no spans; an empty table gives no rows; other
    columns are ignored; repeated rows are each answered.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches):
        for batch in text_slices(batches, "text"):
            found = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in personal_spans(t or "")] for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], names=["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` masked; ``n_chars``, where there is one, follows the text."""
    names, schema = docs.columns, docs.schema

    def run(batches):
        for batch in text_slices(batches, "text"):
            texts = [t if t is None else masked(t) for t in batch.column("text").to_pylist()]
            new = {"text": pa.array(texts, pa.string())}
            if "n_chars" in names:
                same = zip(batch.column("text").to_pylist(), texts, batch.column("n_chars").to_pylist(), strict=True)
                new["n_chars"] = pa.array([n if a == b else len(b) for a, b, n in same], batch.column("n_chars").type)
            yield pa.RecordBatch.from_arrays([new.get(c, batch.column(c)) for c in names], names=names)

    return docs.mapInArrow(run, T.StructType([T.StructField(f.name, f.dataType, True) for f in schema]))


def personal_data_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many spans of each basic kind it has, a digest of those spans, and all spans written out."""
    found = find_personal_data(read_table(spark, folder, "documents"))

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    digest = F.sha2(written(of(*BASE_KINDS)), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, written(F.col("spans")).alias("spans"))
