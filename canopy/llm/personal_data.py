"""Personal data in text, found from anchors and read by small local parsers.

One Aho-Corasick pass finds anchors: at-signs, plus signs, digits, address schemes
and words such as "token" that announce an identifier. Only there a parser reads
how far the item reaches and whether it is valid, so text without anchors costs a
single pass, and no pattern is tried at every character.

Kinds: ``email``, ``ip`` (parts up to 255), ``card`` (13 to 19 digits, Luhn),
``phone`` (+ and 9 to 15 digits), ``iban`` (mod-97 check), ``login`` (an address
that holds a user name and password) and ``secret`` (a long value after its cue).
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm import words as w
from canopy.llm.columns import schema_with, without

KINDS = ("email", "ip", "card", "phone", "iban", "login", "secret")
CUES = ("token", "secret", "password", "api_key", "apikey")
SPANS = "array<struct<kind:string,start:int,end:int>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_DIGITS = re.compile(r"[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])")
_LOGIN = re.compile(r"://[^\s/@:\"']+:[^\s/@\"']+@[A-Za-z0-9.-]+")
_SECRET = re.compile(r"[\"']?\s{0,3}[:=]\s{0,3}[\"']?([A-Za-z0-9_+/=-]{16,})")


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _mod97(account: str) -> bool:
    account = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for mark in "@+0123456789":
        found.add_word(mark, (mark if mark in "@+" else "0", 1))
    found.add_word("://", (":", 3))
    for cue in CUES:
        for spelling in {cue, cue.upper(), cue.capitalize()}:
            found.add_word(spelling, ("cue", len(spelling)))
    found.make_automaton()
    return found


def spans_of(text: str, anchors: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """All spans of ``text`` by kind, then by place; those of one kind never overlap."""
    spans: list[tuple[str, int, int]] = []
    free = dict.fromkeys(KINDS, 0)  # where the search for each kind goes on

    def take(kind: str, start: int, end: int, valid: bool) -> None:
        free[kind] = end
        if valid:
            spans.append((kind, start, end))

    for last, (mark, size) in anchors.iter(text):
        at = last - size + 1
        if mark == "0":
            if at >= free["ip"]:
                if m := _IP.match(text, at):
                    parts = (p.lstrip("0") for p in m[0].split("."))
                    take("ip", at, m.end(), all(len(p) < 4 and int(p or 0) < 256 for p in parts))
                else:
                    free["ip"] = _DIGITS.match(text, at).end()
            if at >= free["card"]:
                if m := _CARD.match(text, at):
                    number = _digits(m[0])
                    take("card", at, m.end(), 13 <= len(number) <= 19 and _luhn(number))
                else:
                    free["card"] = last + 1
            if at >= free["iban"] + 2 and text[at - 1].isupper() and not text[at - 3 : at - 2].isalnum():
                if m := _IBAN.match(text, at - 2):
                    take("iban", at - 2, m.end(), _mod97(m[0]))
        elif mark == "@":
            start = at
            while start > free["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                take("email", start, m.end(), True)
        elif mark == "+":
            if at >= free["phone"] and (m := _PHONE.match(text, at)):
                take("phone", at, m.end(), 9 <= len(_digits(m[0])) <= 15)
        elif mark == ":":
            if at >= free["login"] and (m := _LOGIN.match(text, at)):
                take("login", at + 3, m.end(), True)
        elif at >= free["secret"] and (m := _SECRET.match(text, last + 1)):
            take("secret", m.start(1), m.end(1), bool(re.search("[0-9]", m[1]) and re.search("[A-Za-z]", m[1])))
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def masked(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with each span replaced by its kind, such as [EMAIL]; overlapping spans become one."""
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def _scan(text_col: str):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = _anchors()
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            for part in w.slices(batch, text_col):
                texts = part.column(text_col).to_pylist()
                spans = [spans_of(t, anchors) if t else [] for t in texts]
                new = [masked(t, s) if s else t for t, s in zip(texts, spans)]
                columns = {n: part.column(n) for n in part.schema.names}
                columns[text_col] = pa.array(new, part.column(text_col).type)
                found = [[dict(zip(("kind", "start", "end"), s)) for s in row] for row in spans]
                yield pa.RecordBatch.from_pydict(columns | {"spans": pa.array(found, kind)})

    return scan


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data masked in the text, and the ``spans`` where it was.

    Places count code points of the text as it was, ends exclusive. A null text stays
    null and has no spans. An own column named spans is replaced.
    """
    docs = without(docs, ["spans"])
    return docs.mapInArrow(_scan(text_col), schema_with(docs, f"spans {SPANS}"))


def counted(kind: str):
    """How many spans are of one kind."""
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def listed(kinds: tuple[str, ...] = KINDS):
    """The spans of some kinds as text: kind:start:end, joined by commas."""
    chosen = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
