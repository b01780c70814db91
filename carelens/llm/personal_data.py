"""Personal data in texts: where e-mail addresses, numbers and accounts begin and end.

An Aho-Corasick automaton finds what such data cannot do without: at-signs, plus
signs, digits, the schemes of web addresses, and words that announce an
identifier. At each of these anchors a small parser goes as far to the left and
right as the form allows and checks what it found. So text without anchors is
read once, and nothing is tried twice.
"""

from __future__ import annotations

import re
import string
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds in the order in which spans of one beginning are listed.
KINDS = ("email", "ip", "card", "phone", "address", "account")
SPANS = "array<struct<kind:string,start:long,end:long>>"

_LOCAL = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_DIGITS = re.compile(r"[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SCHEMES = ("http://", "https://", "ftp://")
_ADDRESS = re.compile(r"[^\s<>\"'`{}|\\^]+")
_HOST = re.compile(r"(?:[^/?#@]*@)?(?:[A-Za-z0-9-]+\.)+[A-Za-z0-9-]+(?::[0-9]+)?(?=[/?#]|\Z)")
# Words that announce the identifier of a person's account or document.
_CUES = (
    "account|acct|iban|passport|ssn|social security|driver license|customer id|member id|patient id|user id"
    "|user|login|password|token|api key|api_key|secret"
).split("|")
_IDENTIFIER = re.compile(
    r"(?:\s(?:number|no\.?|nr\.?|id))?\s{0,2}[:=#]?\s{0,2}[\"']?((?=[A-Za-z]*[0-9])[A-Za-z0-9]++(?:[ -][A-Za-z]*[0-9][A-Za-z0-9]*+)*+)", re.I
)


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _small(part: str) -> bool:
    value = part.lstrip("0")
    return len(value) <= 3 and int(value or 0) <= 255


class _Reader:
    """The spans of one text. ``free`` is where the next span of a kind may begin."""

    def __init__(self, text: str):
        self.text = text
        self.spans: list[tuple[int, int, int]] = []
        self.free = dict.fromkeys(KINDS, 0)

    def add(self, kind: str, start: int, end: int) -> None:
        self.spans.append((start, KINDS.index(kind), end))

    def at_sign(self, first: int, end: int) -> None:
        low = self.free["email"]
        start = low + len(self.text[low:first].rstrip(_LOCAL)) if low <= first else first
        domain = _DOMAIN.match(self.text, end) if start < first else None
        if domain:
            self.add("email", start, domain.end())
        self.free["email"] = max(low, domain.end() if domain else end)

    def digit(self, first: int, end: int) -> None:
        if first >= self.free["ip"]:
            found = _IP.match(self.text, first)
            if found and all(map(_small, found.groups())):
                self.add("ip", first, found.end())
            self.free["ip"] = (found or _DIGITS.match(self.text, first)).end()
        if first >= self.free["card"]:
            found = _CARD.match(self.text, first)
            if found:
                digits = found[0].replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and _passes_luhn(digits):
                    self.add("card", first, found.end())
            self.free["card"] = found.end() if found else end

    def plus(self, first: int, end: int) -> None:
        found = _PHONE.match(self.text, first)
        if found and 10 <= sum(map(str.isdigit, found[0])) <= 15:
            self.add("phone", first, found.end())

    def scheme(self, first: int, end: int) -> None:
        found = _ADDRESS.match(self.text, end) if first >= self.free["address"] else None
        rest = found[0].rstrip(".,;:!?)]*") if found else ""
        if _HOST.match(rest):
            self.add("address", first, end + len(rest))
            self.free["address"] = end + len(rest)

    def cue(self, first: int, end: int) -> None:
        if first < self.free["account"] or self.text[first - 1 : first].isalnum():
            return
        # Further groups belong to the identifier as long as they have digits.
        found = _IDENTIFIER.match(self.text, end)
        if found and found.start(1) > end and sum(map(str.isdigit, found[1])) >= 4:
            self.add("account", *found.span(1))
            self.free["account"] = found.end()


@cache
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    anchors = {"@": _Reader.at_sign, "+": _Reader.plus}
    anchors |= dict.fromkeys(string.digits, _Reader.digit) | dict.fromkeys(_SCHEMES, _Reader.scheme)
    for cue in _CUES:
        anchors |= dict.fromkeys((cue, cue.capitalize(), cue.title(), cue.upper()), _Reader.cue)
    for word, parser in anchors.items():
        automaton.add_word(word, (len(word), parser))
    automaton.make_automaton()
    return automaton


def find(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the personal data in a text by start, then kind; ends are exclusive.

    * email: a local part, an at-sign and a domain of two labels or more.
    * ip: four numbers up to 255 joined by dots.
    * card: 14 to 19 digits, single spaces or hyphens between them, that pass Luhn's test.
    * phone: a plus sign and 10 to 15 digits with the usual separators.
    * address: a web address with a host of two labels or more.
    * account: an identifier with four digits or more after a word that announces it,
      unless another span covers it.

    Spans of one kind don't overlap: the leftmost stays, and what fails its check
    is left out without trying a shorter one. A NULL text has none.
    """
    reader = _Reader(text or "")
    for last, (length, parser) in _anchors().iter(reader.text):
        parser(reader, last + 1 - length, last + 1)
    account = KINDS.index("account")
    others = [s for s in reader.spans if s[1] != account]
    accounts = [s for s in reader.spans if s[1] == account]
    others.sort()
    covered, at, reach = [], 0, 0
    for span in accounts:
        while at < len(others) and others[at][0] <= span[0]:
            reach = max(reach, others[at][2])
            at += 1
        if reach < span[2]:
            covered.append(span)
    return [(KINDS[kind], start, end) for start, kind, end in sorted(others + covered)]


def spans(text: Column) -> Column:
    """The spans of :func:`find` in a text column, in code points."""

    @F.pandas_udf(SPANS)
    def run(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [dict(zip(("kind", "start", "end"), s)) for s in find(t)])

    return run(text)


def listed(found: Column) -> Column:
    """Spans as text: ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
