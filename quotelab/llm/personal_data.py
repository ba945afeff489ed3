"""Personal data in texts: e-mail and IP addresses, card, phone and account numbers.

An Aho-Corasick automaton passes once over each text and reports anchors: at-signs,
plus signs, digits, URL schemes and account cues. At each anchor a local parser
expands to the boundaries of the address or number there and validates it. The
parsers look at the anchor's surroundings only, so the cost follows the text's
length and the number of anchors.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

#: Kinds in the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "login")
#: Kinds with a checked public form; the others are found by their cue.
BASE_KINDS = KINDS[:4]

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"[ \t]*(?:no\.?|:)?[ \t]*([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b")
#: Lengths of account numbers by country code.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
        21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
        24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT", 26: "IS TR",
        27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL",
        29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
LOGIN = re.compile(r"[^\s/@:]+:[^\s/@]+@[^\s/@]+")


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for cue in ("@", "+", "://", "IBAN", "Iban", "iban", *"0123456789"):
        automaton.add_word(cue, "0" if cue.isdigit() else cue.lower())
    automaton.make_automaton()
    return automaton


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def valid_iban(number: str) -> bool:
    """Length 15 to 34 and the remainder 1 by 97."""
    plain = number.replace(" ", "")
    if not 15 <= len(plain) <= 34:
        return False
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def iban_end(found: str) -> int:
    """Where the account number at the beginning of ``found`` ends, 0 if there is none.

    Short upper-case words and numbers may follow it, so every space is a possible end.
    The country's length decides, or for unknown countries the longest valid number.
    """
    length = IBAN_LENGTHS.get(found[:2])
    ends = [len(found), *(i for i in reversed(range(len(found))) if found[i] == " ")]
    for end in ends:
        if length in (None, end - found.count(" ", 0, end)) and valid_iban(found[:end]):
            return end
    return 0


def find_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) in code points, by start, then in the order of ``KINDS``.

    Matches of one kind don't overlap; the leftmost wins. A match that fails its
    check is dropped and its characters aren't tried again for that kind.
    """
    found: list[tuple[int, str, int]] = []
    done = dict.fromkeys(KINDS, 0)  # where each kind's last match ended
    digits_end = 0
    for last, cue in _anchors().iter(text):
        if cue == "@":
            start = last
            while start > done["email"] and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < last and (m := DOMAIN.match(text, last + 1)):
                found.append((start, "email", m.end()))
                done["email"] = m.end()
        elif cue == "+":
            if last >= done["phone"] and (m := PHONE.match(text, last)):
                done["phone"] = m.end()
                if 10 <= sum(map(str.isdigit, m[0])) <= 15:
                    found.append((last, "phone", m.end()))
        elif cue == "0":
            if last < digits_end:
                continue  # inside a run of digits that has been looked at
            digits_end = last + 1
            while digits_end < len(text) and text[digits_end] in "0123456789":
                digits_end += 1
            if last >= done["ip"] and (m := IP.match(text, last)):
                done["ip"] = m.end()
                parts = [p.lstrip("0") or "0" for p in m.groups()]
                if all(len(p) <= 3 and int(p) <= 255 for p in parts):
                    found.append((last, "ip", m.end()))
            if last >= done["card"] and (m := CARD.match(text, last)):
                done["card"] = m.end()
                number = m[0].replace(" ", "").replace("-", "")
                if 14 <= len(number) <= 19 and passes_luhn(number):
                    found.append((last, "card", m.end()))
        elif cue == "://":
            if last >= done["login"] and (m := LOGIN.match(text, last + 1)):
                found.append((last + 1, "login", m.end()))
                done["login"] = m.end()
        elif last >= done["iban"] and (m := IBAN.match(text, last + 1)) and (size := iban_end(m[1])):
            done["iban"] = m.start(1) + size
            found.append((m.start(1), "iban", done["iban"]))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1])))


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` (array of kind, start, end) of every document.

    Offsets count code points; the end is exclusive. A null or empty text has no
    spans. Repeated rows each give a row.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                [{"kind": k, "start": a, "end": b} for a, k, b in find_spans(t)] if t else []
                for t in batch.column(1).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(spans, pa.list_(span))], names=["doc_id", "spans"]
            )

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(
        run, f"doc_id {kind}, spans array<struct<kind:string,start:int,end:int>>"
    )
