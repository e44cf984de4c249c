"""Finding personal data in texts, written plainly or in disguise.

Four kinds are searched: e-mail addresses, IP addresses, card numbers and phone
numbers.  Plain ones are found in the text as it stands.  To find disguised ones
too, a line passes through a chain of transducers, each of which rewrites one
kind of disguise and keeps, for every character it writes, the stretch of the
line that it came from:

1. characters that only look like ASCII ones become those, invisible ones go;
2. spelled digits become digits (`four one one` gives `411`);
3. `at` and `dot`, spelled or in brackets, become `@` and `.` within addresses
   and numbers.

The same patterns then search the rewritten line, and what they find is mapped
back to the source.  Only texts with a sign of disguise take this way.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Patterns that never look at a character twice, whatever the text.
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
DOTTED_NUMBERS = re.compile(r"[0-9]++(?:\.[0-9]++){0,3}+")
SPACED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[int, int]


def emails(text: str) -> Iterator[Span]:
    """Addresses with at least one dot in the domain."""
    done = 0
    for domain in DOMAIN.finditer(text):
        start = domain.start()
        while start > done and text[start - 1] in LOCAL_CHARACTERS:
            start -= 1
        if start < domain.start():
            done = domain.end()
            yield start, done


def ip_addresses(text: str) -> Iterator[Span]:
    """Four numbers of at most 255 between dots."""
    for found in DOTTED_NUMBERS.finditer(text):
        parts = [part.lstrip("0") for part in found[0].split(".")] if "." in found[0] else ()
        if len(parts) == 4 and all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            yield found.span()


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others, as on cards."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def card_numbers(text: str) -> Iterator[Span]:
    """13 to 19 digits, perhaps with blanks or hyphens between them, whose check digit is right."""
    for found in SPACED_DIGITS.finditer(text):
        if found.end() - found.start() >= 13:
            digits = found[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                yield found.span()


def phone_numbers(text: str) -> Iterator[Span]:
    """International numbers of 9 to 15 digits after a plus sign."""
    for found in PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, found[0])) <= 15:
            yield found.span()


DETECTORS: tuple[Callable[[str], Iterator[Span]], ...] = (emails, ip_addresses, card_numbers, phone_numbers)

# Letters of other scripts that look like the ASCII letter under them.
LOOKALIKES = str.maketrans(
    "АВЕКМНОРСТХаеорсухіјѕΑΒΕΖΗΙΚΜΝΟΡΤΥΧνο",
    "ABEKMHOPCTXaeopcyxijsABEZHIKMNOPTYXvo",
)
INVISIBLE = "­​‌‍⁠﻿"

# The words for 0 to 9 in English, Spanish, French and German.
DIGIT_WORDS = (
    "zero cero zéro null", "one uno un eins", "two dos deux zwei", "three tres trois drei", "four cuatro quatre vier",
    "five cinco cinq fünf", "six seis sechs", "seven siete sept sieben", "eight ocho huit acht", "nine nueve neuf neun",
)
AT_WORDS = "at|arroba|arobase"
DOT_WORDS = "dot|punto|point|punkt"


@lru_cache(maxsize=1)
def plain_characters() -> dict[int, str]:
    """The ASCII character for each one that looks like it or is a variant of it, such as full-width ones and digits."""
    table = dict(LOOKALIKES)
    for code in range(0x80, 0x110000):
        character = chr(code)
        if (digit := unicodedata.decimal(character, None)) is not None:
            table[code] = str(digit)
        elif unicodedata.decomposition(character).startswith("<"):
            variant = unicodedata.normalize("NFKC", character)
            if len(variant) == 1 and variant.isascii():
                table[code] = variant
    return {code: c if isinstance(c, str) else chr(c) for code, c in table.items()}


class Rewritten:
    """A line as rewritten so far, with the source stretch of every character."""

    def __init__(self, text: str):
        self.text = text
        self.starts = np.arange(len(text))
        self.ends = self.starts + 1

    def rewrite(self, pattern: re.Pattern, replacement: Callable[[re.Match], str | None]) -> None:
        """Replaces what `pattern` finds; None leaves it as it is."""
        parts, starts, ends, done = [], [], [], 0
        for found in pattern.finditer(self.text):
            new = replacement(found)
            if new is None:
                continue
            first, last = found.span()
            parts += self.text[done:first], new
            starts += self.starts[done:first], np.full(len(new), self.starts[first])
            ends += self.ends[done:first], np.full(len(new), self.ends[last - 1])
            done = last
        if done:
            self.text = "".join(parts) + self.text[done:]
            self.starts = np.concatenate([*starts, self.starts[done:]])
            self.ends = np.concatenate([*ends, self.ends[done:]])

    def source(self, span: Span) -> Span:
        return int(self.starts[span[0]]), int(self.ends[span[1] - 1])


OPEN, CLOSE = r"[ \t]*[\[({<][ \t]*", r"[ \t]*[\])}>][ \t]*"
SPELLED_AT = rf"(?:{OPEN}(?:{AT_WORDS}|@){CLOSE}|[ \t]+(?:{AT_WORDS})[ \t]+)"
SPELLED_DOT = rf"(?:{OPEN}(?:{DOT_WORDS}|\.){CLOSE}|[ \t]+(?:{DOT_WORDS})[ \t]+)"
NAME = r"[A-Za-z0-9_%+-]++"
DIGIT_OF = {word: str(digit) for digit, words in enumerate(DIGIT_WORDS) for word in words.split()}
ANY_DIGIT_WORD = "|".join(sorted(DIGIT_OF, key=len, reverse=True))

HIDDEN = re.compile(f"[{INVISIBLE}]+")
SPELLED_DIGITS = re.compile(rf"\b(?:{ANY_DIGIT_WORD})(?:[ \t-]+(?:{ANY_DIGIT_WORD}))*+\b", re.I)
SPELLED_PLUS = re.compile(r"\bplus[ \t]+(?=[0-9])", re.I)
DOT_IN_NUMBER = re.compile(rf"(?<=[0-9]){SPELLED_DOT}(?=[0-9])", re.I)
ADDRESS = re.compile(
    rf"(?<![A-Za-z0-9_%+-]){NAME}(?:(?:\.|{SPELLED_DOT}){NAME}){{0,4}}?(?P<at>@|{SPELLED_AT})"
    rf"(?P<domain>[A-Za-z0-9-]++(?:(?:\.|{SPELLED_DOT})[A-Za-z0-9-]++)++)", re.I)
ANY_AT, ANY_DOT = re.compile(SPELLED_AT, re.I), re.compile(SPELLED_DOT, re.I)

# Texts without any of these signs hold nothing in disguise.  Linear-time syntax, for whole columns.
SIGNS = (
    rf"(?i:[\[({{<][ \t]*(?:{AT_WORDS}|@|{DOT_WORDS}|\.)[ \t]*[\])}}>]|[ \t](?:{DOT_WORDS})[ \t]"
    rf"|(?:(?:{ANY_DIGIT_WORD})[ \t-]+){{3}})"
)


@lru_cache(maxsize=1)
def signs() -> str:
    odd = "".join(f"\\x{{{code:X}}}" for code in sorted({*plain_characters(), *map(ord, INVISIBLE)}) if code != 0xA0)
    return f"{SIGNS}|[{odd}]"


def spelled_digits(found: re.Match) -> str:
    return "".join(DIGIT_OF[word.lower()] for word in re.split(r"[ \t-]+", found[0]))


def plain_address(found: re.Match) -> str | None:
    """The address with its signs in place.  The bare word `at` needs a disguised dot
    after it: `look at example.com` is no address."""
    if not ANY_DOT.search(found["domain"]) and (found["at"] == "@" or found["at"].strip().isalpha()):
        return None
    at = found.start("at") - found.start()
    local, domain = found[0][:at], found["domain"]
    return ANY_DOT.sub(".", local) + "@" + ANY_DOT.sub(".", domain)


def undisguised(line: str) -> Rewritten:
    out = Rewritten(line.translate(plain_characters()))
    out.rewrite(HIDDEN, lambda found: "")
    out.rewrite(SPELLED_DIGITS, spelled_digits)
    out.rewrite(SPELLED_PLUS, lambda found: "+")
    out.rewrite(DOT_IN_NUMBER, lambda found: ".")
    out.rewrite(ADDRESS, plain_address)
    return out


def overlaps(span: Span, others: list[Span]) -> bool:
    return any(start < span[1] and span[0] < end for start, end in others)


def spans_in(text: str, disguises: bool) -> list[tuple[str, int, int, bool]]:
    """Kind, start, end and whether it was disguised, in the order of KINDS and places."""
    plain = [list(detect(text)) for detect in DETECTORS]
    hidden: list[list[Span]] = [[] for _ in KINDS]
    if disguises:
        first = 0
        for line in text.split("\n"):
            rewritten = undisguised(line)
            if rewritten.text != line:
                for known, found, detect in zip(plain, hidden, DETECTORS):
                    near = [(a - first, b - first) for a, b in known if a < first + len(line) and b > first]
                    spans = map(rewritten.source, detect(rewritten.text))
                    found += [(a + first, b + first) for a, b in spans if not overlaps((a, b), near)]
            first += len(line) + 1
    return [(kind, a, b, disguised) for kind, known, found in zip(KINDS, plain, hidden)
            for a, b, disguised in sorted([(*s, False) for s in known] + [(*s, True) for s in found])]


SPANS = "array<struct<kind: string, start: long, end: long, disguised: boolean>>"


def spans_of_texts(texts: pa.Array) -> pa.Array:
    signed = pc.match_substring_regex(texts, signs()).fill_null(False).to_pylist()
    found = [spans_in(text.as_py(), sign) if text.is_valid else [] for text, sign in zip(texts, signed)]
    ends = np.append(0, np.cumsum([len(spans) for spans in found], dtype=np.int64))
    flat = [span for spans in found for span in spans]
    columns = [pa.array([span[i] for span in flat], kind)
               for i, kind in enumerate((pa.string(), pa.int64(), pa.int64(), pa.bool_()))]
    return pa.ListArray.from_arrays(
        pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, ["kind", "start", "end", "disguised"]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Adds `spans` to documents: what personal data their texts hold, and where.

    docs: `text` and any other columns; an earlier `spans` is replaced.  A span
    has its kind, its start and end in code points (end exclusive), and whether
    it was disguised.  Plain ones of a kind never overlap, and a disguised one
    that touches a plain one of its kind is left out.  Null and empty texts have
    no spans; repeated rows get the same ones.
    """
    return docs.withColumn("spans", F.arrow_udf(spans_of_texts, SPANS)("text"))
