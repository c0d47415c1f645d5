"""Find e-mail addresses, IP addresses, card and phone numbers, also disguised ones.

A text is searched as it is. Then a chain of transducers rewrites it: look-alike characters
become ASCII, spelled digits become digits, and "at" and "dot" become signs. Each rewritten character remembers its source characters, so what is found in
the rewritten text is reported at its place in the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sensorium.llm.batches import map_texts

KINDS = ("email", "ip", "card", "phone")
SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())])
Span = tuple[int, int, int]  # kind, start, end

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9]){11,}")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from the left; the local part reaches back to the last address at most."""
    done = 0
    for match in DOMAIN.finditer(text):
        start = match.start()
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < match.start():
            done = match.end()
            yield start, done


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def identifiers(text: str) -> list[Span]:
    """Spans of all kinds in a text, each kind without overlaps."""
    found = [(0, *span) for span in emails(text)] if "@" in text else []
    if DIGIT.search(text):
        found += [(1, *m.span()) for m in IP.finditer(text)
                  if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split(".")))]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if len(digits) <= 19 and passes_luhn(digits):
                found.append((2, *m.span()))
        if "+" in text:
            found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(DIGIT.findall(m[0])) <= 15]
    return found


#: Letters of other scripts that look like the ASCII letters below them.
LOOK_ALIKE = str.maketrans(
    "АВЕКМНОРСТХаеорсухіјѕԁһԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοѵⅼ",
    "ABEKMHOPCTXaeopcyxijsdhqwABEZHIKMNOPTYXovl")
#: Signs that stand for an ASCII sign.
LOOK_ALIKE |= str.maketrans("﹫․。‐‑‒–—−   ", "@..------   ")
#: Full-width forms of the printable ASCII characters.
LOOK_ALIKE |= {code + 0xFEE0: code for code in range(0x21, 0x7F)}
#: In lower case, this letter alone would become two characters.
LONG_LOWER = str.maketrans("İ", "ı")
HIDDEN = "­​‌‍⁠﻿"
INVISIBLE = re.compile(f"[{HIDDEN}]+")
#: Words for the digits 0 to 9 in English, German, French and Spanish; other spellings of a digit share its column.
DIGIT_WORDS = (
    ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine"),
    ("null", "eins", "zwei", "drei", "vier", "fünf", "sechs", "sieben", "acht", "neun"),
    ("zéro", "un", "deux", "trois", "quatre", "cinq", "six", "sept", "huit", "neuf"),
    ("cero", "uno", "dos", "tres", "cuatro", "cinco", "seis", "siete", "ocho", "nueve"),
)
DIGIT_OF = {word: str(n) for words in DIGIT_WORDS for n, word in enumerate(words)}
_NUMBER = r"(?:" + "|".join(sorted(DIGIT_OF, key=len, reverse=True)) + r")"
#: At least three spelled digits in a row, or one beside a digit; the separators between them go.
SPELLED = re.compile(rf"(?<![^\W\d_])(?:{_NUMBER}[ ,-]*(?=[0-9])|{_NUMBER}(?:[ ,-]+{_NUMBER}){{2,}}(?![^\W\d_])|(?<=[0-9 ]){_NUMBER}(?=[ -]?[0-9]))")
WORD = re.compile(_NUMBER)
PLUS = re.compile(r"(?<![^\W\d_])plus\s+(?=[0-9])")
AT = re.compile(r"[(\[{<]\s*(?:at|@|arroba|ät)\s*[)\]}>]\s*")
DOT = re.compile(r"[(\[{<]\s*(?:dot|punkt|point|punto|\.)\s*[)\]}>]\s*")
#: An address in plain words: name at host dot ending.
SPOKEN = re.compile(r"(?<=[a-z0-9])(?P<at>\s+at\s+)(?=[a-z0-9-]+(?:\s+dot\s+|\.)[a-z])|(?<=[a-z0-9])(?P<dot>\s+dot\s+)(?=[a-z0-9])")


@cache
def other_digits() -> dict[int, str]:
    """Decimal digits of all living scripts but ASCII."""
    return {c: str(unicodedata.decimal(chr(c))) for c in range(128, 0x10000) if unicodedata.category(chr(c)) == "Nd"}


@cache
def strange_characters() -> tuple[re.Pattern, dict]:
    """Finds a character that has a plain form; the plain forms."""
    plain = LOOK_ALIKE | other_digits()
    return re.compile(f"[{re.escape(''.join(map(chr, plain)))}]"), plain


class Rewritten:
    """A text under rewriting, with the source span of every character."""

    def __init__(self, text: str):
        self.text = text
        self.start = np.arange(len(text))
        self.end = self.start + 1

    def replace(self, pattern: re.Pattern, new: Callable[[re.Match], str], with_space: bool = False) -> None:
        """Replace matches, ``with_space`` also the white space before; each new character stands for the whole match."""
        texts, starts, ends, at = [], [], [], 0
        for match in pattern.finditer(self.text):
            a, b = match.span()
            while with_space and a > at and self.text[a - 1].isspace():
                a -= 1
            text = new(match)
            texts += [self.text[at:a], text]
            starts += [self.start[at:a], np.repeat(self.start[a:a + 1], len(text))]
            ends += [self.end[at:a], np.repeat(self.end[b - 1:b], len(text))]
            at = b
        if texts:
            self.text = "".join([*texts, self.text[at:]])
            self.start = np.concatenate([*starts, self.start[at:]])
            self.end = np.concatenate([*ends, self.end[at:]])


def disclose(text: str) -> Rewritten | None:
    """Run the transducers over a text; they work on lower case. None if they change nothing."""
    strange, forms = strange_characters()
    lower = text.translate(LONG_LOWER).lower() if "İ" in text else text.lower()
    plain = Rewritten(text.translate(forms | LONG_LOWER).lower() if not text.isascii() and strange.search(text) else lower)
    plain.replace(INVISIBLE, lambda m: "")
    plain.replace(SPELLED, lambda m: "".join(DIGIT_OF[w] for w in WORD.findall(m[0])))
    plain.replace(PLUS, lambda m: "+")
    plain.replace(AT, lambda m: "@", with_space=True)
    plain.replace(DOT, lambda m: ".", with_space=True)
    plain.replace(SPOKEN, lambda m: "@" if m["at"] else ".")
    return plain if plain.text != lower else None


def personal_spans(text: str | None) -> list[tuple[str, int, int, bool]]:
    """``kind, start, end, disguised`` in order of start and kind; positions count characters."""
    text = text or ""
    found = identifiers(text)
    hidden: list[Span] = []
    plain = disclose(text)
    if plain:
        known = [sorted((s, e) for k, s, e in found if k == kind) for kind in range(len(KINDS))]
        for kind, a, b in identifiers(plain.text):
            start, end = int(plain.start[a]), int(plain.end[b - 1])
            before = bisect_left(known[kind], (end,)) - 1  # the last plain span that starts before this one ends
            if before < 0 or known[kind][before][1] <= start:
                hidden.append((kind, start, end))
    spans = [(s, k, e, False) for k, s, e in found] + [(s, k, e, True) for k, s, e in hidden]
    return [(KINDS[k], s, e, d) for s, k, e, d in sorted(spans)]


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, spans array<struct<kind, start, end, disguised>>`` for every document.

    Null and empty texts have no spans. ``disguised`` marks what only the rewritten text shows;
    it never replaces or overlaps a plain span of its kind. Repeated rows and null ids keep one
    result row each; other columns are not read.
    """
    def prepare():
        return lambda texts: {"spans": pa.array([personal_spans(t) for t in texts], pa.list_(SPAN))}

    return map_texts(docs, id_col, text_col,
                     "spans array<struct<kind:string,start:bigint,end:bigint,disguised:boolean>>", prepare)
