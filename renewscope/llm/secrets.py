"""Finds secrets in document texts: known patterns, and passwords that are hard to guess.

Three patterns give the base spans: values assigned to a credential's name,
access key ids and long hexadecimal strings.  A value in a credential context
that no pattern covers wholly counts as a password if guessing it is costly.  The cost
is that of the cheapest way to put the value together from common words, dates,
repeats, keyboard walks and brute-force characters, found by dynamic programming.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from renewscope.llm.batches import slices

BASE = {
    "assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]+"),
}
LEAST = {"assign": 8, "access": 16, "hex": 32}
# Runs that can hold a long enough match; the rest of a text needs no closer look.
LONG_HEX = re.compile(r"[0-9a-f]{32,}")
NAMES = re.compile(r"passw|secret|token|api_?key", re.ASCII | re.IGNORECASE)

# A credential's name, perhaps the end of a longer one, then a value that may have any printable characters: up to its closing quote, or to the next space.
CONTEXT = re.compile(r"""(?:password|passwd|passphrase|pwd|secret|token|api_?key|credentials?|login)\b["']?\x20*(?:[:=]|\bis\b)\x20*(?:"((?:\\[!-~]|[!#-\[\]-~])*)"|'((?:\\[!-~]|[!-&(-\[\]-~])*)'|["']?([!-~]{6,}))""", re.ASCII | re.IGNORECASE)
# Base-10 logarithm of the guesses from which a value counts as a password.
HARD = 10.0
# Words that people build passwords from, by how soon a guesser tries them.
COMMON = ("password welcome admin login letmein dragon monkey master shadow sunshine princess football baseball superman batman "
          "hello freedom whatever trustno secret access flower summer winter spring autumn love angel test guest user root change "
          "default example dummy sample none null true false required token key value string").split()
RANK = {word: i + 1 for i, word in enumerate(COMMON)}
KEYBOARD = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
WALKS = [*KEYBOARD, *(row[::-1] for row in KEYBOARD)]
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01]))?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:(?:19|20)\d\d|\d\d)")
# A repeat costs by the logarithm of its length, so of a long one only the first MANY rounds are looked at.
MANY = 64
LONG_REPEAT = re.compile(r"(.{1,4}?)\1{%d,}" % MANY)
LEET = str.maketrans("4301$5@7", "aeolssat")


def guess_cost(value: str, enough: float = math.inf) -> float:
    """Base-10 logarithm of the guesses that the cheapest segmentation of ``value`` takes.

    Once the cost is known to reach ``enough``, that lower bound is returned.
    """
    left_out = sum(math.log10(len(m[0]) / len(m[1]) / MANY) for m in LONG_REPEAT.finditer(value))
    value = LONG_REPEAT.sub(lambda m: m[1] * MANY, value)
    lower = value.lower()
    plain = lower.translate(LEET)
    n = len(value)
    best = [0.0] + [math.inf] * n

    def reach(end: int, cost: float) -> None:
        best[end] = min(best[end], cost)

    for a in range(n):
        here = best[a] + (0.3 if a else 0)  # one more segment: its place must be guessed too
        char = value[a]
        alphabet = 10 if char.isdigit() else 26 if char.isalpha() else 33
        reach(a + 1, best[a] + math.log10(alphabet))
        for b in range(a + 3, min(n, a + 12) + 1):
            if plain[a:b] in RANK:
                twisted = (value[a:b] != lower[a:b]) + (lower[a:b] != plain[a:b])
                reach(b, here + math.log10(RANK[plain[a:b]] * 2 ** twisted))
        if date := DATE.match(value, a):
            reach(date.end(), here + (2.1 if date.end() - a == 4 else 4.6))
        for row in WALKS:
            at, b = row.find(lower[a]), a
            while b < n and 0 <= at < len(row) and lower[b] == row[at]:
                b, at = b + 1, at + 1
                if b - a >= 3:
                    reach(b, here + math.log10(len(WALKS) * 10 * (b - a)))
        for unit in (1, 2, 3, 4):
            b = a + unit
            while value[a:a + unit] == value[b:b + unit] and b + unit <= n:
                b += unit
                reach(b, here + unit * math.log10(alphabet) + math.log10((b - a) / unit))
        # No segment is longer than eight times MANY, and every way to the end passes one of these places.
        if a + 1 < n and (least := min(best[a + 1:a + 1 + 8 * MANY])) >= enough:
            return least
    return best[n] + left_out


def spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of the base spans, by start and then kind as listed in BASE."""
    found = []
    for kind, pattern in BASE.items():
        if kind == "hex":
            found += [(m.start(), kind, m.end()) for m in LONG_HEX.finditer(text)]
        elif kind == "access" and "AKIA" in text or kind == "assign" and NAMES.search(text):
            found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if len(m[pattern.groups]) >= LEAST[kind]]
    order = list(BASE)
    return sorted(found, key=lambda s: (s[0], order.index(s[1])))


def passwords(text: str, known: list[tuple[int, str, int]]) -> list[tuple[int, str, int]]:
    """Values in a credential context that are hard to guess and not wholly inside one of the ``known`` spans."""
    found = []
    for m in CONTEXT.finditer(text):
        value = m[m.lastindex] if m.lastindex < 3 else m[3].rstrip("\"'.,;:!?)")
        start, end = m.start(m.lastindex), m.start(m.lastindex) + len(value)
        if value and not any(a <= start and end <= b for a, _, b in known) and guess_cost(value, HARD) >= HARD:
            found.append((start, "password", end))
    return found


def written(found: list[tuple[int, str, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in found)


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, n_assign, n_access, n_hex, base_sha256 and spans.

    Spans are written kind:start:end in code points, end exclusive, joined with
    commas; base_sha256 is the SHA-256 of the base spans alone.  A null text counts
    as empty and has no spans.
    """
    slim = docs.select(key, text)
    kind = slim.schema[key].dataType.simpleString()
    named = [f"n_{k}" for k in BASE]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            out = []
            for value in batch.column(text).to_pylist():
                base = spans(value) if value else []
                every = base
                if value and (more := passwords(value, base)):
                    order = [*BASE, "password"]
                    every = sorted(base + more, key=lambda s: (s[0], order.index(s[1])))
                kinds = [s[1] for s in base]
                out.append((*map(kinds.count, BASE), hashlib.sha256(written(base).encode()).hexdigest(), written(every)))
            yield pa.RecordBatch.from_arrays([batch.column(key), *map(pa.array, zip(*out))], ["key", *named, "base_sha256", "spans"])

    found = slim.mapInArrow(run, f"key {kind}, {', '.join(f'{n} long' for n in named)}, base_sha256 string, spans string")
    return found.withColumnRenamed("key", key)
