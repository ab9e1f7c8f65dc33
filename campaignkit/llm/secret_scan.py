"""Secrets left in texts: assigned passwords and keys, cloud access keys, long
hexadecimal strings, and platform tokens with a valid checksum.

One pass of an Aho-Corasick automaton finds the keywords that every secret
with a fixed part must contain; regular expressions are tried only where a
keyword stands. Hexadecimal strings have no keyword: the text is translated to
"hexadecimal digit or not" and searched for a run of the least length. Tokens
that carry their own checksum count only if it is right.

Spans are positions of characters (code points), their end exclusive.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which spans that start together are listed.
KINDS = ["assign", "access", "hex", "token"]

# Least number of characters: of an assigned value, an access key, a hexadecimal string.
LEAST_VALUE, LEAST_ACCESS, LEAST_HEX = 6, 20, 24

# What a secret of each kind begins with, in lower case.
KEYWORDS = {
    "assign": ["password", "passwd", "secret", "token", "apikey", "api_key"],
    "access": ["akia"],
    "token": ["ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"],
}
PATTERNS = {
    "assign": re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE),
    "access": re.compile(rb"AKIA[A-Z0-9]+"),
    "token": re.compile(rb"(?:gh[pousr]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])"),
}
UNLIKE_A_WORD = re.compile(rb"[0-9=+/]|[a-z][A-Z]")
HEX_DIGIT = bytes(int(chr(b) in "0123456789abcdef") for b in range(256))
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"
MASK = "[secret]"


@lru_cache(maxsize=1)
def _keywords() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def token_checksum(body: bytes) -> str:
    """The six characters that end a token: CRC-32 of the 30 before them, base 62."""
    value, digits = zlib.crc32(body), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


def _holds(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[2]) >= LEAST_VALUE
    if kind == "access":
        return len(match[0]) >= LEAST_ACCESS
    return token_checksum(match[1]) == match[2].decode()


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start, then kind. Matches of one
    kind never overlap: the leftmost is taken, also when it then proves too
    short. Null and empty texts have none."""
    raw = (text or "").encode()
    found, free = [], dict.fromkeys(KINDS, 0)
    for last, (kind, length) in _keywords().iter(raw.lower().decode("latin-1")):
        start = last + 1 - length
        if start >= free[kind] and (match := PATTERNS[kind].match(raw, start)):
            free[kind] = match.end()
            if _holds(kind, match):
                found.append((kind, start, match.end()))
    digits, run = raw.translate(HEX_DIGIT), b"\1" * LEAST_HEX
    start = digits.find(run)
    while start >= 0:
        end = digits.find(b"\0", start)
        end = len(digits) if end < 0 else end
        found.append(("hex", start, end))
        start = digits.find(run, end)
    found.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    if found and not raw.isascii():  # from bytes to characters, in one walk over the borders
        at, characters, position = 0, 0, {}
        for border in sorted({b for _, start, end in found for b in (start, end)}):
            characters += len(raw[at:border].decode())
            position[border], at = characters, border
        found = [(kind, position[start], position[end]) for kind, start, end in found]
    return found


def _masked_from(text: str, kind: str, start: int, end: int) -> int:
    """Where to begin masking a secret; its end if it is not to be masked. Of an
    assignment only the value goes, and after a colon only one that isn't a plain
    word: "the secret: everything" is no secret."""
    if kind != "assign":
        return start
    match = PATTERNS[kind].match(text[start:end].encode())
    between, value = match[0][len(match[1]):match.start(2)], match[2]
    written_as_code = b"=" in between or between[-1:] in (b"'", b'"')
    return start + match.start(2) if written_as_code or UNLIKE_A_WORD.search(value) else end


def mask_secrets(text: str | None) -> str | None:
    """The text with the value of each secret, or group of overlapping ones,
    replaced by ``MASK``."""
    spans = sorted((_masked_from(text, *span), span[2]) for span in find_secrets(text))
    out, at = [], 0
    for start, end in spans:
        if start == end:
            continue
        if start >= at:
            out += [text[at:start], MASK]
        at = max(at, end)
    return "".join(out) + text[at:] if out else text


def secrets_column(text: Column | str) -> Column:
    """Spans of all secrets of a text column: an array of (kind, start, end)."""
    @F.arrow_udf(SPAN_TYPE)
    def spans(texts: pa.Array) -> pa.Array:
        span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t)] for t in texts.to_pylist()], pa.list_(span))
    return spans(text)


def masked_column(text: Column | str) -> Column:
    """A text column without its secrets; null stays null."""
    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        return pa.array((mask_secrets(t.as_py()) for t in texts), pa.string())
    return masked(text)


def scan_secrets(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with its text replaced by ``secrets``, the spans found in it.
    Every row stays; null and empty texts have an empty array."""
    return docs.withColumn("secrets", secrets_column(text_column)).drop(text_column)
