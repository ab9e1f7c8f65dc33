"""Byte-pair encoding and decoding with a public tokenizer's vocabulary.

A text is encoded exactly as merging the best-ranked pair again and again
would, but without merging: an Aho-Corasick automaton finds every vocabulary
token in a piece of text, the longest match is taken first, and a pair of
neighbouring tokens is kept only when no merge could have crossed the border
between them. A token that leads to a dead end is taken back and the next
shorter one is tried; a position found dead once is never entered again, so
the work per piece is linear in its length.

Token ids are carried as binary columns of little-endian unsigned 32-bit
integers: a quarter of the work of array columns, and directly hashable.
Decoding cuts the bytes of all tokens out of one buffer with an offset table.
"""

from __future__ import annotations

import json
import math
import os
import struct
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY_FILE = "byte_bpe_50k.json"

# Pieces that never merge with each other: contractions, letters, digits, other
# characters (each with one leading space) and runs of white space.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    r"| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

# Encoded words and pairs of tokens remembered per Python worker. Beyond that a
# new memory begins, which takes over from the last one what is met again.
REMEMBERED_WORDS = 60_000
LONGEST_REMEMBERED = 64
REMEMBERED_PAIRS = 60_000


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def _byte_of_character() -> dict[str, int]:
    """Byte that each character of a byte-level vocabulary stands for:
    printable Latin-1 characters stand for themselves, the other bytes take
    the characters from U+0100 on, in order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class _UnevenSpaces(Exception):
    """A text whose spaces do not stand alone between words."""


class _Memory(dict):
    """Results by key, of which the last ``limit`` to twice as many are kept."""

    def __init__(self, limit: int):
        super().__init__()
        self.limit, self.last = limit, {}

    def keep(self, key: object, value: object) -> object:
        if len(self) >= self.limit:
            self.last = dict(self)
            self.clear()
        self[key] = value
        return value


class _Words(_Memory):
    """Token ids of words that follow a single space, as bytes."""

    def __init__(self, codec: "BytePairCodec"):
        super().__init__(REMEMBERED_WORDS)
        self.codec = codec

    def __missing__(self, word: str) -> bytes:
        ids = self.last.get(word)
        if ids is None:
            if not word or word[0].isspace() or word[-1].isspace():
                raise _UnevenSpaces
            ids = self._encode(word)
        return self.keep(word, ids) if len(word) <= LONGEST_REMEMBERED else ids

    def _encode(self, word: str) -> bytes:
        if word.isalpha():
            return self.codec.encode_piece(" " + word)
        if word[-1] in ".,!?;:" and word[:-1].isalpha():  # the mark is a piece of its own
            return self[word[:-1]] + self.codec.encode_piece(word[-1])
        return self.codec.encode_pieces(" " + word)


class _Pairs(_Memory):
    """Which pairs of tokens can stand next to each other, found when needed."""

    def __init__(self, fits: Callable[[int, int], bool]):
        super().__init__(REMEMBERED_PAIRS)
        self.fits = fits

    def __missing__(self, pair: tuple[int, int]) -> bool:
        fits = self.last.get(pair)
        return self.keep(pair, self.fits(*pair) if fits is None else fits)


class BytePairCodec:
    """Encoder and decoder of one vocabulary, given as the text of its file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, to_byte = spec["model"], _byte_of_character()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        text_of = {i: "".join(chr(to_byte[c]) for c in t) for t, i in model["vocab"].items() if t not in self.special}
        self.id_of = {t: i for i, t in text_of.items()}
        self.length = {i: len(t) for i, t in text_of.items()}

        # How each token is merged: from which two tokens, and at which rank.
        ids = model["vocab"]
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self.rank[ids[left], ids[right]] = rank
            self.parts.setdefault(ids[left + right], (ids[left], ids[right], rank))

        self.matcher = ahocorasick.Automaton()
        for text, i in self.id_of.items():
            self.matcher.add_word(text, i)
        self.matcher.make_automaton()
        # The longest other token that each token begins with.
        self.shorter = {i: next((self.id_of[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in self.id_of), None)
                        for t, i in self.id_of.items()}
        self.compatible = _Pairs(self._fits)
        self.words = _Words(self)

        # All tokens' bytes in one buffer, and where each token starts and ends.
        size = max([*ids.values(), *self.special.values()]) + 1
        as_bytes = [b""] * size
        for i, t in text_of.items():
            as_bytes[i] = t.encode("latin-1")
        for t, i in self.special.items():
            as_bytes[i] = t.encode()
        self.offsets = np.concatenate([[0], np.cumsum([len(b) for b in as_bytes])]).astype(np.int64)
        self.buffer = np.frombuffer(b"".join(as_bytes), np.uint8)

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stand at one edge (0 left, 1 right) of ``token``
        while it is merged, each with the rank at which it is merged away."""
        edge: list[tuple[int, float]] = [(token, math.inf)]
        while token in self.parts:
            rank = self.parts[token][2]
            token = self.parts[token][side]
            edge.append((token, rank))
        return edge

    def _fits(self, left: int, right: int) -> bool:
        """Whether merging would leave the border between two tokens alone: no
        pair across it merges before one of its halves is merged away. Of equal
        merges the leftmost comes first."""
        for x, x_until in self._edge(left, 1):
            for y, y_until in self._edge(right, 0):
                rank = self.rank.get((x, y))
                if rank is not None and rank < x_until and rank <= y_until:
                    return False
        return True

    def _encode_piece(self, piece: str) -> list[int]:
        whole = self.id_of.get(piece)
        if whole is not None:
            return [whole]
        # Taking the longest match each time is right if all neighbours fit.
        path = [token for _, token in self.matcher.iter_long(piece)]
        if all(map(self.compatible.__getitem__, zip(path, path[1:]))):
            return path
        return self._backtrack(piece)

    def _backtrack(self, piece: str) -> list[int]:
        length, shorter, compatible = self.length, self.shorter, self.compatible
        # By start; of the matches that start at one character the longest comes last.
        longest = {last - length[token] + 1: token for last, token in self.matcher.iter(piece)}
        path, dead = [], set()
        at, end = 0, len(piece)
        before = None
        token: int | None = longest[0]
        while at < end:
            if token is None:  # nothing fits here: take the last token back
                dead.add(at)
                taken = path.pop()
                at -= length[taken]
                before = path[-1] if path else None
                token = shorter[taken]
                continue
            after = at + length[token]
            if after not in dead:
                if before is None or compatible[before, token]:
                    path.append(token)
                    at, before, token = after, token, longest.get(after)
                    continue
            token = shorter[token]
        return path

    def encode_piece(self, piece: str) -> bytes:
        ids = self._encode_piece(piece if piece.isascii() else piece.encode().decode("latin-1"))
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode_pieces(self, text: str) -> bytes:
        return b"".join(map(self.encode_piece, PIECES.findall(text)))

    def _encode_plain(self, text: str) -> bytes:
        """A word that follows a single space is encoded alike wherever it
        stands; texts with other spacing are cut into pieces as a whole."""
        first, *rest = text.split(" ")
        if not first or first[-1].isspace():
            return self.encode_pieces(text)
        try:
            return self.encode_pieces(first) + b"".join(map(self.words.__getitem__, rest))
        except _UnevenSpaces:
            return self.encode_pieces(text)

    def encode(self, text: str | None) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers. Special
        tokens written out in the text become their ids; null is empty."""
        if not text:
            return b""
        if self.special_pattern is None or not any(s in text for s in self.special):
            return self._encode_plain(text)
        return b"".join(np.array([self.special[part]], "<u4").tobytes() if part in self.special else self._encode_plain(part)
                        for part in self.special_pattern.split(text) if part)

    def decode(self, ids: bytes | None, block: int = 1 << 18) -> str:
        """Text of encoded ids; null is empty."""
        tokens, out = np.frombuffer(ids or b"", "<u4"), []
        for i in range(0, len(tokens), block):
            t = tokens[i:i + block]
            start, size = self.offsets[t], self.offsets[t + 1] - self.offsets[t]
            ends = np.cumsum(size)
            out.append(self.buffer[np.repeat(start - ends + size, size) + np.arange(ends[-1])].tobytes())
        return b"".join(out).decode("utf-8", errors="replace")


@lru_cache(maxsize=2)
def _codec(definition: str) -> BytePairCodec:
    return BytePairCodec(definition)


def load_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The vocabulary file (about 1 MB), read once and sent to the executors,
    which need not have it."""
    with open(path or vocabulary_path(), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encode_column(text: Column | str, vocabulary: Broadcast) -> Column:
    """Token ids of a text column, binary."""
    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        codec = _codec(vocabulary.value)
        return pa.array((codec.encode(t.as_py()) for t in texts), pa.binary())
    return encode(text)


def decode_column(ids: Column | str, vocabulary: Broadcast) -> Column:
    """Text of a column of token ids as ``encode_column`` gives them."""
    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        codec = _codec(vocabulary.value)
        return pa.array([codec.decode(x) for x in column.to_pylist()], pa.string())
    return decode(ids)


def round_trip_column(text: Column | str, vocabulary: Broadcast) -> Column:
    """Token ids of a text column and the text decoded from them, as a struct
    of ``token_ids`` and ``decoded``: each text is encoded once."""
    @F.arrow_udf("struct<token_ids:binary,decoded:string>")
    def round_trip(texts: pa.Array) -> pa.Array:
        codec = _codec(vocabulary.value)
        ids = [codec.encode(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(map(codec.decode, ids), pa.string())], ["token_ids", "decoded"])
    return round_trip(text)


def count_column(text: Column | str, vocabulary: Broadcast) -> Column:
    """Number of tokens of a text column."""
    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        codec = _codec(vocabulary.value)
        return pa.array([len(codec.encode(t.as_py())) // 4 for t in texts], pa.int64())
    return count(text)


def encode_documents(docs: DataFrame, vocabulary: Broadcast, text_column: str = "text") -> DataFrame:
    """``docs`` with its text replaced by ``token_ids`` (binary) and
    ``n_tokens``. Columns of these names are replaced; other columns are kept.
    Null and empty texts have no tokens."""
    return (docs.withColumn("token_ids", encode_column(text_column, vocabulary))
            .withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long")).drop(text_column))
