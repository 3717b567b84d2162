"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

The encoding of a text has a useful property: every prefix of a piece has
exactly one encoding, and so exactly one last token.  An automaton over the
vocabulary lists the tokens that end at each position.  A token may end a
prefix if it can stand behind the last token of the prefix before it.  Storing
that token for every prefix and following the tokens back from the end gives
the same ids as applying the merges one by one, in time linear in the text.
"""

from __future__ import annotations

import json
import math
import struct
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: How byte-level vocabularies cut a text into pieces before merging.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Cached words and their ids per task; beyond this many the cache starts anew.
CACHED_WORDS = 400_000
CACHED_LENGTH = 64


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files:
    itself if it is visible, else the next code point from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Tokens, merges and special strings of a byte-level tokenizer file."""

    def __init__(self, spec: str):
        data = json.loads(spec)
        alphabet = byte_alphabet()
        read = lambda token: bytes(alphabet[c] for c in token)
        special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.special = special
        self.ids = {read(t): i for t, i in data["model"]["vocab"].items() if t not in special}
        self.tokens = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in special.items()}
        self.merges = []
        for pair in data["model"]["merges"]:
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges.append((self.ids[read(left)], self.ids[read(right)]))


class WordCache(dict):
    """Word to packed ids, filled on first use."""

    def __init__(self, make):
        self.make = make

    def __missing__(self, word: str) -> bytes:
        ids = self.make(word)
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids


def words_of(text: str) -> list[str]:
    """Cut before every space that precedes a character other than white space.

    Pieces never reach across such a place, so each part encodes on its own;
    joined, the parts are the text.
    """
    first, *rest = text.split(" ")
    words = [first]
    for part in rest:
        if part and not part[0].isspace():
            words.append(" " + part)
        else:
            words[-1] += " " + part
    return words


class TextEncoder:
    """Whole texts to packed ids, given a way to encode one piece."""

    def __init__(self, special: dict[str, int], encode_word):
        self.special = {s: np.uint32(i).tobytes() for s, i in special.items()}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.words = WordCache(encode_word)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; strings of special
        tokens become those tokens."""
        if self.cut and any(s in text for s in self.special):
            return b"".join(self.special.get(part) or self.plain(part) for part in self.cut.split(text))
        return self.plain(text)

    def plain(self, text: str) -> bytes:
        parts = text.split(" ")
        if "" in parts or any(map(str.isspace, {p[0] for p in parts})):
            words = words_of(text)
        else:
            words = [" " + p for p in parts]
            words[0] = parts[0]
        return b"".join(map(self.words.__getitem__, words)) if text else b""


class PrefixEncoder:
    """Encodes pieces by the last token of each of their prefixes."""

    def __init__(self, vocabulary: Vocabulary):
        self.ids = vocabulary.ids
        self.rank = dict.fromkeys(vocabulary.tokens, -1)
        self.halves = {}
        self.merged = {}
        tokens = vocabulary.tokens
        for rank, (left, right) in enumerate(vocabulary.merges):
            token = self.ids[tokens[left] + tokens[right]]
            self.merged[left, right] = rank
            if token not in self.halves:
                self.rank[token], self.halves[token] = rank, (left, right)
        self.automaton = ahocorasick.Automaton()
        for token, i in self.ids.items():
            self.automaton.add_word(token.decode("latin-1"), (len(token), i))
        self.automaton.make_automaton()
        self.joins: dict[int, bool] = {}
        self.pieces = WordCache(self.encode_piece)

    def can_follow(self, left: int, right: int) -> bool:
        """Whether the border between two tokens survives all merges.

        Undo the merges at the border from the latest to the earliest.  The two
        tokens that touch it at any time must not have merged with each other
        before one of them merged away from the border.
        """
        merged, ranks, halves = self.merged, self.rank, self.halves
        ended_left = ended_right = math.inf
        while True:
            rank = merged.get((left, right))
            if rank is not None and rank < ended_left and rank <= ended_right:
                return False
            left_rank, right_rank = ranks[left], ranks[right]
            if left_rank > right_rank:
                ended_left, left = left_rank, halves[left][1]
            elif right_rank >= 0:
                ended_right, right = right_rank, halves[right][0]
            else:
                return True

    def encode_piece(self, piece: str) -> bytes:
        data = piece.encode("utf-8").decode("latin-1")
        last, start, joins = [-1] * len(data), [0] * len(data), self.joins
        for end, (size, token) in self.automaton.iter(data):
            if last[end] >= 0:
                continue
            begin = end - size
            if begin >= 0:
                pair = last[begin] << 32 | token
                fits = joins.get(pair)
                if fits is None:
                    if len(joins) >= CACHED_WORDS:
                        joins.clear()
                    fits = joins[pair] = self.can_follow(last[begin], token)
                if not fits:
                    continue
            last[end], start[end] = token, begin
        ids, end = [], len(data) - 1
        while end >= 0:
            ids.append(last[end])
            end = start[end]
        ids.reverse()
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode_word(self, word: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, PIECES.findall(word)))


def encode_documents(docs: DataFrame, spec: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document as token ids: ``id_col``, ``n_tokens``, ``token_ids``.

    ``spec`` is the JSON of a byte-level tokenizer file.  ``token_ids`` packs
    the ids as little-endian unsigned 32-bit integers.  A null or empty text has
    no tokens.  Rows are taken one by one: null and repeated ids are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(shared.value)
        encoder = TextEncoder(vocabulary.special, PrefixEncoder(vocabulary).encode_word)
        for batch in batches:
            ids = pa.array([encoder.encode(t.as_py() or "") for t in batch.column(1)], pa.binary())
            yield pa.record_batch([batch.column(0), ids], names=["id", "token_ids"])

    kind = docs.select(F.col(id_col).alias("id")).schema["id"].dataType.simpleString()
    ids = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id {kind}, token_ids binary")
    return ids.select(F.col("id").alias(id_col), (F.length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


def decode_documents(encoded: DataFrame, spec: str) -> DataFrame:
    """Add ``decoded``, the text that ``token_ids`` stand for.

    Bytes that are not UTF-8, as cut sequences may have, become U+FFFD; null
    stays null.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(spec)
    schema = StructType([*encoded.schema, StructField("decoded", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = Vocabulary(shared.value).tokens
        for batch in batches:
            texts = [
                None if packed is None else b"".join(map(tokens.__getitem__, np.frombuffer(packed, "<u4").tolist())).decode("utf-8", "replace")
                for packed in batch.column(batch.schema.get_field_index("token_ids")).to_pylist()
            ]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, schema)


def read_spec(path: str) -> str:
    """The JSON of a tokenizer file, read once where the job starts."""
    with open(path, encoding="utf-8") as file:
        return file.read()
