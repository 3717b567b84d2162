"""Which tokens of two tokenizers cover the same text, and how often.

Both tokenizers split a text into tokens of known bytes.  No token of either reaches
across a single space between two other characters, so a text falls into words whose
tokens and alignment don't depend on their neighbours.  Each word is encoded and
aligned once and remembered.  Documents then are lists of words, and the corpus-wide
counts of token pairs are summed over words, not over texts.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.llm.bpe import PIECES, Vocabulary
from sitelens.llm.frames import slices
from sitelens.session import materialize, run_dir

#: Remembered words per task, and the bytes kept about them; beyond either, the memory
#: starts anew.
WORDS = 200_000
WORD_BYTES = 32 << 20
#: Text that is aligned at a time.
BLOCK_BYTES = 1 << 20
#: Spaces at which a text is cut into words.
BREAK = re.compile(r" (?<=\S )(?=\S)")


class TokenBytes:
    """The bytes and lengths of a vocabulary's tokens by id."""

    def __init__(self, tokens: dict[int, bytes]):
        count = max(tokens, default=-1) + 1
        self.texts = [tokens.get(i, b"") for i in range(count)]
        self.sizes = np.array([len(t) for t in self.texts], np.int64)


def byte_level(spec: str) -> tuple[TokenBytes, tiktoken.Encoding]:
    """Tokens and encoder of a byte-level tokenizer file."""
    vocabulary = Vocabulary(spec)
    pattern = PIECES.pattern.replace(r"\p{White_Space}", r"\s").replace(r"\P{White_Space}", r"\S")
    return TokenBytes(vocabulary.tokens), tiktoken.Encoding("documents", pat_str=pattern, mergeable_ranks=vocabulary.ids, special_tokens={})


def pieces(model: bytes) -> tuple[TokenBytes, sentencepiece.SentencePieceProcessor]:
    """Tokens and encoder of a sentencepiece model with byte fallback."""
    coder = sentencepiece.SentencePieceProcessor(model_proto=model)
    tokens = {}
    for i in range(coder.get_piece_size()):
        piece = coder.id_to_piece(i)
        tokens[i] = bytes([int(piece[1:-1], 16)]) if coder.is_byte(i) else piece.replace("▁", " ").encode()
    return TokenBytes(tokens), coder


def _borders(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At which bytes tokens end, given the ends of both kinds."""
    ends = np.zeros((2, a[-1] + 1 if len(a) else 1), bool)
    ends[0, a], ends[1, b] = True, True
    return ends[0], ends[1]


def _joined(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids one after another, and how many each list has."""
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.fromiter(chain.from_iterable(ids), np.int64, sizes.sum()), sizes


class Aligner:
    """Aligns the tokens of texts, remembering words."""

    def __init__(self, spec: str, model: bytes):
        self.a, self.coder_a = byte_level(spec)
        self.b, self.coder_b = pieces(model)
        # Where a piece has a space behind another character, texts stay whole.
        self.whole = any(b" " in t.lstrip(b" ") for t in self.b.texts)
        # An id as text with what follows it: another token of the group, or its end.
        self.written = [f"{i}{mark}" for tokens, end in ((self.a, "|"), (self.b, ";")) for i in range(len(tokens.texts)) for mark in (",", end)]
        self.forget()

    def forget(self) -> None:
        """Start a new numbering of words."""
        self.numbers: defaultdict[str, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.links: list[bytes] = []
        self.groups: list[str] = []
        self.figures = np.zeros((0, 3), np.int64)
        self.held = 0

    def learn(self, words: list[str]) -> None:
        """Encode and align new words, each with a space before it.

        Adds for each word the pairs of overlapping tokens (a in the upper half), its
        groups as text, each ended by a semicolon, and its numbers of tokens and groups.
        A word that the second tokenizer does not give back has none of them.  The first
        one works on bytes and loses nothing.
        """
        of_b = self.coder_b.encode(words, num_threads=1)
        of_a = [self.coder_a.encode_ordinary(" " + word) for word in words]
        for k, (word, ids) in enumerate(zip(words, of_b, strict=True)):
            if b"".join(map(self.b.texts.__getitem__, ids)) != b" " + word.encode():
                of_a[k], of_b[k] = [], []
        (a, sizes_a), (b, sizes_b) = _joined(of_a), _joined(of_b)
        ends_a, ends_b = np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b])
        border_a, border_b = _borders(ends_a, ends_b)
        # Between two borders of any kind lies one token of each: a link.
        ends = np.flatnonzero(border_a | border_b)
        done_a, done_b, done = np.cumsum(border_a), np.cumsum(border_b), np.cumsum(border_a & border_b)
        links = (a[done_a[ends - 1]] << 32 | b[done_b[ends - 1]]).tobytes()
        word_ends = np.append(0, ends_a)[np.cumsum(sizes_a)]
        upto = 8 * np.searchsorted(ends, word_ends, "right")
        # Tokens by group, those of a first.
        order = np.argsort(np.concatenate([2 * done[ends_a - 1], 2 * done[ends_b - 1] + 1]), kind="stable")
        codes = np.concatenate([2 * a + border_b[ends_a], 2 * (b + len(self.a.texts)) + border_a[ends_b]])
        texts = [*map(self.written.__getitem__, codes[order].tolist())]
        at = link = 0
        for next_at, next_link in zip(np.cumsum(sizes_a + sizes_b).tolist(), upto.tolist(), strict=True):
            self.groups.append("".join(texts[at:next_at]))
            self.links.append(links[link:next_link])
            at, link = next_at, next_link
        self.figures = np.concatenate([self.figures, np.stack([sizes_a, sizes_b, np.diff(done[word_ends], prepend=0)], 1)])
        self.held += len(links) + sum(map(len, texts)) + sum(map(len, words))

    def words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the words of all texts, one text after another, and where each
        text begins and the last one ends.  Texts with a word that has no tokens, and
        empty ones, have no words."""
        if len(self.numbers) > WORDS or self.held > WORD_BYTES:
            self.forget()
        found, starts = [], [0]
        for text in texts:
            if text:
                found.extend(map(self.numbers.__getitem__, [text] if self.whole else BREAK.split(text)))
            starts.append(len(found))
        if len(self.numbers) > len(self.links):
            self.learn([*islice(self.numbers, len(self.links), None)])
        found, starts = np.array(found, np.int32), np.array(starts)
        lost = np.append(0, np.cumsum(self.figures[found, 1] == 0))
        if lost[-1]:
            sizes, kept = np.diff(starts), np.diff(lost[starts]) == 0
            found, starts = found[np.repeat(kept, sizes)], np.append(0, np.cumsum(sizes * kept))
        return found, starts


def _numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, and for each value which of them it is."""
    coded = pa.array(values).dictionary_encode()
    return coded.dictionary.to_numpy(), coded.indices.to_numpy()


def _pack(columns: list[pa.Array], names: list[str]) -> bytes:
    """Columns of any lengths as one compressed value."""
    row = pa.record_batch([pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns], names=names)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, row.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(row)
    return sink.getvalue().to_pybytes()


def _unpack(value: pa.Scalar) -> dict[str, pa.Array]:
    """The columns of a packed value by name."""
    with pa.ipc.open_stream(value.as_buffer()) as stream:
        row = stream.read_next_batch()
    return {name: row.column(name).flatten() for name in row.schema.names}


def align_documents(docs: DataFrame, spec: str, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of a byte-level tokenizer (a) and a sentencepiece model (b).

    Both encode a space and the text.  Tokens are linked if their bytes overlap, and
    places where tokens of both end cut them into groups.  Returns per document
    ``id_col``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best``
    (links whose pair is the most frequent one of its b in the corpus), ``count_sum``
    (over links, how often the corpus links their pair) and ``groups_sha256`` (of the
    groups as text).  Null and empty texts, and those that a tokenizer changes, have
    no tokens: zeros and an empty string.  Null and repeated ids keep their rows.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "alignment")
    shared = spark.sparkContext.broadcast((spec, model))
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    figures = ["n_a", "n_b", "n_groups", "n_links"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        aligner = Aligner(*shared.value)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, 1, BLOCK_BYTES):
                found, starts = aligner.words(part.column(1).to_pylist())
                n_a, n_b, n_groups = np.diff(np.append(np.zeros((1, 3), np.int64), np.cumsum(aligner.figures[found], 0), 0)[starts], axis=0).T
                groups = [*map(aligner.groups.__getitem__, found.tolist())]
                texts = ("".join(groups[i:j])[:-1] for i, j in pairwise(starts.tolist()))
                digests = [sha256(t.encode()).hexdigest() if t else "" for t in texts]
                used, words = _numbered(found)
                links = [aligner.links[w] for w in used.tolist()]
                sizes = np.array([len(x) // 8 for x in links], np.int64)
                pairs, links = _numbered(np.frombuffer(b"".join(links), np.int64))
                times = np.repeat(np.bincount(words, minlength=len(used)), sizes)
                n = np.bincount(links, times, len(pairs)).astype(np.int64)
                lists = [part.column(0), *map(pa.array, (n_a, n_b, n_groups, n_a + n_b - n_groups)), pa.array(digests, pa.string())]
                numbers = [pa.array(x.astype(np.int32)) for x in (starts, words, sizes, links)]
                pair = pa.StructArray.from_arrays([pa.array(pairs), pa.array(n)], names=["pair", "n"])
                pair = pa.ListArray.from_arrays(pa.array([0, len(pairs)], pa.int32()), pair)
                yield pa.record_batch([pa.array([block]), pa.array([_pack([*lists, *numbers], names)], pa.binary()), pair], names=["block", "packed", "pairs"])
                block += 1

    # Only Python reads a block's lists.  Packed, a row is a fraction of its size, and
    # many can be read, sorted and handed on at a time.
    names = ["ids", *figures, "digests", "starts", "words", "sizes", "links"]
    blocks = materialize(source.mapInArrow(align, "block long, packed binary, pairs array<struct<pair: long, n: long>>"), f"{folder}/blocks")

    # A pair comes once a block, however many documents have it, so none is hot.
    pairs = blocks.select("block", F.posexplode("pairs").alias("place", "p")).select("block", "place", "p.pair", "p.n")
    counts = materialize(pairs.groupBy("pair").agg(F.sum("n").alias("count")), f"{folder}/counts")
    second = F.col("pair").bitwiseAND(0xFFFFFFFF)
    best = counts.groupBy(second.alias("b")).agg(F.max("count").alias("most"))
    ranked = materialize(counts.join(best, second == F.col("b")).select("pair", "count", (F.col("count") == F.col("most")).alias("best")), f"{folder}/ranked")
    told = pairs.select("block", "place", "pair").join(ranked, "pair")
    told = told.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("place", "count", "best"))).alias("told"))

    def sums(values: np.ndarray, lists: dict[str, pa.Array]) -> np.ndarray:
        """Sum a value per pair over the links of each document."""
        starts, words, sizes, links = (lists[c].to_numpy() for c in ("starts", "words", "sizes", "links"))
        of_links = np.append(0, np.cumsum(values[links]))
        ends = np.cumsum(sizes, dtype=np.int64)
        of_words = of_links[ends] - of_links[ends - sizes]
        return np.diff(np.append(0, np.cumsum(of_words[words]))[starts])

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                lists = _unpack(batch.column("packed")[k])
                answers = batch.column("told").slice(k, 1).flatten()
                count, most = (answers.field(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("count", "best"))
                own = [lists[c] for c in ("ids", *figures, "digests")]
                yield pa.record_batch([*own[:5], pa.array(sums(most, lists)), pa.array(sums(count, lists)), own[5]], names=["id", *figures, "n_best", "count_sum", "groups_sha256"])

    joined = blocks.drop("pairs").join(told, "block", "left")
    result = joined.mapInArrow(report, f"id {kind}, " + ", ".join(f"{c} long" for c in [*figures, "n_best", "count_sum"]) + ", groups_sha256 string")
    return result.withColumnRenamed("id", id_col)
