"""Removal of lines that an earlier document has, while documents come and go.

A line index keeps, in a folder, exact reference tables of which documents hold
which lines, and one cuckoo filter per shard of the lines that several documents
hold.  A document's lines first meet the filter of their shard: those that it does
not know are nobody else's and stay without a look at the tables; the others are
looked up exactly.  Cuckoo filters can forget, so taking documents out of the index
brings their lines back elsewhere.

Every change adds a numbered version: the rows that came or went, the counts of
lines held by several documents, and the filters.  A version counts once its
filters are written, so an interrupted change is done again from the last one.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.functions.joins import join_counted
from sitelens.session import materialize, table_written

#: Seats of a filter, and how many lines of its shard it is meant for.
BUCKETS, SEATS = 1 << 15, 4
ROOM = 100_000
SPACE = b" \t\n\v\f\r"
#: The place in the order of documents that have no id: after all others.
NO_ID = np.iinfo(np.int64).max


class CuckooFilter:
    """A set of 64-bit hashes that may know a few more than were added.

    Each hash leaves a 16-bit mark in one of two buckets.  Hashes must be added
    once each, and only those that were added may be removed.
    """

    def __init__(self, seats: bytes | None = None):
        self.seats = np.frombuffer(seats, np.uint16).reshape(BUCKETS, SEATS).copy() if seats else np.zeros((BUCKETS, SEATS), np.uint16)

    @staticmethod
    def _marks(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        marks = np.maximum(hashes >> np.uint64(48), np.uint64(1)).astype(np.uint16)
        return marks, (hashes & np.uint64(BUCKETS - 1)).astype(np.int64)

    @staticmethod
    def _other(marks: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        return bucket ^ ((marks.astype(np.int64) * 0x5BD1E995 >> 9) & (BUCKETS - 1))

    def knows(self, hashes: np.ndarray) -> np.ndarray:
        marks, bucket = self._marks(hashes)
        return ((self.seats[bucket] == marks[:, None]) | (self.seats[self._other(marks, bucket)] == marks[:, None])).any(axis=1)

    def add(self, hashes: np.ndarray) -> None:
        """Seat all marks, a round at a time.

        In each bucket as many newcomers sit down as there are free seats.  One of
        the others takes a seat, and its mark's owner leaves with the rest for
        their other buckets.
        """
        marks, bucket = self._marks(hashes)
        for turn in range(200):
            if not len(marks):
                return
            order = np.argsort(bucket, kind="stable")
            marks, bucket = marks[order], bucket[order]
            rank = np.arange(len(bucket)) - np.searchsorted(bucket, bucket)
            free = self.seats[bucket] == 0
            chosen = free & (np.cumsum(free, axis=1) == rank[:, None] + 1)
            seated = chosen.any(axis=1)
            self.seats[bucket[seated], chosen[seated].argmax(axis=1)] = marks[seated]
            marks, bucket = marks[~seated], bucket[~seated]
            first = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(bucket) else bucket
            seat = (bucket[first], turn % SEATS)
            marks[first], self.seats[seat] = self.seats[seat], marks[first]
            bucket = self._other(marks, bucket)
        raise ValueError("the filter is full")

    def remove(self, hashes: np.ndarray) -> None:
        marks, bucket = self._marks(hashes)
        for mark, *places in zip(marks.tolist(), bucket.tolist(), self._other(marks, bucket).tolist(), strict=True):
            for place in places:
                seat = np.flatnonzero(self.seats[place] == mark)
                if len(seat):
                    self.seats[place, seat[0]] = 0
                    break


def line_key(line: bytes, least: int) -> bytes | None:
    """Digest of a line without outer white space, A-Z as a-z; None if it has
    fewer than ``least`` code points."""
    key = line.strip(SPACE).lower()
    if len(key) < least or (len(key) < 4 * least and len(key.decode("utf-8", "replace")) < least):
        return None
    return blake2b(key, digest_size=16).digest()


def _hashes(keys: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(keys.to_pylist()), np.uint64)[::2]


class LineIndex:
    """Which documents hold which lines, kept in ``folder`` between runs.

    Lines of fewer than ``least`` code points are left alone.  Documents are told
    apart by their ids; those without one count as a single document after all
    others.
    """

    def __init__(self, spark: SparkSession, folder: str, least: int = 10):
        self.spark, self.folder, self.least = spark, folder.rstrip("/"), least
        self.version = 0
        while table_written(spark, self._path("filters", self.version + 1)):
            self.version += 1

    def _path(self, table: str, version: int) -> str:
        return f"{self.folder}/{table}/{version}"

    def _read(self, table: str, version: int, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(table, version)) if version else self.spark.createDataFrame([], schema)

    def lines(self, docs: DataFrame, *columns: str) -> DataFrame:
        """The distinct line keys of each row of ``docs`` (id, text, ..), with ``columns``."""
        least = self.least

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                row, keys = [], []
                for i, text in enumerate(batch.column(batch.num_columns - 1)):
                    found = {line_key(line, least) for line in (text.as_py() or "").encode().split(b"\n")} - {None}
                    row += [i] * len(found)
                    keys += found
                at = pa.array(row, pa.int64())
                yield pa.record_batch([*(c.take(at) for c in batch.columns[:-1]), pa.array(keys, pa.binary())], names=[*columns, "key"])

        chosen = docs.select(*columns, "text")
        kinds = ", ".join(f"{c} {chosen.schema[c].dataType.simpleString()}" for c in columns)
        return chosen.mapInArrow(run, f"{kinds}, key binary")

    def _held(self) -> DataFrame:
        paths = [self._path("changes", v) for v in range(1, self.version + 1)]
        schema = "id long, key binary, change int"
        every = self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)
        return every.groupBy("id", "key").agg(F.sum("change").alias("held")).filter("held > 0")

    def references(self) -> DataFrame:
        """``id`` and ``key`` of every line that a document in the index holds."""
        return self._held().select("id", "key")

    def shared(self) -> DataFrame:
        """``key``, number of documents (``held``) and smallest id (``first``) of
        the lines that several documents hold."""
        return self._read("shared", self.version, "key binary, first long, held long")

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> None:
        """Take documents in; those that the index has already change nothing."""
        rows = docs.select(_order(id_col).alias("id"), F.col(text_col).alias("text"))
        new = self.lines(rows, "id")
        if self.version:
            new = new.join(self.references(), ["id", "key"], "left_anti")
        self._change(new.withColumn("change", F.lit(1)))

    def remove(self, ids: DataFrame, id_col: str = "doc_id") -> None:
        """Take documents out; ids that the index does not have change nothing."""
        gone = ids.select(_order(id_col).alias("id")).distinct()
        held = self._held().join(gone, "id", "left_semi")
        self._change(held.select("id", "key", (-F.col("held")).cast("int").alias("change")))

    def _change(self, changes: DataFrame) -> None:
        before, old, number = self.shared().select("key"), self.version, self.version + 1
        materialize(changes, self._path("changes", number))
        self.version = number
        held = self.references().groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("held")).filter("held > 1")
        after = materialize(held, self._path("shared", number)).select("key")
        filters = self._filters(old)
        shards, wanted = filters.count(), after.count()
        if wanted > shards * ROOM or not shards:
            # Too many lines for these filters: deal all into at least twice as many as needed.
            shards = 2 * wanted // ROOM + 1
            filters, before = self.spark.range(shards).select(F.col("id").cast("int").alias("shard"), F.lit(None).cast("binary").alias("seats")), before.limit(0)
        come, go = after.join(before, "key", "left_anti"), before.join(after, "key", "left_anti")
        moved = come.withColumn("come", F.lit(True)).union(go.withColumn("come", F.lit(False))).withColumn("shard", _shard(shards))

        def update(own: pa.Table, rows: pa.Table) -> pa.Table:
            seats = CuckooFilter(own.column("seats")[0].as_py())
            for come in (False, True):
                keys = rows.filter(pc.equal(rows.column("come"), come)).column("key")
                (seats.add if come else seats.remove)(_hashes(keys))
            return pa.table({"shard": own.column("shard"), "seats": pa.array([seats.seats.tobytes()], pa.binary())})

        updated = filters.groupBy("shard").cogroup(moved.groupBy("shard")).applyInArrow(update, "shard int, seats binary")
        materialize(updated, self._path("filters", number))

    def _filters(self, version: int) -> DataFrame:
        return self._read("filters", version, "shard int, seats binary")

    def _possible(self, lines: DataFrame) -> DataFrame:
        """The rows of ``lines`` whose key the filter of its shard knows.

        In each partition a shard's filter comes before its lines, which stream
        past it.
        """
        filters = self._filters(self.version)
        shards = filters.count()
        columns = lines.columns
        rows = lines.withColumn("shard", _shard(shards)).unionByName(filters, allowMissingColumns=True)
        ordered = rows.repartition("shard").sortWithinPartitions("shard", F.col("seats").isNull())

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seats = None
            for batch in batches:
                cuts = {0, *np.flatnonzero(batch.column("seats").is_valid()).tolist(), batch.num_rows}
                for begin, end in pairwise(sorted(cuts)):
                    part = batch.slice(begin, end - begin)
                    if part.column("seats")[0].is_valid:
                        seats = CuckooFilter(part.column("seats")[0].as_py())
                        part = part.slice(1)
                    if part.num_rows:
                        yield part.select(columns).filter(pa.array(seats.knows(_hashes(part.column("key")))))

        return ordered.mapInArrow(run, lines.schema)

    def clean(self, docs: DataFrame, work: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Drop the lines that a document in the index with a smaller id holds.

        Returns one row per row of ``docs``: ``id_col``, ``n_lines``, ``n_dropped``
        and ``kept``, the other lines joined again.  A null text is one empty line.
        Intermediate rows go to the folder ``work``.
        """
        least = self.least
        rows = docs.select(F.col(id_col).alias("given"), _order(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("place", F.xxhash64("id", "text"))
        lines = materialize(self.lines(rows, "id", "place"), f"{work}/lines")
        found = join_counted(lines, self.shared(), "key", narrow=self._possible).filter("id > first")
        dropped = found.groupBy("id", "place").agg(F.collect_set("key").alias("keys"))

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                out = []
                for text, keys in zip(batch.column(1), batch.column(2), strict=True):
                    every = text.as_py().encode().split(b"\n")
                    gone = set(keys.as_py() or ())
                    kept = [line for line in every if line_key(line, least) not in gone] if gone else every
                    # Where no line stays, the text is empty.
                    out.append((len(every), len(every) - len(kept), b"\n".join(kept).decode()))
                n_lines, n_dropped, kept = zip(*out, strict=True) if out else ((), (), ())
                yield pa.record_batch(
                    [batch.column(0), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()), pa.array(kept, pa.string())],
                    names=["given", "n_lines", "n_dropped", "kept"],
                )

        kind = rows.schema["given"].dataType.simpleString()
        joined = rows.join(dropped, ["id", "place"], "left").select("given", "text", "keys")
        return joined.mapInArrow(cut, f"given {kind}, n_lines long, n_dropped long, kept string").withColumnRenamed("given", id_col)


def _order(id_col: str):
    return F.coalesce(F.col(id_col).cast("long"), F.lit(int(NO_ID)))


def _shard(shards: int):
    return F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int")
