"""Best-fit packing of token sequences in a hierarchy of rounds.

Documents are cut into pieces no longer than a sequence.  Every partition packs
its pieces best-fit, longest first.  Sequences that are nearly full are done; the
others go on as items of the next round, in which fewer and fewer partitions
merge them by best fit again.  A round hands on far fewer items than it got, and
the number of partitions follows the number of items, so no task ever gathers
more than a bounded share.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.llm.bpe import PIECES, TextEncoder, Vocabulary
from sitelens.session import materialize, run_dir

SEQUENCE = 2048
#: Sequences with at most this many free places are not offered again.
SLACK = 8
ROUNDS = 4
#: Items that one task packs in the rounds after the first.
ITEMS_PER_TASK = 200_000


def best_fit(lengths: np.ndarray, room: int = SEQUENCE) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset for every item: the longest first, each into the fullest
    bin that still has room for it."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    waiting: dict[int, list[int]] = {}
    sizes: list[int] = []
    count = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[item])
        at = bisect_left(sizes, need)
        if at < len(sizes):
            free = sizes[at]
            chosen = waiting[free].pop()
            if not waiting[free]:
                del sizes[at], waiting[free]
        else:
            free, chosen, count = room, count, count + 1
        bins[item], offsets[item] = chosen, room - free
        left = free - need
        if left:
            if left not in waiting:
                waiting[left] = []
                insort(sizes, left)
            waiting[left].append(chosen)
    return bins, offsets


def token_pieces(docs: DataFrame, spec: str, id_col: str = "doc_id", text_col: str = "text", room: int = SEQUENCE) -> DataFrame:
    """Every document as pieces of at most ``room`` tokens.

    Texts are encoded by the vocabulary in ``spec`` and end with token 0; a null
    or empty text is that token alone.  Only the first piece of a document may be
    shorter than ``room``.  Returns ``id_col``, ``piece``, ``start``, ``length``
    and ``ids_crc32``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(shared.value)
        coder = tiktoken.Encoding("documents", pat_str=PIECES.pattern.replace(r"\p{White_Space}", r"\s").replace(r"\P{White_Space}", r"\S"), mergeable_ranks=vocabulary.ids, special_tokens={})
        encoder = TextEncoder(vocabulary.special, lambda word: np.array(coder.encode_ordinary(word), "<u4").tobytes())
        for batch in batches:
            out = []
            for row, text in enumerate(batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + b"\0\0\0\0"
                total = len(ids) // 4
                start, end = 0, total % room or room
                piece = 0
                while start < total:
                    out.append((row, piece, start, end - start, crc32(ids[4 * start : 4 * end])))
                    piece, start, end = piece + 1, end, end + room
            columns = np.array(out, np.int64).reshape(-1, 5).T
            yield pa.record_batch(
                [batch.column(0).take(pa.array(columns[0])), pa.array(columns[1].astype(np.int32)), *map(pa.array, columns[2:])],
                names=["id", "piece", "start", "length", "ids_crc32"],
            )

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, piece int, start long, length long, ids_crc32 long").withColumnRenamed("id", id_col)


def pack(pieces: DataFrame, room: int = SEQUENCE, length_col: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``room`` tokens.

    Offsets in a sequence leave no gap from 0 on.  Every row is packed as an item
    of its own, repeated ones too.
    """
    spark = pieces.sparkSession
    folder = run_dir(spark, "packing")

    def round_of(level: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            from pyspark import TaskContext

            base = (level << 56) + (TaskContext.get().partitionId() << 32)
            batches = (b for b in batches if b.num_rows)
            groups = ([b] for b in batches) if level == 0 else filter(None, [list(batches)])
            for group in groups:
                table = pa.Table.from_batches(group)
                lengths = table.column("length").to_numpy()
                bins, offsets = best_fit(lengths, room)
                filled = np.bincount(bins, lengths).astype(np.int64)
                yield from table.append_column("bin", pa.array(bins + base)).append_column("offset", pa.array(offsets)).append_column(
                    "filled", pa.array(filled[bins])
                ).to_batches()
                base += int(bins.max()) + 1

        return run

    first = pieces.withColumn("length", F.col(length_col).cast("long"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in first.schema) + ", bin long, offset long, filled long"
    placed = materialize(first.mapInArrow(round_of(0), schema), f"{folder}/pieces")
    links = []
    items = placed.select("bin", "filled").distinct().filter(F.col("filled") < room - SLACK)
    for level in range(1, ROUNDS + 1):
        count = items.count()
        if count < 2:
            break
        tasks = -(-count // ITEMS_PER_TASK)
        spread = items.select(F.col("bin").alias("item"), F.col("filled").alias("length")).repartition(tasks, F.xxhash64("item", F.lit(level)))
        moved = materialize(spread.mapInArrow(round_of(level), "item long, length long, bin long, offset long, filled long"), f"{folder}/round-{level}")
        links.append(moved.select("item", F.col("bin").alias("into"), F.col("offset").alias("shift")))
        if tasks == 1:
            break
        items = moved.select("bin", "filled").distinct().filter(F.col("filled") < room - SLACK)
    for moved in links:
        placed = placed.join(moved, placed["bin"] == moved["item"], "left").select(
            *[placed[c] for c in pieces.columns],
            F.coalesce("into", "bin").alias("bin"),
            (placed["offset"] + F.coalesce("shift", F.lit(0))).alias("offset"),
        )
    return placed.select(*pieces.columns, F.col("bin").alias("sequence_id"), "offset")
