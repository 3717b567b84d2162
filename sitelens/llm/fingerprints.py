"""Document fingerprints by locally consistent parsing.

A text is cut into short phrases at places that depend only on a few symbols
around them: deterministic coin tossing gives each symbol a small label from how
it differs from the one before, and phrases start where the labels have a local
minimum.  The phrases are named by hashes and parsed again in the same way, so
equal substrings get the same phrases inside, wherever they stand.  The
fingerprint keeps, for each of several orderings, low bits of the smallest name,
so the share of equal parts in two fingerprints estimates how many phrases the
texts have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Orderings, each worth 16 bits of the fingerprint, and levels of parsing.
PARTS = 64
LEVELS = 2
#: Texts of one range of ids, in which each finds the next one.
RANGE_BYTES = 32 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_draw = np.random.default_rng(20).integers(0, 2**32, (2, PARTS), np.uint64)
_ORDERINGS = (_draw[0] | np.uint64(1)).astype(np.uint32), _draw[1].astype(np.uint32)


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of an odd base modulo 2**64, at least ``n`` of them, and
    those of its inverse."""
    n = 1 << max(12, n.bit_length())
    if n in _POWERS:
        return _POWERS[n]
    inverse = np.uint64(pow(int(BASE), -1, 2**64))
    up, down = np.full(n, BASE), np.full(n, inverse)
    up[0] = down[0] = 1
    _POWERS.clear()
    _POWERS[n] = np.multiply.accumulate(up), np.multiply.accumulate(down)
    return _POWERS[n]


def names(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hashes of the runs of ``symbols`` that begin at ``starts``; a run ends
    where the next begins."""
    up, down = powers(len(symbols))
    ends = np.append(starts[1:], len(symbols))
    total = np.add.reduceat((symbols.astype(np.uint64) + np.uint64(1)) * up[: len(symbols)], starts)
    value = (total * down[starts] + (ends - starts).astype(np.uint64)) * _MIX
    return value ^ (value >> np.uint64(32))


def toss(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Label symbols by the lowest bit in which each differs from the one before,
    and its value there.  The first symbol of a text has a label of its own, and
    so has a symbol that equals the one before."""
    differ = symbols.copy()
    differ[1:] ^= symbols[:-1]
    lowest = np.bitwise_count((differ & -differ) - symbols.dtype.type(1)).astype(symbols.dtype)
    bits = symbols.dtype.itemsize * 8
    label = (2 * np.minimum(lowest, bits - 1) + ((symbols >> np.minimum(lowest, bits - 1)) & symbols.dtype.type(1))).astype(np.uint8)
    label[differ == 0] = 2 * bits
    label[first] = 2 * bits + 1
    return label


def parse(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where phrases start, given where texts do."""
    label = symbols
    for _ in range(3):
        label = toss(label, first)
    before, after = np.empty_like(label), np.empty_like(label)
    before[0], before[1:] = 255, label[:-1]
    after[-1], after[:-1] = 255, label[1:]
    before[first] = 255
    after[first[1:] - 1] = 255
    start = (label < before) & (label < after)
    start[first] = True
    return np.flatnonzero(start)


def fingerprints(texts: list[bytes]) -> np.ndarray:
    """One row of ``PARTS`` 16-bit values per text; an empty text has zeros."""
    result = np.zeros((len(texts), PARTS), np.uint16)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    held = np.flatnonzero(lengths)
    if not len(held):
        return result
    symbols = np.frombuffer(b"".join(texts), np.uint8)
    first = np.cumsum(lengths[held]) - lengths[held]
    for _ in range(LEVELS):
        starts = parse(symbols, first)
        symbols = names(symbols, starts)
        first = np.searchsorted(starts, first)
    low = (symbols >> np.uint64(20)).astype(np.uint32)
    for part, (factor, shift) in enumerate(zip(*_ORDERINGS, strict=True)):
        least = np.minimum.reduceat(low * factor + shift, first)
        result[held, part] = (least ^ (least >> np.uint32(16))).astype(np.uint16)
    return result


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal parts.  Chance makes one part in 65,536 equal."""
    return (a == b).mean(axis=1)


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``fingerprint`` (hexadecimal) of every whole text.

    Equal texts have equal fingerprints; null counts as empty; null and repeated
    ids keep their rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch.column(1).to_pylist()):
                begin, texts = part
                marks = fingerprints([(t or "").encode() for t in texts])
                yield pa.record_batch([batch.column(0).slice(begin, len(texts)), pa.array([m.tobytes().hex() for m in marks])], names=["id", "fingerprint"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, fingerprint string").withColumnRenamed("id", id_col)


def chunks(rows: list, size=len, most: int = 1 << 20) -> Iterator[tuple[int, list]]:
    """Lists of rows worth about ``most`` together, with where each begins."""
    begin, held = 0, 0
    for i, row in enumerate(rows):
        if held > most:
            yield begin, rows[begin:i]
            begin, held = i, 0
        held += size(row) if row is not None else 0
    if begin < len(rows):
        yield begin, rows[begin:]


def map_with_next(docs: DataFrame, run, schema: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Apply ``run`` to Arrow batches of ``id``, ``text`` and ``next_text``, the
    text of the next document in descending order of the id; after the last comes
    the first.

    Ids are split into ranges near quantiles, as many as keep a range to some
    megabytes, and the greatest document of each range also goes to the range after
    it, so that texts are shuffled once and no task holds more than its range.  Of
    repeated ids, the smaller text comes first; rows without an id have a null
    ``next_text``.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(size // RANGE_BYTES + 1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    wanted = [(i + 1) / count for i in range(count)]
    limits = np.array(sorted(set(rows.filter("id is not null").agg(F.percentile_approx("id", wanted, 10 * count)).first()[0] or [])), np.int64)

    @F.pandas_udf("int")
    def near(ids):
        # Quantiles are not exact for large ids; the last range takes all that is above.
        return ids.__class__(np.minimum(np.searchsorted(limits, ids.to_numpy()), len(limits) - 1).astype("int32"))

    greatest = rows.filter("id is not null").groupBy(near("id").alias("near")).agg(F.max("id")).toArrow() if len(limits) else ()
    tops = np.sort(np.array(greatest[1], np.int64)) if len(limits) else limits

    @F.pandas_udf("array<int>")
    def ranges(ids):
        found = np.searchsorted(tops, ids.to_numpy())
        return ids.__class__([[r, (r + 1) % len(tops)] if tops[r] == i else [r] for i, r in zip(ids, found, strict=True)])

    placed = rows.filter("id is not null").select("id", "text", F.posexplode(ranges("id")).alias("lent", "range"))
    ordered = placed.repartition(count, "range").sortWithinPartitions("range", "lent", F.desc("id"), "text")

    names = ["id", "text", "next_text"]

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, out, held = None, [], 0
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("id", "text", "lent", "range")), strict=True):
                row = tuple(x.as_py() for x in row)
                if waiting and waiting[3] == row[3] and not waiting[2]:
                    out.append((waiting[0], waiting[1], row[1]))
                    held += len(waiting[1]) + len(row[1])
                waiting = row
                if held > 4 << 20:
                    yield table(out)
                    out, held = [], 0
        yield table(out)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.string(), pa.string()))], names=names)

    alone = rows.filter("id is null").select("id", "text", F.lit(None).cast("string").alias("next_text"))
    return ordered.mapInArrow(lambda batches: run(pair(batches)), schema).union(alone.mapInArrow(run, schema))


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well fingerprints follow an edit that replaces half of each text.

    The last half of the code points (rounded down) gives way to as many from the
    start of the next document, in descending order of ids.  Returns ``id_col``,
    ``n_chars``, ``edited`` (the edited text), both fingerprints, and the likeness
    of the text to its edit and to the next document, from 0 to 1.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            rows = list(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True))
            for begin, part in chunks(rows, lambda r: len(r[0])):
                texts = [t for t, _ in part]
                edited = [t[: len(t) - len(t) // 2] + (n or "")[: len(t) // 2] for t, n in part]
                own, changed, following = (fingerprints([t.encode() for t in x]) for x in (texts, edited, [n or "" for _, n in part]))
                yield pa.record_batch(
                    [
                        ids.slice(begin, len(part)),
                        pa.array(map(len, texts), pa.int64()),
                        pa.array(edited, pa.string()),
                        pa.array([m.tobytes().hex() for m in own]),
                        pa.array([m.tobytes().hex() for m in changed]),
                        pa.array(likeness(own, changed)),
                        pa.array(likeness(own, following)),
                    ],
                    names=["id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
                )

    schema = "id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return map_with_next(docs, run, schema, id_col, text_col).withColumnRenamed("id", id_col)
