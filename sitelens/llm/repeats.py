"""Removal of passages that an earlier document already has.

A byte goes if a string of ``length`` bytes covers it that also starts in a
document with a smaller id.  Such strings are found by sorting suffixes, but not
all of them: in every string of that length one short substring, the anchor, is
chosen by its hash alone, so equal strings have the same anchor at the same
place and only suffixes at anchors need sorting.

1. Documents are dealt into blocks.  Each block reports the hashes of its
   anchors, and learns which of them other documents have too.
2. Each block sorts the suffixes at those anchors, keeps of equal ones those in
   the earliest document, and sends the run front-coded: only what differs from the suffix before.
3. Runs are merged by loser trees that know how long a prefix each contender
   shares with the last suffix put out, so known prefixes are never compared
   again.  In merged order, equal strings stand together, and the smallest id
   among them decides.
4. Each block gets the spans to remove and cuts them out.

All steps read the documents from one shuffle by block.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20
#: Windows whose work arrays are held at a time.
STEP = 1 << 18
#: Anchor length; two of them fit into a string with room to choose.
ANCHOR = 24
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
_HIGH, _LOW = np.uint64(0xFFFFFFFF00000000), np.uint64(0xFFFFFFFF)
NO_ID = np.iinfo(np.int64).max


def find_anchors(data: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchors of all windows of ``length`` bytes inside texts.

    ``at`` holds the offsets of the texts in ``data``.  Returns position and hash
    of each anchor, and the first and last window that chose it.
    """
    reach = length - ANCHOR
    found = []
    whole = np.ones(len(data), bool)
    for begin, end in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
        whole[max(begin, end - length + 1) : end] = False
    for begin in range(0, len(data) - length + 1, STEP):
        part = np.ascontiguousarray(data[begin : begin + STEP + length - 1])
        eight = np.ndarray(len(part) - 7, "<u8", part, strides=(1,))
        count = len(part) - ANCHOR + 1
        hashed = eight[:count] * _ODD[0] + eight[8 : count + 8] * _ODD[1]
        hashed = (hashed ^ (hashed >> np.uint64(32))) * _ODD[2] + eight[16 : count + 16] * _ODD[0]
        hashed = (hashed ^ (hashed >> np.uint64(29))) * _ODD[1]
        least = (hashed & _HIGH) | np.arange(count, dtype=np.uint64)
        width = 1
        while 2 * width <= reach + 1:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width <= reach:
            more = reach + 1 - width
            least = np.minimum(least[:-more], least[more:])
        window = np.flatnonzero(whole[begin : begin + len(least)])
        if len(window):
            anchor = (least[window] & _LOW).astype(np.int64)
            first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
            last = np.append(first[1:], len(anchor)) - 1
            # Chosen hashes are small ones; multiplied, they spread over all shares.
            found.append((anchor[first] + begin, hashed[anchor[first]] * _ODD[2], window[first] + begin, window[last] + begin))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    anchor, hashed, low, high = map(np.concatenate, zip(*found, strict=True))
    first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    return anchor[first], hashed[first], low[first], high[np.append(first[1:], len(anchor)) - 1]


class Block:
    """Documents of one block in order of their ids, as one array of bytes."""

    def __init__(self, rows: pa.Table):
        ids = [NO_ID if i is None else i for i in rows.column("id").to_pylist()]
        texts = [t or b"" for t in rows.column("text").to_pylist()]
        self.order = sorted(range(len(ids)), key=lambda k: (ids[k], texts[k]))
        self.ids = np.array([ids[k] for k in self.order], np.int64)
        self.at = np.cumsum([0, *(len(texts[k]) for k in self.order)])
        self.data = np.frombuffer(b"".join(texts[k] for k in self.order), np.uint8)

    def owner(self, position: np.ndarray) -> np.ndarray:
        return self.ids[np.searchsorted(self.at, position, "right") - 1]


def squeeze(values: np.ndarray) -> bytes:
    """Compress integers byte plane by byte plane."""
    planes = np.ascontiguousarray(np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unsqueeze(packed: bytes, count: int, kind) -> np.ndarray:
    size = np.dtype(kind).itemsize
    raw = pa.decompress(packed, decompressed_size=count * size, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(size, count).T).view(kind).ravel()


def share_of(hashed: np.ndarray, parts: int) -> np.ndarray:
    """Which of ``parts`` equal ranges of hashes each belongs to."""
    return ((hashed >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def distinct_anchors(hashed: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes, the lowest bit telling whether several documents
    of the block have the anchor; and which of them each anchor is."""
    even = hashed & ~np.uint64(1)
    order = np.argsort(even, kind="stable")
    ranked, owners = even[order], owner[order]
    first = np.append(True, ranked[1:] != ranked[:-1])
    begin = np.flatnonzero(first)
    several = np.minimum.reduceat(owners, begin) != np.maximum.reduceat(owners, begin)
    which = np.empty(len(even), np.int64)
    which[order] = np.cumsum(first) - 1
    return ranked[begin] | several.astype(np.uint64), which


def by_share(shares: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Each share in ascending ``shares`` with where it begins and ends."""
    begin = np.flatnonzero(np.append(True, shares[1:] != shares[:-1])) if len(shares) else np.zeros(0, np.int64)
    for a, b in zip(begin, np.append(begin, len(shares))[1:], strict=True):
        yield int(shares[a]), int(a), int(b)


def front_code(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of sorted rows of bytes: the length of the prefix shared with the row
    before, and all remaining bytes."""
    shared = np.zeros(len(suffixes), np.uint8)
    differ = suffixes[1:] != suffixes[:-1]
    shared[1:] = np.where(differ.any(axis=1), differ.argmax(axis=1), suffixes.shape[1])
    return shared, suffixes[np.arange(suffixes.shape[1]) >= shared[:, None]]


def front_decode(shared: bytes, rest: bytes, width: int) -> Iterator[tuple[bytes, int]]:
    """The strings of a front-coded run one after another, each with the length
    of the prefix shared with the one before."""
    at, last = 0, b""
    for prefix in shared:
        last = last[:prefix] + rest[at : at + width - prefix]
        at += width - prefix
        yield last, prefix


def merge_runs(runs: list[Iterator[tuple[bytes, int]]]) -> Iterator[tuple[int, bytes, int]]:
    """Merge sorted runs of equally long strings by a loser tree.

    Each string comes with the length of the prefix that it shares with the one
    before in its run.  Of two contenders, the one that shares more with the last
    string put out is smaller; only if both share the same length are they
    compared, from there on.  Yields the run of every string in merged order, the
    string, and the prefix length that it shares with the one before.  Only one
    string of each run is held at a time.
    """
    leaves = 1 << max(1, (len(runs) - 1).bit_length())
    sources = [*runs, *(iter(()) for _ in range(leaves - len(runs)))]
    head: list[bytes | None] = [next(s, (None, 0))[0] for s in sources]
    common = [0] * leaves
    loser = [0] * leaves

    def beats(x: int, y: int) -> bool:
        """Whether x goes first; the loser's common prefix becomes that with x or y."""
        a, b = head[x], head[y]
        if a is None or b is None:
            return b is None
        if common[x] != common[y]:
            return common[x] > common[y]
        at, size = common[x], len(a)
        if a[at:] == b[at:]:
            common[y] = size
            return True
        while a[at] == b[at]:
            at += 1
        first = a[at] < b[at]
        common[y if first else x] = at
        return first

    winners = list(range(leaves))
    for node in range(leaves - 1, 0, -1):
        if node >= leaves // 2:
            x, y = (node - leaves // 2) * 2, (node - leaves // 2) * 2 + 1
        else:
            x, y = winners[2 * node], winners[2 * node + 1]
        first = beats(x, y)
        winners[node], loser[node] = (x, y) if first else (y, x)
    best = winners[1]
    while head[best] is not None:
        yield best, head[best], common[best]
        head[best], common[best] = next(sources[best], (None, 0))
        node = (best + leaves) >> 1
        while node:
            other = loser[node]
            a = head[best]
            if head[other] is not None and (a is None or common[other] > common[best] or (common[other] == common[best] and not beats(best, other))):
                loser[node], best = best, other
            node >>= 1


def earlier_windows(suffixes: np.ndarray, shared: np.ndarray, ids: np.ndarray, length: int) -> np.ndarray:
    """For merged suffixes: which of the windows around each anchor also stand in
    a document with a smaller id.

    A row holds the bytes from the anchor on, those before it in reverse, and the
    least and greatest distance of a window's start from the anchor, plus one.
    Returns a column per distance.
    """
    reach = length - ANCHOR
    n = len(suffixes)
    before = np.ascontiguousarray(suffixes[:, length:])
    order = np.argsort(before.view(f"S{before.shape[1]}").ravel(), kind="stable")
    ranked = before[order]
    differ = ranked[1:] != ranked[:-1]
    alike = np.where(differ.any(axis=1), differ.argmax(axis=1), before.shape[1])
    nearest, farthest = suffixes[:, -2].astype(np.int64) - 1, suffixes[:, -1].astype(np.int64) - 1
    found = np.zeros((n, reach + 1), bool)
    left = np.zeros(n, np.int64)
    for distance in range(reach + 1):
        rows = np.flatnonzero((nearest <= distance) & (distance <= farthest))
        if len(rows) < 2:
            continue
        right = np.cumsum(np.append(0, shared[1:] < length - distance))
        left[order] = np.cumsum(np.append(0, alike < distance))
        same = right[rows] * n + left[rows]
        rank = np.argsort(same, kind="stable")
        ranked = same[rank]
        first = np.append(True, ranked[1:] != ranked[:-1])
        least = np.minimum.reduceat(ids[rows][rank], np.flatnonzero(first))[np.cumsum(first) - 1]
        found[rows[rank], distance] = least < ids[rows][rank]
    return found


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50, carry: tuple[str, ...] = ()) -> DataFrame:
    """Cut repeated passages out of whole texts.

    Returns ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed
    bytes), ``kept``, the remaining bytes, which may break a character, and the
    columns named in ``carry``.
    Strings never reach across documents and are judged on the input.  Documents
    with equal ids don't count as earlier than each other; those with a null id
    count as later than all others.  Null texts are empty.  ``length`` is from 32
    to 138.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"), *[F.col(c).alias(f"carried_{c}") for c in carry])
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(size // BLOCK_BYTES) + 1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    reach = length - ANCHOR
    columns = length + reach + 2
    blocks = texts.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")).repartition(parts, "block")

    def report(rows: pa.Table) -> pa.Table:
        block = Block(rows)
        anchor, hashed, _, _ = find_anchors(block.data, block.at, length)
        out = []
        if len(anchor):
            known, _ = distinct_anchors(hashed, block.owner(anchor))
            number = rows.column("block")[0].as_py()
            out = [(s, number, b - a, squeeze(np.diff(known[a:b], prepend=np.uint64(0)))) for s, a, b in by_share(share_of(known, parts))]
        return pa.Table.from_pylist([dict(zip(("share", "block", "size", "data"), r, strict=True)) for r in out], schema=run_schema)

    def answer(rows: pa.Table) -> pa.Table:
        reports = rows.to_pylist()
        hashed = [np.cumsum(unsqueeze(r["data"], r["size"], np.uint64), dtype=np.uint64) for r in reports]
        every = np.concatenate(hashed)
        ranked = np.sort(every >> np.uint64(1))
        repeated = np.unique(np.concatenate([ranked[1:][ranked[1:] == ranked[:-1]], every[every & np.uint64(1) == 1] >> np.uint64(1)]))
        for r, own in zip(reports, hashed, strict=True):
            own = own >> np.uint64(1)
            place = np.minimum(np.searchsorted(repeated, own), max(0, len(repeated) - 1))
            r["data"] = np.packbits(repeated[place] == own if len(repeated) else np.zeros(len(own), bool)).tobytes()
        return pa.Table.from_pylist(reports, schema=run_schema)

    def send(rows: pa.Table, answers: pa.Table) -> pa.Table:
        if not rows.num_rows or not answers.num_rows:
            return run_schema.empty_table()
        block = Block(rows)
        number = rows.column("block")[0].as_py()
        anchor, hashed, low, high = find_anchors(block.data, block.at, length)
        _, which = distinct_anchors(hashed, block.owner(anchor))
        told = sorted(answers.to_pylist(), key=lambda r: r["share"])
        repeated = np.concatenate([np.unpackbits(np.frombuffer(r["data"], np.uint8), count=r["size"]) for r in told]).astype(bool)
        kept = np.flatnonzero(repeated[which])
        if not len(kept):
            return run_schema.empty_table()
        anchor, hashed, low, high = anchor[kept], hashed[kept], low[kept], high[kept]
        padded = np.concatenate([np.zeros(reach, np.uint8), block.data, np.zeros(length, np.uint8)])
        suffixes = np.zeros((len(anchor), columns), np.uint8)
        for k in range(length):
            suffixes[:, k] = np.where(k < length - (anchor - high), padded[anchor + reach + k], 0)
        for k in range(reach):
            suffixes[:, length + k] = np.where(k < anchor - low, padded[anchor + reach - 1 - k], 0)
        suffixes[:, -2], suffixes[:, -1] = anchor - high + 1, anchor - low + 1
        share = share_of(hashed, parts)
        order = np.argsort(suffixes.view(f"S{columns}").ravel(), kind="stable")
        order = order[np.argsort(share[order], kind="stable")]
        suffixes, share, anchor, low, high = suffixes[order], share[order], anchor[order], low[order], high[order]
        owner = block.owner(anchor)
        first = np.append(True, (suffixes[1:] != suffixes[:-1]).any(axis=1))
        begin = np.flatnonzero(first)
        least = np.minimum.reduceat(owner, begin)[np.cumsum(first) - 1]
        later = owner > least
        spans = np.stack([low[later], high[later] + length], axis=1)
        spans = spans[np.argsort(spans[:, 0], kind="stable")]
        out = [{"share": number, "block": number, "size": -len(spans), "data": squeeze(spans.ravel())}] if len(spans) else []
        leaders = np.flatnonzero(~later)
        for s, a, b in by_share(share[leaders]):
            own = leaders[a:b]
            shared, rest = front_code(suffixes[own])
            data = [shared.tobytes(), pa.compress(rest.tobytes(), codec="zstd", asbytes=True), squeeze(owner[own]), squeeze(anchor[own].astype(np.uint32))]
            lengths = np.array([len(rest), *map(len, data)], np.int64).tobytes()
            out.append({"share": s, "block": number, "size": len(own), "data": lengths + b"".join(data)})
        return pa.Table.from_pylist(out, schema=run_schema)

    def merge(rows: pa.Table) -> pa.Table:
        reports = rows.to_pylist()
        out = [{"block": r["block"], "size": -r["size"], "spans": r["data"]} for r in reports if r["size"] < 0]
        sent = [r for r in reports if r["size"] > 0]
        runs, ids, anchors, numbers = [], [], [], []
        for r in sent:
            data, count = r["data"], r["size"]
            size, *lengths = np.frombuffer(data[:40], np.int64).tolist()
            ends = np.cumsum([40, *lengths]).tolist()
            shared, rest, owner, anchor = (data[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True))
            runs.append(front_decode(shared, pa.decompress(rest, decompressed_size=size, codec="zstd", asbytes=True), columns))
            ids.append(unsqueeze(owner, count, np.int64))
            anchors.append(unsqueeze(anchor, count, np.uint32))
            numbers.append(np.full(count, r["block"], np.int32))
        if runs:
            # Only strings that share an anchor with a neighbour are held.
            order, common, met, strings, last = array("i"), bytearray(), bytearray(), bytearray(), b""
            for run, string, prefix in merge_runs(runs):
                if prefix >= ANCHOR:
                    if not met[-1]:
                        met[-1] = 1
                        strings += last
                    strings += string
                order.append(run)
                common.append(prefix)
                met.append(prefix >= ANCHOR)
                last = string
            rows_met = np.flatnonzero(np.frombuffer(met, np.uint8))
            if len(rows_met):
                merged = np.empty(len(order), np.int64)
                merged[np.argsort(np.frombuffer(order, np.int32), kind="stable")] = np.arange(len(order))
                ids, anchors, numbers = (np.concatenate(x)[merged[rows_met]] for x in (ids, anchors, numbers))
                found = earlier_windows(np.frombuffer(strings, np.uint8).reshape(-1, columns), np.frombuffer(common, np.uint8)[rows_met], ids, length)
                edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
                row, near = np.nonzero(edge == 1)
                _, far = np.nonzero(edge == -1)
                at, block = anchors[row].astype(np.int64), numbers[row]
                spans = np.stack([at - far + 1, at - near + length], axis=1)
                order = np.argsort(block, kind="stable")
                for number, a, b in by_share(block[order]):
                    out.append({"block": number, "size": b - a, "spans": squeeze(spans[order[a:b]].ravel())})
        return pa.Table.from_pylist(out, schema=span_schema)

    def cut(rows: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(rows)
        change = np.zeros(len(block.data) + 1, np.int32)
        for r in answers.to_pylist():
            spans = unsqueeze(r["spans"], 2 * r["size"], np.int64).reshape(-1, 2)
            np.add.at(change, spans[:, 0], 1)
            np.add.at(change, spans[:, 1], -1)
        gone = np.cumsum(change[:-1], dtype=np.int32) > 0
        out = []
        for i, a, b in zip(block.ids.tolist(), block.at[:-1].tolist(), block.at[1:].tolist(), strict=True):
            own = gone[a:b]
            removed = int(np.count_nonzero(own))
            runs = int(np.count_nonzero(own[1:] & ~own[:-1]) + own[0]) if removed else 0
            kept = block.data[a:b][~own] if removed else block.data[a:b]
            out.append((None if i == NO_ID else i, b - a, removed, runs, kept.tobytes()))
        columns = list(zip(*out, strict=True)) or [()] * len(kept_schema)
        result = pa.table([pa.array(c, f.type) for c, f in zip(columns, kept_schema, strict=True)], schema=kept_schema)
        for name in carry:
            result = result.append_column(f"carried_{name}", rows.column(f"carried_{name}").take(pa.array(block.order, pa.int64())))
        return result

    run_schema = pa.schema([("share", pa.int64()), ("block", pa.int32()), ("size", pa.int64()), ("data", pa.binary())])
    span_schema = pa.schema([("block", pa.int32()), ("size", pa.int64()), ("spans", pa.binary())])
    kept_schema = pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])
    runs = "share long, block int, size long, data binary"
    answers = blocks.groupBy("block").applyInArrow(report, runs).groupBy("share").applyInArrow(answer, runs)
    sent = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(send, runs)
    spans = sent.groupBy("share").applyInArrow(merge, "block int, size long, spans binary")
    carried = "".join(f", `{f.name}` {f.dataType.simpleString()}" for f in texts.schema[2:])
    kept = blocks.groupBy("block").cogroup(spans.groupBy("block")).applyInArrow(
        cut, f"id long, n_bytes long, n_removed long, n_spans long, kept binary{carried}"
    )
    return kept.withColumnsRenamed({"id": id_col} | {f"carried_{c}": c for c in carry})

