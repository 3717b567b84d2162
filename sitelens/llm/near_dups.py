"""Near-duplicate documents by b-bit MinHash.

Each text becomes its set of word shingles.  Texts with equal sets form a class
and only one of them goes on.  The minima of many orderings of a set are cut into
bands; classes that agree in a whole band are candidates.  Of the minima only two
bits each are kept, packed into a signature: the share of equal ones, corrected
for chance agreement, estimates the similarity and leaves out hopeless
candidates.  What remains is confirmed on the full sets, and confirmed links join
classes into components.

Candidates are found without listing pairs: every class meets the smallest member
of its largest band, and the smallest of all its bands.  Where bands still span
several components after that, likely links between these form clusters; a band
with very many members outside its largest component is one cluster as a whole.
Sets that are similar enough share one of their rarest shingles, which splits the
clusters further and leaves out texts that only have a common template.  In each
cluster the members outside its largest component meet all others, two blocks at a
time, and are compared on their full sets until no link between components is left.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.llm.components import connected_components
from sitelens.llm.frames import slices, text_buffer
from sitelens.llm.shingles import shingle_sets
from sitelens.session import materialize, run_dir

#: A link at similarity 0.8 is missed with a chance of (1 - 0.8**5)**40 = 1e-7.
BANDS, ROWS = 40, 5
BITS = 2
#: Standard errors that an estimate may lie below the threshold.
DOUBT = 5.0
#: Members of one band or cluster in a block; a task compares two blocks at a time.
BLOCK = 1024
#: Text bytes whose shingles are made at a time; the work arrays take about 40 times as much.
TEXT_BYTES = 1 << 19
#: Shingles are counted in so many slots (a power of two) to tell rare from frequent.
SLOTS = 1 << 18
_draw = np.random.default_rng(7).integers(0, 2**32, (2, BANDS * ROWS), np.uint64)
_FACTORS, _SHIFTS = (_draw[0] | np.uint64(1)).astype(np.uint32), _draw[1].astype(np.uint32)
_FOLD = np.random.default_rng(8).integers(0, 2**63, ROWS, np.uint64) | np.uint64(1)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each ordering."""
    low = (shingles ^ (shingles >> np.uint64(32))).astype(np.uint32)
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 256):
        np.minimum(least, (low[at : at + 256, None] * _FACTORS + _SHIFTS).min(axis=0), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key per band, different between bands."""
    keys = (least.reshape(BANDS, ROWS).astype(np.uint64) * _FOLD).sum(axis=1) + np.arange(BANDS, dtype=np.uint64)
    keys = (keys ^ (keys >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return (keys ^ (keys >> np.uint64(29))).view(np.int64)


def signature(least: np.ndarray) -> bytes:
    """The lowest ``BITS`` bits of each minimum, packed bit plane by bit plane."""
    return b"".join(np.packbits((least >> np.uint32(b) & np.uint32(1)).astype(np.uint8)).tobytes() for b in range(BITS))


def estimates(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity by signatures (rows of bytes), corrected for chance."""
    planes = (one ^ others).reshape(len(others), BITS, -1)
    differ = np.bitwise_count(np.bitwise_or.reduce(planes, axis=1)).sum(axis=1)
    chance = 0.5**BITS
    return (1 - differ / (BANDS * ROWS) - chance) / (1 - chance)


def least_estimate(threshold: float) -> float:
    chance = 0.5**BITS
    agree = threshold + (1 - threshold) * chance
    return threshold - DOUBT * (agree * (1 - agree) / (BANDS * ROWS)) ** 0.5 / (1 - chance)


def _shingled(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Ids and shingle sets of (id, text) rows, a small slice of a batch at a time."""
    for batch in batches:
        for part in slices(batch, 1, TEXT_BYTES):
            yield part.column(0), shingle_sets(*text_buffer(part.column(1)), words)


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """``id`` and ``shingles`` of (id, text) rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _shingled(batches, words):
            yield pa.record_batch([ids, pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], names=["id", "shingles"])

    return docs.mapInArrow(run, "id long, shingles array<long>")


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """Set size, set digest, signature and band keys of (id, text) rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import blake2b

        for ids, sets in _shingled(batches, words):
            least = [minima(s) for s in sets]
            yield pa.record_batch(
                [
                    ids,
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([signature(m) for m in least], pa.binary()),
                    pa.array([band_keys(m) for m in least], pa.list_(pa.int64())),
                ],
                names=["id", "n_shingles", "digest", "signature", "bands"],
            )

    return docs.mapInArrow(run, "id long, n_shingles long, digest binary, signature binary, bands array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose full sets are at least ``threshold`` similar."""
    percent = round(100 * threshold)
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    both = pairs.join(left, "a").join(right, "b").withColumn("shared", F.size(F.array_intersect("x", "y")))
    return both.filter(100 * F.col("shared") >= percent * (F.size("x") + F.size("y") - F.col("shared"))).select("a", "b")


def _arrays(column: pa.Array) -> list[np.ndarray]:
    """The rows of a list column without nulls, as views of its values."""
    ends = np.cumsum(column.value_lengths().to_numpy())
    return np.split(column.flatten().to_numpy(), ends[:-1]) if len(ends) else []


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows that agree in their first two columns and follow each other."""
    group: list[tuple] = []
    for batch in batches:
        columns = [_arrays(c) if pa.types.is_list(c.type) else c.to_pylist() for c in batch.columns]
        for row in zip(*columns, strict=True):
            if group and group[0][:2] != row[:2]:
                yield group
                group = []
            group.append(row)
    if group:
        yield group


def _compare_blocks(group: list[tuple], lowest: float, linked) -> Iterator[tuple[int, int]]:
    """Pairs of (.., .., node, component, signature, first, ..) rows that join
    the components of a group, each pair the first that joins its two.

    Every row of the first block meets those of the second, or its own block where
    there is no second; ``linked(i, js)`` says which of the likely rows ``js`` are
    linked with row ``i``.
    """
    parts = np.array([g[3] for g in group])
    marks = np.frombuffer(b"".join(g[4] for g in group), np.uint8).reshape(len(group), -1)
    first = np.array([g[5] for g in group])
    met = first if first.all() else ~first
    for i in np.flatnonzero(first).tolist():
        likely = np.flatnonzero(met & (parts != parts[i]))
        if len(likely):
            likely = likely[estimates(marks[i], marks[likely]) >= lowest]
        for j in likely[linked(i, likely)].tolist() if len(likely) else ():
            if parts[i] != parts[j]:
                parts[parts == parts[j]] = parts[i]
                yield group[i][2], group[j][2]


def _pairs(found: Iterator[tuple[int, int]]) -> Iterator[pa.RecordBatch]:
    a, b = zip(*rows, strict=True) if (rows := list(found)) else ((), ())
    yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _in_blocks(rows: DataFrame, key: str) -> DataFrame:
    """Spread the rows of ``_open_groups`` over pairs of blocks, so that each stray
    row meets all others of its group.

    Stray rows and the others have blocks of their own.  ``block`` numbers the pair
    and ``first`` marks the rows of its first block, which are always stray.
    """
    strays, others = (F.ceil(F.col(c) / BLOCK).cast("long") for c in ("strays", "others"))
    place = F.xxhash64("node")
    own = F.when(F.col("stray"), F.pmod(place, strays)).otherwise(strays + F.pmod(place, others))
    met = F.sequence(F.lit(0).cast("long"), F.when(F.col("stray"), strays + others).otherwise(strays) - 1)
    paired = rows.withColumn("own", own).withColumn("other", F.explode(met))
    block = F.least("own", "other") * (strays + others) + F.greatest("own", "other")
    return paired.withColumn("block", block).withColumn("first", F.col("own") <= F.col("other")).repartition(key, "block")


def _open_groups(rows: DataFrame, key: str) -> DataFrame:
    """Add to the rows of groups that hold several components: ``stray`` (outside
    the largest component), the numbers of ``strays`` and ``others``, and the
    smallest node as ``center``."""
    parts = rows.groupBy(key, "component").agg(F.count("*").alias("held"), F.min("node").alias("least"))
    main = parts.groupBy(key).agg(
        F.max_by("component", F.struct("held", "component")).alias("main"),
        F.max("held").alias("others"),
        (F.sum("held") - F.max("held")).alias("strays"),
        F.min("least").alias("center"),
    )
    return rows.join(main.filter("strays > 0"), key).withColumn("stray", F.col("component") != F.col("main"))


def _likely_links(members: DataFrame, signatures: DataFrame, lowest: float) -> DataFrame:
    """Pairs (a, b) that connect the components within each band at least as all
    likely pairs would.

    A band with more than a block of strays is connected as a whole.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            yield from _pairs(_compare_blocks(group, lowest, lambda i, js: np.ones(len(js), bool)))

    rows = _open_groups(members, "key")
    spread = _in_blocks(rows.filter(F.col("strays") <= BLOCK).join(signatures, "node"), "key")
    columns = ["key", "block", "node", "component", "signature", "first"]
    compared = spread.select(columns).sortWithinPartitions("key", "block", "node").mapInArrow(run, "a long, b long")
    return compared.union(rows.filter(F.col("strays") > BLOCK).select("node", "center")).distinct()


def _narrowed(nodes: DataFrame, percent: int, folder: str) -> DataFrame:
    """``node`` and ``cluster`` after splitting clusters without losing a link.

    With all sets in one order, rare shingles first, two sets that are similar
    enough have a shingle in common near the start of both: the more similar they
    must be, the nearer.  Nodes that share none there with another component drop
    out.  Counts by slot only set the order, so shingles may share a slot.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(SLOTS, np.int64)
        for batch in batches:
            held += np.bincount(batch.column(0).flatten().to_numpy() & (SLOTS - 1), minlength=SLOTS)
        used = np.flatnonzero(held)
        yield pa.record_batch([pa.array(used), pa.array(held[used])], names=["slot", "held"])

    counts = nodes.select("shingles").mapInArrow(count, "slot long, held long").groupBy("slot").agg(F.sum("held").alias("held")).toArrow()
    frequency = np.zeros(SLOTS, np.int64)
    frequency[counts["slot"].to_numpy()] = counts["held"].to_numpy()

    def starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = _arrays(batch.column(3))
            sizes = np.array([len(s) for s in sets], np.int64)
            # How far a common shingle may lie in the larger and in the smaller set.
            far, near = sizes + 1 + -percent * sizes // 100, sizes + 1 + -2 * percent * sizes // (100 + percent)
            found = [s[np.lexsort((s, frequency[s & (SLOTS - 1)]))[:n]] for s, n in zip(sets, far.tolist(), strict=True)]
            early = [np.arange(n) < m for n, m in zip(far.tolist(), near.tolist(), strict=True)]
            row = pa.array(np.repeat(np.arange(len(sets)), far))
            yield pa.record_batch(
                [*(batch.column(k).take(row) for k in range(3)), pa.array(np.concatenate(found or [sizes])), pa.array(np.concatenate(early or [sizes > 0]))],
                names=["cluster", "node", "component", "shingle", "early"],
            )

    rows = nodes.select("cluster", "node", "component", "shingles").mapInArrow(starts, "cluster long, node long, component long, shingle long, early boolean")
    rows = materialize(rows, f"{folder}/starts")
    shared = rows.groupBy("cluster", "shingle").agg(F.min("node").alias("center"), F.max("early").alias("early"), (F.min("component") < F.max("component")).alias("open"))
    edges = rows.join(shared.filter("early and open").drop("early"), ["cluster", "shingle"]).select("node", "center")
    return connected_components(edges, "node", "center").withColumnRenamed("component", "cluster")


def _links_within(nodes: DataFrame, lowest: float, percent: int) -> DataFrame:
    """Confirmed links (a, b) that join components within each cluster."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            sets = [np.sort(g[6]) for g in group]
            sizes = np.array([len(s) for s in sets])

            def linked(i: int, js: np.ndarray, sets=sets, sizes=sizes) -> np.ndarray:
                fit = 100 * np.minimum(sizes[i], sizes[js]) >= percent * np.maximum(sizes[i], sizes[js])
                if fit.any():
                    js = js[fit]
                    every = np.concatenate([sets[j] for j in js])
                    place = np.minimum(np.searchsorted(sets[i], every), sizes[i] - 1)
                    shared = np.add.reduceat(sets[i][place] == every, np.cumsum(sizes[js]) - sizes[js], dtype=np.int64)
                    fit[fit] = 100 * shared >= percent * (sizes[i] + sizes[js] - shared)
                return fit

            yield from _pairs(_compare_blocks(group, lowest, linked))

    columns = ["cluster", "block", "node", "component", "signature", "first", "shingles"]
    return _in_blocks(_open_groups(nodes, "cluster"), "cluster").select(columns).sortWithinPartitions("cluster", "block", "node").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, threshold: float = 0.8) -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id``, the smallest id that links
    of at least ``threshold`` (in whole percent) reach from a document.

    Similarity is that of the sets of distinct runs of ``words`` words; a shorter
    text is one run.  Texts without words link with nothing.  Rows of one id are
    taken to be copies; rows with a null id are their own component, which is null.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "near-duplicates")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = materialize(_sketches(texts, words), f"{folder}/sketches")
    filled = sketches.filter("id is not null and n_shingles > 0")
    classes = materialize(filled.groupBy("digest").agg(F.min("id").alias("node")), f"{folder}/classes")
    nodes = filled.join(classes, [filled["digest"] == classes["digest"], filled["id"] == classes["node"]], "left_semi").dropDuplicates(["id"])
    members = nodes.select(F.col("id").alias("node"), F.explode("bands").alias("key"))
    bands = members.groupBy("key").agg(F.min("node").alias("center"), F.count("*").alias("size")).filter("size > 1")
    shared = materialize(members.join(bands, "key"), f"{folder}/bands")

    lowest = least_estimate(threshold)
    marks = nodes.select("id", "signature")
    centers = shared.filter("node > center").groupBy("node").agg(F.min("center").alias("least"), F.max_by("center", F.struct("size", "center")).alias("main"))
    stars = centers.select(F.col("node").alias("a"), F.explode(F.array_distinct(F.array("least", "main"))).alias("b"))
    known = shared.select(F.col("node").alias("id")).distinct()
    sets = materialize(_sets(texts.join(known, "id", "left_semi").dropDuplicates(["id"]), words), f"{folder}/sets")
    marked = materialize(marks.join(known, "id", "left_semi"), f"{folder}/signatures")
    one, other = marked.toDF("a", "left_mark"), marked.toDF("b", "right_mark")
    likely = stars.join(one, "a").join(other, "b").select("a", "b", _estimate("left_mark", "right_mark").alias("near")).filter(F.col("near") >= lowest)
    nearest = likely.groupBy("a").agg(F.max_by("b", F.struct("near", "b")).alias("b"))
    links = materialize(_confirmed(nearest, sets, threshold), f"{folder}/links")

    parts = connected_components(links)
    placed = shared.select("key", "node").join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    marked = marked.withColumnRenamed("id", "node")
    doubtful = materialize(_likely_links(placed, marked, lowest), f"{folder}/doubtful")
    clusters = connected_components(links.union(doubtful)).withColumnRenamed("component", "cluster")
    clustered = clusters.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = _open_groups(clustered, "cluster").select("cluster", "node", "component")
    whole = materialize(mixed.join(marked, "node").join(sets.withColumnRenamed("id", "node"), "node"), f"{folder}/clusters")
    percent = round(100 * threshold)
    narrowed = whole.drop("cluster").join(_narrowed(whole, percent, folder), "node")
    links = links.union(_links_within(narrowed, lowest, percent))

    groups = classes.join(connected_components(links), "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    rows = sketches.select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest"))
    return rows.join(groups, "digest", "left").select(F.col("id").alias(id_col), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))


def _estimate(left: str, right: str):
    """Similarity of two signature columns by counting equal positions."""

    @F.pandas_udf("double")
    def near(a, b):
        if not len(a):
            return a.astype(float)
        x, y = (np.frombuffer(b"".join(c), np.uint8).reshape(len(a), -1) for c in (a, b))
        return a.__class__(estimates(x, y))

    return near(left, right)
