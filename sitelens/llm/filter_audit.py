"""What each of several quality filters removes, alone and in every order.

Words of the whole corpus get numbers from one dictionary, and the documents
become a sparse document-term matrix in shards of compressed rows.  Its row sums
are word counts, and its nonzero entries distinct words.  With the other failure
conditions these give one set of failed filters per document; after counting equal
sets, the effect of each order of filters follows from at most 32 numbers a part.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.functions.joins import join_counted
from sitelens.llm.frames import slices
from sitelens.llm.repeats import by_share, squeeze, unsqueeze
from sitelens.session import materialize, run_dir

FILTERS = "ABCDE"
#: How many shards' words one task numbers.
SHARDS_PER_RANGE = 4
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(crc32, words), np.uint32, len(words)).astype(np.uint64)


def term_matrix(docs: DataFrame, folder: str, text_col: str = "text") -> DataFrame:
    """The document-term matrix of whole texts, in shards of some megabytes of text.

    A shard has in ``documents`` the other columns of its rows, and for row i the
    entries from ``starts[i]`` to ``starts[i + 1]``: ``terms``, numbers of words
    that are the same in all shards, and ``counts``.  Words are runs of characters
    other than ASCII white space.  Intermediate tables go to ``folder``.

    Shards number their own words in order of a hash.  Ranges of hashes get their
    numbers for all shards together, so a frequent word comes once a shard and not
    once a document, and a shard reads its answers in its own order.
    """
    carried = [c for c in docs.columns if c != text_col]
    rows = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.struct(*carried).alias("document"))
    kind = rows.schema["document"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, 0):
                numbers: dict[bytes, int] = {}
                starts, terms, counts = [0], [], []
                for text in part.column(0):
                    words = [numbers.setdefault(w, len(numbers)) for w in text.as_py().encode().split()]
                    held, times = np.unique(np.array(words, np.int32), return_counts=True)
                    starts.append(starts[-1] + len(held))
                    terms.append(held)
                    counts.append(times.astype(np.int32))
                words = list(numbers)
                order = np.argsort(_hashes(words), kind="stable")
                place = np.empty(len(words), np.int32)
                place[order] = np.arange(len(words))
                own = b" ".join(words[k] for k in order.tolist())
                binary = [squeeze(place[np.concatenate(terms)]), squeeze(np.concatenate(counts)), pa.compress(own, codec="zstd", asbytes=True)]
                lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (part.column(1), pa.array(starts, pa.int32()))]
                columns = [pa.array([shard]), *lists, *(pa.array([x], pa.binary()) for x in binary), pa.array([len(own)])]
                yield pa.record_batch(columns, names=["shard", "documents", "starts", "terms", "counts", "words", "size"])
                shard += 1

    schema = f"shard long, documents array<{kind}>, starts array<int>, terms binary, counts binary, words binary, size long"
    local = materialize(rows.mapInArrow(encode, schema), f"{folder}/shards")
    ranges = local.count() // SHARDS_PER_RANGE + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words = pa.decompress(row["words"], decompressed_size=row["size"], codec="zstd", asbytes=True).split()
                dealt = [(r, row["shard"], b" ".join(words[a:b])) for r, a, b in by_share((_hashes(words) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64))]
                yield pa.record_batch([pa.array([d[k] for d in dealt], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.binary()))], names=["range", "shard", "words"])

    def number(rows: pa.Table) -> pa.Table:
        numbers: dict[bytes, int] = {}
        told = [np.array([numbers.setdefault(w, len(numbers)) for w in words.as_py().split()], np.int32) for words in rows.column("words")]
        return pa.table({"shard": rows.column("shard"), "range": rows.column("range"), "size": pa.array(map(len, told), pa.int64()), "numbers": pa.array(map(squeeze, told), pa.binary())})

    def translate(own: pa.Table, answers: pa.Table) -> pa.Table:
        told = sorted(answers.to_pylist(), key=lambda r: r["range"])
        numbers = np.concatenate([np.zeros(0, np.int64), *((r["range"] << 32) + unsqueeze(r["numbers"], r["size"], np.int32).astype(np.int64) for r in told)])
        size = own.column("starts")[0].values[-1].as_py()
        terms, counts = (unsqueeze(own.column(c)[0].as_py(), size, np.int32) for c in ("terms", "counts"))
        lists = {"terms": pa.array([numbers[terms]]), "counts": pa.array([counts])}
        return pa.table({c: own.column(c) for c in ("shard", "documents", "starts")} | lists)

    dealt = local.select("shard", "words", "size").mapInArrow(deal, "range long, shard long, words binary")
    answers = dealt.groupBy("range").applyInArrow(number, "shard long, range long, size long, numbers binary")
    return local.drop("words", "size").groupBy("shard").cogroup(answers.groupBy("shard")).applyInArrow(
        translate, f"shard long, documents array<{kind}>, starts array<int>, terms array<long>, counts array<int>"
    )


def row_totals(matrix: DataFrame) -> DataFrame:
    """The documents of a term matrix with ``n_words`` and ``n_distinct``."""
    kind = matrix.schema["documents"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                starts = row.column("starts").flatten().to_numpy()
                before = np.append(0, np.cumsum(row.column("counts").flatten().to_numpy(), dtype=np.int64))
                totals = [pa.array(np.diff(before[starts])), pa.array(np.diff(starts).astype(np.int64))]
                yield pa.record_batch([row.column("documents").flatten(), *totals], names=["document", "n_words", "n_distinct"])

    return matrix.select("documents", "starts", "counts").mapInArrow(run, f"document {kind}, n_words long, n_distinct long").select("document.*", "n_words", "n_distinct")


def failed_filters(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """``id``, ``part`` and ``failed`` of every document, where bit k of ``failed``
    stands for the k-th of the filters.

    A: under 50 words; B: under 65% distinct words; C: over 5% of A-Z among the
    characters; D: a character of ``#$%&*|``; E: a document with a smaller id has
    the same text.  A null text is empty, a null part the empty string, and a
    document without an id comes after all others.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    facts = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        text.alias("text"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
        (100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.char_length(text)).alias("capitals"),
        text.rlike("[#$%&*|]").alias("symbols"),
    )
    rows = materialize(row_totals(term_matrix(facts, folder)), f"{folder}/documents")
    copies = rows.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("held")).filter("held > 1")
    compared = join_counted(rows, materialize(copies, f"{folder}/copies"), "digest", how="left")
    copied = F.col("first").isNotNull() & (F.col("id").isNull() | (F.col("id") > F.col("first")))
    conditions = [F.col("n_words") < 50, 100 * F.col("n_distinct") < 65 * F.col("n_words"), F.col("capitals"), F.col("symbols"), copied]
    failed = sum((F.when(c, 1 << k).otherwise(0) for k, c in enumerate(conditions)), F.lit(0))
    return compared.select("id", "part", failed.cast("int").alias("failed"))


def order_effects(counts: np.ndarray) -> Iterator[tuple]:
    """Rows (order, step, *COUNTS) for the documents of one part.

    ``counts`` has a row per set of failed filters: how many documents have it, and
    how many of these are good and toxic.
    """
    sets = np.arange(1 << len(FILTERS))
    effects = []
    for order in permutations(range(len(FILTERS))):
        earlier = 0
        for step, k in enumerate(order, 1):
            fails, gone = (sets >> k & 1).astype(bool), (sets & earlier).astype(bool)
            removed, good, toxic = counts[fails & ~gone].sum(axis=0).tolist()
            earlier |= 1 << k
            kept = int(counts[(sets & earlier) == 0, 0].sum())
            effects.append((order, step, k, kept, removed, int(counts[fails & gone, 0].sum()), int(counts[1 << k, 0]), good, toxic))
    shapley = np.zeros(len(FILTERS), np.int64)
    for _, _, k, _, removed, *_ in effects:
        shapley[k] += removed
    for order, step, k, *values in effects:
        yield "".join(FILTERS[i] for i in order), step, *values, int(shapley[k])


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """One row per part, order of the filters and step, with what the step does.

    ``kept`` documents remain after it; it has ``removed`` so many, while others
    that fail its filter were gone (``redundant``).  ``unique_fails`` fail no other
    filter.  ``good_lost`` and ``toxic_lost`` are removed documents that ``labels``
    (``id_col``, ``quality``, ``toxic``) marks 1.  ``shapley`` sums what the filter
    removes over all orders.  No documents give no rows.
    """
    folder = run_dir(docs.sparkSession, "filter-audit")
    failed = failed_filters(docs, folder, id_col, text_col, part_col)
    marks = labels.groupBy(F.col(id_col).cast("long").alias("id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    sets = failed.join(marks, "id", "left").groupBy("part", "failed").agg(F.count("*").alias("held"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    parts = sets.groupBy("part").agg(F.collect_list(F.struct("failed", "held", "good", "toxic")).alias("sets"))
    names = ["part", "filter_order", "step", *COUNTS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.zeros((1 << len(FILTERS), 3), np.int64)
                for s in row["sets"]:
                    counts[s["failed"]] = s["held"], s["good"], s["toxic"]
                order, step, *values = zip(*order_effects(counts), strict=True)
                yield pa.record_batch([pa.array([row["part"]] * len(order)), pa.array(order), pa.array(step, pa.int32()), *(pa.array(v, pa.int64()) for v in values)], names=names)

    return parts.mapInArrow(run, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS))
