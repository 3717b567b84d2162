"""A quality classifier: gradient-boosted trees over document statistics.

Training puts every statistic into at most 64 bins and grows trees of one depth
from histograms of gradients.  Trees are stored as flat arrays, and a batch of
documents goes down all trees at once, one array operation per level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.llm.frames import text_buffer

BINS = 64
#: Classes of bytes: small letters, capitals, digits, white space, marks of
#: prose, other ASCII characters, bytes of characters beyond ASCII.
BYTE_CLASS = np.array(
    [
        0 if 97 <= b <= 122 else 1 if 65 <= b <= 90 else 2 if 48 <= b <= 57 else 3 if b in b" \t\n\r\v\f" else 4 if b in b".,;:'\"?!()-" else 5 if b < 128 else 6
        for b in range(256)
    ],
    np.uint8,
)
STATISTICS = [
    *(f"share_{c}" for c in ("small", "capital", "digit", "space", "mark", "symbol", "wide")),
    "log_words", "word_bytes", "distinct_words", "distinct_pairs", "repeated_next", "distinct_lines", "line_words",
]


def statistics(column: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text; an empty or null text has zeros."""
    data, at = text_buffer(column)
    out = np.zeros((len(column), len(STATISTICS)))
    for i, (begin, end) in enumerate(zip(at[:-1], at[1:], strict=True)):
        if begin == end:
            continue
        raw = data[begin:end].tobytes()
        words, lines = raw.split(), raw.split(b"\n")
        n = max(1, len(words))
        out[i, :7] = np.bincount(BYTE_CLASS[data[begin:end]], minlength=7) / (end - begin)
        out[i, 7:] = (
            np.log1p(len(words)),
            (end - begin) / n,
            len(set(words)) / n,
            len(set(zip(words, words[1:], strict=False))) / n,
            sum(map(bytes.__eq__, words, words[1:])) / n,
            len(set(lines)) / len(lines),
            n / len(lines),
        )
    return out


@dataclass
class Forest:
    """Complete trees of one depth as arrays: ``feature`` and ``cut`` by tree and
    inner node, ``leaf`` by tree and leaf."""

    base: float
    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        trees, inner = self.feature.shape
        if not len(x) or not trees:
            return np.full(len(x), 1 / (1 + np.exp(-self.base)))
        tree, row = np.arange(trees)[None, :], np.arange(len(x))[:, None]
        node = np.zeros((len(x), trees), np.int64)
        for _ in range(int(np.log2(inner + 1))):
            node = 2 * node + 1 + (x[row, self.feature[tree, node]] > self.cut[tree, node])
        return 1 / (1 + np.exp(-(self.base + self.leaf[tree, node - inner].sum(axis=1))))


def fit_forest(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, smooth: float = 1.0) -> Forest:
    """Fit to labels 0 and 1.  With no rows, every score is one half."""
    share = (y.sum() + 1) / (len(y) + 2)
    inner, n_features = 2**depth - 1, x.shape[1]
    forest = Forest(float(np.log(share / (1 - share))), np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    if not len(y):
        return forest
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS)[1:-1])) for f in range(n_features)]
    binned = np.stack([np.searchsorted(c, x[:, f], "left") for f, c in enumerate(cuts)], axis=1)
    place = binned + np.arange(n_features) * BINS
    odds = np.full(len(y), forest.base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-odds))
        slope, bend = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * (n_features * BINS) + place).ravel()
            g, h = (np.bincount(cell, np.repeat(w, n_features), count * n_features * BINS).reshape(count, n_features, BINS) for w in (slope, bend))
            left_g, left_h = g.cumsum(2), h.cumsum(2)
            right_g, right_h = left_g[..., -1:] - left_g, left_h[..., -1:] - left_h
            gain = left_g**2 / (left_h + smooth) + right_g**2 / (right_h + smooth)
            gain[(left_h < 1e-3) | (right_h < 1e-3)] = -1
            for k in range(count):
                f, b = divmod(int(gain[k].argmax()), BINS)
                if gain[k, f, b] > 0 and b < len(cuts[f]):
                    forest.feature[t, first + k], forest.cut[t, first + k] = f, cuts[f][b]
            node = 2 * node + 1 + (x[np.arange(len(y)), forest.feature[t, node]] > forest.cut[t, node])
        place_g, place_h = (np.bincount(node - inner, w, inner + 1) for w in (slope, bend))
        forest.leaf[t] = rate * place_g / (place_h + smooth)
        odds += forest.leaf[t, node - inner]
    return forest


def train_quality_model(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", fit_rows: int = 20_000
) -> Forest:
    """Fit on at most ``fit_rows`` labelled documents, chosen by a hash of the id.

    Rows with a null id, label or no document are not used; empty tables give a
    model that scores everything with one half.
    """
    known = labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    chosen = known.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("y")).orderBy(F.xxhash64("id"), "id", "y").limit(fit_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id").select("y", "text")
    rows = texts.mapInArrow(_measure, "y int, x array<double>").toPandas()
    x = np.array(rows["x"].tolist(), float).reshape(len(rows), len(STATISTICS))
    order = np.lexsort([*x.T, rows["y"]])
    return fit_forest(x[order], rows["y"].to_numpy(float)[order])


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch([batch.column(0), pa.array(list(statistics(batch.column(1))), pa.list_(pa.float64()))], names=["y", "x"])


def quality_score(text: Column, model: Forest) -> Column:
    """The probability that a whole text is of good quality; null and empty texts
    are scored by their (zero) statistics."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(statistics(texts)), pa.float64())

    return score(text)


def score_quality(docs: DataFrame, model: Forest, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` of every document; null and repeated ids keep
    their rows."""
    return docs.select(id_col, quality_score(F.col(text_col), model).alias("score"))
