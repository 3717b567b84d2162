"""Quality rules combined by weak supervision.

Each rule looks at one statistic of a document and votes good or bad, or
abstains where the statistic says little.  Expectation-maximisation over the
counts of the vote patterns estimates how often each rule is right, and a
document is kept by its posterior probability of being good instead of having to
pass every rule.  Everything runs as DataFrame expressions inside the JVM; only
the pattern counts, of which there are at most three to the power of the number
of rules, come to the driver.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.session import materialize, run_dir

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
PLAIN = r"(?<![^\x20\x09-\x0D])[\p{L}\p{N}][\p{L}\p{N}'’-]*+[.,;:!?]?(?![^\x20\x09-\x0D])"
#: Share of good texts that a bad vote is first believed to hit, and how many votes a first belief counts for.
MISHIT = 0.02
BELIEF = 20


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", whole: bool = False) -> DataFrame:
    """Word, symbol and repetition counts of whole texts.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words inside three-word windows that the text holds at
    least twice (windows are compared by 64-bit hashes); ``n_capital_words``,
    words without small letters but with a capital; ``n_long_words``, words of
    more than 25 characters; ``n_plain_words``, words of letters and digits with at
    most one mark behind them; ``n_distinct_words``.  A null text counts as empty.
    With ``whole``, the struct ``document`` holds the row's own columns.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    kept = ["document"] if whole else []
    words = docs.select(
        *[F.struct("*").alias(name) for name in kept],
        F.col(id_col).alias("id"),
        text.alias("text"),
        F.filter(F.split(text, SPACE), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    hashed = words.select(
        *kept,
        "id",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.regexp_count("text", F.lit(r"(?<![^\x20\x09-\x0D])(?=[^\x20\x09-\x0D]*\p{Lu})[^\p{Ll}\x20\x09-\x0D]{2,}(?![^\x20\x09-\x0D])")).cast("long").alias("n_capital_words"),
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]{26,}")).cast("long").alias("n_long_words"),
        F.regexp_count("text", F.lit(PLAIN)).cast("long").alias("n_plain_words"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct_words"),
        F.expr(
            "case when size(words) < 3 then cast(array() as array<struct<h: bigint, i: int>>) else sort_array(transform("
            "sequence(0, size(words) - 3), i -> struct(xxhash64(words[i], words[i + 1], words[i + 2]) as h, i as i))) end"
        ).alias("windows"),
    )
    again = hashed.withColumn("again", F.expr("filter(windows, (w, k) -> w.h = get(windows, k - 1).h or w.h = get(windows, k + 1).h)"))
    covered = F.size(F.array_distinct(F.flatten(F.transform("again", lambda w: F.array(w.i, w.i + 1, w.i + 2)))))
    return again.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", covered.cast("long").alias("n_repeat_words"), "n_capital_words", "n_long_words",
        "n_plain_words", "n_distinct_words", *kept,
    )


def vote(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def rules() -> dict[str, Column]:
    """The votes of the rules: 1 good, -1 bad, 0 abstains.

    A text with under five words tells the rules nothing, and repetition counts
    from 50 words on.  Each kind of junk is looked for from two sides, since only
    rules that confirm each other tell junk from the errors of one rule.
    """
    words, lines = F.greatest(F.col("n_words"), F.lit(1)), F.col("n_dup_lines")
    told, long = F.col("n_words") >= 5, F.col("n_words") >= 50
    share = lambda name: F.col(name) / words
    mean = F.col("word_chars") / words
    variety = F.col("n_distinct_words") / F.sqrt(words)
    return {
        "symbols": vote(told & (share("n_symbols") <= 0.05), told & (share("n_symbols") > 0.2)),
        "repetition": vote(long & (share("n_repeat_words") <= 0.2), long & (share("n_repeat_words") > 0.5)),
        "duplicate_lines": vote(long & (lines == 0), long & (lines * 20 > words)),
        "capitals": vote(told & (share("n_capital_words") <= 0.2), told & (share("n_capital_words") > 0.6)),
        "word_length": vote(told & mean.between(3, 10), told & ~mean.between(2, 15)),
        "long_words": vote(told & (share("n_long_words") <= 0.02), told & (share("n_long_words") > 0.1)),
        "plain_words": vote(told & (share("n_plain_words") >= 0.9), told & (share("n_plain_words") < 0.7)),
        "variety": vote(long & (variety >= 4), long & (variety < 3)),
    }


def estimate_accuracies(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 100) -> tuple[list[float], list[float]]:
    """Expectation-maximisation over vote patterns and their counts.

    Returns for each pattern the probability that a text with it is good, and for
    each rule how often its votes on good texts are bad.  Rules fail together on junk
    of one kind and pass the junk of other kinds, so besides the good texts there is
    one kind of junk for every two rules, at first taken to fail just these.  Within
    a kind, votes are independent.  First beliefs count as ``BELIEF`` votes each,
    whatever the size of the corpus.  A bad vote that no other rule ever confirms
    thus comes to count as an error of its rule.
    """
    if not patterns:
        return [], []
    votes, counts = np.array([p for p, _ in patterns]), np.array([float(count) for _, count in patterns])
    bad, good = (votes == -1).astype(float), (votes == 1).astype(float)
    pairs = list(combinations(range(votes.shape[1]), 2))
    believed = np.full((1 + len(pairs), votes.shape[1]), 0.05)
    believed[0] = MISHIT
    for kind, pair in enumerate(pairs, 1):
        believed[kind, list(pair)] = 0.9
    first = np.array([0.9, *[0.1 / len(pairs)] * len(pairs)])
    rates, shares = believed, first
    for _ in range(rounds):
        odds = np.log(shares) + bad @ np.log(rates).T + good @ np.log1p(-rates).T
        kinds = np.exp(odds - odds.max(axis=1, keepdims=True))
        kinds /= kinds.sum(axis=1, keepdims=True)
        held = kinds * counts[:, None]
        shares = (held.sum(axis=0) + first) / (counts.sum() + 1)
        rates = (held.T @ bad + believed * BELIEF) / (held.T @ (bad + good) + BELIEF)
    return kinds[:, 0].tolist(), rates[0].tolist()


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5, whole: bool = False) -> DataFrame:
    """The statistics of every document, its probability of being ``good``, and
    ``accepted``: whether that is at least ``threshold``.

    Accuracies are estimated over all documents.  Texts that no rule can judge
    get the overall share of good ones.  Null texts count as empty; null and
    repeated ids keep their rows.  With ``whole``, the struct ``document`` holds the
    row's own columns.
    """
    spark = docs.sparkSession
    measured = materialize(text_statistics(docs, id_col, text_col, whole), run_dir(spark, "quality-statistics"))
    votes = rules()
    voted = measured.select("*", *[column.alias(f"_{name}") for name, column in votes.items()])
    names = [f"_{name}" for name in votes]
    counts = sorted(tuple(row) for row in voted.groupBy(*names).count().collect())
    good, _ = estimate_accuracies([(row[:-1], row[-1]) for row in counts])
    # One row per pattern that occurs: at most three to the power of the number of rules.
    known = spark.createDataFrame([(*row[:-1], p) for row, p in zip(counts, good, strict=True)], ", ".join(f"{n} int" for n in names) + ", good double")
    return voted.join(F.broadcast(known), names).select(*measured.columns, "good", (F.col("good") >= threshold).alias("accepted"))
