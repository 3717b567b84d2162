"""From raw documents to packed training sequences.

``STAGES`` names the steps in order.  Each takes (spark, docs, tables_dir) and
returns a DataFrame; what it returns is written as Parquet and read again as the
next step's ``docs``.  All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm import near_dups, packing, quality_model, quality_rules, repeats
from sitelens.llm.frames import table
from sitelens.llm.queries import tokenizer_spec
from sitelens.session import materialize, run_dir


def classify(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the trained classifier finds more likely bad than good."""
    model = quality_model.train_quality_model(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
    return docs.filter(quality_model.quality_score(F.col("text"), model) >= 0.5)


def apply_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the combined quality rules reject; short clean texts stay."""
    return quality_rules.judge_quality(docs, whole=True).filter("accepted").select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies.

    Rows are numbered first, so copies go even if they have the same id or none.
    """
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document"))
    rows = materialize(numbered, run_dir(spark, "numbered"))
    groups = near_dups.near_duplicates(rows.select("row", "document.text"), id_col="row")
    copies = groups.filter(F.col("component_id") != F.col("row")).select("row")
    return rows.join(copies, "row", "left_anti").select("document.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; broken characters at the cuts go."""
    cut = repeats.remove_repeats(docs, carry=("lang", "source"))
    whole = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    text = F.when(F.col("n_removed") > 0, whole).otherwise(F.col("kept").cast("string"))
    return cut.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into training sequences."""
    return packing.pack(packing.token_pieces(docs, tokenizer_spec()))


STAGES = [
    ("quality_classifier", classify),
    ("quality_rules", apply_rules),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces."""
    folder = run_dir(spark, "corpus")
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), f"{folder}/{name}")
    return docs
