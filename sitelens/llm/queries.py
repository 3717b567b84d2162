"""The text operators applied to whole tables with production settings.

Every function takes a session and the folder of the input tables and returns
one row per document (or page, or piece); digests stand for long outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm import alignment, bpe, chat, filter_audit, fingerprints, licenses, line_index, near_dups, packing, quality_model, quality_rules, repeats, url_filter
from sitelens.llm.frames import table
from sitelens.session import run_dir

URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
BASE_LICENSES = ("cc-by", "gpl", "reserved")
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")


def tokenizer_spec(path: str | None = None) -> str:
    """The tokenizer file at ``path``, or the one in the folder TOKENIZER_DIR."""
    return bpe.read_spec(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every text to token ids and decode them again; digests of both."""
    spec = tokenizer_spec()
    encoded = bpe.encode_documents(table(spark, tables_dir, "documents"), spec)
    return bpe.decode_documents(encoded, spec).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    )


def license_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every text, and how freely it may be reused."""
    found = licenses.scan_licenses(table(spark, tables_dir, "documents"))
    base = found.withColumn("base", F.filter("places", lambda p: p.phrase.isin(*BASE_PHRASES)))
    starts = F.transform("base", lambda p: p.word)
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return base.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(F.transform("base", lambda p: p.label)).alias("base_labels"),
        joined(F.concat(F.transform("places", lambda p: p.label), "tag_labels")).alias("labels"),
        F.col("freedom").alias("score"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by URL rules and the verdicts on its aliases."""
    return url_filter.judge_urls(table(spark, tables_dir, "pages"), URL_RULES)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every text by minimum length, repetition and the combined rules."""
    judged = quality_rules.judge_quality(table(spark, tables_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("accepted")).alias("kept"), F.col("good").alias("score"),
    )


def _held_out():
    """Every fourth document or so, by its id, stays out of training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the quality of every text by a model trained on labelled ones."""
    docs = table(spark, tables_dir, "documents")
    labels = table(spark, tables_dir, "labels").filter(~_held_out())
    scored = quality_model.score_quality(docs, quality_model.train_quality_model(docs, labels))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def text_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every text and an edit of it that keeps its first half."""
    compared = fingerprints.compare_with_edits(table(spark, tables_dir, "documents"))
    return compared.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next"
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the tokens of all texts into sequences of 2048."""
    return packing.pack(packing.token_pieces(table(spark, tables_dir, "documents"), tokenizer_spec()))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group near copies by two-word shingles and keep the first of each group."""
    found = near_dups.near_duplicates(table(spark, tables_dir, "documents"), words=2, threshold=0.8)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut passages of 50 bytes and more that an earlier document has."""
    cut = repeats.remove_repeats(table(spark, tables_dir, "documents"), length=50)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def speaker_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render every conversation once for each participant as the assistant."""
    return chat.rotate_perspectives(table(spark, tables_dir, "conversations"))


def texts_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop lines of ten characters and more that an earlier document has."""
    docs, folder = table(spark, tables_dir, "documents"), run_dir(spark, "line-index")
    index = line_index.LineIndex(spark, f"{folder}/index")
    index.add(docs)
    cleaned = index.clean(docs, f"{folder}/clean")
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def filter_order_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five quality filters removes per source, in every order."""
    return filter_audit.audit_filters(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align the tokens of a byte-level and a sentencepiece tokenizer in every text."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return alignment.align_documents(table(spark, tables_dir, "documents"), tokenizer_spec(), model)
