"""End-to-end queries that run each corpus operator on a data directory and return metrics and digests for comparison.

The directory contains the Parquet tables documents (doc_id, text, lang, source, n_chars), labels (doc_id, quality,
toxic), benchmark (item_id, text), pages (page_id, url, html) and conversations (conv_id, turn, role, text).
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundsight.functions.text import quoted
from fundsight.llm import bpe, quality, simhash, warc
from fundsight.llm.decontamination import mark_contamination
from fundsight.llm.language import fit_language_model
from fundsight.llm.repeats import PASSAGE_WORDS, remove_repeats
from fundsight.llm.toxicity import fit_toxicity_model
from fundsight.llm.url_filter import apply_url_rules
from fundsight.llm.urls import extract_page_aliases
from fundsight.operators.joins import Lookup
from fundsight.sources.dataset import read_table
from fundsight.sources.scratch import new_scratch_path

VOCABULARY_FILE = "byte_bpe_50k.json"
TOXIC_FROM_SCORE = 0.7

URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def load_default_vocabulary() -> bpe.Vocabulary:
    """Load the byte-level BPE vocabulary from the directory set in the TOKENIZER_DIR environment variable."""
    return bpe.Vocabulary.load(Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    contamination = mark_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = read_table(spark, data_dir, "pages")
    values_sql = ", ".join(f"({', '.join(map(quoted, rule))})" for rule in URL_RULES)
    rules = spark.sql(f"VALUES {values_sql} AS rules (verdict, host, path)")
    return apply_url_rules(
        pages.select("page_id", "url"), rules, extract_page_aliases(pages)
    ).drop("url")


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = warc.select_valid_records(warc.read_archives(spark, archive_dir))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents, holding a third out of training. A document counts as toxic if any of its labels is."""
    docs = _read_texts(spark, data_dir).withColumn("held_out", _in_fold(1, of=3))
    labels = read_table(spark, data_dir, "labels").filter(
        F.col("doc_id").isNotNull() & ~_in_fold(1, of=3)
    )
    labelled_docs = Lookup(
        labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), ["doc_id"]
    ).join_to(docs)
    scored = fit_toxicity_model(labelled_docs).score(docs)
    predicted = (F.col("score") >= TOXIC_FROM_SCORE).cast("int")
    return scored.select(
        "doc_id", "held_out", "score", predicted.alias("predicted"), "log_ratio"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize 400-byte substring deduplication and the repeated passages of over 50 words, removed or not."""
    return remove_repeats(
        _read_texts(spark, data_dir), passage_words=PASSAGE_WORDS
    ).selectExpr(
        "doc_id",
        "n_removed + octet_length(kept_bytes) AS n_bytes",
        "n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
        "aggregate(passage_spans, 0L, (total, span) -> total + span.end - span.start) AS n_passage_bytes",
        "bigint(size(passage_spans)) AS n_passages",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    clustered = simhash.with_components(
        simhash.with_fingerprints(_read_texts(spark, data_dir)).drop("text")
    )
    return clustered.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    return bpe.round_trip(
        _read_texts(spark, data_dir), load_default_vocabulary()
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded_text, 256) AS decoded_sha256",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", "source"
    )
    scored = quality.evaluate_quality(quality.with_statistics(docs).drop("text"))
    return scored.select(
        "doc_id", *quality.BASE_STATISTICS, "base_failed", "kept", "distance"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents, holding a quarter out of training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return model.identify(docs.select("doc_id", "held_out", "text")).drop("text")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``, where ``of`` is the number of folds. False for a null ID."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
