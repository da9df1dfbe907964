"""Corpus jobs: each reads its table in a folder and returns one operator's result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrec.llm import (
    exact_dedup, licenses, mixing, packing, quality, secret_scan, simhash, substring_dedup, token_counts, token_files,
    url_filter)
from clickrec.llm.text import documents
from clickrec.session import new_output_path


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies: doc_id, fingerprint (16 hex digits), component_id."""
    found = simhash.near_duplicates(documents(spark, folder))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another one's text, and which one stays."""
    return exact_dedup.exact_duplicates(documents(spark, folder))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's measurements, failed rules and the verdict of the strict policy."""
    ledger = quality.quality_ledger(documents(spark, folder))
    return ledger.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~quality.passes(quality.BASE)).alias("base_failed"),
                         quality.passes(quality.STRICT).alias("kept"), "failed")


def packed_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack(documents(spark, folder), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def token_file_index(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the corpus as token files and return the index read back from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    target = new_output_path(spark, "token-files")
    token_files.write_tokens(documents(spark, folder), target, path)
    return token_files.token_index(token_files.read_tokens(spark, target))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document the weighted mix of sources takes."""
    mixed = mixing.mix(documents(spark, folder), [F.col("doc_id")])
    taken = F.aggregate("pieces", F.lit(0).cast("long"), lambda total, p: total + p["words"])
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "pieces")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in each document and the strictest terms among them."""
    return licenses.license_notices(documents(spark, folder))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document, in plain sight and in encoded form."""
    found = secret_scan.find_secrets(documents(spark, folder))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("plain", 256).alias("base_sha256"), "spans")


# Pages in these parts of the web are always blocked or always allowed.
URL_RULES = [url_filter.Rule("block", "net"), url_filter.Rule("allow", "example.net", "/en/"),
             url_filter.Rule("block", "example.com", "/de/"), url_filter.Rule("allow", "org", "/fr/")]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to keep. A page's outcome is the label with its id: bad if toxic or of low quality."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    outcomes = labels.select(F.col("doc_id").alias("page_id"), F.expr("quality = 0 or toxic = 1").alias("bad"))
    return url_filter.judge_pages(pages, outcomes, URL_RULES)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a digest of what is left."""
    found = substring_dedup.drop_repeated_passages(documents(spark, folder))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


# Tokens that a model of the usual context length reads at a time.
CONTEXT = 4096


def token_sizes(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How many bytes and tokens each document has, and whether it is longer than a model's context."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = token_counts.count_tokens(documents(spark, folder), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT)
