"""From the raw corpus to training sequences: five stages, each written before the next one reads it.

Documents that fail the quality rules go first, then exact and near copies; what is left is mixed by source
weight and packed into token sequences. ``run`` needs a folder with documents.parquet, and the tokenizer
files' folder in TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clickrec.llm import exact_dedup, mixing, packing, quality, simhash
from clickrec.llm.text import documents
from clickrec.session import write_and_reload


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every rule of the strict policy."""
    return quality.keep_quality(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document per text, white space aside."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document per group of near copies."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources have their target weights."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of similar documents, as pieces with their ids."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is stored as a table."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, sf_dir), spark, "corpus/" + name.replace(" ", "-"))
    return docs
