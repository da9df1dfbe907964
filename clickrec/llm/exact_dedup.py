"""Exact duplicates, found with a Bloom filter so that only possible repeats are shuffled.

The first pass counts the cells that the texts' hashes fall in and keeps, as a bitmap of fixed size,
the cells hit more than once. The second pass tests every row against that bitmap: a row with an
unshared cell can't have a copy and passes straight through; the others are grouped by SHA-256.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrec.llm.hot_keys import join_hot
from clickrec.llm.text import SPACE_RUN, filled
from clickrec.session import write_and_reload

# Bits of one block of the filter: what one of Spark's bitmaps holds.
BLOCK_BITS = 32768
# Blocks of the filter, 4 KB each: 16 MB in all, whatever the number of documents. With more documents
# than cells, more unique rows take the way of the possible repeats; results stay the same.
BLOCKS = 4096


def normalised(text: str = "text") -> Column:
    """The text with every run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(filled(text), SPACE_RUN, " ")


def _cells(digest: Column) -> tuple[Column, Column, Column]:
    """The filter's block that a SHA-256 falls in, and its two bits there."""
    part = lambda at, length: F.conv(F.substring(digest, at, length), 16, 10).cast("long")
    return part(1, 8) % BLOCKS, part(9, 8) % BLOCK_BITS, part(17, 8) % BLOCK_BITS


def _is_set(bitmap: Column, bit: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    return F.getbit(byte, (bit % 8).cast("int")) == 1


def _repeat_filter(digests: DataFrame) -> DataFrame:
    """(block, bitmap): the cells that more than one row falls in."""
    block, one, two = _cells(F.col("text_sha256"))
    cells = digests.select(block.alias("block"), F.explode(F.array_distinct(F.array(one, two))).alias("bit"))
    shared = cells.groupBy("block", "bit").count().where("count > 1")
    return shared.groupBy("block").agg(F.expr("bitmap_construct_agg(bit)").alias("bitmap"))


def _tested(hashed: DataFrame, digests: DataFrame) -> DataFrame:
    """``hashed`` with the column repeat: whether a row of ``digests`` may have the same text_sha256."""
    block, one, two = _cells(F.col("text_sha256"))
    # The filter has at most BLOCKS rows of 4 KB, so every executor can hold it.
    tested = hashed.withColumn("block", block).join(F.broadcast(_repeat_filter(digests)), "block", "left")
    repeat = _is_set(F.col("bitmap"), one) & _is_set(F.col("bitmap"), two)
    return tested.withColumn("repeat", F.coalesce(repeat, F.lit(False))).drop("block", "bitmap")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Texts are equal when their normalised forms are; a null text counts as empty. Of equal texts the
    smallest doc_id stays (keep_id). Rows that share text and doc_id stand or fall together; a null
    doc_id is kept only if its group has no other. Other columns are not read.
    """
    slim = docs.select("doc_id", F.sha2(normalised(), 256).alias("text_sha256"))
    slim = write_and_reload(slim, docs.sparkSession, "text-digests")
    tested = _tested(slim, slim)
    single = tested.where("not repeat").select("doc_id", "text_sha256", F.col("doc_id").alias("keep_id"),
                                               F.lit(1).cast("long").alias("group_size"))
    repeated = tested.where("repeat").select("doc_id", "text_sha256")
    groups = repeated.groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    found = join_hot(repeated, groups, "text_sha256").unionByName(single)
    return found.select("doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row per normalised text: the one with the smallest doc_id, nulls last.

    All columns stay as they are. Only rows that may have a copy are shuffled.
    """
    hashed = docs.select(F.struct("*").alias("row"), F.sha2(normalised(), 256).alias("text_sha256"))
    tested = _tested(hashed, hashed.select("text_sha256"))
    order = F.struct(F.col("row.doc_id").isNull(), F.col("row.doc_id"), F.col("row.text"))
    firsts = tested.where("repeat").groupBy("text_sha256").agg(F.min_by("row", order).alias("row"))
    return tested.where("not repeat").select("row.*").union(firsts.select("row.*"))
