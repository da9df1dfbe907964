"""Token ids in ORC files: written in doc_id order, read back by stripe or by document.

ORC stores the ids with its integer run-length encoding. Stripes can be read in parallel, and the row
indexes and Bloom filters on doc_id let a reader skip what can't hold the documents asked for.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickrec.llm.tokens import definition, memory

END_ID = 1
ROWS = 1000
STRIPE_BYTES = 16 << 20
ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01",
    "orc.create.index": "true", "orc.row.index.stride": "1000", "orc.stripe.size": str(STRIPE_BYTES),
}


def _encoded(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encode, end = memory(tokenizer).ids, np.array([end_id], "<u4").tobytes()
    for whole in batches:
        for at in range(0, whole.num_rows, ROWS):
            batch = whole.slice(at, ROWS)
            ids = [encode(t.as_py() or "") + end for t in batch.column("text")]
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
            values = pa.array(np.frombuffer(b"".join(ids), "<u4").astype(np.int32))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
            yield pa.record_batch([batch.column("doc_id"), pa.array(np.diff(ends)), lists], ["doc_id", "n_tokens", "ids"])


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID) -> None:
    """Write each row's ids, with ``end_id`` after them, to ORC files under ``path``.

    Files and the rows in them follow ascending doc_id, nulls first. A null text is empty and has the end
    id alone; rows that share a doc_id lie side by side. Columns: doc_id, n_tokens, ids.
    """
    tokenizer = definition(tokenizer_path)
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", F.xxhash64("text")))
    encoded = ordered.mapInArrow(lambda batches: _encoded(batches, tokenizer, end_id),
                                 "doc_id long, n_tokens long, ids array<int>")
    encoded.write.options(**ORC_OPTIONS).orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The written rows: doc_id, n_tokens, ids. A filter on doc_id skips stripes by their metadata."""
    return spark.read.schema("doc_id long, n_tokens long, ids array<int>").orc(path)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("ids")
        ends, raw = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False).astype("<u4")
        sums = [zlib.crc32(raw[a:b]) for a, b in zip(ends, ends[1:])]
        yield pa.record_batch([*(batch.column(c) for c in ("doc_id", "n_tokens", "file")), pa.array(sums, pa.int64())],
                              ["doc_id", "n_tokens", "file", "ids_crc32"])


def token_index(tokens: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of the rows of ``read_tokens``.

    start counts the ids of all rows before this one, in the files' order. ids_crc32 is the CRC-32 of the
    ids as little-endian unsigned 32-bit integers. Sums run within a file, then over the files' totals, so
    no task sees more than one file's rows.
    """
    rows = tokens.select("*", F.col("_metadata.file_name").alias("file")).mapInArrow(
        _checksums, "doc_id long, n_tokens long, file string, ids_crc32 long")
    # Names of part files only sort like their rows up to 100,000 files.
    before = Window.orderBy(F.col("first_id").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    files = (tokens.groupBy(F.col("_metadata.file_name").alias("file"))
             .agg(F.sum("n_tokens").alias("total"), F.min("doc_id").alias("first_id"))
             .select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("file_start")))
    inside = (Window.partitionBy("file").orderBy("doc_id", "n_tokens", "ids_crc32")
              .rowsBetween(Window.unboundedPreceding, -1))
    counted = rows.withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
    return counted.join(files, "file").select(
        "doc_id", (F.col("file_start") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
