"""Joins in which one key may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks that the rows of one key are dealt over at least; adaptive execution splits further.
SALTS = 8


def join_hot(rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` with a ``lookup`` of one row a key, dealing each key's rows over SALTS tasks.

    The lookup is copied once per salt. The extra join column also makes Spark shuffle both sides anew,
    even behind an aggregation by the same key, and only such shuffles can be split where they are skewed.
    """
    salted = lookup.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    dealt = rows.withColumn("__salt", F.pmod(F.xxhash64(*rows.columns), F.lit(SALTS)).cast("int"))
    return dealt.join(salted, [key, "__salt"], how).drop("__salt")
