"""City clean-up and tiering.

A raw city is cleaned in this order: a value ending in ``市`` loses exactly one trailing ``市``;
otherwise an exact alias match gives the alias's city; otherwise the value is kept. Nothing is
trimmed or case-folded. The tier comes from the tier table, 4 when the city is not listed.
Both lookups are fixed-size tables, joined by broadcast after a size check, so tiering a log of
any size needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CITY_TIER, MISSING_TOKEN
from .lookup import join_lookup

CITY_SUFFIX = "市"


def is_missing(c: Column) -> Column:
    return c.isNull() | (c == F.lit(MISSING_TOKEN))


def normalize_city(df: DataFrame, aliases: DataFrame, city_col: str = "city",
                   out_col: str = "city_clean") -> DataFrame:
    """Add ``out_col``: the cleaned city of ``city_col`` (null when missing)."""
    alias = aliases.select(F.col("alias").alias("__alias"), F.col("city").alias("__alias_city"))
    raw = F.col(city_col)
    joined = join_lookup(df.withColumn("__city_raw", raw), alias,
                         on=F.col("__city_raw") == F.col("__alias"), how="left")
    stripped = F.expr("substring(`__city_raw`, 1, length(`__city_raw`) - 1)")
    clean = (F.when(is_missing(F.col("__city_raw")), F.lit(None).cast("string"))
             .when(F.col("__city_raw").endswith(CITY_SUFFIX), stripped)
             .otherwise(F.coalesce(F.col("__alias_city"), F.col("__city_raw"))))
    return joined.withColumn(out_col, clean).drop("__alias", "__alias_city", "__city_raw")


def assign_city_tier(df: DataFrame, tiers: DataFrame, city_col: str = "city_clean",
                     out_col: str = "city_tier", default: int = DEFAULT_CITY_TIER) -> DataFrame:
    """Add ``out_col``: the tier of ``city_col``, ``default`` when unlisted or missing."""
    tier = tiers.select(F.col("city").alias("__tier_city"), F.col("tier").alias("__tier"))
    joined = join_lookup(df, tier, on=F.col(city_col) == F.col("__tier_city"), how="left")
    return (joined.withColumn(out_col, F.coalesce(F.col("__tier"), F.lit(default)).cast("int"))
            .drop("__tier_city", "__tier"))
