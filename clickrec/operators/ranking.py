"""Ranking: distributed dense codes, per-user top-k, popularity recommenders and reshaping.

Per-user top-k uses a ranking window with a row limit, which Spark splits into a partial
group limit before the shuffle, so each task sends at most k rows per user onward.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..functions.lookup import bounded_rows
from ..session import reliable_checkpoint


def dense_rank_distributed(df: DataFrame, order: list[Column], out_col: str,
                           start: int = 0, num_partitions: int | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order`` without moving them to one task.

    Rows are range-partitioned and sorted within partitions, numbered locally, and shifted by
    the row counts of the partitions before them (a table with one row per partition). The order
    must be total (no ties) for the numbering to be deterministic; the sorted table is
    checkpointed so that a recomputation cannot renumber it.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("__mid", F.monotonically_increasing_id()))
    ranged = reliable_checkpoint(ranged)
    part = F.shiftright(F.col("__mid"), 33)
    local = F.col("__mid") - F.shiftleft(part, 33)
    counts = ranged.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select("__part", (F.sum("__n").over(
        Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"))
    return (ranged.withColumn("__part", part).withColumn("__local", local)
            .join(F.broadcast(offsets), "__part")
            .withColumn(out_col, (F.coalesce(F.col("__off"), F.lit(0)) + F.col("__local")
                                  + F.lit(start)).cast("bigint"))
            .drop("__mid", "__part", "__local", "__off"))


def top_k_per_user(scores: DataFrame, k: int = 3, user: str = "user_id", item: str = "product_id",
                   score: str = "score") -> DataFrame:
    """The ``k`` best-scored items per user with their rank, ties broken by item ascending."""
    w = Window.partitionBy(user).orderBy(F.desc(score), F.asc(item))
    return (scores.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k))


def ranks_to_columns(ranked: DataFrame, k: int = 3, user: str = "user_id",
                     item: str = "product_id", out_user: str = "userid") -> DataFrame:
    """Long (user, rank, item) rows to one row per user with ``pred1`` .. ``pred<k>``."""
    return ranked.groupBy(user).agg(*[
        F.max(F.when(F.col("rank") == i, F.col(item))).alias(f"pred{i}") for i in range(1, k + 1)
    ]).withColumnRenamed(user, out_user)


def ranked_lists(ranked: DataFrame, user: str = "user_id", item: str = "product_id") -> DataFrame:
    """Long top-k rows to one row per user with the items as an array in rank order."""
    return ranked.groupBy(user).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", item))),
                    lambda x: x[item]).alias("ranked"))


def global_top_k(clicks: DataFrame, k: int, item: str = "product_id") -> list[tuple[str, int]]:
    """The ``k`` most clicked items as (item, clicks), ties by item ascending.

    A distributed take-ordered: each task keeps its best ``k``, so only ``k`` rows per task
    move, and only ``k`` rows reach the driver.
    """
    counts = (clicks.filter(F.col(item).isNotNull()).groupBy(item)
              .agg(F.count(F.lit(1)).alias("n")))
    top = counts.orderBy(F.desc("n"), F.asc(item)).limit(k)
    return [(r[item], r["n"]) for r in bounded_rows(top, k, "top products")]


def popularity_columns(top: list[tuple[str, int]], k: int = 3) -> list[Column]:
    """``pred1`` .. ``pred<k>`` literal columns from a global top list (null when short)."""
    names = [p for p, _ in top] + [None] * k
    return [F.lit(names[i]).cast("string").alias(f"pred{i + 1}") for i in range(k)]


def personal_top_k(own_counts: DataFrame, users: DataFrame, fill: list[tuple[str, int]],
                   global_counts: dict[str, int], k: int = 3) -> DataFrame:
    """Each user's top ``k``: own clicks desc, then global clicks desc, then product asc.

    ``own_counts`` has (userid, product_id, own_clicks > 0) over candidates only; ``fill`` is the
    candidate list in global order (at least ``2k - 1`` long when available) and ``global_counts``
    the global click count of each candidate. A user with fewer than ``k`` own products gets the
    best global candidates they do not already have, so no user x candidate table is built.
    """
    gmap = F.create_map(*[x for p, n in global_counts.items() for x in (F.lit(p), F.lit(n))]) \
        if global_counts else F.create_map().cast("map<string,bigint>")
    own = (own_counts.withColumn("global_clicks", F.coalesce(gmap[F.col("product_id")], F.lit(0)))
           .groupBy("userid")
           .agg(F.slice(F.array_sort(F.collect_list(F.struct(
               (-F.col("own_clicks")).alias("neg_own"), (-F.col("global_clicks")).alias("neg_global"),
               F.col("product_id").alias("product_id")))), 1, k).alias("own_top")))
    fill_list = F.array(*[F.struct(F.lit(0).cast("bigint").alias("neg_own"),
                                   F.lit(-n).cast("bigint").alias("neg_global"),
                                   F.lit(p).alias("product_id")) for p, n in fill[:2 * k - 1]]) \
        if fill else F.array().cast("array<struct<neg_own:bigint,neg_global:bigint,product_id:string>>")
    joined = users.select("userid").join(own, "userid", "left")
    own_top = F.coalesce(F.col("own_top"), F.array().cast(
        "array<struct<neg_own:bigint,neg_global:bigint,product_id:string>>"))
    own_ids = F.transform(own_top, lambda x: x["product_id"])
    top = F.slice(F.concat(own_top, F.filter(fill_list, lambda x: ~F.array_contains(own_ids, x["product_id"]))),
                  1, k)
    return (joined.select("userid", F.posexplode(top).alias("pos", "r"))
            .select("userid", (F.col("pos") + 1).cast("int").alias("rank"),
                    F.col("r.product_id").alias("product_id"),
                    (-F.col("r.neg_own")).cast("bigint").alias("own_clicks"),
                    (-F.col("r.neg_global")).cast("bigint").alias("global_clicks")))
