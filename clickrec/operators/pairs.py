"""(user, candidate product) pairs for training and scoring, folds and negative sampling.

The candidate list is bounded by the product catalogue, so it is carried as a literal array and
exploded onto each user row: building users x candidates needs no join and no shuffle, and the
label of a pair is read from the user's own label set on the same row. Every random choice is a
seeded hash of keys, so results do not depend on partitioning, row order or retries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..functions.lookup import bounded_rows

# Largest candidate list expanded onto every user.
MAX_CANDIDATES = 100_000


def seeded_hash(seed: int, *keys: str | Column) -> Column:
    """A non-negative integer from the first 8 hex digits of md5("<seed>:<key>:..."),
    the same value in Spark and in plain SQL engines."""
    parts = [F.lit(str(seed))]
    for k in keys:
        parts += [F.lit(":"), (F.col(k) if isinstance(k, str) else k).cast("string")]
    return F.conv(F.substring(F.md5(F.concat(*parts)), 1, 8), 16, 10).cast("bigint")


def assign_folds(users: DataFrame, n_folds: int, seed: int, key: str = "user_id") -> DataFrame:
    """Add ``fold`` in 0..n-1 from a seeded hash of the user: one fold per user, always."""
    return users.withColumn("fold", F.pmod(seeded_hash(seed, key), F.lit(n_folds)).cast("int"))


def candidate_list(candidates: DataFrame, col: str = "product_id") -> list[str]:
    """The candidate products, sorted, from a size-checked table."""
    rows = bounded_rows(candidates.select(col), MAX_CANDIDATES, "candidate products")
    return sorted(r[col] for r in rows)


def expand_pairs(users: DataFrame, candidates: list[str], key: str = "user_id",
                 labels: str | None = "labels") -> DataFrame:
    """Every user with every candidate; ``label`` is 1 when the product is in ``labels``."""
    arr = F.array(*[F.lit(c) for c in candidates]) if candidates else F.array().cast("array<string>")
    pairs = users.withColumn("product_id", F.explode(arr))
    if labels:
        pairs = pairs.withColumn("label", F.array_contains(F.col(labels), F.col("product_id")).cast("int"))
    return pairs


def own_click_maps(clicks: DataFrame, candidates: list[str], key: str = "userid") -> DataFrame:
    """(key, own_clicks map<product, clicks>, n_clicks): each user's clicks on each candidate.

    Counting runs per (user, product) with partial aggregation, so a heavy account's rows are
    combined inside each task first; a user's map holds at most one entry per candidate.
    """
    cands = F.array(*[F.lit(c) for c in candidates]) if candidates else F.array().cast("array<string>")
    counts = (clicks.filter(F.array_contains(cands, F.col("product_id")))
              .groupBy(key, "product_id").agg(F.count(F.lit(1)).alias("n")))
    return counts.groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct("product_id", "n"))).alias("own_clicks"),
        F.sum("n").alias("n_clicks"))


def add_pair_features(pairs: DataFrame, shares: dict[str, float]) -> DataFrame:
    """Pair columns from the user's own-click map and the candidates' global click shares."""
    smap = F.create_map(*[x for p, v in shares.items() for x in (F.lit(p), F.lit(float(v)))]) \
        if shares else F.create_map().cast("map<string,double>")
    own = F.coalesce(F.col("own_clicks")[F.col("product_id")], F.lit(0)).cast("double")
    return pairs.withColumns({
        "pair_own_clicks": own,
        "pair_own_share": F.when(F.col("n_clicks") > 0, own / F.col("n_clicks")).otherwise(F.lit(0.0)),
        "pair_cand_share": F.coalesce(smap[F.col("product_id")], F.lit(0.0)),
    })


PAIR_FEATURES = ["pair_own_clicks", "pair_own_share", "pair_cand_share"]


def drawing_order(products: Column, seed: int, key: str) -> Column:
    """An array of a user's products in the order in which ``sample_negatives`` draws them."""
    keyed = F.transform(products, lambda p: F.struct(seeded_hash(seed, key, p).alias("at"), p.alias("product")))
    return F.transform(F.array_sort(keyed), lambda e: e["product"])


def sample_negatives(negatives: DataFrame, ratio: float, seed: int, key: str = "userid") -> DataFrame:
    """Per user, exactly floor(ratio * k) of their k negative rows, drawn by a seeded hash.

    A user's rows are bounded by the candidate count, so the per-user window stays small.
    """
    w_order = Window.partitionBy(key).orderBy(seeded_hash(seed, key, "product_id"), "product_id")
    w_all = Window.partitionBy(key)
    return (negatives.withColumn("__k", F.count(F.lit(1)).over(w_all))
            .withColumn("__r", F.row_number().over(w_order))
            .filter(F.col("__r") <= F.floor(F.lit(ratio) * F.col("__k")))
            .drop("__k", "__r"))
