"""Evaluation: hit rate and precision at k, exact ROC AUC and log loss.

Hit rate at k divides each user's hits by ``min(n_labels, k)``, so a user with one label and
one hit scores 1; precision at k always divides by k.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hits_column(labels: Column, ranked: Column) -> Column:
    return F.size(F.array_intersect(labels, ranked)).cast("bigint")


def with_rates(df: DataFrame, k: int = 3, labels: str = "labels", ranked: str = "ranked") -> DataFrame:
    """Add hits, rate (hits / min(n_labels, k)) and precision (hits / k) per row.

    A missing ranked list counts as no hits.
    """
    ranked_k = F.coalesce(F.slice(F.col(ranked), 1, k), F.array().cast("array<string>"))
    hits = hits_column(F.col(labels), ranked_k)
    return df.select(
        "*", hits.alias("hits"),
        (hits / F.least(F.size(labels), F.lit(k))).alias("rate"),
        (hits / F.lit(k)).alias("precision"))


def user_hit_rates(truth: DataFrame, ranked: DataFrame, k: int = 3, user: str = "user_id") -> DataFrame:
    """Per labelled user: hits and rate. ``truth`` has (user, labels); ``ranked`` (user, ranked).

    Lists are attached by key; a labelled user without a ranked list scores 0.
    """
    return with_rates(truth.join(ranked, user, "left"), k)


def summarize_rates(per_user: DataFrame, group: list[str] | None = None) -> DataFrame:
    """n_users, total hits, mean hit rate and mean precision (null with no users)."""
    aggs = [F.count(F.lit(1)).alias("n_users"),
            F.coalesce(F.sum("hits"), F.lit(0)).cast("bigint").alias("hits"),
            F.avg("rate").alias("hit_rate"), F.avg("precision").alias("precision_at_3")]
    return per_user.groupBy(*group).agg(*aggs) if group else per_user.agg(*aggs)


def exact_auc(scored: DataFrame, score: str = "score", label: str = "label") -> float | None:
    """Exact ROC AUC, ties counted half; None when only one class is present.

    Uses Spark's distributed binary metrics with binning off: points are grouped by distinct
    score, which is what counts tied scores half.
    """
    counts = scored.agg(F.count_if(F.col(label) == 1).alias("p"),
                        F.count_if(F.col(label) != 1).alias("n")).first()
    if not counts["p"] or not counts["n"]:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label,
                                              metricName="areaUnderROC", numBins=0)
    data = scored.select(F.col(score).cast("double").alias(score),
                         F.col(label).cast("double").alias(label))
    return float(evaluator.evaluate(data))


def log_loss(probabilities: Column, eps: float = 1e-15) -> Column:
    """Per-row log loss of the probability given to the true class, clipped to [eps, 1]."""
    return -F.log(F.least(F.greatest(probabilities, F.lit(eps)), F.lit(1.0)))
