"""Recommendations learned from who clicked what and nothing else: users with like histories share favourites."""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import JobConfig
from ..operators import features as feat
from ..operators.metrics import summarize_rates, with_rates
from ..operators.ranking import dense_rank_distributed
from ..session import checkpoint_dir, new_output_path, write_and_reload
from ..sources.event_log import write_recommendations
from .click_models import top_products
from .common import parsed_log

log = logging.getLogger(__name__)

CONFIG = JobConfig()
# Numbers that describe a user's and a product's taste, the weight of a click against no click, and the penalty.
RANK, WEIGHT, PENALTY, ITERATIONS = 16, 10.0, 0.1, 10


def learn_tastes(clicks: DataFrame, seed: int = CONFIG.seed) -> tuple[DataFrame, DataFrame]:
    """Factors of users and of products, whose inner product is the user's preference for the product.

    ``clicks`` has cohort, userid, product_id and n, the clicks of that user on that product. Returns
    (cohort, userid, factors) and (product_id, factors), for those with any click.
    """
    spark = clicks.sparkSession
    users = dense_rank_distributed(clicks.select("cohort", "userid").distinct(), [F.col("cohort"), F.col("userid")], "user")
    products = dense_rank_distributed(clicks.select("product_id").distinct(), [F.col("product_id")], "item")
    users, products = (write_and_reload(t, spark, name) for t, name in ((users, "taste_users"), (products, "taste_products")))
    # A thousandth click says less than the second: counts enter on a log scale.
    ratings = clicks.join(users, ["cohort", "userid"]).join(products, "product_id").select(
        F.col("user").cast("int"), F.col("item").cast("int"), F.log1p("n").cast("float").alias("rating"))
    ratings = write_and_reload(ratings, spark, "taste_ratings")
    checkpoint_dir(spark)  # long chains of updates are cut there
    model = ALS(rank=RANK, maxIter=ITERATIONS, regParam=PENALTY, implicitPrefs=True, alpha=WEIGHT, seed=seed,
                userCol="user", itemCol="item", ratingCol="rating").fit(ratings)
    factors = [f.withColumnRenamed("features", "factors") for f in (model.userFactors, model.itemFactors)]
    return (users.join(factors[0].withColumnRenamed("id", "user"), "user").drop("user"),
            products.join(factors[1].withColumnRenamed("id", "item"), "item").drop("item"))


def with_preferences(users: DataFrame, candidates: list[str], product_factors: dict[str, list[float]],
                     clicks: dict[str, int]) -> DataFrame:
    """``users`` (with factors, or null) and ``preferences``, one number per candidate.

    A candidate without factors comes last. A user without any prefers what everyone clicked most.
    """
    known = np.array([c in product_factors for c in candidates], bool)
    matrix = np.array([product_factors.get(c, [0.0] * RANK) for c in candidates], np.float64).reshape(-1, RANK)
    popular = np.array([clicks.get(c, 0) for c in candidates], np.float64)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            factors = batch.column("factors")
            found = np.tile(popular, (batch.num_rows, 1))
            has = factors.is_valid().to_numpy(zero_copy_only=False)
            own = factors.drop_null().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, RANK)
            found[has] = np.where(known, own @ matrix.T, -np.inf)
            ends = pa.array(np.arange(batch.num_rows + 1) * len(candidates), pa.int32())
            yield pa.record_batch([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(found.ravel()))],
                                  [*batch.schema.names, "preferences"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in users.schema)
    return users.mapInArrow(scored, f"{fields}, preferences array<double>")


def rank_by_taste(log_rows: DataFrame, config: JobConfig = CONFIG) -> DataFrame:
    """(cohort, userid, labels, ranked): the ``k`` most preferred candidates of every user with history.

    ``log_rows`` is the parsed log of cohorts train and test. Candidates are the label-period products of train
    users with history; apart from that, only history clicks count.
    """
    spark = log_rows.sparkSession
    history = (F.col("date") < config.cutoff) & F.col("is_click") & F.col("product_id").isNotNull()
    clicks = write_and_reload(log_rows.where(history).groupBy("cohort", "userid", "product_id").agg(F.count("*").alias("n")),
                              spark, "taste_clicks")
    users = feat.user_aggregates(log_rows, {}, config, clicks=False, categories=False, labels=True) \
        .where("history_rows > 0").select("cohort", "userid", "labels")
    users = write_and_reload(users, spark, "taste_cohorts")
    candidates = [r["p"] for r in users.where("cohort = 'train'").select(F.explode("labels").alias("p")).distinct().orderBy("p").collect()]
    popular = dict(clicks.where((F.col("cohort") == "train") & F.col("product_id").isin(candidates))
                   .groupBy("product_id").agg(F.sum("n")).collect())
    if clicks.isEmpty():
        users, factors = users.withColumn("factors", F.lit(None).cast("array<float>")), {}
    else:
        tastes, product_factors = learn_tastes(clicks)
        users = users.join(tastes, ["cohort", "userid"], "left")
        factors = dict(product_factors.where(F.col("product_id").isin(candidates)).select("product_id", "factors").collect())
    ranked = with_preferences(users, candidates, factors, popular)
    return write_and_reload(ranked.select("cohort", "userid", "labels", top_products("preferences", candidates, config.k).alias("ranked")),
                            spark, "taste_rankings")


def recommend_by_similar_users(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Each test user's three products that users with similar click histories favour, written as a submission file.

    Logs the hit rate at 3 on labelled train users, whose later clicks the preferences never saw.
    """
    ranked = rank_by_taste(parsed_log(spark, data_dir, None, CONFIG))
    rate = summarize_rates(with_rates(ranked.where("cohort = 'train' and size(labels) > 0"), CONFIG.k)).first()
    log.warning("similar users: hit rate at %d = %s over %s users", CONFIG.k, rate["hit_rate"], rate["n_users"])
    recs = ranked.where("cohort = 'test'").select(
        "userid", *(F.get("ranked", F.lit(i)).alias(f"pred{i + 1}") for i in range(CONFIG.k)))
    write_recommendations(recs, out_path or new_output_path(spark, "recommend_by_similar_users"))
    return recs
