"""A newly delivered log beside the train log: recommendations from stored models, their hit rate, and drift.

``delivered`` is a log with the columns of an event log, such as ``import_raw_export`` returns. It trains
nothing and adds no feature or candidate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import encoding as enc
from ..operators import features as feat
from ..operators.clean import clean_event_log, light_clean
from ..operators.features import count_feature_columns
from ..operators.metrics import summarize_rates, with_rates
from ..operators.ranking import global_top_k
from ..session import new_output_path, write_and_reload
from ..sources.event_log import read_city_alias, read_city_tiers, write_recommendations
from .click_models import ClickModels
from .common import parsed_log, raw_log, rules
from .model_jobs import MAIN_JOB, KeptModels, keep_fold_models, submission
from .pair_jobs import families, fit_catalog, test_user_table, train_user_table


def cohort_features(spark: SparkSession, data_dir: str, delivered: DataFrame) -> DataFrame:
    """One row of history features per user of a delivered log, as for test users."""
    clean = clean_event_log(delivered.withColumn("cohort", F.lit("new")), read_city_alias(spark, data_dir),
                            read_city_tiers(spark, data_dir), MAIN_JOB)
    users = feat.user_features(clean, rules(spark, data_dir), MAIN_JOB, with_labels=False).drop("cohort")
    return write_and_reload(users, spark, "user_features_new")


def recommend_for_log(spark: SparkSession, data_dir: str, delivered: DataFrame, kept: KeptModels | None,
                      out_path: str | None = None) -> DataFrame:
    """Three products for each user of a delivered log with history, from stored models, as a submission file."""
    users = cohort_features(spark, data_dir, delivered)
    if kept is None:
        recs = users.select(F.col("user_id").alias("userid"), *(F.lit(None).cast("string").alias(f"pred{i}") for i in (1, 2, 3)))
    else:
        models = ClickModels.load(spark, kept.path)
        recs = submission(models.scored(models.layout.rows(users, MAIN_JOB.model)), models.layout.candidates, MAIN_JOB.k)
    recs = write_and_reload(recs, spark, "new_user_scores")
    write_recommendations(recs, out_path or new_output_path(spark, "recommend_for_log"))
    return recs


def unseen_hit_rate(spark: SparkSession, data_dir: str, delivered: DataFrame) -> DataFrame:
    """Hit rate at 3 of the kept models and of popularity on users of a delivered log who aren't in the train log.

    What these users click later is the truth and nothing else.
    """
    kept = keep_fold_models(spark, data_dir)
    recs = recommend_for_log(spark, data_dir, delivered, kept)
    is_later = (F.col("date") >= MAIN_JOB.cutoff) & F.col("is_click") & F.col("product_id").isNotNull()
    truth = light_clean(delivered.withColumn("cohort", F.lit("new")), MAIN_JOB).where(is_later) \
        .groupBy("userid").agg(F.collect_set("product_id").alias("labels"))
    seen = raw_log(spark, data_dir, "train").select("userid").distinct()
    history = parsed_log(spark, data_dir, "train", MAIN_JOB).where((F.col("date") < MAIN_JOB.cutoff) & F.col("is_click"))
    popular = F.array(*(F.lit(p) for p, _ in global_top_k(history, MAIN_JOB.k))).cast("array<string>")
    judged = write_and_reload(recs.join(truth, "userid").join(seen, "userid", "left_anti").select(
        "labels", F.array_compact(F.array("pred1", "pred2", "pred3")).alias("model"), popular.alias("popularity")),
        spark, "unseen_users")
    n_labels = judged.agg(F.coalesce(F.sum(F.size("labels")), F.lit(0))).first()[0]
    by_popularity, by_model = (summarize_rates(with_rates(judged, MAIN_JOB.k, ranked=name)).first() for name in ("popularity", "model"))
    schema = ("n_users bigint, n_labels bigint, popularity_hits bigint, popularity_hit_rate double, "
              "model_hits bigint, model_hit_rate double, oof_hit_rate double")
    return spark.createDataFrame([(by_model["n_users"], n_labels, by_popularity["hits"], by_popularity["hit_rate"],
                                   by_model["hits"], by_model["hit_rate"], kept and kept.hit_rate)], schema)


def distribution_gaps(known: DataFrame, n_known: int, other: DataFrame, n_other: int) -> DataFrame:
    """How far each feature's distribution over other users lies from that over known ones.

    Both tables hold non-zero features as rows (user_id, family, value, x); all other users have zero. Returns
    (family, value, share_train, share_cohort, gap) for every feature of either table, where gap is the largest
    difference between the shares of users with at most any one number (the Kolmogorov-Smirnov distance).
    """
    counts = known.select("family", "value", "x", F.lit(1).alias("a"), F.lit(0).alias("b")).unionByName(
        other.select("family", "value", "x", F.lit(0).alias("a"), F.lit(1).alias("b"))) \
        .groupBy("family", "value", "x").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    feature = Window.partitionBy("family", "value")
    at_least = feature.orderBy(F.desc("x"))

    def share(count, users: int):
        return count / F.lit(users) if users else F.lit(None).cast("double")

    # Numbers are positive, so the users above any one are those counted from the top; zero adds no larger gap.
    above = share(F.sum("a").over(at_least), n_known) - share(F.sum("b").over(at_least), n_other)
    return counts.withColumn("gap", F.abs(above)).groupBy("family", "value").agg(
        share(F.sum("a"), n_known).alias("share_train"), share(F.sum("b"), n_other).alias("share_cohort"),
        F.max("gap").alias("gap"))


def feature_drift(spark: SparkSession, data_dir: str, delivered: DataFrame) -> DataFrame:
    """For each model feature, how far the test users' and a delivered log's users lie from the train users."""
    train = train_user_table(spark, data_dir)
    _, pruning = fit_catalog(train)
    kept = pruning.where("kept").select("family", "value")
    n_train = train.count()

    def long(users: DataFrame) -> DataFrame:
        return enc.kept_features(enc.long_features(users, count_feature_columns(MAIN_JOB), families(MAIN_JOB)), pruning)

    found = None
    for cohort, users in (("test", test_user_table(spark, data_dir)), ("export", cohort_features(spark, data_dir, delivered))):
        n = users.count()
        gaps = kept.join(distribution_gaps(long(train), n_train, long(users), n), ["family", "value"], "left").select(
            F.lit(cohort).alias("cohort"), "family", "value", "share_train", "share_cohort", "gap")
        found = gaps if found is None else found.unionByName(gaps)
    return found
