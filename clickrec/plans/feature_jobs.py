"""Per-user feature jobs and the model-free recommenders built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import JobConfig
from ..functions.lookup import join_lookup
from ..operators import features as feat
from ..operators.metrics import summarize_rates, user_hit_rates, with_rates
from ..operators.ranking import global_top_k, personal_top_k, popularity_columns
from ..session import new_output_path, write_and_reload
from ..sources.event_log import null_missing_tokens, write_recommendations
from .common import clean_log, parsed_log, raw_log, rules

CONFIG = JobConfig()
KEYS = ["cohort", "userid"]


def _history_clicks(spark: SparkSession, data_dir: str, cohort: str | None = None) -> DataFrame:
    log = parsed_log(spark, data_dir, cohort, CONFIG)
    return log.filter((F.col("date") < F.lit(CONFIG.cutoff)) & F.col("is_click"))


def clicked_products(spark: SparkSession, data_dir: str) -> DataFrame:
    clicks = _history_clicks(spark, data_dir).filter(F.col("product_id").isNotNull())
    agg = feat.user_aggregates(clicks, {}, CONFIG, clicks=True, categories=False)
    return agg.select(*KEYS, "products", "n_products",
                      F.col("n_product_clicks").alias("n_clicks"))


def keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    agg = feat.user_aggregates(_history_clicks(spark, data_dir), rules(spark, data_dir), CONFIG,
                               clicks=True, categories=False)
    return agg.select(*KEYS, *feat.rule_count_columns(CONFIG))


def module_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    agg = feat.user_aggregates(_history_clicks(spark, data_dir), {}, CONFIG,
                               clicks=True, categories=False)
    cols = feat.module_count_columns(CONFIG)
    total = sum((F.col(c) for c in cols[1:]), F.col(cols[0]))
    return agg.select(*KEYS, *cols, total.alias("n_total"))


def first_last_click(spark: SparkSession, data_dir: str) -> DataFrame:
    agg = feat.user_aggregates(_history_clicks(spark, data_dir), {}, CONFIG,
                               clicks=True, categories=False)
    return agg.select(*KEYS, "first_click_date", "last_click_date", "first_day", "last_day")


def product_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    clicks = _history_clicks(spark, data_dir).filter(F.col("product_id").isNotNull())
    agg = feat.user_aggregates(clicks, {}, CONFIG, clicks=True, categories=False)
    return agg.select(*KEYS, *feat.year_count_columns(CONFIG))


def category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    hist = clean_log(spark, data_dir, None, CONFIG).filter(F.col("date") < F.lit(CONFIG.cutoff))
    agg = feat.user_aggregates(hist, {}, CONFIG, clicks=False, categories=True, net_os=True)
    return agg.select(*KEYS, "titles", "n_titles", "tiers", "nettypes", "n_nettypes",
                      "oses", "n_oses")


def dominant_category(spark: SparkSession, data_dir: str) -> DataFrame:
    hist = (raw_log(spark, data_dir).filter(F.col("date") < F.lit(CONFIG.cutoff))
            .select("cohort", "userid", "date", "nettype", "uaos"))
    hist = null_missing_tokens(hist, ["nettype", "uaos"])
    agg = feat.user_aggregates(hist, {}, CONFIG, clicks=False, categories=False, net_os=True)
    return agg.select(*KEYS, "os_mode", "os_max", "net_mode", "net_max")


def label_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.label_sets(parsed_log(spark, data_dir, "train", CONFIG), CONFIG)


def candidate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products in the label set of any train user with history, with users and clicks."""
    log = parsed_log(spark, data_dir, "train", CONFIG)
    history_users = log.filter(F.col("date") < F.lit(CONFIG.cutoff)).select("userid").distinct()
    label_clicks = log.filter((F.col("date") >= F.lit(CONFIG.cutoff)) & F.col("is_click")
                              & F.col("product_id").isNotNull())
    per_user = (label_clicks.groupBy("userid", "product_id").agg(F.count(F.lit(1)).alias("n"))
                .join(history_users, "userid", "left_semi"))
    return per_user.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_users"),
                                              F.sum("n").cast("bigint").alias("n_clicks"))


def build_user_features(spark: SparkSession, data_dir: str, cohort: str,
                        config: JobConfig = CONFIG) -> DataFrame:
    """The user feature table of one cohort (train carries labels), not yet written."""
    clean = clean_log(spark, data_dir, cohort, config)
    table = feat.user_features(clean, rules(spark, data_dir), config,
                               with_labels=(cohort == "train"), net_os=config.net_os_features)
    return table.drop("cohort")


def user_features_train(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    return write_and_reload(build_user_features(spark, data_dir, "train"), spark,
                            "user_features_train", out_path)


def user_features_test(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    return write_and_reload(build_user_features(spark, data_dir, "test"), spark,
                            "user_features_test", out_path)


def label_repeat_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each labelled user's label set was already clicked in history."""
    log = parsed_log(spark, data_dir, "train", CONFIG)
    agg = feat.user_aggregates(log, {}, CONFIG, clicks=True, categories=False, labels=True)
    labelled = agg.filter((F.col("history_rows") > 0) & (F.col("n_labels") > 0))
    repeated = F.size(F.array_intersect("labels", "products"))
    return labelled.agg(
        F.count(F.lit(1)).alias("n_labelled_users"),
        F.coalesce(F.sum("n_labels"), F.lit(0)).cast("bigint").alias("n_label_products"),
        F.coalesce(F.sum(repeated), F.lit(0)).cast("bigint").alias("n_repeated"),
        (F.sum(repeated) / F.sum("n_labels")).alias("repeat_share"),
        F.count_if(repeated > 0).cast("bigint").alias("users_any_repeat"))


def next_click_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which products users of a product click in the label period, and how much more often than all users do.

    One row per pair of a product in history and a next product that some user clicked in that order, which may
    be the same. A user counts once for a pair. confidence is the share of the product's users who clicked the
    next one, lift that share over the next product's share of all users with history.
    """
    log = parsed_log(spark, data_dir, "train", CONFIG)
    users = feat.user_aggregates(log, {}, CONFIG, clicks=True, categories=False, labels=True) \
        .filter(F.col("history_rows") > 0).select("products", "labels")
    users = write_and_reload(users, spark, "clicked_then_next")
    before = users.select(F.explode("products").alias("product_id"), "labels")
    both = (before.select("product_id", F.explode("labels").alias("next_product_id"))
            .groupBy("product_id", "next_product_id").agg(F.count(F.lit(1)).alias("n_both")))
    n_history = before.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_history"))
    n_next = (users.select(F.explode("labels").alias("next_product_id"))
              .groupBy("next_product_id").agg(F.count(F.lit(1)).alias("n_next")))
    confidence = F.col("n_both") / F.col("n_history")
    return both.join(n_history, "product_id").join(n_next, "next_product_id").select(
        "product_id", "next_product_id", "n_history", "n_next", "n_both", confidence.alias("confidence"),
        (confidence / (F.col("n_next") / F.lit(users.count()))).alias("lift"))


def _labelled_train_users(log: DataFrame) -> DataFrame:
    """(user_id, labels) of train users with history and a non-empty label set."""
    agg = feat.user_aggregates(log, {}, CONFIG, clicks=False, categories=False, labels=True)
    return (agg.filter((F.col("history_rows") > 0) & (F.col("n_labels") > 0))
            .select(F.col("userid").alias("user_id"), "labels"))


def _popularity_eval(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list, DataFrame]:
    log = parsed_log(spark, data_dir, "train", CONFIG)
    hist_clicks = log.filter((F.col("date") < F.lit(CONFIG.cutoff)) & F.col("is_click"))
    top = global_top_k(hist_clicks, CONFIG.k)
    ranked = F.array(*[F.lit(p) for p, _ in top]) if top else F.array().cast("array<string>")
    labelled = _labelled_train_users(log)
    per_user = with_rates(labelled.withColumn("ranked", ranked), CONFIG.k)
    return log, top, per_user


def popularity_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit rate at 3 of recommending history's three most clicked products to everyone."""
    log, top, per_user = _popularity_eval(spark, data_dir)
    n_history = (log.filter(F.col("date") < F.lit(CONFIG.cutoff))
                 .agg(F.count_distinct("userid")).first()[0])
    n_candidates = (per_user.select(F.explode("labels").alias("p"))
                    .agg(F.count_distinct("p")).first()[0])
    top_text = ",".join(p for p, _ in top)
    return summarize_rates(per_user).select(
        F.lit(n_history).cast("bigint").alias("n_history_users"),
        F.col("n_users").alias("n_labelled_users"),
        F.lit(n_candidates).cast("bigint").alias("n_candidates"),
        F.lit(top_text).alias("top_products"), "hits", "hit_rate")


def popularity_precision_at_3(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, per_user = _popularity_eval(spark, data_dir)
    return summarize_rates(per_user).select(F.col("n_users").alias("n_labelled_users"), "hits",
                                            "precision_at_3")


def popularity_submission(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """History's top three for every test user with history, written as the submission file."""
    train = parsed_log(spark, data_dir, "train", CONFIG)
    top = global_top_k(train.filter((F.col("date") < F.lit(CONFIG.cutoff)) & F.col("is_click")),
                       CONFIG.k)
    users = (raw_log(spark, data_dir, "test").filter(F.col("date") < F.lit(CONFIG.cutoff))
             .select("userid").distinct())
    recs = users.select("userid", *popularity_columns(top, CONFIG.k))
    path = out_path or new_output_path(spark, "popularity_submission")
    write_recommendations(recs, path)
    return recs


def _candidate_global_order(spark: SparkSession, data_dir: str, train: DataFrame):
    """Candidates with their train-history click counts, best first, as driver-side lists.

    The candidate set is bounded by the product catalogue; the size check in the collect
    guards that assumption.
    """
    from ..functions.lookup import bounded_rows
    cands = candidate_products(spark, data_dir).select("product_id")
    hist_clicks = (train.filter((F.col("date") < F.lit(CONFIG.cutoff)) & F.col("is_click")
                                & F.col("product_id").isNotNull())
                   .groupBy("product_id").agg(F.count(F.lit(1)).alias("n")))
    ranked = (cands.join(hist_clicks, "product_id", "left")
              .select("product_id", F.coalesce("n", F.lit(0)).alias("n")))
    rows = bounded_rows(ranked, 100_000, "candidate products")
    ordered = sorted(((r["product_id"], int(r["n"])) for r in rows), key=lambda t: (-t[1], t[0]))
    return ordered, cands


def _personal_top(spark: SparkSession, data_dir: str, users_log: DataFrame, users: DataFrame,
                  train: DataFrame) -> DataFrame:
    ordered, cands = _candidate_global_order(spark, data_dir, train)
    own = (users_log.filter((F.col("date") < F.lit(CONFIG.cutoff)) & F.col("is_click")
                            & F.col("product_id").isNotNull())
           .transform(lambda df: join_lookup(df, cands, "product_id", "left_semi"))
           .groupBy("userid", "product_id").agg(F.count(F.lit(1)).alias("own_clicks")))
    return personal_top_k(own, users, ordered, dict(ordered), CONFIG.k)


def personal_popularity_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test user's most clicked candidates, topped up with train popularity."""
    train = parsed_log(spark, data_dir, "train", CONFIG)
    test = parsed_log(spark, data_dir, "test", CONFIG)
    users = test.filter(F.col("date") < F.lit(CONFIG.cutoff)).select("userid").distinct()
    return _personal_top(spark, data_dir, test, users, train)


def personal_history_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit rate at 3 on labelled train users of the own-history-then-popularity recommender."""
    train = parsed_log(spark, data_dir, "train", CONFIG)
    labelled = _labelled_train_users(train)
    top = _personal_top(spark, data_dir, train, labelled.select(F.col("user_id").alias("userid")),
                        train)
    ranked = (top.groupBy("userid").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("rank", "product_id"))), lambda x: x["product_id"])
        .alias("ranked")).withColumnRenamed("userid", "user_id"))
    return summarize_rates(user_hit_rates(labelled, ranked, CONFIG.k)).select(
        F.col("n_users").alias("n_labelled_users"), "hits", "hit_rate")
