"""Encoding and pair jobs: the feature catalog, pruning, aligned feature tables and pair sets.

``prepare_model_data`` is the shared path of every model job: it writes the user feature tables
once, fits the feature layout on train users, and writes the training and scoring pair tables
with their sparse feature vectors. Written tables cut the lineage, so a lost executor replays
only the stage it was running.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import JobConfig
from ..operators import encoding as enc
from ..operators.features import count_feature_columns
from ..operators.pairs import (
    PAIR_FEATURES,
    add_pair_features,
    assign_folds,
    candidate_list,
    expand_pairs,
    own_click_maps,
    sample_negatives,
    seeded_hash,
)
from ..functions.lookup import join_lookup
from ..operators.ranking import dense_rank_distributed
from ..session import new_output_path, write_and_reload
from .common import parsed_log
from .feature_jobs import build_user_features, candidate_products, dominant_category

CONFIG = JobConfig()
SAMPLE_RATIO = 0.3


def families(config: JobConfig) -> list[str]:
    fams = list(config.set_families)
    if config.net_os_features:
        fams += ["os_max", "net_max"]
    return fams


def _with_single_value_sets(users: DataFrame, config: JobConfig) -> DataFrame:
    """Baseline: the greatest network and OS value as one-member sets, for one-hot indicators."""
    if not config.net_os_features:
        return users
    return users.withColumns({"os_max_set": F.array("os_max"), "net_max_set": F.array("net_max")})


@dataclass
class ModelData:
    """Everything the model jobs share, with the written tables read back."""

    config: JobConfig
    train_users: DataFrame
    test_users: DataFrame | None
    catalog: DataFrame
    pruning: DataFrame
    space: enc.FeatureSpace
    candidates: list[str]
    train_pairs: DataFrame
    test_pairs: DataFrame | None

    def feature_names(self) -> list[tuple[str, str, str]]:
        names = self.space.feature_names()
        if self.config.candidate_encoding == "one_hot":
            names += [("candidate", p, f"candidate_{p}") for p in self.candidates]
        else:
            names += [("candidate", "code", "candidate_code")]
        if self.config.pair_features:
            names += [("pair", c[len("pair_"):], c) for c in PAIR_FEATURES]
        return names


def train_user_table(spark: SparkSession, data_dir: str, config: JobConfig = CONFIG) -> DataFrame:
    users = write_and_reload(build_user_features(spark, data_dir, "train", config), spark,
                             "user_features_train")
    return _with_single_value_sets(users, config)


def test_user_table(spark: SparkSession, data_dir: str, config: JobConfig = CONFIG) -> DataFrame:
    users = write_and_reload(build_user_features(spark, data_dir, "test", config), spark,
                             "user_features_test")
    return _with_single_value_sets(users, config)


def fit_catalog(train_users: DataFrame, config: JobConfig = CONFIG) -> tuple[DataFrame, DataFrame]:
    """(catalog, pruning) fitted on the train user table."""
    count_cols = count_feature_columns(config, net_os=config.net_os_features)
    catalog = write_and_reload(enc.feature_catalog(train_users, count_cols, families(config)),
                               train_users.sparkSession, "feature_catalog")
    n_train = train_users.count()
    return catalog, enc.prune_catalog(catalog, n_train, config.min_feature_share)


def _candidate_vectors(pairs: DataFrame, candidates: list[str], config: JobConfig) -> tuple[DataFrame, str]:
    if config.candidate_encoding == "one_hot":
        model = CountVectorizerModel.from_vocabulary(candidates, inputCol="__cand", outputCol="cand_vec",
                                                     binary=True)
        return model.transform(pairs.withColumn("__cand", F.array("product_id"))).drop("__cand"), "cand_vec"
    codes = F.create_map(*[x for i, p in enumerate(candidates) for x in (F.lit(p), F.lit(float(i)))])
    return pairs.withColumn("cand_code", codes[F.col("product_id")]), "cand_code"


def attach_features(pairs: DataFrame, candidates: list[str], config: JobConfig,
                    shares: dict[str, float] | None = None) -> DataFrame:
    """Assemble each pair's model vector: the user's vector, the candidate's encoding, then
    the pair features (which need ``own_clicks`` and ``n_clicks`` on the pair rows)."""
    with_cand, cand_col = _candidate_vectors(pairs, candidates, config)
    inputs = ["user_vec", cand_col]
    if config.pair_features:
        with_cand = add_pair_features(with_cand, shares or {})
        inputs += PAIR_FEATURES
    return VectorAssembler(inputCols=inputs, outputCol="features") \
        .transform(with_cand).drop("user_vec", cand_col, *PAIR_FEATURES, "own_clicks", "n_clicks")


def history_clicks(spark: SparkSession, data_dir: str, cohort: str, config: JobConfig) -> DataFrame:
    """Qualifying history clicks with a valid product, as (userid, product_id)."""
    log = parsed_log(spark, data_dir, cohort, config)
    return (log.filter((F.col("date") < F.lit(config.cutoff)) & F.col("is_click")
                       & F.col("product_id").isNotNull()).select("userid", "product_id"))


def candidate_shares(train_clicks: DataFrame, candidates: list[str]) -> dict[str, float]:
    """Each candidate's share of all train history clicks (0 when never clicked)."""
    counts = (train_clicks.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
              .join(F.broadcast(train_clicks.sparkSession.createDataFrame(
                  [(c,) for c in candidates], "product_id string")), "product_id", "right")
              .select("product_id", F.coalesce("n", F.lit(0)).alias("n")))
    rows = counts.collect()
    total = train_clicks.count()
    return {r["product_id"]: (r["n"] / total if total else 0.0) for r in rows}


def _with_own_clicks(users: DataFrame, spark: SparkSession, data_dir: str, cohort: str,
                     candidates: list[str], config: JobConfig) -> DataFrame:
    """Attach each user's own-click map (one row per user, so the join is at user grain)."""
    if not config.pair_features:
        return users
    maps = own_click_maps(history_clicks(spark, data_dir, cohort, config), candidates) \
        .withColumnRenamed("userid", "user_id")
    return users.join(maps, "user_id", "left")


def prepare_model_data(spark: SparkSession, data_dir: str, config: JobConfig = CONFIG,
                       scoring: bool = True) -> ModelData:
    """Write user tables, fit the feature layout, and write training and scoring pairs.

    Without ``scoring`` the test log is not read, and the test users and their pairs are None.
    """
    fams = families(config)
    train_users = train_user_table(spark, data_dir, config)
    catalog, pruning = fit_catalog(train_users, config)
    count_cols = count_feature_columns(config, net_os=config.net_os_features)
    space = enc.FeatureSpace.fit(pruning, catalog, count_cols)
    candidates = candidate_list(candidate_products(spark, data_dir))
    shares = candidate_shares(history_clicks(spark, data_dir, "train", config), candidates) \
        if config.pair_features else {}

    labelled = space.user_vectors(train_users.filter(F.size("labels") > 0), fams) \
        .select("user_id", "labels", "user_vec")
    labelled = _with_own_clicks(assign_folds(labelled, config.model.n_folds, config.seed),
                                spark, data_dir, "train", candidates, config)
    train_pairs = attach_features(expand_pairs(labelled, candidates), candidates, config, shares) \
        .select("user_id", "product_id", "label", "fold", "features")
    train_pairs = write_and_reload(train_pairs, spark, "training_pairs")

    if not scoring:
        return ModelData(config, train_users, None, catalog, pruning, space, candidates, train_pairs, None)
    test_users = test_user_table(spark, data_dir, config)
    scoring_users = _with_own_clicks(space.user_vectors(test_users, fams).select("user_id", "user_vec"),
                                     spark, data_dir, "test", candidates, config)
    test_pairs = attach_features(expand_pairs(scoring_users, candidates, labels=None), candidates,
                                 config, shares).select("user_id", "product_id", "features")
    test_pairs = write_and_reload(test_pairs, spark, "scoring_pairs")
    return ModelData(config, train_users, test_users, catalog, pruning, space, candidates,
                     train_pairs, test_pairs)


# ---- jobs ------------------------------------------------------------------------------------


def candidate_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal code (0-based, text order) and one-hot feature name of each candidate."""
    cands = candidate_products(spark, data_dir).select("product_id")
    coded = dense_rank_distributed(cands, [F.col("product_id")], "code", start=0)
    return coded.select("product_id", F.col("code").cast("int"),
                        F.concat(F.lit("candidate_"), "product_id").alias("feature"))


def multi_hot_features(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Indicator rows for tier, product and title set members, vocabulary fitted on train."""
    families = list(CONFIG.set_families)
    train = write_and_reload(build_user_features(spark, data_dir, "train"), spark, "user_features_train")
    test = build_user_features(spark, data_dir, "test")
    vocab = enc.set_vocabulary(train, families)
    vocab = write_and_reload(vocab, spark, "set_vocabulary", out_path)
    long_train = enc.long_features(train, [], families).withColumn("cohort", F.lit("train"))
    long_test = (enc.long_features(test, [], families)
                 .transform(lambda df: join_lookup(df, vocab, ["family", "value"], "left_semi"))
                 .withColumn("cohort", F.lit("test")))
    return long_train.unionByName(long_test).select(
        "cohort", "user_id", "family", "value", F.col("x").cast("int"))


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot rows of each user's greatest OS and network value, vocabulary fitted on train."""
    dom = dominant_category(spark, data_dir)
    long = dom.select("cohort", "userid", F.explode(F.array(
        F.struct(F.lit("os_max").alias("feature"), F.col("os_max").alias("value")),
        F.struct(F.lit("net_max").alias("feature"), F.col("net_max").alias("value")))).alias("e")) \
        .select("cohort", "userid", "e.feature", "e.value")
    vocab = long.filter(F.col("cohort") == "train").select("feature", "value").distinct()
    return (join_lookup(long, vocab, ["feature", "value"], "left_semi")
            .select("cohort", "userid", "feature", "value", F.lit(1).alias("x")))


def feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog, _ = fit_catalog(train_user_table(spark, data_dir))
    return catalog


def sparse_feature_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    _, pruning = fit_catalog(train_user_table(spark, data_dir))
    return pruning


def train_feature_matrix(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Kept non-zero features of every train user, written as the table every fold joins."""
    train = train_user_table(spark, data_dir)
    _, pruning = fit_catalog(train)
    long = enc.long_features(train, count_feature_columns(CONFIG), list(CONFIG.set_families))
    return write_and_reload(enc.kept_features(long, pruning), spark, "train_feature_matrix", out_path)


def test_feature_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test users' non-zero features on the kept train features only."""
    _, pruning = fit_catalog(train_user_table(spark, data_dir))
    test = test_user_table(spark, data_dir)
    long = enc.long_features(test, count_feature_columns(CONFIG), list(CONFIG.set_families))
    return enc.kept_features(long, pruning)


def _labelled_users(spark: SparkSession, data_dir: str) -> DataFrame:
    train = write_and_reload(build_user_features(spark, data_dir, "train"), spark, "user_features_train")
    return train.filter(F.size("labels") > 0).select("user_id", "labels")


def positive_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    users = _labelled_users(spark, data_dir)
    return users.select(F.col("user_id").alias("userid"), F.explode("labels").alias("product_id"),
                        F.lit(1).alias("label"))


def negative_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    candidates = candidate_list(candidate_products(spark, data_dir))
    pairs = expand_pairs(_labelled_users(spark, data_dir), candidates)
    return pairs.filter(F.col("label") == 0).select(
        F.col("user_id").alias("userid"), "product_id", F.col("label").cast("int"))


def sampled_negatives(spark: SparkSession, data_dir: str, ratio: float = SAMPLE_RATIO) -> DataFrame:
    return sample_negatives(negative_pairs(spark, data_dir), ratio, CONFIG.seed)


def user_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    n = len(candidate_list(candidate_products(spark, data_dir)))
    users = assign_folds(_labelled_users(spark, data_dir), CONFIG.model.n_folds, CONFIG.seed)
    return users.select(F.col("user_id").alias("userid"), "fold", F.lit(n).cast("bigint").alias("n_pairs"))


def training_pair_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled train users x candidates with label and fold; written with feature vectors."""
    data = prepare_model_data(spark, data_dir, scoring=False)
    return data.train_pairs.select("user_id", "product_id", "label", "fold")


def scoring_pair_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test users with history x candidates; written with aligned feature vectors."""
    data = prepare_model_data(spark, data_dir)
    return data.test_pairs.select("user_id", "product_id")


def shuffled_training_export(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Training pairs numbered in a seeded random order and written in that order."""
    users = assign_folds(_labelled_users(spark, data_dir), CONFIG.model.n_folds, CONFIG.seed)
    pairs = expand_pairs(users, candidate_list(candidate_products(spark, data_dir))) \
        .select("user_id", "product_id", "label", "fold")
    order = [seeded_hash(CONFIG.seed, "user_id", "product_id"), F.col("user_id"), F.col("product_id")]
    numbered = dense_rank_distributed(pairs, order, "shuffle_pos", start=1)
    path = out_path or new_output_path(spark, "shuffled_training_export")
    numbered.orderBy("shuffle_pos").write.parquet(path)
    return spark.read.parquet(path).select("user_id", "product_id", "label", "fold", "shuffle_pos")
