"""Model jobs: cross-fitted click models, their scores and metrics, and the full recommenders.

One boosted-tree model is trained per user-grouped fold, on user tables that are written once. Scores and
recommendations are written to the shared output folder; the submission file has the header
``userid,pred1,pred2,pred3``.
"""

from __future__ import annotations

import logging
import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import BASELINE, MAIN, JobConfig, ModelConfig
from ..operators import model as mdl
from ..operators.boosting import Plan, train
from ..operators.metrics import exact_auc, log_loss, summarize_rates, with_rates
from ..operators.pairs import own_click_maps
from ..operators.ranking import ranked_lists, top_k_per_user
from ..session import new_output_path, write_and_reload
from ..sources.event_log import write_recommendations
from .click_models import (
    ClickModels, Layout, by_pair, cross_fit, cross_fit_many, fit_layout, spread_cuts, top_products, with_samples)
from .feature_jobs import personal_history_hit_rate, popularity_hit_rate
from .pair_jobs import ModelData, history_clicks, prepare_model_data, test_user_table, train_user_table

log = logging.getLogger(__name__)

MAIN_JOB = MAIN
BASELINE_JOB = BASELINE
OWN_CLICKS_JOB = replace(MAIN, pair_features=True)
# A user's own clicks on a candidate, their share of the user's clicks, and the candidate's share of all clicks.
OWN_CLICKS = ["own_clicks", "own_share", "candidate_share"]


# ---- shared steps ----------------------------------------------------------------------------


@dataclass
class TrainingData:
    """Labelled train users in the columns that training reads, with the layout fitted on all train users."""

    config: JobConfig
    layout: Layout
    # Labelled users with their features, and the same users as rows for training.
    labelled: DataFrame
    rows: DataFrame


def with_own_clicks(users: DataFrame, clicks: DataFrame, train_clicks: DataFrame, candidates: list[str]) -> DataFrame:
    """``users`` with the arrays OWN_CLICKS: one value per candidate. Clicks are (userid, product_id) rows."""
    maps = own_click_maps(clicks, candidates).withColumnRenamed("userid", "user_id") \
        .withColumnsRenamed({"own_clicks": "__own", "n_clicks": "__n"})
    counts = dict(train_clicks.where(F.col("product_id").isin(candidates)).groupBy("product_id").count().collect())
    total = train_clicks.count() or 1
    names = F.array(*map(F.lit, candidates)).cast("array<string>")
    return users.join(maps, "user_id", "left").withColumns({
        "own_clicks": F.transform(names, lambda p: F.coalesce(F.col("__own")[p], F.lit(0)).cast("double")),
        "candidate_share": F.array(*(F.lit(counts.get(c, 0) / total) for c in candidates)).cast("array<double>"),
    }).withColumn("own_share", F.transform("own_clicks", lambda n: F.coalesce(n / F.col("__n"), F.lit(0.0)))).drop("__own", "__n")


def pair_cuts(users: DataFrame, columns: list[str]) -> dict[str, list[float]]:
    """Cuts of array columns with one value per candidate, spread over all pairs."""
    return {c: spread_cuts(users.select(F.explode(c).alias(c)), [c])[c] for c in columns}


def _training_data(spark: SparkSession, data_dir: str, config: JobConfig) -> TrainingData:
    users = train_user_table(spark, data_dir, config)
    layout = fit_layout(users, config)
    labelled = users.where(F.size("labels") > 0)
    if config.pair_features:
        clicks = history_clicks(spark, data_dir, "train", config)
        labelled = with_own_clicks(labelled, clicks, clicks, layout.candidates)
        layout.pair_cuts = pair_cuts(labelled, OWN_CLICKS)
    if config.negative_ratio < 1:
        layout.ratios = [config.negative_ratio]
        labelled = with_samples(labelled, layout.candidates, layout.ratios, config.seed)
    rows = write_and_reload(layout.rows(labelled, config.model), spark, "training_users")
    return TrainingData(config, layout, labelled, rows)


def _scoring_rows(spark: SparkSession, data_dir: str, data: TrainingData) -> DataFrame:
    """The test users in the columns that scoring reads."""
    users = test_user_table(spark, data_dir, data.config)
    if data.config.pair_features:
        own, everyone = (history_clicks(spark, data_dir, cohort, data.config) for cohort in ("test", "train"))
        users = with_own_clicks(users, own, everyone, data.layout.candidates)
    return data.layout.rows(users, data.config.model)


def _out_of_fold(models: ClickModels, rows: DataFrame, name: str = "oof_scores") -> DataFrame:
    """The labelled users with the probabilities of the model that never saw them, written."""
    scored = models.scored(rows, by_fold=True).select("user_id", "fold", "held", "positive", "probabilities")
    return write_and_reload(scored, rows.sparkSession, name)


def hit_rate_by_fold(scored: DataFrame, candidates: list[str], k: int) -> DataFrame:
    """Hit rate at k per fold and over all folds (fold null) from out-of-fold probabilities."""
    names = F.array(*map(F.lit, candidates)).cast("array<string>")
    per_user = with_rates(scored.select("fold", F.transform("positive", lambda i: F.get(names, i)).alias("labels"),
                                        top_products("probabilities", candidates, k).alias("ranked")), k)
    overall = summarize_rates(per_user).withColumn("fold", F.lit(None).cast("int"))
    return summarize_rates(per_user, ["fold"]).unionByName(overall).select(
        F.col("fold").cast("int"), "n_users", "hits", "hit_rate")


def overall_hit_rate(scored: DataFrame, candidates: list[str], k: int):
    """The row of ``hit_rate_by_fold`` over all folds."""
    return hit_rate_by_fold(scored, candidates, k).where("fold is null").first()


def submission(scored: DataFrame, candidates: list[str], k: int = 3) -> DataFrame:
    """Top-k products per user as ``userid, pred1..predk``, ties by product id."""
    best = scored.select(F.col("user_id").alias("userid"), top_products("probabilities", candidates, k).alias("best"))
    return best.select("userid", *(F.get("best", F.lit(i)).alias(f"pred{i + 1}") for i in range(k)))


def _written_submission(spark: SparkSession, recs: DataFrame, name: str, out_path: str | None) -> DataFrame:
    """Write the submission file and return it read back."""
    path = out_path or new_output_path(spark, name)
    write_recommendations(recs, path)
    return spark.read.schema(recs.schema).option("header", "true").csv(path) \
        .select("userid", "pred1", "pred2", "pred3")


# ---- recommenders ----------------------------------------------------------------------------


def _recommend(spark: SparkSession, data_dir: str, config: JobConfig, name: str,
               out_path: str | None) -> DataFrame:
    data = _training_data(spark, data_dir, config)
    models, names = cross_fit(data.rows, data.layout, config.model), data.layout.candidates
    overall = overall_hit_rate(_out_of_fold(models, data.rows), names, config.k)
    log.warning("%s: out-of-fold hit rate at %d = %s over %s users", name, config.k,
                overall["hit_rate"], overall["n_users"])
    scored = models.scored(_scoring_rows(spark, data_dir, data))
    return _written_submission(spark, submission(scored, names, config.k), name, out_path)


def recommend_main(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """From both logs to each test user's three products (five-fold boosted trees)."""
    return _recommend(spark, data_dir, MAIN_JOB, "recommend_main", out_path)


def recommend_baseline(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The baseline variant: network and OS features, ordinal candidate code, no stacking."""
    return _recommend(spark, data_dir, BASELINE_JOB, "recommend_baseline", out_path)


def recommend_own_clicks(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """As recommend_main, with the user's own history clicks on the candidate as features."""
    return _recommend(spark, data_dir, OWN_CLICKS_JOB, "recommend_own_clicks", out_path)


def recommend_stacked(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Each test user's three best products by the second-level model's score."""
    _, test, names = _stacked(spark, data_dir)
    return _written_submission(spark, submission(test, names, MAIN_JOB.k), "recommend_stacked", out_path)


# ---- scores and metrics ----------------------------------------------------------------------


def model_vs_yardsticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit rate at 3 of popularity, own history and the click model, on the same labelled users."""
    popular = popularity_hit_rate(spark, data_dir).first()
    own = personal_history_hit_rate(spark, data_dir).first()
    n_users, model = popular["n_labelled_users"], {"hits": 0, "hit_rate": None}
    if n_users:
        model = oof_hit_rate(spark, data_dir).filter(F.col("fold").isNull()).first()
    rates = [row[c] for row in (popular, own, model) for c in ("hits", "hit_rate")]
    schema = ("n_users bigint, popularity_hits bigint, popularity_hit_rate double, own_history_hits bigint, "
              "own_history_hit_rate double, model_hits bigint, model_hit_rate double")
    return spark.createDataFrame([(n_users, *rates)], schema)


def oof_cross_fit(spark: SparkSession, data_dir: str, models_path: str | None = None) -> DataFrame:
    """Every training pair with its out-of-fold score. The fold models are kept at ``models_path``."""
    data = _training_data(spark, data_dir, MAIN_JOB)
    models = cross_fit(data.rows, data.layout, MAIN_JOB.model)
    models.save(spark, models_path or new_output_path(spark, "fold_models"))
    return by_pair(_out_of_fold(models, data.rows), data.layout.candidates, "fold").select(
        "user_id", "product_id", "label", "fold", "score")


@dataclass
class KeptModels:
    """Where fold models are stored, and their hit rate at k on the users that each never saw."""

    path: str
    hit_rate: float | None


def keep_fold_models(spark: SparkSession, data_dir: str, path: str | None = None) -> KeptModels | None:
    """Train the fold models on the train log and store them; None if no train user has a label."""
    data = _training_data(spark, data_dir, MAIN_JOB)
    if not data.layout.candidates:
        return None
    models = cross_fit(data.rows, data.layout, MAIN_JOB.model)
    path = path or new_output_path(spark, "fold_models")
    models.save(spark, path)
    rate = overall_hit_rate(_out_of_fold(models, data.rows), data.layout.candidates, MAIN_JOB.k)
    return KeptModels(path, rate["hit_rate"])


def score_test_users(spark: SparkSession, data_dir: str, models_path: str) -> DataFrame:
    """Every test pair with the mean probability of stored fold models; nothing is trained."""
    models = ClickModels.load(spark, models_path)
    rows = models.layout.rows(test_user_table(spark, data_dir, MAIN_JOB), MAIN_JOB.model)
    return by_pair(models.scored(rows), models.layout.candidates).select("user_id", "product_id", "score")


def click_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one click model on all training pairs and describe it, one row per tree."""
    data = _training_data(spark, data_dir, MAIN_JOB)
    _, (trees,) = train(data.rows, data.layout.questions(), [Plan(MAIN_JOB.model)])

    def depth(tree, node=0):
        return 0 if tree.question[node] < 0 else 1 + max(depth(tree, tree.yes[node]), depth(tree, tree.no[node]))

    rows = [(i, MAIN_JOB.model.step_size, depth(t), len(t.question), len(data.layout.features())) for i, t in enumerate(trees)]
    return spark.createDataFrame(rows, "tree int, weight double, depth int, n_nodes int, n_features int")


def _test_scores(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """The test users with the fold models' mean probabilities, and the candidates."""
    data = _training_data(spark, data_dir, MAIN_JOB)
    models = cross_fit(data.rows, data.layout, MAIN_JOB.model)
    scored = models.scored(_scoring_rows(spark, data_dir, data)).select("user_id", "probabilities")
    return write_and_reload(scored, spark, "test_scores"), data.layout.candidates


def ensemble_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return by_pair(*_test_scores(spark, data_dir))


def scores_to_submission(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Top three per user from the ensemble's test scores, written as the submission file."""
    return _written_submission(spark, submission(*_test_scores(spark, data_dir)), "scores_to_submission", out_path)


def oof_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    data = _training_data(spark, data_dir, MAIN_JOB)
    scored = _out_of_fold(cross_fit(data.rows, data.layout, MAIN_JOB.model), data.rows)
    return hit_rate_by_fold(scored, data.layout.candidates, MAIN_JOB.k)


def oof_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC per fold on held-out and on training pairs, and over all held-out scores."""
    data = _training_data(spark, data_dir, MAIN_JOB)
    models, names = cross_fit(data.rows, data.layout, MAIN_JOB.model), data.layout.candidates
    held_out = by_pair(_out_of_fold(models, data.rows), names, "fold")
    rows = []
    for i in [*range(len(models.trees)), None]:
        valid, trained = held_out, None
        if i is not None:
            valid = held_out.where(F.col("fold") == i)
            one = ClickModels(models.layout, models.start, [models.trees[i]])
            trained = exact_auc(by_pair(one.scored(data.rows.where((F.col("fold") != i) & ~F.col("held"))), names))
        counts = valid.agg(F.count(F.lit(1)), F.count_if(F.col("label") == 1)).first()
        rows.append((i, counts[0], counts[1], trained, exact_auc(valid)))
    schema = "fold int, n_pairs bigint, n_positive bigint, train_auc double, valid_auc double"
    return spark.createDataFrame(rows, schema)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 most important features of fold 0's model, as shares of total split gain."""
    data = _training_data(spark, data_dir, MAIN_JOB)
    start, trees = train(data.rows, data.layout.questions(), [Plan(MAIN_JOB.model, held_fold=0)])
    schema = "rank int, family string, value string, name string, importance double"
    return spark.createDataFrame(ClickModels(data.layout, start, trees).importance(0), schema)


def _stacked(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, list[str]]:
    """Train and test users with the probabilities of both levels: score1, and level two's probabilities."""
    data = _training_data(spark, data_dir, MAIN_JOB)
    settings, names = MAIN_JOB.model, data.layout.candidates
    level1 = cross_fit(data.rows, data.layout, settings)

    def with_score1(scored: DataFrame, name: str) -> DataFrame:
        rows = scored.withColumn("score1", F.col("probabilities")).withColumn("pair_values", F.col("probabilities"))
        return write_and_reload(rows.drop("probabilities"), spark, name)

    known = with_score1(level1.scored(data.rows, by_fold=True), "stacked_train_users")
    new = with_score1(level1.scored(_scoring_rows(spark, data_dir, data)), "stacked_test_users")
    layout = replace(data.layout, pair_cuts=pair_cuts(known, ["score1"]))
    level2 = cross_fit(known, layout, settings)
    train_scores = write_and_reload(level2.scored(known, by_fold=True), spark, "stacked_oof")
    for name, scored in (("one", known.withColumn("probabilities", F.col("score1"))), ("two", train_scores)):
        log.warning("level-%s out-of-fold hit rate at %d = %s", name, MAIN_JOB.k, overall_hit_rate(scored, names, MAIN_JOB.k)["hit_rate"])
    return train_scores, level2.scored(new), names


def stacked_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level two: the same cross-fit with the level-one score as one more feature."""
    known, new, names = _stacked(spark, data_dir)
    both = known.withColumn("cohort", F.lit("train")).unionByName(new.withColumn("cohort", F.lit("test")))
    at = F.array_position(F.array(*map(F.lit, names)).cast("array<string>"), F.col("product_id"))
    return by_pair(both, names, "cohort", "score1", score="score2").select(
        "cohort", "user_id", "product_id", F.get("score1", (at - 1).cast("int")).alias("score1"), "score2")


# ---- hyperparameter search -------------------------------------------------------------------

SEARCH_SPACE = {
    "learning_rate": (0.06, 0.24), "max_depth": (10, 14), "l1": (0.0, 10.0), "l2": (0.0, 10.0),
    "row_sample": (0.7, 1.0), "resample_every": (1, 10), "col_sample": (0.7, 1.0),
}
INTEGER_PARAMS = {"max_depth", "resample_every"}
# Enough leaves for trees of any depth searched.
TRIAL_LEAVES = 16


def _draw(rng: random.Random, around: dict | None = None, radius: float = 1.0) -> dict:
    out = {}
    for name, (lo, hi) in SEARCH_SPACE.items():
        if around is None:
            v = rng.uniform(lo, hi)
        else:
            span = (hi - lo) * radius
            v = min(hi, max(lo, around[name] + rng.uniform(-span, span)))
        out[name] = int(round(v)) if name in INTEGER_PARAMS else float(v)
    return out


def trial_model(base: ModelConfig, p: dict) -> ModelConfig:
    """A trial's boosting parameters as model settings."""
    return replace(base, step_size=p["learning_rate"], max_depth=p["max_depth"], max_leaves=TRIAL_LEAVES, l1=p["l1"], l2=p["l2"],
                   subsampling_rate=p["row_sample"], resample_every=p["resample_every"], column_rate=p["col_sample"])


def hyperparameter_search(spark: SparkSession, data_dir: str, n_random: int = 16, n_guided: int = 16) -> DataFrame:
    """Random then guided search of seven parameters by out-of-fold hit rate at 3.

    The random trials run first, then the guided ones, drawn near the best of them. All share one stored table
    of users, and the models of all trials of a kind are trained in the same passes over it.
    """
    data = _training_data(spark, data_dir, MAIN_JOB)
    rng = random.Random(MAIN_JOB.seed)
    trials: list[tuple[dict, float]] = []

    def rate(models: ClickModels) -> float:
        scored = models.scored(data.rows, by_fold=True)
        return float(overall_hit_rate(scored, data.layout.candidates, MAIN_JOB.k)["hit_rate"] or 0.0)

    def run(params: list[dict]) -> None:
        fits = cross_fit_many(data.rows, data.layout, [Plan(trial_model(MAIN_JOB.model, p)) for p in params])
        with ThreadPoolExecutor(max_workers=4) as pool:
            trials.extend(zip(params, pool.map(rate, fits), strict=True))

    run([_draw(rng) for _ in range(n_random)])
    best = max(trials, key=lambda t: t[1])[0]
    run([_draw(rng, best, 0.2) for _ in range(n_guided)])
    best_i = max(range(len(trials)), key=lambda i: (trials[i][1], -i))
    rows = [(i + 1, p["learning_rate"], p["max_depth"], p["l1"], p["l2"], p["row_sample"],
             p["resample_every"], p["col_sample"], h, i == best_i) for i, (p, h) in enumerate(trials)]
    schema = ("trial int, learning_rate double, max_depth int, l1 double, l2 double, row_sample double, "
              "resample_every int, col_sample double, hit_rate double, best boolean")
    return spark.createDataFrame(rows, schema)


# ---- multiclass variant ----------------------------------------------------------------------


def _multiclass_inputs(data: ModelData) -> tuple[DataFrame, DataFrame | None, list[str]]:
    """Positive rows with user vectors and class index, and the test user vectors if there are test users."""
    from .pair_jobs import families
    fams = families(data.config)
    cands = data.candidates
    index = F.create_map(*[x for i, p in enumerate(cands) for x in (F.lit(p), F.lit(i))])
    train_vecs = data.space.user_vectors(data.train_users.filter(F.size("labels") > 0), fams, out_col="features")
    folds = data.train_pairs.select("user_id", "fold").distinct()
    positives = (train_vecs.select("user_id", "labels", "features").join(folds, "user_id")
                 .withColumn("product_id", F.explode("labels"))
                 .withColumn("label", index[F.col("product_id")]))
    test_vecs = None
    if data.test_users is not None:
        test_vecs = data.space.user_vectors(data.test_users, fams, out_col="features").select("user_id", "features")
    return positives, test_vecs, cands


def _multiclass_fit(spark: SparkSession, data_dir: str, scoring: bool):
    data = prepare_model_data(spark, data_dir, MAIN_JOB, scoring)
    positives, test_vecs, cands = _multiclass_inputs(data)
    positives = write_and_reload(positives, spark, "multiclass_positives")
    users = positives.select("user_id", "labels", "fold", "features").dropDuplicates(["user_id"])
    n_folds = MAIN_JOB.model.n_folds
    with ThreadPoolExecutor(max_workers=n_folds) as pool:
        models = list(pool.map(lambda i: mdl.fit_multiclass(
            positives.filter(F.col("fold") != i), len(cands), MAIN_JOB.model), range(n_folds)))
    oof = [mdl.class_probabilities([m], users.filter(F.col("fold") == i)) for i, m in enumerate(models)]
    oof_all = oof[0]
    for o in oof[1:]:
        oof_all = oof_all.unionByName(o)
    return models, oof_all, test_vecs, cands


def _long_probabilities(df: DataFrame, cands: list[str]) -> DataFrame:
    names = F.array(*[F.lit(p) for p in cands])
    return (df.select("*", F.posexplode("probs").alias("__i", "probability"))
            .withColumn("product_id", F.element_at(names, F.col("__i") + 1)).drop("__i", "probs"))


def top_classes(probs: DataFrame, cands: list[str], k: int = 3) -> DataFrame:
    """Each user's ``k`` most probable products with rank and probability, ties by product id."""
    top = top_k_per_user(_long_probabilities(probs, cands).withColumnRenamed("probability", "score"), k)
    return top.select(F.col("user_id").alias("userid"), F.col("rank").cast("int"), "product_id",
                      F.col("score").alias("probability"))


def multiclass_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test user's three most probable candidates under the product-as-class model."""
    models, _, test_vecs, cands = _multiclass_fit(spark, data_dir, scoring=True)
    return top_classes(mdl.class_probabilities(models, test_vecs).drop("features"), cands)


def multiclass_quality(scored: DataFrame, cands: list[str]) -> DataFrame:
    """Precision at 3, micro AUC and log loss of class probabilities.

    ``scored`` has one row per user: user_id, labels, and probs with one number per product of ``cands``.
    """
    spark = scored.sparkSession
    long = _long_probabilities(scored, cands)
    long = write_and_reload(long.withColumn("truth", F.array_contains("labels", F.col("product_id")).cast("int")),
                            spark, "multiclass_oof")
    ranked = ranked_lists(top_k_per_user(long.withColumnRenamed("probability", "score"), 3))
    per_user = with_rates(long.select("user_id", "labels").dropDuplicates(["user_id"])
                          .join(ranked, "user_id", "left"), 3)
    prec = summarize_rates(per_user).first()
    auc = exact_auc(long.select(F.col("probability").alias("score"), F.col("truth").alias("label")))
    loss = long.filter(F.col("truth") == 1).agg(F.avg(log_loss(F.col("probability")))).first()[0]
    schema = "n_users bigint, precision_at_3 double, micro_auc double, log_loss double"
    return spark.createDataFrame([(prec["n_users"], prec["precision_at_3"], auc, loss)], schema)


def multiclass_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out precision at 3, micro AUC and log loss of the multiclass model."""
    _, oof, _, cands = _multiclass_fit(spark, data_dir, scoring=False)
    return multiclass_quality(oof.drop("features"), cands)
