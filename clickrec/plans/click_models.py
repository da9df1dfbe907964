"""Click models: from user tables to fold models that are stored, loaded and applied to new users.

Users are joined with the candidate products inside the tasks that train or score, never as a stored table.
What a model needs besides its trees (the feature vocabulary, the cuts of numeric features, the candidates)
is kept with it, so a later session can score a new cohort without the training log.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import JobConfig, ModelConfig
from ..operators import encoding as enc
from ..operators.boosting import USER_COLUMNS, Plan, Questions, Tree, score, train
from ..operators.pairs import assign_folds, drawing_order, seeded_hash
from ..session import write_and_reload
from .pair_jobs import families, fit_catalog

# Cuts per numeric feature, at even shares of the users.
CUTS = 24


@dataclass
class Layout:
    """How users, candidates and pairs become the questions that trees ask."""

    space: enc.FeatureSpace
    families: list[str]
    candidates: list[str]
    encoding: str
    # Numeric columns besides the catalogue's features, such as embeddings.
    extra: list[str] = field(default_factory=list)
    # Cuts of each numeric column, and of each pair feature (a column with one value per candidate).
    cuts: dict[str, list[float]] = field(default_factory=dict)
    pair_cuts: dict[str, list[float]] = field(default_factory=dict)
    # Shares of each user's negative pairs that models may train on.
    ratios: list[float] = field(default_factory=lambda: [1.0])

    def features(self) -> list[tuple[str, str, str]]:
        """(family, value, name) of the user features, in their order."""
        return [*self.space.feature_names(), *(("extra", c, c) for c in self.extra)]

    def questions(self) -> Questions:
        numeric = {i: self.cuts[value] for i, (family, value, _) in enumerate(self.features()) if family in ("count", "extra")}
        asked = [(i, cut) for i in range(len(self.features())) for cut in numeric.get(i, [0.0])]
        n = len(self.candidates)
        candidate = np.eye(n, dtype=bool) if self.encoding == "one_hot" else np.tri(n, max(n - 1, 0), -1, dtype=bool)
        return Questions(len(self.features()), np.array([i for i, _ in asked], int), np.array([c for _, c in asked]),
                         candidate, tuple(map(np.array, self.pair_cuts.values())), len(self.ratios))

    def named_questions(self) -> list[tuple[str, str, str]]:
        """(family, value, name) of the feature that each question is about."""
        features, asked = self.features(), self.questions()
        if self.encoding == "one_hot":
            candidate = [("candidate", p, f"candidate_{p}") for p in self.candidates]
        else:
            candidate = [("candidate", "code", "candidate_code")] * asked.candidate.shape[1]
        pair = [("pair", name, f"pair_{name}") for name, cuts in self.pair_cuts.items() for _ in cuts]
        return [*(features[i] for i in asked.feature), *candidate, *pair]

    def rows(self, users: DataFrame, settings: ModelConfig) -> DataFrame:
        """``users`` in the columns that training and scoring read. Users without labels have none positive.

        ``users`` may have the column sampled: for each of ``ratios``, the negative products to train on.
        """
        names = F.array(*map(F.lit, self.candidates)).cast("array<string>")
        number = F.map_from_arrays(names, F.transform(names, lambda _, i: i))
        numbers = lambda products: F.filter(F.transform(products, lambda p: number[p]), lambda i: i.isNotNull())
        none = F.array().cast("array<int>")
        vectors = self.space.user_vectors(assign_folds(users, settings.n_folds, settings.seed), self.families)
        vector = F.unwrap_udt("user_vec")
        # Spark stores a vector without positions where that is shorter.
        ids = F.coalesce(vector["indices"], F.transform(vector["values"], lambda _, i: i))
        extra = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in self.extra]
        size = self.space.size()
        held = F.pmod(seeded_hash(settings.seed + 1, "user_id"), F.lit(10_000)) < int(settings.early_stop_share * 10_000)
        columns = {
            "held": held,
            "feature_ids": F.concat(ids, F.array(*(F.lit(size + i) for i in range(len(extra)))).cast("array<int>")),
            "feature_values": F.concat(vector["values"], F.array(*extra).cast("array<double>")),
            "positive": numbers(F.col("labels")) if "labels" in users.columns else none,
            "unused": F.flatten(F.transform("sampled", lambda kept, k: F.transform(
                numbers(F.array_except(F.array_except(names, "labels"), kept)), lambda i: i + k * len(self.candidates))))
            if "sampled" in users.columns else none,
            "pair_values": F.flatten(F.array(*map(F.col, self.pair_cuts))) if self.pair_cuts else F.array().cast("array<double>"),
        }
        return vectors.withColumns(columns).select(*USER_COLUMNS)


def with_samples(users: DataFrame, candidates: list[str], ratios: list[float], seed: int) -> DataFrame:
    """``users`` with the column sampled: for each ratio, that share of the user's negative products.

    The draws are those of ``sample_negatives``, made on each user's own row: no pairs are stored, shuffled or joined.
    """
    names = F.array(*map(F.lit, candidates)).cast("array<string>")
    shuffled = users.withColumn("__negatives", drawing_order(F.array_except(names, "labels"), seed, "user_id"))
    kept = lambda ratio: F.slice("__negatives", 1, F.floor(F.lit(ratio) * F.size("__negatives")).cast("int"))
    return shuffled.withColumn("sampled", F.array(*(F.array_sort(kept(ratio)) for ratio in ratios))).drop("__negatives")


def spread_cuts(rows: DataFrame, columns: list[str], count: int = CUTS) -> dict[str, list[float]]:
    """For each numeric column, values that cut its rows in even parts; zero is always among them."""
    if not columns:
        return {}
    shares = [k / count for k in range(count)]
    found = rows.agg(*(F.percentile_approx(F.col(c).cast("double"), shares, 10_000).alias(c) for c in columns)).first()
    return {c: sorted({0.0, *(found[c] or [])}) for c in columns}


def fit_layout(train_users: DataFrame, config: JobConfig, extra: list[str] | None = None,
               pair: list[str] | None = None) -> Layout:
    """The layout fitted on the train user table, whose labels make up the candidates.

    ``extra`` names further numeric columns, ``pair`` array columns with a value per candidate.
    """
    catalog, pruning = fit_catalog(train_users, config)
    counts = [r["value"] for r in catalog.where("family = 'count'").select("value").collect()]
    order = [c for c in train_users.columns if c in counts]
    space = enc.FeatureSpace.fit(pruning, catalog, order)
    products = train_users.select(F.explode("labels").alias("p")).distinct().orderBy("p").collect()
    layout = Layout(space, families(config), [r["p"] for r in products], config.candidate_encoding, extra or [])
    layout.cuts = spread_cuts(train_users, [*space.count_cols, *layout.extra])
    return layout


@dataclass
class ClickModels:
    """Fitted models with their layout: all that is needed to score users."""

    layout: Layout
    start: float
    trees: list[list[Tree]]

    def scored(self, rows: DataFrame, by_fold: bool = False) -> DataFrame:
        """``rows`` (of ``layout.rows``) with ``probabilities``, one per candidate."""
        return score(rows, self.layout.questions(), self.start, self.trees, by_fold)

    def importance(self, model: int, top: int = 30) -> list[tuple]:
        """(rank, family, value, name, importance) of the features with the largest share of the split gain."""
        names, gains = self.layout.named_questions(), {}
        for tree in self.trees[model]:
            for question, gain in zip(tree.question, tree.gain, strict=True):
                if question >= 0:
                    gains[names[question]] = gains.get(names[question], 0.0) + gain
        rows = sorted(gains.items(), key=lambda item: (-item[1], item[0][2]))[:top]
        return [(i + 1, *name, gain / sum(gains.values())) for i, (name, gain) in enumerate(rows)]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the models to a new folder, as one row of JSON."""
        layout = {k: v for k, v in vars(self.layout).items() if k != "space"}
        space = self.layout.space
        content = {"layout": layout, "start": self.start, "trees": [[asdict(t) for t in trees] for trees in self.trees],
                   "counts": space.count_cols, "features": space.feature_names()}
        spark.createDataFrame([(json.dumps(content),)], "value string").coalesce(1).write.text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ClickModels:
        content = json.loads(spark.read.text(path, wholetext=True).first()["value"])
        names = {(family, value): name for family, value, name in content["features"]}
        space = enc.FeatureSpace(content["counts"], [key for key in names if key[0] != "count"], names)
        return cls(Layout(space, **content["layout"]), content["start"],
                   [[Tree(**t) for t in trees] for trees in content["trees"]])


def cross_fit(rows: DataFrame, layout: Layout, settings: ModelConfig) -> ClickModels:
    """One model per fold of users, each trained on the other folds only."""
    return cross_fit_many(rows, layout, [Plan(settings)])[0]


def cross_fit_many(rows: DataFrame, layout: Layout, plans: list[Plan]) -> list[ClickModels]:
    """A cross-fit of each plan, all trained in the same passes over the users."""
    folds = plans[0].settings.n_folds
    plans = [replace(plan, held_fold=fold) for plan in plans for fold in range(folds)]
    start, trees = train(rows, layout.questions(), plans)
    return [ClickModels(layout, start, trees[at:at + folds]) for at in range(0, len(trees), folds)]


def top_products(probabilities: str, candidates: list[str], k: int) -> Column:
    """The ``k`` best-scored candidates of a row, best first, equal ones in order of their id.

    ``probabilities`` has one number per candidate, or is null, and then so is the result.
    """
    by_id = np.array(sorted(range(len(candidates)), key=candidates.__getitem__), int)

    @F.arrow_udf("array<string>")
    def best(lists: pa.Array) -> pa.Array:
        given = lists.is_valid().to_numpy(zero_copy_only=False)
        values = lists.drop_null().flatten().to_numpy(zero_copy_only=False).reshape(given.sum(), len(candidates))
        first = by_id[np.argsort(-values[:, by_id], axis=1, kind="stable")[:, :k]]
        ends = np.concatenate([[0], np.cumsum(given * first.shape[1])]).astype(np.int32)
        products = pa.array(candidates, pa.string()).take(pa.array(first.ravel()))
        return pa.ListArray.from_arrays(pa.array(ends), products, mask=pa.array(~given))

    return best(probabilities)


def by_pair(scored: DataFrame, candidates: list[str], *columns: str, score: str = "score") -> DataFrame:
    """One row per user and candidate: user_id, product_id, ``columns``, and the pair's probability."""
    names = F.array(*map(F.lit, candidates)).cast("array<string>")
    return (scored.select("*", F.posexplode("probabilities").alias("__i", score))
            .select("user_id", F.get(names, "__i").alias("product_id"), *columns,
                    *([F.array_contains("positive", F.col("__i")).cast("int").alias("label")] if "positive" in scored.columns else []),
                    score))
