"""The product-as-class model and its metrics, against numbers worked out by hand or pair by pair."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.linalg import Vectors

from clickrec.config import ModelConfig
from clickrec.operators.metrics import exact_auc
from clickrec.operators.model import class_probabilities, fit_multiclass
from clickrec.plans.model_jobs import multiclass_quality, top_classes

PRODUCTS = ["a", "b", "c", "d"]
# Labels and probabilities of three users: one hit, one hit among ties, and a product that had no chance.
USERS = [(1, ["a"], [0.4, 0.3, 0.2, 0.1]), (2, ["b", "d"], [0.25] * 4), (3, ["d"], [0.1, 0.6, 0.3, 0.0])]


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame(USERS, "user_id long, labels array<string>, probs array<double>")


def _auc(cells):
    """Share of (positive, negative) pairs in the right order, ties counted half."""
    good, bad = ([s for s, y in cells if y == truth] for truth in (1, 0))
    return sum((p > n) + (p == n) / 2 for p in good for n in bad) / (len(good) * len(bad))


def test_quality_of_class_probabilities(scored):
    row = multiclass_quality(scored, PRODUCTS).first()
    cells = [(p, int(name in labels)) for _, labels, probs in USERS for name, p in zip(PRODUCTS, probs, strict=True)]
    assert row["n_users"] == 3
    assert row["precision_at_3"] == pytest.approx((1 / 3 + 1 / 3 + 0) / 3)
    assert row["micro_auc"] == pytest.approx(_auc(cells))
    assert row["log_loss"] == pytest.approx(-(math.log(0.4) + 2 * math.log(0.25) + math.log(1e-15)) / 4)


def test_top_classes_break_ties_by_product(scored):
    found = {}
    for r in top_classes(scored, PRODUCTS, 3).orderBy("userid", "rank").collect():
        found.setdefault(r["userid"], []).append((r["rank"], r["product_id"], r["probability"]))
    assert found == {1: [(1, "a", 0.4), (2, "b", 0.3), (3, "c", 0.2)], 2: [(1, "a", 0.25), (2, "b", 0.25), (3, "c", 0.25)],
                     3: [(1, "b", 0.6), (2, "c", 0.3), (3, "a", 0.1)]}


def test_auc_counts_ties_half_and_needs_both_classes(spark):
    cells = [(0.9, 1), (0.5, 1), (0.5, 0), (0.5, 0), (0.7, 0), (0.1, 1), (0.0, 0)]
    table = spark.createDataFrame(cells, "score double, label int")
    assert exact_auc(table) == pytest.approx(_auc(cells))
    assert exact_auc(table.where("label = 1")) is None


def test_forest_knows_classes_without_rows_and_models_are_averaged(spark):
    rows = [(i, Vectors.dense([float(i % 2), float(i % 5)]), i % 2) for i in range(60)]
    users = spark.createDataFrame(rows, ["user_id", "features", "label"])
    models = [fit_multiclass(users.where(f"user_id % 3 != {k}"), 3, ModelConfig(seed=k)) for k in range(2)]
    one, two, both = ({r["user_id"]: r["probs"] for r in class_probabilities(m, users).collect()}
                      for m in (models[:1], models[1:], models))
    for user, _, label in rows:
        assert len(both[user]) == 3 and both[user][2] == 0 and both[user][label] > 0.8
        assert both[user] == pytest.approx([(x + y) / 2 for x, y in zip(one[user], two[user], strict=True)])


def test_forest_is_fitted_by_no_more_tasks_than_run_at_once(spark):
    context = spark.sparkContext
    rows = [(Vectors.dense([float(i % 2), float(i % 5)]), i % 2) for i in range(200)]
    users = spark.createDataFrame(rows, ["features", "label"]).repartition(5 * context.defaultParallelism)
    context.setJobGroup("forest", "fit a forest on a table of many parts")
    try:
        fit_multiclass(users, 2, ModelConfig())
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("forest") for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(s.numTasks for s in stages if s) <= context.defaultParallelism
