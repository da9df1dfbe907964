"""Recommendations for newly delivered logs, feature drift and similar users; all small rows are made up here."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickrec.plans import new_cohorts
from clickrec.plans.common import raw_log
from clickrec.plans.model_jobs import keep_fold_models, score_test_users
from clickrec.plans.similar_users import RANK, rank_by_taste, with_preferences


def test_gap_is_the_largest_difference_of_cumulative_shares(spark):
    rng = np.random.default_rng(3)
    known, other = rng.integers(0, 5, 40), rng.integers(0, 7, 25)

    def long(values):
        rows = [(i, "count", "clicks", int(v)) for i, v in enumerate(values) if v]
        return spark.createDataFrame(rows, "user_id long, family string, value string, x long")

    row = new_cohorts.distribution_gaps(long(known), 40, long(other), 25).first()
    expected = max(abs((known <= v).mean() - (other <= v).mean()) for v in range(8))
    assert row["gap"] == pytest.approx(expected)
    assert (row["share_train"], row["share_cohort"]) == pytest.approx(((known > 0).mean(), (other > 0).mean()))


def test_cohort_without_users_has_no_gap(spark):
    known = spark.createDataFrame([(1, "tier", "2", 1)], "user_id long, family string, value string, x long")
    row = new_cohorts.distribution_gaps(known, 2, known.limit(0), 0).first()
    assert (row["share_train"], row["share_cohort"], row["gap"]) == (0.5, None, None)


def test_delivered_log_is_scored_like_test_users(spark, sf0001):
    kept = keep_fold_models(spark, sf0001)
    delivered = raw_log(spark, sf0001, "test").drop("cohort")
    recs = {r["userid"]: list(r)[1:] for r in new_cohorts.recommend_for_log(spark, sf0001, delivered, kept).collect()}
    scores = {}
    for r in score_test_users(spark, sf0001, kept.path).collect():
        scores.setdefault(r["user_id"], []).append((-r["score"], r["product_id"]))
    assert recs == {user: [p for _, p in sorted(pairs)[:3]] for user, pairs in scores.items()}
    # A user's products don't depend on the other users, nor on later lines.
    one = min(recs)
    alone = delivered.where((F.col("userid") == one) & (F.col("date") < 20200421))
    assert [list(r) for r in new_cohorts.recommend_for_log(spark, sf0001, alone, kept).collect()] == [[one, *recs[one]]]


def test_users_get_products_of_their_own_group(spark):
    rng = np.random.default_rng(1)
    rows = []
    for user in range(60):
        group = user % 2
        cohort = "train" if user < 40 else "test"
        rows += [(cohort, user, 20200410, True, f"{group}{p}") for p in rng.choice(6, 4, replace=False)]
        if cohort == "train":
            rows.append((cohort, user, 20200422, True, f"{group}{rng.integers(6)}"))
    # Someone without clicks, and a later product that nobody clicked before.
    rows += [("test", 99, 20200410, False, None), ("train", 0, 20200423, True, "00new")]
    log = spark.createDataFrame(rows, "cohort string, userid long, date int, is_click boolean, product_id string")
    found = {r["userid"]: r["ranked"] for r in rank_by_taste(log).where("cohort = 'test'").collect()}
    assert len(found) == 21 and all(len(set(ranked)) == 3 for ranked in found.values())
    own = [p[0] == str(user % 2) for user, ranked in found.items() if user != 99 for p in ranked]
    assert np.mean(own) > 0.95
    clicks = {}
    for cohort, _, date, _, product in rows:
        if cohort == "train" and date < 20200421:
            clicks[product] = clicks.get(product, 0) + 1
    assert found[99] == sorted(clicks, key=lambda p: (-clicks[p], p))[:3]


def test_products_and_users_without_history(spark):
    users = spark.createDataFrame([(1, [1.0] + [0.0] * (RANK - 1)), (2, None)], "userid long, factors array<float>")
    factors = {"a": [-2.0] + [0.0] * (RANK - 1), "b": [3.0] + [0.0] * (RANK - 1)}
    found = {r["userid"]: r["preferences"] for r in with_preferences(users, ["a", "b", "c"], factors, {"a": 5}).collect()}
    assert found == {1: [-2.0, 3.0, float("-inf")], 2: [5.0, 0.0, 0.0]}
    assert with_preferences(users.limit(0), [], {}, {}).count() == 0
