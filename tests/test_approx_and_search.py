"""Approximate profiles stay within 5% of the exact distinct counts, and the parameter search
draws only inside its space."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from clickrec.config import ModelConfig
from clickrec.plans import log_jobs, model_jobs
from clickrec.plans.common import parsed_log

from .conftest import data_root


def _close(estimate: float, exact: int) -> bool:
    return abs(estimate - exact) <= 0.05 * exact if exact else estimate == 0


def test_approx_profiles_match_exact_counts(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    exact = {r.cohort: r for r in log_jobs.log_profile(spark, data_dir).collect()}
    for r in log_jobs.approx_log_profile(spark, data_dir).collect():
        e = exact[r.cohort]
        assert (r.n_rows, r.first_date, r.last_date) == (e.n_rows, e.first_date, e.last_date)
        assert _close(r.n_users_approx, e.n_users) and _close(r.n_products_approx, e.n_products)
    log = parsed_log(spark, data_dir)
    day = log.groupBy("cohort", "date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("userid").alias("users"),
        F.count_distinct(F.when(F.col("is_click"), F.col("userid"))).alias("clickers"))
    truth = {(r.cohort, r.date): r for r in day.collect()}
    rows = log_jobs.approx_daily_active_users(spark, data_dir).collect()
    assert {(r.cohort, r.date) for r in rows} == set(truth)
    for r in rows:
        t = truth[(r.cohort, r.date)]
        assert r.n_rows == t.n_rows
        assert _close(r.active_users, t.users) and _close(r.clicking_users, t.clickers), (r, t)


def test_search_draws_stay_in_the_space():
    rng = random.Random(42)
    first = model_jobs._draw(rng)
    draws = [first] + [model_jobs._draw(rng, first, 0.3) for _ in range(200)]
    for d in draws:
        for name, (lo, hi) in model_jobs.SEARCH_SPACE.items():
            assert lo <= d[name] <= hi
        params = model_jobs.trial_model(ModelConfig(), d)
        assert params.max_iter == ModelConfig().max_iter and params.max_leaves > max(model_jobs.SEARCH_SPACE["max_depth"])
        assert (params.step_size, params.max_depth, params.l1, params.l2) == (d["learning_rate"], d["max_depth"], d["l1"], d["l2"])
        assert (params.subsampling_rate, params.resample_every, params.column_rate) == (
            d["row_sample"], d["resample_every"], d["col_sample"])
    again = random.Random(42)
    assert model_jobs._draw(again) == first


def test_search_returns_all_trials_and_one_best(spark, sf0001, monkeypatch):
    monkeypatch.setattr(model_jobs, "MAIN_JOB", model_jobs.MAIN_JOB.with_model(max_iter=2, n_folds=2))
    rows = model_jobs.hyperparameter_search(spark, sf0001, n_random=2, n_guided=2).orderBy("trial").collect()
    assert [r.trial for r in rows] == [1, 2, 3, 4]
    best = max(rows, key=lambda r: (r.hit_rate, -r.trial))
    assert [r.trial for r in rows if r.best] == [best.trial]
