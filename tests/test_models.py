"""Click models judged on held-out users: out-of-fold scores cover every pair once, rank
positives well above chance, and the submission names three distinct candidates per user."""

from __future__ import annotations

import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from clickrec.operators.metrics import exact_auc
from clickrec.plans import model_jobs
from clickrec.plans.click_models import ClickModels, by_pair, cross_fit
from clickrec.plans.common import rules
from clickrec.plans.feature_jobs import candidate_products, personal_history_hit_rate, popularity_hit_rate, user_features_test
from clickrec.plans.pair_jobs import negative_pairs, positive_pairs, user_folds

from .conftest import data_root

FEW_TREES = replace(model_jobs.MAIN_JOB, model=replace(model_jobs.MAIN_JOB.model, max_iter=2))


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="module")
def fitted(spark, folder):
    data = model_jobs._training_data(spark, folder, model_jobs.MAIN_JOB)
    models = cross_fit(data.rows, data.layout, data.config.model)
    return data, models, model_jobs._out_of_fold(models, data.rows)


def test_out_of_fold_scores_cover_each_pair_once(spark, folder, fitted):
    data, models, scored = fitted
    fold = {r.userid: r.fold for r in user_folds(spark, folder).collect()}
    pairs = {(r.userid, r.product_id, r.label, fold[r.userid]) for part in (positive_pairs, negative_pairs)
             for r in part(spark, folder).collect()}
    rows = by_pair(scored, data.layout.candidates, "fold").collect()
    assert len(rows) == len(pairs) and len(models.trees) == 5
    assert {(r.user_id, r.product_id, r.label, r.fold) for r in rows} == pairs
    assert all(0.0 <= r.score <= 1.0 for r in rows)


def test_held_out_ranking_beats_chance(fitted):
    data, _, scored = fitted
    auc = exact_auc(by_pair(scored, data.layout.candidates))
    assert auc is not None and auc > 0.65, auc
    rates = model_jobs.hit_rate_by_fold(scored, data.layout.candidates, 3)
    overall = rates.filter(F.col("fold").isNull()).first()
    chance = 3 / len(data.layout.candidates)
    assert overall["hit_rate"] > 5 * chance, (overall["hit_rate"], chance)
    assert rates.filter(F.col("fold").isNotNull()).count() == 5


def test_loaded_models_score_test_users_like_fresh_ones(spark, folder, fitted, tmp_path):
    data, models, _ = fitted
    models.save(spark, str(tmp_path / "models"))
    loaded = ClickModels.load(spark, str(tmp_path / "models"))
    rows = model_jobs._scoring_rows(spark, folder, data)
    fresh = {r.user_id: r.probabilities for r in models.scored(rows).collect()}
    again = loaded.layout.rows(user_features_test(spark, folder), data.config.model)
    assert {r.user_id: r.probabilities for r in loaded.scored(again).collect()} == fresh
    recs = model_jobs.submission(models.scored(rows), data.layout.candidates).collect()
    assert {r.userid for r in recs} == set(fresh)
    candidates = {r.product_id for r in candidate_products(spark, folder).collect()}
    assert set(data.layout.candidates) == candidates
    for r in recs:
        named = list(r[1:])
        assert len(set(named)) == 3 and set(named) <= candidates
        assert named == sorted(candidates, key=lambda p: (-fresh[r.userid][data.layout.candidates.index(p)], p))[:3]


def test_stacked_scores_cover_training_and_scoring_pairs(spark, fitted):
    small = os.path.join(data_root(), "sf0.001")
    rows = model_jobs.stacked_scores(spark, small).collect()
    candidates = [r.product_id for r in candidate_products(spark, small).collect()]
    known = {(r.userid, r.product_id) for part in (positive_pairs, negative_pairs) for r in part(spark, small).collect()}
    new = {(r.user_id, p) for r in user_features_test(spark, small).collect() for p in candidates}
    for cohort, pairs in (("train", known), ("test", new)):
        assert sorted((r.user_id, r.product_id) for r in rows if r.cohort == cohort) == sorted(pairs)
    assert all(0.0 <= r.score1 <= 1.0 and 0.0 <= r.score2 <= 1.0 for r in rows)


def test_importance_names_only_user_features_and_candidates(fitted):
    rows = fitted[1].importance(0)
    assert rows and {r[1] for r in rows} <= {"count", "tier", "product", "title", "candidate"}
    assert [r[0] for r in rows] == list(range(1, len(rows) + 1)) and 0 < sum(r[4] for r in rows) <= 1 + 1e-9


def test_model_and_yardsticks_share_their_users_without_a_test_log(spark, tmp_path):
    source = os.path.join(data_root(), "sf0.001")
    for name in os.listdir(source):
        if not name.startswith("test_log"):
            os.symlink(os.path.join(source, name), tmp_path / name)
    row = model_jobs.model_vs_yardsticks(spark, str(tmp_path)).first()
    popular = popularity_hit_rate(spark, source).first()
    own = personal_history_hit_rate(spark, source).first()
    assert row["n_users"] == popular["n_labelled_users"] == own["n_labelled_users"]
    assert (row["popularity_hits"], row["popularity_hit_rate"]) == (popular["hits"], popular["hit_rate"])
    assert (row["own_history_hits"], row["own_history_hit_rate"]) == (own["hits"], own["hit_rate"])
    assert 0 <= row["model_hit_rate"] <= 1
