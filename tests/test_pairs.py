"""Pair sets, folds, sampling and the feature layout, checked against brute-force rebuilds
from the per-user tables they derive from."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import pytest

from pyspark.sql import functions as F

from clickrec.operators.encoding import feature_catalog
from clickrec.operators.pairs import add_pair_features, assign_folds, expand_pairs, own_click_maps, sample_negatives
from clickrec.plans import feature_jobs, pair_jobs
from clickrec.plans.click_models import with_samples
from clickrec.plans.pair_jobs import SAMPLE_RATIO

from .conftest import data_root


@pytest.fixture(scope="module")
def small(spark) -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="module")
def labelled(spark, small) -> dict[int, set[str]]:
    rows = feature_jobs.user_features_train(spark, small).select("user_id", "labels").collect()
    return {r.user_id: set(r.labels) for r in rows if r.labels}


@pytest.fixture(scope="module")
def candidates(spark, small) -> list[str]:
    return sorted(r.product_id for r in feature_jobs.candidate_products(spark, small).collect())


def test_training_pairs_are_users_times_candidates(spark, small, labelled, candidates):
    rows = pair_jobs.training_pair_set(spark, small).collect()
    want = {(u, p): int(p in labs) for u, labs in labelled.items() for p in candidates}
    got = Counter((r.user_id, r.product_id) for r in rows)
    assert max(got.values()) == 1
    assert {(r.user_id, r.product_id): r.label for r in rows} == want
    folds = {r.userid: r.fold for r in pair_jobs.user_folds(spark, small).collect()}
    assert all(r.fold == folds[r.user_id] for r in rows)


def test_positive_and_negative_pairs_partition_the_training_rows(spark, small, labelled, candidates):
    pos = {(r.userid, r.product_id) for r in pair_jobs.positive_pairs(spark, small).collect()}
    neg_rows = pair_jobs.negative_pairs(spark, small).collect()
    neg = {(r.userid, r.product_id) for r in neg_rows}
    assert len(neg) == len(neg_rows) and all(r.label == 0 for r in neg_rows)
    assert pos == {(u, p) for u, labs in labelled.items() for p in labs}
    assert not pos & neg
    assert pos | neg == {(u, p) for u in labelled for p in candidates} | pos


def test_folds_are_deterministic_and_cover_each_user_once(spark, small, labelled, candidates):
    first = pair_jobs.user_folds(spark, small)
    again = {tuple(r) for r in pair_jobs.user_folds(spark, small).repartition(3).collect()}
    rows = first.collect()
    assert {tuple(r) for r in rows} == again
    assert sorted(r.userid for r in rows) == sorted(labelled)
    assert {r.fold for r in rows} <= set(range(5))
    assert {r.n_pairs for r in rows} == {len(candidates)}


def test_folds_are_balanced_on_many_users(spark):
    users = spark.range(10_000_000_000, 10_000_002_000).withColumnRenamed("id", "user_id")
    rows = assign_folds(users, 5, 42).collect()
    shares = Counter(r.fold for r in rows)
    assert all(0.15 <= shares[f] / len(rows) <= 0.25 for f in range(5)), shares


def test_sampled_negatives_draw_floor_ratio_per_user(spark, small):
    neg = Counter()
    neg_keys = set()
    for r in pair_jobs.negative_pairs(spark, small).collect():
        neg[r.userid] += 1
        neg_keys.add((r.userid, r.product_id))
    sample = pair_jobs.sampled_negatives(spark, small).collect()
    keys = [(r.userid, r.product_id) for r in sample]
    assert len(set(keys)) == len(keys) and set(keys) <= neg_keys
    got = Counter(u for u, _ in keys)
    assert all(got[u] == math.floor(SAMPLE_RATIO * k) for u, k in neg.items())
    assert {(r.userid, r.product_id) for r in pair_jobs.sampled_negatives(spark, small, 1.0).collect()} \
        == neg_keys


def test_candidate_codes_decode_to_sorted_candidates(spark, small, candidates):
    rows = pair_jobs.candidate_codes(spark, small).collect()
    assert sorted((r.code, r.product_id) for r in rows) == list(enumerate(candidates))
    assert all(r.feature == "candidate_" + r.product_id for r in rows)


def test_catalog_names_are_safe_and_pruning_follows_share(spark, small):
    catalog = pair_jobs.feature_catalog(spark, small).collect()
    names = [r.name for r in catalog]
    assert len(set(names)) == len(names)
    assert all(re.fullmatch(r"[A-Za-z0-9_]+", n) for n in names)
    assert len([r for r in catalog if r.family == "count"]) == 23
    n_train = feature_jobs.user_features_train(spark, small).count()
    pruning = pair_jobs.sparse_feature_pruning(spark, small).collect()
    assert {(r.family, r.value) for r in pruning} == {(r.family, r.value) for r in catalog}
    assert all(r.n_train_users == n_train for r in pruning)
    assert all(r.kept == (r.n_users > 0.001 * n_train) for r in pruning)


def test_test_alignment_uses_only_kept_train_features(spark, small):
    kept = {(r.family, r.value) for r in pair_jobs.sparse_feature_pruning(spark, small).collect() if r.kept}
    rows = pair_jobs.test_feature_alignment(spark, small).collect()
    assert rows and all((r.family, r.value) in kept for r in rows)
    assert all(r.x is not None and r.x != 0 for r in rows)
    keys = [(r.user_id, r.family, r.value) for r in rows]
    assert len(set(keys)) == len(keys)
    test_users = {r.user_id for r in feature_jobs.user_features_test(spark, small).collect()}
    assert {r.user_id for r in rows} <= test_users


def test_scoring_pairs_cover_test_users_times_candidates(spark, small, candidates):
    test_users = {r.user_id for r in feature_jobs.user_features_test(spark, small).collect()}
    rows = pair_jobs.scoring_pair_set(spark, small).collect()
    assert sorted((r.user_id, r.product_id) for r in rows) == sorted(
        (u, p) for u in test_users for p in candidates)


def test_shuffled_export_is_a_numbered_permutation(spark, small):
    rows = pair_jobs.shuffled_training_export(spark, small).collect()
    train = {(r.user_id, r.product_id, r.label, r.fold)
             for r in pair_jobs.training_pair_set(spark, small).collect()}
    assert {(r.user_id, r.product_id, r.label, r.fold) for r in rows} == train
    assert sorted(r.shuffle_pos for r in rows) == list(range(1, len(train) + 1))
    again = {(r.user_id, r.product_id): r.shuffle_pos
             for r in pair_jobs.shuffled_training_export(spark, small).collect()}
    assert again == {(r.user_id, r.product_id): r.shuffle_pos for r in rows}


def test_pair_features_count_own_clicks_on_the_candidate(spark):
    # Made-up clicks: user 1 clicks a twice and b once, user 2 only a product outside the list.
    clicks = spark.createDataFrame(
        [(1, "a"), (1, "a"), (1, "b"), (2, "z"), (1, None)], "userid bigint, product_id string")
    maps = own_click_maps(clicks, ["a", "b", "c"])
    users = spark.createDataFrame([(1,), (2,), (3,)], "userid bigint").join(maps, "userid", "left")
    pairs = add_pair_features(users.withColumn("product_id", F.explode(F.array(*map(F.lit, "abc")))),
                              {"a": 0.5, "b": 0.25})
    got = {(r.userid, r.product_id): (r.pair_own_clicks, r.pair_own_share, r.pair_cand_share)
           for r in pairs.collect()}
    assert got[(1, "a")] == (2.0, 2 / 3, 0.5)
    assert got[(1, "b")] == (1.0, 1 / 3, 0.25)
    assert got[(1, "c")] == (0.0, 0.0, 0.0)
    assert got[(2, "a")] == (0.0, 0.0, 0.5)
    assert got[(3, "b")] == (0.0, 0.0, 0.25)


def test_samples_on_user_rows_are_those_of_the_pairs(spark):
    candidates = [f"p{i:02}" for i in range(23)]
    users = spark.createDataFrame([(i, candidates[i % 5:i % 7]) for i in range(40)], "user_id long, labels array<string>")
    sampled = with_samples(users, candidates, [0.1, 0.3, 1.0], 42)
    assert "Join" not in sampled._jdf.queryExecution().optimizedPlan().toString()
    found = {r.user_id: r.sampled for r in sampled.collect()}
    negatives = expand_pairs(users, candidates).where("label = 0")
    for k, ratio in enumerate((0.1, 0.3, 1.0)):
        kept = {i: [] for i in range(40)}
        for r in sample_negatives(negatives, ratio, 42, "user_id").orderBy("user_id", "product_id").collect():
            kept[r.user_id].append(r.product_id)
        assert {user: lists[k] for user, lists in found.items()} == kept


def test_catalog_reads_the_users_once_and_lists_counts_that_nobody_has(spark, tmp_path):
    path = str(tmp_path / "users")
    rows = [(1, 2, 0, ["a", "b"]), (2, 0, 0, ["b"]), (3, 5, 0, [])]
    spark.createDataFrame(rows, "user_id long, n_a long, n_b long, products array<string>").write.parquet(path)
    catalog = feature_catalog(spark.read.parquet(path), ["n_a", "n_b"], ["product"])
    assert {(r.family, r.value): r.n_users for r in catalog.collect()} == {
        ("count", "n_a"): 2, ("count", "n_b"): 0, ("product", "a"): 1, ("product", "b"): 2}
    plan = catalog._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Relation \[.*\] parquet", plan)) == 1
