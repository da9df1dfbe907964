"""Boosted trees against sums over all pairs one by one, on users made up here."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from clickrec.config import ModelConfig
from clickrec.operators import boosting
from clickrec.operators.boosting import Block, Growing, Plan, Questions, Tree, _level_sums, _packed, _unpacked, score, train

USERS, CANDIDATES, FEATURES = 60, 7, 5
PLAIN = ModelConfig(max_iter=1, max_depth=1, step_size=1.0, subsampling_rate=1.0, early_stop_share=0.0, min_curvature=0.0)


@pytest.fixture(scope="module")
def case(spark):
    rng = np.random.default_rng(5)
    values = rng.integers(0, 4, (USERS, FEATURES))
    pair = rng.random((USERS, CANDIDATES))
    likely = 0.1 + 0.5 * (values[:, :1] > 1) * (np.arange(CANDIDATES) == 3) + 0.3 * (pair > 0.7)
    label = rng.random((USERS, CANDIDATES)) < likely
    unused = rng.random((USERS, CANDIDATES)) < 0.2
    rows = [(i, i % 5, False, np.flatnonzero(v).tolist(), v[v > 0].astype(float).tolist(), np.flatnonzero(y).tolist(),
             (np.flatnonzero(u) + CANDIDATES).tolist(), p.tolist()) for i, (v, y, u, p) in enumerate(zip(values, label, unused, pair, strict=True))]
    users = spark.createDataFrame(rows, "user_id long, fold int, held boolean, feature_ids array<int>, feature_values array<double>, "
                                        "positive array<int>, unused array<int>, pair_values array<double>")
    asked = [(f, c) for f in range(FEATURES) for c in (0, 1, 2)]
    questions = Questions(FEATURES, np.array([f for f, _ in asked]), np.array([c for _, c in asked], float),
                          np.eye(CANDIDATES, dtype=bool), (np.array([0.3, 0.7]),), samples=2)
    answers = np.stack([*(np.repeat(values[:, f, None] > c, CANDIDATES, 1) for f, c in asked),
                        *(np.tile(np.arange(CANDIDATES) == c, (USERS, 1)) for c in range(CANDIDATES)), pair > 0.3, pair > 0.7])
    return users, questions, answers, label, unused


@pytest.mark.parametrize(("sample", "held"), [(0, None), (1, None), (0, 2)])
def test_first_split_is_the_best_of_all_questions(case, sample, held):
    users, questions, answers, label, unused = case
    start, ((tree,),) = train(users, questions, [Plan(PLAIN, held, sample=sample)])
    used = np.ones_like(label) if not sample else ~unused
    used = used & (np.arange(USERS) % 5 != held)[:, None] if held is not None else used
    p = 1 / (1 + np.exp(-start))
    assert p == pytest.approx(label.mean())

    def worth(pairs):
        g, h = (p - label)[pairs].sum(), pairs.sum() * p * (1 - p)
        return g * g / (h + PLAIN.l2), -g / (h + PLAIN.l2)

    gains = [worth(used & a)[0] + worth(used & ~a)[0] - worth(used)[0] for a in answers]
    best = int(np.argmax(gains))
    assert tree.question == [best, -1, -1] and tree.gain[0] == pytest.approx(max(gains), rel=1e-4)
    assert tree.value[1:] == pytest.approx([worth(used & answers[best])[1], worth(used & ~answers[best])[1]], rel=1e-4)


def test_scores_follow_the_trees_and_settings_matter(case):
    users, questions, answers, _, _ = case
    deep = replace(PLAIN, max_iter=4, max_depth=4, max_leaves=9, step_size=0.3, subsampling_rate=0.8)
    plans = [Plan(deep), Plan(replace(deep, l2=9.0)), Plan(replace(deep, l1=1.0)), Plan(replace(deep, column_rate=0.5)),
             Plan(replace(deep, resample_every=4)), Plan(deep, allowed=np.arange(len(answers)) < 15)]
    start, models = train(users, questions, plans)
    assert len({str(trees) for trees in models}) == len(plans)
    again = train(users.repartition(7), questions, plans)[1]
    assert [[t.question for t in trees] for trees in again] == [[t.question for t in trees] for trees in models]
    assert all(q < 15 for tree in models[5] for q in tree.question)
    rows = {r.user_id: r.probabilities for r in score(users, questions, start, models[:1]).collect()}
    for user in range(USERS):
        for candidate in range(CANDIDATES):
            total = start
            for tree in models[0]:
                node = 0
                while tree.question[node] >= 0:
                    node = tree.yes[node] if answers[tree.question[node], user, candidate] else tree.no[node]
                total += tree.value[node]
            assert rows[user][candidate] == pytest.approx(1 / (1 + np.exp(-total)), rel=1e-5)


def test_boosting_stops_when_held_back_users_gain_nothing(spark, case):
    users, questions, *_ = case
    held = users.selectExpr("user_id", "fold", "user_id % 3 = 0 as held", *users.columns[3:])
    _, (trees,) = train(held, questions, [Plan(replace(PLAIN, max_iter=60, max_depth=5, max_leaves=16, patience=3))])
    assert len(trees) < 57


def test_many_models_grow_as_each_alone(case):
    users, questions, *_ = case
    settings = replace(PLAIN, max_iter=6, max_depth=2, max_leaves=4, step_size=0.3, subsampling_rate=0.8, resample_every=2)
    plans = [Plan(replace(settings, seed=seed)) for seed in range(23)]
    _, together = train(users, questions, plans)
    for i in (0, 11, 22):
        _, (alone,) = train(users, questions, plans[i:i + 1])
        assert [t.question for t in alone] == [t.question for t in together[i]]


def test_fold_models_share_their_draws(case, monkeypatch):
    users, questions, *_ = case
    drawn, chance = [], Block.chance
    monkeypatch.setattr(Block, "chance", lambda *a: drawn.append(a[1:]) or chance(*a))
    rows = users.toArrow().combine_chunks()
    scores = np.zeros((5, CANDIDATES), np.float32).tobytes()
    rows = rows.append_column("part", pa.array([0] * USERS, pa.int32())).append_column("scores", pa.array([scores] * USERS, pa.binary()))
    models = [Growing(fold, Plan(replace(PLAIN, subsampling_rate=0.8), held_fold=fold)) for fold in range(5)]
    (sums,) = _level_sums(iter(rows.to_batches()), questions, models, 1)
    assert sums.num_rows == 5 and len(drawn) == 1


def test_models_may_finish_before_those_of_other_parts(case):
    users, questions, *_ = case
    plans = [Plan(replace(PLAIN, max_iter=1 + 2 * (i % 2))) for i in range(22)]
    assert [len(trees) for trees in train(users, questions, plans)[1]] == [1, 3] * 11


def test_lists_survive_being_stored_as_bytes(case):
    rows = case[0].select("user_id", "feature_ids", "feature_values", "unused").toArrow().combine_chunks().to_batches()[0].slice(3, 20)
    stored = pa.record_batch([rows.column(0), *(_packed(rows.column(i)) for i in (1, 2, 3))], rows.schema.names)
    assert stored.column("feature_ids").type == pa.binary()
    assert _unpacked(stored.slice(2, 9)).to_pylist() == rows.slice(2, 9).to_pylist()


def test_passes_store_one_score_for_candidates_with_equal_scores(case, monkeypatch):
    users, questions, *_ = case
    stored, write = [], boosting.write_and_reload
    monkeypatch.setattr(boosting, "write_and_reload", lambda *a: stored.append(write(*a)) or stored[-1])
    monkeypatch.setattr(boosting, "STORED", 2)
    about_users = np.arange(questions.starts()[-1]) < questions.n_user
    train(users, questions, [Plan(replace(PLAIN, max_iter=5), allowed=about_users)] * 3)
    assert len(stored) > 1 and all({len(row.scores) for row in table.collect()} == {3 * 4} for table in stored)


def test_fold_models_of_a_trial_lie_in_the_same_part(case, monkeypatch):
    users, questions, *_ = case
    passes, best_splits = [], boosting._best_splits
    monkeypatch.setattr(boosting, "_best_splits", lambda *a: passes.append(a[2:]) or best_splits(*a))
    train(users, questions, [Plan(replace(PLAIN, seed=trial), held_fold=fold) for trial in range(8) for fold in range(5)])
    (growing, parts), = passes
    assert parts > 1 and all(len({m.number % parts for m in growing if m.plan.settings.seed == trial}) == 1 for trial in range(8))


def test_passes_read_answers_in_place_of_features(case, monkeypatch):
    users, questions, answers, *_ = case
    stored, write = [], boosting.write_and_reload
    monkeypatch.setattr(boosting, "write_and_reload", lambda *a: stored.append(write(*a)) or stored[-1])
    train(users, questions, [Plan(PLAIN)])
    assert not {"feature_ids", "feature_values", "pair_values"} & set(stored[0].columns)
    rows = _unpacked(stored[0].orderBy("user_id").toArrow().combine_chunks().to_batches()[0])
    block = Block(questions, rows)
    for question, expected in enumerate(answers):
        assert (np.broadcast_to(block.answers(question), block.shape).T == expected).all()


def test_few_clicked_pairs_cost_no_step_for_every_pair(case, monkeypatch):
    users, questions, *_ = case
    rows = users.toArrow().combine_chunks()
    values = np.zeros((USERS, CANDIDATES))
    values[[3, 3, 20, 41], [0, 5, 2, 5]] = 0.5, 0.9, 0.9, 0.5
    rows = rows.set_column(rows.schema.get_field_index("pair_values"), "pair_values", pa.array(values.tolist()))
    tree, about_pair = Tree(), questions.starts()[1]
    tree.split(0, about_pair, 1.0, 0.5, -0.25)
    tree.split(1, about_pair + 1, 1.0, 2.0, 1.0)
    tree.split(2, 1, 1.0, -0.5, 0.125)
    few, each = (Block(questions, rows.to_batches()[0]) for _ in range(2))
    each.special = None  # every pair is worked out on its own
    sizes, reached = [], Block.reached
    monkeypatch.setattr(Block, "reached", lambda *a: sizes.append(reached(*a)) or sizes[-1])
    score = few.score([tree])
    assert len(few.special[0]) == 4 and max(x.size for x in sizes) < score.size
    assert (score == each.score([tree])).all() and len(np.unique(score)) == 4
    trained, group = np.arange(USERS) % 5 != 2, np.arange(CANDIDATES)
    found, expected = (b.sums(tree, [3, 4, 5, 6], trained, score, group, b.drawn(0, 0.8, 1, 0), True) for b in (few, each))
    for some, whole in zip(found, expected, strict=True):
        assert some == pytest.approx(whole)
