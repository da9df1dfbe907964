"""Whitening, hard negatives and token counts against plain versions, on rows made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from clickrec.llm import hard_negatives, token_counts, token_files, whitening


def model_path() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


# ---- whitening -------------------------------------------------------------------------------


@pytest.mark.parametrize("values", [
    np.linspace(1, 90, 40), np.r_[np.full(8, 50.0), np.linspace(1, 9, 32)], 50 + np.linspace(0, 1e-5, 40),
    np.r_[np.zeros(15), np.linspace(1, 2, 25)], np.zeros(40)], ids=["apart", "equal", "close", "singular", "zero"])
def test_refined_eigenvectors_solve_the_problem_to_double_precision(values):
    turn = np.linalg.qr(np.random.default_rng(2).normal(size=(40, 40)))[0]
    matrix = turn * values @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.refined_eigenvectors(matrix)
    assert np.abs(vectors.T @ vectors - np.eye(40)).max() < 1e-14
    assert np.abs(matrix @ vectors - vectors * found).max() <= 1e-13 * max(1, values.max())
    assert found == pytest.approx(np.sort(values)[::-1], abs=1e-12)


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(3)
    points = np.floor(rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 50).astype(int) + 1_000_000
    rows = [(i, p.tolist()) for i, p in enumerate([*points, *[points[0]] * 200])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(5)
    model = whitening.fit(table, components=4)
    assert model.count == len(np.unique(points, axis=0)) and model.identity_error < 1e-12
    found = {r.vec_id: r.whitened for r in whitening.whiten(table, model).collect()}
    white = np.array([found[i] for i in range(300)])
    assert np.cov(white.T, bias=True) == pytest.approx(np.eye(4), abs=1e-9)
    assert found[0] == found[450] and len(found) == 500
    values = np.linalg.eigvalsh(np.cov(points.T, bias=True))[::-1]
    assert model.values == pytest.approx(values[:4]) and model.total_variance == pytest.approx(values.sum())


def test_odd_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, []), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [float("-inf"), 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<float>")
    usable = table.where(whitening.is_complete("vector"))
    assert [r.vec_id for r in usable.collect()] == [1]
    assert [r.whitened for r in whitening.whiten(usable, whitening.fit(usable)).collect()] == [[None, None]]
    assert whitening.fit(usable.limit(0)) is None


# ---- hard negatives --------------------------------------------------------------------------


def plain_negatives(ids, labels, vectors, anchors, positives=5, negatives=10):
    scores, found = vectors @ vectors.T, []
    for a in anchors:
        order = np.lexsort((ids, -scores[a]))
        near = [p for p in order if labels[p] == labels[a] and ids[p] != ids[a]][:positives]
        for p in near:
            hard = [n for n in order if labels[n] != labels[a]
                    and 30 * scores[a, p] <= 100 * scores[a, n] <= 90 * scores[a, p]][:negatives]
            found += [(ids[a], ids[p], k + 1, ids[n], scores[a, p], scores[a, n]) for k, n in enumerate(hard)]
    return sorted(tuple(map(int, row)) for row in found)


@pytest.mark.parametrize("dimension", [64, 10, 70])
def test_hard_negatives_match_all_pairs(spark, monkeypatch, dimension):
    monkeypatch.setattr(hard_negatives, "BLOCK", 15)  # several blocks of anchors
    rng = np.random.default_rng(dimension)
    middle = rng.normal(size=(6, dimension))
    points = middle[rng.integers(0, 6, 500)] + rng.normal(size=(500, dimension)) * 0.8
    points[100:180] = points[7]  # many equal scores
    labels = rng.integers(0, 4, 500)
    rows = [(i, p.tolist(), int(label), "x") for i, (p, label) in enumerate(zip(points, labels, strict=True))]
    odd = [(900, None, 1, "x"), (1000, points[0].tolist(), None, "x"), (1100, [float("nan")] * dimension, 1, None)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, rank string").repartition(4)
    found = hard_negatives.mine(table, F.col("vec_id") % 10 == 0)
    whole = np.floor(points * 256).astype(np.int64)
    assert sorted(map(tuple, found.collect())) == plain_negatives(np.arange(500), labels, whole, range(0, 500, 10))
    assert hard_negatives.mine(table, F.lit(False)).count() == hard_negatives.mine(table.limit(0), F.lit(True)).count() == 0


def test_codes_leave_out_only_pairs_outside_the_range():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-60, 60, (400, 64))
    codes, alignments = hard_negatives.encode(vectors.astype(float), hard_negatives.rotation(64))
    coded = hard_negatives.Coded(np.arange(400), np.zeros(400), vectors, codes.view(np.uint64).reshape(400, hard_negatives.CODES, 1),
                                 alignments[:, :-2].astype(np.float32), alignments[:, -2], alignments[:, -1])
    scores = vectors @ vectors.T
    low, high = np.full(400, 20_000), np.full(400, 60_000)
    kept = set(zip(*hard_negatives.possible_pairs(coded, coded, low, high), strict=True))
    assert set(zip(*np.nonzero((scores >= 20_000) & (scores <= 60_000)), strict=True)) <= kept
    assert len(kept) < 0.15 * scores.size


# ---- token counts ----------------------------------------------------------------------------


def test_counts_equal_the_number_of_encoded_pieces(spark):
    rng, letters = random.Random(4), "ab  ▁\n\t\r\x00é漢字かな🙂hetokn.,'<s>0x"
    texts = [None, "", " ", "<s>", "the " * 3000, "漢字abc" * 4000, " " * 5000, *(
        "".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(2000))]
    rows = [(None if i == 5 else i // 2, text, "x") for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    encode = SentencePieceProcessor(model_file=model_path()).encode
    expected = sorted((-1 if i is None else i, len((t or "").encode()), len(encode(t or ""))) for i, t, _ in rows)
    found = token_counts.count_tokens(table, model_path())
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_bytes, r.n_tokens) for r in found.collect()) == expected
    assert token_counts.count_tokens(table.limit(0), model_path()).count() == 0


def test_files_are_counted_in_the_order_of_their_rows(spark, tmp_path):
    for name, ids in (("b", (1, 2)), ("a", (3, 4))):
        rows = spark.createDataFrame([(i, 2, [i, 1]) for i in ids], "doc_id long, n_tokens long, ids array<int>").coalesce(1)
        rows.write.orc(str(tmp_path / name))
        part = next(f for f in os.listdir(tmp_path / name) if f.endswith(".orc"))
        (tmp_path / "all").mkdir(exist_ok=True)
        os.link(tmp_path / name / part, tmp_path / "all" / f"part-{name}.orc")
    found = token_files.token_index(token_files.read_tokens(spark, str(tmp_path / "all"))).collect()
    assert {r.doc_id: r.start for r in found} == {1: 0, 2: 2, 3: 4, 4: 6}
