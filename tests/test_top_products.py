"""The best candidates of each row, on scores made up here."""

from __future__ import annotations

from clickrec.plans.click_models import top_products


def test_equal_scores_rank_by_id_and_missing_ones_have_no_ranking(spark):
    rows = [(1, [0.1, 0.5, 0.5, 0.2]), (2, None), (3, [0.0] * 4), (4, [0.4, 0.3, 0.2, 0.1])]
    scores = spark.createDataFrame(rows, "i int, p array<double>")
    best = scores.select("i", top_products("p", ["b", "d", "c", "a"], 3).alias("best"))
    assert {r.i: r.best for r in best.collect()} == {1: ["c", "d", "a"], 2: None, 3: ["a", "b", "c"], 4: ["b", "d", "c"]}
    few = scores.where("i = 3").selectExpr("slice(p, 1, 2) as p").select(top_products("p", ["y", "x"], 3).alias("best"))
    assert few.first().best == ["x", "y"]
