"""Product embeddings: one finite vector per sequence user, equal sequences give equal vectors,
and products planted to co-occur end closer than products that never meet."""

from __future__ import annotations

import math
import os

import numpy as np
from clickrec.plans import log_jobs

from .conftest import data_root


def _cos(a, b) -> float:
    a, b = np.asarray(a), np.asarray(b)
    return float(a @ b / (np.linalg.norm(a) * np.linalg.norm(b)))


def test_one_finite_vector_per_sequence_user(spark):
    small = os.path.join(data_root(), "sf0.001")
    vecs = log_jobs.product_sequence_embeddings(spark, small).collect()
    seqs = log_jobs.user_click_sequences(spark, small).collect()
    assert sorted((r.cohort, r.userid) for r in vecs) == sorted((r.cohort, r.userid) for r in seqs)
    assert all(len(r.vec) == 50 and all(math.isfinite(x) for x in r.vec) for r in vecs)


GROUPS = 4
PER_GROUP = 5


def _product(g: int, i: int) -> str:
    return f"10017{g:02d}{i:06d}"


def _planted_rows(spark):
    """Made-up sequences: each user browses one group of five products in a random order, a
    product a day, and one busy account repeats group 0 far past the length of a sentence."""
    rng = np.random.default_rng(7)
    rows = []
    for u in range(400):
        g = u % GROUPS
        for i in range(30):  # never two products in one hour
            t = f"2020-04-{1 + i % 20:02d} {10 + i // 20}:{i:02d}:00.000"
            rows.append(("train", u, t, "h320057", _product(g, int(rng.integers(PER_GROUP)))))
    for i in range(3000):
        t = f"2020-04-05 11:{i // 60 % 60:02d}:{i % 60:02d}.{i % 1000:03d}"
        rows.append(("train", 9999, t, "h320057", _product(0, i % PER_GROUP)))
    return spark.createDataFrame(rows, "cohort string, userid bigint, eventtime string, "
                                       "eventname string, product_id string")
