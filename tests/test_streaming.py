"""Streaming and incremental jobs end equal to their batch definitions, also across restarts.

Each restart test lands the train log in a scratch folder as two shards, runs the stream, lands
the second shard, runs it again from the same checkpoint, and runs it once more with nothing
new; the final table must equal the batch result with nothing lost or counted twice.
"""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pyarrow.compute as pc
import pytest

from clickrec.plans import feature_jobs, log_jobs
from clickrec.sources.event_log import read_cohort
from clickrec.streaming import jobs as stream_jobs

from .compare import multiset
from .conftest import data_root

LOOKUPS = ["city_alias", "city_tiers", "title_rules"]


@pytest.fixture(scope="module")
def small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture()
def landing(small):
    """A scratch folder with the lookups and an empty log: shards are added by ``land``."""
    folder = tempfile.mkdtemp(prefix="clickrec-landing-")
    for t in LOOKUPS:
        shutil.copy(os.path.join(small, f"{t}.parquet"), folder)
    return folder


def land(small: str, folder: str, part: int) -> None:
    """Land history rows as shard 1 and label-period rows as shard 2."""
    table = pq.read_table(os.path.join(small, "train_log.parquet"))
    early = pc.less(table["date"], 20200421)
    rows = table.filter(early if part == 1 else pc.invert(early))
    pq.write_table(rows, os.path.join(folder, f"train_log-{part}.parquet"))


def test_stream_clean_equals_batch(spark, small):
    batch = log_jobs.clean_event_log(spark, small).filter("cohort = 'train'")
    stream = stream_jobs.stream_clean_event_log(spark, small)
    assert stream.columns == batch.columns
    assert multiset(stream.collect()) == multiset(batch.collect())


def test_stream_clean_resumes_without_loss_or_repeats(spark, small, landing):
    out = tempfile.mkdtemp(prefix="clickrec-stream-out-")
    table, ckpt = f"{out}/table", f"{out}/checkpoint"
    land(small, landing, 1)
    stream_jobs.run_clean_stream(spark, landing, table, ckpt)
    first = spark.read.parquet(table).count()
    land(small, landing, 2)
    stream_jobs.run_clean_stream(spark, landing, table, ckpt)
    stream_jobs.run_clean_stream(spark, landing, table, ckpt)
    got = spark.read.parquet(table).select(*log_jobs.CLEAN_COLUMNS)
    batch = log_jobs.clean_event_log(spark, small).filter("cohort = 'train'")
    assert 0 < first < got.count()
    assert multiset(got.collect()) == multiset(batch.collect())


def test_stream_product_clicks_resumes_to_batch_counts(spark, small, landing):
    root = tempfile.mkdtemp(prefix="clickrec-stream-clicks-")
    keys = ["date", "product_id"]
    for part in (1, 2, None):
        if part:
            land(small, landing, part)
        table = stream_jobs.run_keyed_stream(
            stream_jobs.product_click_updates(stream_jobs.event_stream(spark, landing)), root, keys)
    got = table.read().select("date", "product_id", "clicks", "users")
    want = stream_jobs.product_click_updates(read_cohort(spark, small, "train"))
    assert multiset(got.collect()) == multiset(want.collect())
    whole = stream_jobs.stream_product_clicks(spark, small)
    assert multiset(whole.collect()) == multiset(want.collect())


def test_stream_label_sets_resume_to_label_sets(spark, small, landing):
    root = tempfile.mkdtemp(prefix="clickrec-stream-labels-")
    # Label rows land first and history second, so has_history must flip on a later batch.
    for part in (2, 1, None):
        if part:
            land(small, landing, part)
        table = stream_jobs.run_keyed_stream(
            stream_jobs.label_set_updates(stream_jobs.event_stream(spark, landing)), root, ["userid"])
    got = table.read().filter("n_clicks > 0").select("userid", "labels", "n_labels", "n_clicks",
                                                      "has_history")
    want = feature_jobs.label_sets(spark, small)
    assert got.columns == want.columns
    assert multiset(got.collect()) == multiset(want.collect())
    assert multiset(stream_jobs.stream_label_sets(spark, small).collect()) == multiset(want.collect())


def test_streams_read_a_log_stored_as_a_folder(spark, small, landing):
    read_cohort(spark, small, "train").drop("cohort").repartition(3).write.parquet(f"{landing}/train_log.parquet")
    for job in (stream_jobs.stream_clean_event_log, stream_jobs.stream_product_clicks, stream_jobs.stream_label_sets):
        assert multiset(job(spark, landing).collect()) == multiset(job(spark, small).collect())


def test_daily_merge_equals_whole_history_features(spark, small):
    merged = stream_jobs.merge_daily_user_features(spark, small)
    whole = feature_jobs.user_features_train(spark, small).drop("labels")
    assert merged.columns == whole.columns
    assert multiset(merged.collect()) == multiset(whole.collect())
