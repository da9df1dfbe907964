"""Readers and writers round-trip exactly: the raw \\x01-delimited log export and the
comma-separated submission file."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from clickrec.sources.event_log import (
    EVENT_LOG_COLUMNS,
    import_raw_export,
    null_missing_tokens,
    read_event_log,
    read_recommendations,
    table_path,
    write_recommendations,
)

from .compare import multiset
from .conftest import data_root


def test_text_export_reads_back_as_the_parquet_log(spark):
    for folder in ("sf0.001", "odd"):
        data_dir = os.path.join(data_root(), folder)
        if not os.path.isdir(data_dir):
            continue
        log = read_event_log(spark, table_path(data_dir, "train_log"))
        out = tempfile.mkdtemp(prefix="clickrec-text-log-")
        # Shards as the exporter writes them: headerless, fields split by \x01, missing values, numbers too, as \\N.
        log = null_missing_tokens(log.select(*EVENT_LOG_COLUMNS))
        (log.write.mode("overwrite").option("sep", "\x01")
         .option("header", "false").option("quote", "").option("escape", "").option("nullValue", "\\N")
         .option("emptyValue", "").option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
         .csv(f"{out}/shards"))
        back = read_event_log(spark, f"{out}/shards", fmt="text")
        want = log.fillna("", subset=[c for c, t in log.dtypes if t == "string"])
        got = back.fillna("", subset=[c for c, t in back.dtypes if t == "string"])
        assert back.columns == EVENT_LOG_COLUMNS
        assert multiset(got.collect()) == multiset(want.collect())


def test_import_keeps_good_lines_and_stores_the_rest(spark, tmp_path):
    # Made-up lines: two good ones, one of them repeated, an empty one and five damaged ones.
    good = ["r", "\\N", 'body\x02"a\\', "h", " t ", "-1.5", "\\N", "", "T", "d", "os", "42", "20200401"]
    line = lambda **new: "\x01".join(new.get(f"f{i}", v) for i, v in enumerate(good))
    bad = [line(f11="guest_1"), line(f12="2020-04-03"), line(f5="unknown"), line() + "\x01x", "cut short"]
    shard = tmp_path / "shards" / "shard=000000_0"
    shard.mkdir(parents=True)
    (shard / "part.txt").write_text("\n".join([line(), line(), "", *bad, line(f5="7")]) + "\n", encoding="utf-8")
    table = import_raw_export(spark, str(tmp_path / "shards"), str(tmp_path / "out"))
    first = ("000000_0", "r", None, 'body\x02"a\\', "h", " t ", -1.5, None, None, "T", "d", "os", 42, 20200401)
    assert table.columns == ["shard", *EVENT_LOG_COLUMNS]
    assert sorted(map(tuple, table.collect()), key=lambda r: r[6]) == [first, first, (*first[:6], 7.0, *first[7:])]
    rejected = spark.read.parquet(str(tmp_path / "out" / "rejected")).collect()
    assert sorted(r["line"] for r in rejected) == sorted(bad) and {r["shard"] for r in rejected} == {"000000_0"}


def test_submission_round_trip(spark):
    # Made-up recommendations, one with a missing third product.
    recs = spark.createDataFrame(
        [(1, "20203511815", "20207390675", "20187594795"), (2, "20203511815", "20187594795", None)],
        "userid bigint, pred1 string, pred2 string, pred3 string")
    path = write_recommendations(recs, tempfile.mkdtemp(prefix="clickrec-sub-") + "/sub")
    back = read_recommendations(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, recs.collect()))
    header = spark.read.text(path).filter(F.col("value").startswith("userid")).first()
    assert header.value == "userid,pred1,pred2,pred3"
