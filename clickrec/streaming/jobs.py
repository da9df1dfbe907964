"""Streaming and incremental jobs over the click log.

- ``stream_clean_event_log``: the log read as a file stream, cleaned row by row, appended to the
  cleaned table through Spark's exactly-once file sink.
- ``stream_product_clicks`` and ``stream_label_sets``: Spark's stateful streaming aggregation keeps
  the running values per key (including the set of users or products, so distinct counts stay
  exact); each micro-batch emits the keys it touched with their full current values, and the
  sink upserts them into a stored table.
- ``merge_daily_user_features``: a batch job that merges one filing day at a time into the stored
  user feature table, with a ledger of merged days that makes re-delivery a no-op.

Progress lives in checkpoint folders under the session's shared output folder, so a restarted
query resumes where the last committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import JobConfig
from ..functions.titles import RuleSpec, count_matching, load_rules
from ..functions.body import year_code
from ..operators.clean import CLEAN_COLUMNS, clean_event_log, light_clean
from ..operators.features import module_count_columns, user_aggregates, user_feature_columns
from ..session import new_output_path
from ..sources.event_log import (
    COHORT_TABLES,
    EVENT_LOG_SCHEMA,
    read_city_alias,
    read_city_tiers,
    read_cohort,
    read_title_rules,
)
from .upsert import VersionedTable

CONFIG = JobConfig()


def event_stream(spark: SparkSession, data_dir: str, cohort: str = "train",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """One cohort's log as a file stream with the declared schema, tagged with its cohort.

    Every file or folder named ``<table>*.parquet`` in ``data_dir`` is read, so new shards that land
    there (``train_log-20200502.parquet``) are picked up by the next run.
    """
    reader = spark.readStream.schema(EVENT_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir}/{COHORT_TABLES[cohort]}*.parquet").withColumn("cohort", F.lit(cohort))


def run_clean_stream(spark: SparkSession, data_dir: str, out_path: str, checkpoint: str) -> None:
    """Clean the train log as a stream into ``out_path``; rerunning resumes from ``checkpoint``."""
    stream = event_stream(spark, data_dir, "train")
    cleaned = clean_event_log(stream, read_city_alias(spark, data_dir), read_city_tiers(spark, data_dir),
                              CONFIG)
    query = (cleaned.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).option("path", out_path)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_clean_event_log(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    path = out_path or new_output_path(spark, "stream_clean_event_log")
    run_clean_stream(spark, data_dir, f"{path}/table", f"{path}/checkpoint")
    return spark.read.parquet(f"{path}/table").select(*CLEAN_COLUMNS)


def _upsert_sink(table: VersionedTable, keys: list[str]):
    def sink(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch_id, keys)
    return sink


def run_keyed_stream(updates: DataFrame, root: str, keys: list[str]) -> VersionedTable:
    """Run a stateful aggregation in update mode into an upserted table under ``root``."""
    table = VersionedTable(updates.sparkSession, f"{root}/table")
    query = (updates.writeStream.outputMode("update")
             .option("checkpointLocation", f"{root}/checkpoint")
             .foreachBatch(_upsert_sink(table, keys))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return table


def product_click_updates(events: DataFrame, config: JobConfig = CONFIG) -> DataFrame:
    """Running clicks and distinct clicking users per (filing day, product)."""
    clicks = light_clean(events, config).filter(F.col("is_click") & F.col("product_id").isNotNull())
    return (clicks.groupBy("date", "product_id")
            .agg(F.count(F.lit(1)).alias("clicks"), F.collect_set("userid").alias("__users"))
            .select("date", "product_id", "clicks", F.size("__users").cast("bigint").alias("users")))


def stream_product_clicks(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    root = out_path or new_output_path(spark, "stream_product_clicks")
    table = run_keyed_stream(product_click_updates(event_stream(spark, data_dir, "train")), root,
                             ["date", "product_id"])
    return table.read().select("date", "product_id", "clicks", "users")


def label_set_updates(events: DataFrame, config: JobConfig = CONFIG) -> DataFrame:
    """Running label set, label click count and history flag per user."""
    rows = light_clean(events, config)
    label_click = ((F.col("date") >= F.lit(config.cutoff)) & F.col("is_click")
                   & F.col("product_id").isNotNull())
    agg = rows.groupBy("userid").agg(
        F.collect_set(F.when(label_click, F.col("product_id"))).alias("__labels"),
        F.count_if(label_click).alias("n_clicks"),
        F.max(F.col("date") < F.lit(config.cutoff)).alias("has_history"))
    return agg.select("userid", F.array_sort("__labels").alias("labels"),
                      F.size("__labels").cast("bigint").alias("n_labels"), "n_clicks", "has_history")


def stream_label_sets(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    root = out_path or new_output_path(spark, "stream_label_sets")
    table = run_keyed_stream(label_set_updates(event_stream(spark, data_dir, "train")), root, ["userid"])
    return (table.read().filter(F.col("n_clicks") > 0)
            .select("userid", "labels", "n_labels", "n_clicks", "has_history"))


# ---- daily merge of user features ------------------------------------------------------------

MERGE_SETS = ["products", "_click_titles", "tiers", "titles"]


def day_partials(clean_day: DataFrame, config: JobConfig = CONFIG) -> DataFrame:
    """Mergeable per-user aggregates of one day: sets, event counts, first and last click date."""
    agg = user_aggregates(clean_day, {}, config, clicks=True, categories=True, keys=["userid"],
                          keep_click_titles=True)
    return agg.select(F.col("userid").alias("user_id"), "products", "_click_titles", "tiers",
                      "titles", "first_click_date", "last_click_date", *module_count_columns(config))


def merge_partials(stored: DataFrame, day: DataFrame, config: JobConfig = CONFIG) -> DataFrame:
    """Union sets, add event counts, and widen the click-date range, user by user."""
    s, d = stored.alias("s"), day.alias("d")
    joined = s.join(d, F.col("s.user_id") == F.col("d.user_id"), "full_outer")
    out = [F.coalesce(F.col("s.user_id"), F.col("d.user_id")).alias("user_id")]
    for c in MERGE_SETS:
        empty = F.array().cast("array<int>" if c == "tiers" else "array<string>")
        out.append(F.array_sort(F.array_union(F.coalesce(F.col(f"s.{c}"), empty),
                                              F.coalesce(F.col(f"d.{c}"), empty))).alias(c))
    out.append(F.least(F.col("s.first_click_date"), F.col("d.first_click_date")).alias("first_click_date"))
    out.append(F.greatest(F.col("s.last_click_date"), F.col("d.last_click_date")).alias("last_click_date"))
    for c in module_count_columns(config):
        out.append((F.coalesce(F.col(f"s.{c}"), F.lit(0)) + F.coalesce(F.col(f"d.{c}"), F.lit(0))).alias(c))
    return joined.select(*out)


def finish_features(stored: DataFrame, rules: dict[str, RuleSpec], config: JobConfig = CONFIG) -> DataFrame:
    """Derived columns of the merged table, in the user feature table's layout."""
    derived = {
        "n_products": F.size("products").cast("bigint"),
        "first_day": F.coalesce((F.col("first_click_date") % 100).cast("int"), F.lit(0)),
        "last_day": F.coalesce((F.col("last_click_date") % 100).cast("int"), F.lit(0)),
        "n_titles": F.size("titles").cast("bigint"),
    }
    for rule in config.rules:
        derived[f"{rule}_cnt"] = count_matching(F.col("_click_titles"), rules.get(rule))
    for code in config.year_codes:
        derived[f"year_{code}"] = F.size(F.filter("products", _has_year(code))).cast("bigint")
    return stored.withColumns(derived).select("user_id", *user_feature_columns(config))


def _has_year(code: str):
    return lambda p: year_code(p) == F.lit(code)


def merge_day(table: VersionedTable, clean: DataFrame, day: int, version: int,
              config: JobConfig = CONFIG) -> bool:
    """Merge one filing day into the stored table; False when that day was merged before."""
    prev_v = table.latest(before=version)
    ledger = table.read("days", prev_v) if prev_v is not None else None
    if ledger is not None and ledger.filter(F.col("date") == day).limit(1).count() > 0:
        return False
    partial = day_partials(clean.filter(F.col("date") == day), config)
    stored = table.read("table", prev_v) if prev_v is not None else None
    merged = partial if stored is None else merge_partials(stored, partial, config)
    day_row = clean.sparkSession.range(1).select(F.lit(day).cast("int").alias("date"))
    days = day_row if ledger is None else ledger.unionByName(day_row)
    table.commit(version, {"table": merged, "days": days})
    return True


def merge_daily_user_features(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Merge the train history day by day (out of order, one day delivered twice) into the store."""
    root = out_path or new_output_path(spark, "merge_daily_user_features")
    clean = clean_event_log(read_cohort(spark, data_dir, "train"), read_city_alias(spark, data_dir),
                            read_city_tiers(spark, data_dir), CONFIG) \
        .filter(F.col("date") < F.lit(CONFIG.cutoff))
    days = sorted(r["date"] for r in clean.select("date").distinct().collect())
    # Deliver the days in a scrambled order and the first one twice.
    order = days[1::2] + days[0::2][::-1] + days[:1]
    table = VersionedTable(spark, root)
    for version, day in enumerate(order):
        merge_day(table, clean, day, version, CONFIG)
    return finish_features(table.read("table"), load_rules(read_title_rules(spark, data_dir)), CONFIG)
