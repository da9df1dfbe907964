"""Profiles, vocabularies and data-quality checks of the log.

Each function is one or two aggregations. Where a result is per distinct value (city, title,
body), the aggregation runs first and the per-value work runs on the much smaller result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..config import MISSING_TOKEN, JobConfig
from ..functions.body import entry_count, extract_module, extract_product_id
from ..functions.categories import normalize_net, normalize_os
from ..functions.city import assign_city_tier, normalize_city
from ..functions.titles import RuleSpec, title_flags
from ..sources.event_log import EVENT_LOG_COLUMNS
from .embeddings import SENTENCE, sequence_sentences
from .ranking import dense_rank_distributed


def _missing(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == F.lit(MISSING_TOKEN))


def log_profile(events: DataFrame, approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """Per cohort: rows, distinct users and valid products, first and last date.

    ``approx`` swaps the exact distinct counts for HyperLogLog++ sketches (``rsd`` relative
    standard deviation), which aggregate without a shuffle of the distinct values.
    """
    product = extract_product_id("eventbody")
    if approx:
        distinct = [F.approx_count_distinct("userid", rsd).cast("double").alias("n_users_approx"),
                    F.approx_count_distinct(product, rsd).cast("double").alias("n_products_approx")]
    else:
        distinct = [F.count_distinct("userid").alias("n_users"),
                    F.count_distinct(product).alias("n_products")]
    return events.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("n_rows"), *distinct,
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def daily_active_users(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per cohort and filing day: exact rows, approximate distinct users and clicking users."""
    return clean.groupBy("cohort", "date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("userid", rsd).cast("double").alias("active_users"),
        F.approx_count_distinct(F.when(F.col("is_click"), F.col("userid")), rsd)
        .cast("double").alias("clicking_users"))


def history_label_split(clean: DataFrame) -> DataFrame:
    """Rows, users, qualifying clicks and date range per cohort and period."""
    return clean.groupBy("cohort", "period").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("userid").alias("users"),
        F.count_if("is_click").alias("clicks"),
        F.count_distinct(F.when(F.col("is_click"), F.col("userid"))).alias("click_users"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def active_users(events: DataFrame, cutoff: int) -> DataFrame:
    """Users with any row before the cutoff, with their history row count and date range."""
    return (events.filter(F.col("date") < F.lit(cutoff))
            .groupBy("cohort", "userid")
            .agg(F.count(F.lit(1)).alias("history_rows"),
                 F.min("date").alias("first_date"), F.max("date").alias("last_date")))


def cohort_overlap(events: DataFrame) -> DataFrame:
    """Users in both cohorts (an intersection), with their row count in each."""
    return (events.groupBy("userid")
            .agg(F.count_if(F.col("cohort") == "train").alias("train_rows"),
                 F.count_if(F.col("cohort") == "test").alias("test_rows"))
            .filter((F.col("train_rows") > 0) & (F.col("test_rows") > 0)))


def parse_event_bodies(events: DataFrame) -> DataFrame:
    """One row per distinct present body with its entry count, module and product id.

    Bodies are deduplicated first (with a map-side partial distinct), then parsed once each.
    """
    bodies = (events.select("eventbody")
              .filter(F.col("eventbody").isNotNull() & (F.col("eventbody") != F.lit(MISSING_TOKEN)))
              .distinct())
    return bodies.select("eventbody", entry_count("eventbody").cast("int").alias("n_entries"),
                         extract_module("eventbody").alias("module"),
                         extract_product_id("eventbody").alias("product_id"))


def city_tiering(events: DataFrame, aliases: DataFrame, tiers: DataFrame) -> DataFrame:
    """Each distinct raw city (missing as one null row) with its cleaned name, tier and row count."""
    counts = (events.select(F.when(_missing("city"), F.lit(None).cast("string"))
                            .otherwise(F.col("city")).alias("city"))
              .groupBy("city").agg(F.count(F.lit(1)).alias("n_rows")))
    cleaned = assign_city_tier(normalize_city(counts, aliases), tiers)
    return cleaned.select("city", "city_clean", "city_tier", "n_rows")


def normalize_net_os_values(events: DataFrame) -> DataFrame:
    """Each distinct raw network and OS value (missing as null) with its normalised form and count."""
    long = events.select(F.explode(F.array(
        F.struct(F.lit("nettype").alias("field"), F.col("nettype").alias("raw")),
        F.struct(F.lit("uaos").alias("field"), F.col("uaos").alias("raw")))).alias("kv")
    ).select("kv.field", F.when(F.col("kv.raw") == F.lit(MISSING_TOKEN), F.lit(None))
             .otherwise(F.col("kv.raw")).alias("raw"))
    counts = long.groupBy("field", "raw").agg(F.count(F.lit(1)).alias("n_rows"))
    normalized = (F.when(F.col("field") == "nettype", normalize_net("raw"))
                  .otherwise(normalize_os("raw")))
    return counts.select("field", "raw", normalized.alias("normalized"), "n_rows")


def title_rule_flags(events: DataFrame, rules: dict[str, RuleSpec], config: JobConfig) -> DataFrame:
    """Each distinct present title with one boolean per keyword rule."""
    titles = (events.select("title")
              .filter(F.col("title").isNotNull() & (F.col("title") != F.lit(MISSING_TOKEN)))
              .distinct())
    flags = title_flags("title", rules, config.rules)
    return titles.select("title", *[flags[r].alias(r) for r in config.rules])


def shared_vocabulary(events: DataFrame) -> DataFrame:
    """Distinct valid products and titles over both cohorts, with the cohorts each occurs in."""
    in_cohort = [F.max(F.col("cohort") == "train").alias("in_train"),
                 F.max(F.col("cohort") == "test").alias("in_test")]
    products = (events.select("cohort", extract_product_id("eventbody").alias("value"))
                .filter(F.col("value").isNotNull())
                .groupBy("value").agg(*in_cohort).withColumn("kind", F.lit("product")))
    titles = (events.select("cohort", F.when(_missing("title"), F.lit(MISSING_TOKEN))
                            .otherwise(F.col("title")).alias("value"))
              .groupBy("value").agg(*in_cohort).withColumn("kind", F.lit("title")))
    return products.unionByName(titles).select("kind", "value", "in_train", "in_test")


def title_codes(events: DataFrame) -> DataFrame:
    """A 0-based code per title (missing as ``\\N``) in binary order, with row counts per cohort."""
    counts = (events.select("cohort", F.when(_missing("title"), F.lit(MISSING_TOKEN))
                            .otherwise(F.col("title")).alias("title"))
              .groupBy("title")
              .agg(F.count_if(F.col("cohort") == "train").alias("n_train"),
                   F.count_if(F.col("cohort") == "test").alias("n_test")))
    coded = dense_rank_distributed(counts, [F.col("title")], "code", start=0)
    return coded.select("title", F.col("code").cast("int"), "n_train", "n_test")


def product_popularity(clicks: DataFrame) -> DataFrame:
    """Clicks, clicking users, share and rank per product in each cohort and period.

    The window runs on the aggregated table, one row per product, so its partitions stay small.
    """
    per_product = (clicks.filter(F.col("product_id").isNotNull())
                   .groupBy("cohort", "period", "product_id")
                   .agg(F.count(F.lit(1)).alias("clicks"),
                        F.count_distinct("userid").alias("users")))
    group = Window.partitionBy("cohort", "period")
    ordered = group.orderBy(F.desc("clicks"), F.asc("product_id"))
    return per_product.select(
        "cohort", "period", "product_id", "clicks", "users",
        (F.col("clicks") / F.sum("clicks").over(group)).alias("share"),
        F.row_number().over(ordered).alias("rank"))


def history_product_rows(events: DataFrame, cutoff: int) -> DataFrame:
    """History rows (any event) that carry a valid product id: the click-sequence corpus."""
    return (events.filter(F.col("date") < F.lit(cutoff))
            .select("cohort", "userid", "eventtime", "eventname",
                    extract_product_id("eventbody").alias("product_id"))
            .filter(F.col("product_id").isNotNull()))


def user_click_sequences(events: DataFrame, cutoff: int, piece: int = SENTENCE) -> DataFrame:
    """Each user's history products (any event) in event-time order, repeats kept.

    The sorting happens per piece of a history, so a heavy account's history is sorted in many
    tasks; the per-user step only puts the ordered pieces together.
    """
    sentences = sequence_sentences(history_product_rows(events, cutoff), piece)
    seq = sentences.groupBy("cohort", "userid").agg(
        F.array_sort(F.collect_list(F.struct("piece", "products"))).alias("s"))
    products = F.flatten(F.transform("s", lambda x: x["products"]))
    return seq.select("cohort", "userid", products.alias("products"),
                      F.size(products).cast("bigint").alias("n"))


QUALITY_CHECKS = ["rows", "repeated_rows", "missing_region", "missing_city", "missing_eventbody",
                  "missing_nettype", "missing_title", "missing_uadevice", "missing_uaos",
                  "short_body", "no_module", "click_no_product", "late_filed", "label_period"]


def log_quality_report(events: DataFrame, cohort: str, config: JobConfig) -> DataFrame:
    """Row counts of each data-quality check for one cohort's raw log; every check has a row."""
    present_body = F.col("eventbody").isNotNull() & (F.col("eventbody") != F.lit(MISSING_TOKEN))
    module = extract_module("eventbody")
    product = extract_product_id("eventbody")
    click = (F.col("eventname") == F.lit(config.click_event)) & module.isin(*config.modules)
    filed_day = F.concat(F.substring("eventtime", 1, 4), F.substring("eventtime", 6, 2),
                         F.substring("eventtime", 9, 2))
    counts = {
        "rows": F.count(F.lit(1)),
        **{f"missing_{c}": F.count_if(_missing(c)) for c in
           ["region", "city", "eventbody", "nettype", "title", "uadevice", "uaos"]},
        "short_body": F.count_if(present_body & (entry_count("eventbody") < 7)),
        "no_module": F.count_if(present_body & module.isNull()),
        "click_no_product": F.count_if(F.coalesce(click, F.lit(False)) & product.isNull()),
        "late_filed": F.count_if(filed_day != F.col("date").cast("string")),
        "label_period": F.count_if(F.col("date") >= F.lit(config.cutoff)),
    }
    totals = events.agg(*[v.cast("bigint").alias(k) for k, v in counts.items()])
    repeats = (events.groupBy(*EVENT_LOG_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
               .agg(F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).cast("bigint").alias("repeated_rows")))
    long_totals = totals.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("check_name"), F.col(k).alias("n")) for k in counts])).alias("r"))
    long_repeats = repeats.select(F.struct(F.lit("repeated_rows").alias("check_name"),
                                           F.col("repeated_rows").alias("n")).alias("r"))
    return (long_totals.unionByName(long_repeats)
            .select(F.lit(cohort).alias("cohort"), "r.check_name", "r.n"))
