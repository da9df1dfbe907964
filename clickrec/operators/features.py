"""Per-user features from the cleaned log.

All features of a user come out of **one** ``groupBy`` over the user's rows, built from
conditional aggregates (history click, history row, label click). That is a single shuffle keyed by
user, with map-side partial aggregation: a heavy account (an automated one can hold a large share
of all rows) is first reduced inside every map task, so no single task ever sees its raw rows.
The value sets it collects are bounded by the product catalogue and the title vocabulary, not by
the number of events.

Callers pass pre-filtered rows when they need only part of the features (for example, only
history clicks), so the date and event filters reach the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import MISSING_TOKEN, JobConfig, module_suffix
from ..functions.body import year_code
from ..functions.categories import fill_missing_token, normalize_net, normalize_os
from ..functions.titles import RuleSpec, count_matching

KEYS = ["cohort", "userid"]


def _history(config: JobConfig) -> Column:
    return F.col("date") < F.lit(config.cutoff)


def _history_click(config: JobConfig) -> Column:
    return _history(config) & F.col("is_click")


def _label_click(config: JobConfig) -> Column:
    return (F.col("date") >= F.lit(config.cutoff)) & F.col("is_click") & F.col("product_id").isNotNull()


def module_count_columns(config: JobConfig) -> list[str]:
    return [f"n_{module_suffix(m)}" for m in config.modules]


def rule_count_columns(config: JobConfig) -> list[str]:
    return [f"{r}_cnt" for r in config.rules]


def year_count_columns(config: JobConfig) -> list[str]:
    return [f"year_{y}" for y in config.year_codes]


def count_feature_columns(config: JobConfig, net_os: bool = False) -> list[str]:
    """The numeric user features, in model order."""
    cols = ["n_products", "first_day", "last_day", *module_count_columns(config),
            *rule_count_columns(config), "n_titles", *year_count_columns(config)]
    if net_os:
        cols += ["n_nettypes", "n_oses"]
    return cols


def _has_year(code: str):
    """Predicate for array ``filter``: a product id with this year code."""
    return lambda p: year_code(p) == F.lit(code)


def sorted_set(value: Column) -> Column:
    """Sorted distinct non-null values of a group, as an array (empty, never null)."""
    return F.array_sort(F.collect_set(value))


def user_aggregates(df: DataFrame, rules: dict[str, RuleSpec], config: JobConfig = JobConfig(), *,
                    clicks: bool = True, categories: bool = True, labels: bool = False,
                    net_os: bool = False, keys: list[str] | None = None,
                    keep_click_titles: bool = False) -> DataFrame:
    """One row per user present in ``df`` (cleaned-log rows), with the requested feature groups.

    - ``clicks``: history-click features (products, days, module, rule and year counts).
    - ``categories``: history value sets of city tiers and titles.
    - ``net_os``: history sets of normalised networks and systems, with their most frequent
      (ties to the smallest) and greatest values.
    - ``labels``: the label-period product set and click count.
    Every user also gets ``history_rows``, so callers can keep only users with history;
    ``keep_click_titles`` keeps the distinct history-click titles (``_click_titles``) for merging.
    """
    keys = keys or KEYS
    hist = _history(config)
    hclick = _history_click(config)
    aggs: list[Column] = [F.count_if(hist).alias("history_rows")]
    if clicks:
        with_product = hclick & F.col("product_id").isNotNull()
        aggs += [
            sorted_set(F.when(with_product, F.col("product_id"))).alias("products"),
            F.count_if(with_product).alias("n_product_clicks"),
            F.count_if(hclick).alias("n_clicks"),
            F.min(F.when(hclick, F.col("date"))).alias("first_click_date"),
            F.max(F.when(hclick, F.col("date"))).alias("last_click_date"),
            F.collect_set(F.when(hclick, F.col("title"))).alias("_click_titles"),
        ]
        aggs += [F.count_if(hclick & (F.col("module") == F.lit(m))).alias(f"n_{module_suffix(m)}")
                 for m in config.modules]
    if categories:
        aggs += [
            sorted_set(F.when(hist, F.col("city_tier"))).alias("tiers"),
            sorted_set(F.when(hist, fill_missing_token("title"))).alias("titles"),
        ]
    if net_os:
        net = normalize_net("nettype")
        os_ = normalize_os("uaos")
        aggs += [
            sorted_set(F.when(hist, net)).alias("nettypes"),
            sorted_set(F.when(hist, os_)).alias("oses"),
            F.mode(F.when(hist, os_), True).alias("os_mode"),
            F.max(F.when(hist, os_)).alias("os_max"),
            F.mode(F.when(hist, net), True).alias("net_mode"),
            F.max(F.when(hist, net)).alias("net_max"),
        ]
    if labels:
        label_click = _label_click(config)
        aggs += [
            sorted_set(F.when(label_click, F.col("product_id"))).alias("labels"),
            F.count_if(label_click).alias("n_label_clicks"),
        ]
    out = df.groupBy(*keys).agg(*aggs)
    derived: dict[str, Column] = {}
    if clicks:
        derived["n_products"] = F.size("products").cast("bigint")
        derived["first_day"] = F.coalesce((F.col("first_click_date") % 100).cast("int"), F.lit(0))
        derived["last_day"] = F.coalesce((F.col("last_click_date") % 100).cast("int"), F.lit(0))
        for rule in config.rules:
            derived[f"{rule}_cnt"] = count_matching(F.col("_click_titles"), rules.get(rule))
        for code in config.year_codes:
            derived[f"year_{code}"] = F.size(F.filter("products", _has_year(code))).cast("bigint")
    if categories:
        derived["n_titles"] = F.size("titles").cast("bigint")
    if net_os:
        derived["n_nettypes"] = F.size("nettypes").cast("bigint")
        derived["n_oses"] = F.size("oses").cast("bigint")
    if labels:
        derived["n_labels"] = F.size("labels").cast("bigint")
    out = out.withColumns(derived)
    return out.drop("_click_titles") if clicks and not keep_click_titles else out


USER_FEATURE_COLUMNS_HEAD = ["products", "n_products", "first_day", "last_day"]


def user_feature_columns(config: JobConfig = JobConfig(), net_os: bool = False) -> list[str]:
    """Column order of the user feature table (without the key and the labels)."""
    cols = [*USER_FEATURE_COLUMNS_HEAD, *module_count_columns(config), *rule_count_columns(config),
            *year_count_columns(config), "tiers", "titles", "n_titles"]
    if net_os:
        cols += ["nettypes", "n_nettypes", "oses", "n_oses", "os_max", "net_max"]
    return cols


def user_features(clean: DataFrame, rules: dict[str, RuleSpec], config: JobConfig = JobConfig(),
                  with_labels: bool = True, net_os: bool = False) -> DataFrame:
    """One row per (cohort, user) with any history row: the model's user table.

    ``with_labels`` adds the label-period product set (empty when none).
    """
    agg = user_aggregates(clean, rules, config, clicks=True, categories=True,
                          labels=with_labels, net_os=net_os)
    cols = ["cohort", F.col("userid").alias("user_id"), *user_feature_columns(config, net_os)]
    if with_labels:
        cols.append("labels")
    return agg.filter(F.col("history_rows") > 0).select(*cols)


def label_sets(clean: DataFrame, config: JobConfig = JobConfig()) -> DataFrame:
    """Per user with a label-period click on a valid product: the sorted product set.

    Reads only the rows it needs: label-period product clicks, plus a history flag.
    """
    rows = clean.filter((F.col("date") < F.lit(config.cutoff)) | _label_click(config))
    agg = user_aggregates(rows, {}, config, clicks=False, categories=False, labels=True,
                          keys=["userid"])
    return (agg.filter(F.col("n_label_clicks") > 0)
            .select("userid", "labels", "n_labels",
                    F.col("n_label_clicks").alias("n_clicks"),
                    (F.col("history_rows") > 0).alias("has_history")))


def missing_as_token(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(MISSING_TOKEN))
