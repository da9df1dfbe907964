"""Jobs over the log itself: cleaning, parsing, profiles, vocabularies and quality checks.

Every job takes a Spark session and the folder holding the tables, and returns a DataFrame.
Jobs whose result is a stored table write it under the session's shared output folder and
return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import JobConfig
from ..operators import embeddings, profile
from ..operators.clean import CLEAN_COLUMNS, qualifying_clicks as select_clicks
from ..session import new_output_path
from ..sources.event_log import read_city_alias, read_city_tiers
from .common import clean_log, parsed_log, raw_log, rules

CONFIG = JobConfig()


def write_clean_table(clean: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store the cleaned log partitioned by cohort, rows sorted by date inside each file so
    that date filters skip whole row groups."""
    (clean.sortWithinPartitions("date").write.mode(mode)
     .partitionBy("cohort").parquet(path))


def clean_event_log(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Clean both cohorts into one event table, write it, and return the stored table."""
    path = out_path or new_output_path(spark, "clean_event_log")
    write_clean_table(clean_log(spark, data_dir, None, CONFIG), path)
    return spark.read.parquet(path).select(*CLEAN_COLUMNS)


def parse_event_body(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.parse_event_bodies(raw_log(spark, data_dir).select("eventbody"))


def city_tiering(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.city_tiering(raw_log(spark, data_dir).select("city"),
                                read_city_alias(spark, data_dir), read_city_tiers(spark, data_dir))


def normalize_net_os(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.normalize_net_os_values(raw_log(spark, data_dir).select("nettype", "uaos"))


def title_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.title_rule_flags(raw_log(spark, data_dir).select("title"),
                                    rules(spark, data_dir), CONFIG)


def qualifying_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_clicks(parsed_log(spark, data_dir, None, CONFIG))


def history_label_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.history_label_split(parsed_log(spark, data_dir, None, CONFIG))


def log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.log_profile(raw_log(spark, data_dir)).select(
        "cohort", "n_rows", "n_users", "n_products", "first_date", "last_date")


def approx_log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.log_profile(raw_log(spark, data_dir), approx=True).select(
        "cohort", "n_rows", "first_date", "last_date", "n_users_approx", "n_products_approx")


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.daily_active_users(parsed_log(spark, data_dir, None, CONFIG))


def cohort_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.cohort_overlap(raw_log(spark, data_dir).select("cohort", "userid"))


def shared_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.shared_vocabulary(raw_log(spark, data_dir).select("cohort", "eventbody", "title"))


def title_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.title_codes(raw_log(spark, data_dir).select("cohort", "title"))


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.active_users(raw_log(spark, data_dir).select("cohort", "userid", "date"),
                                CONFIG.cutoff)


def product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.product_popularity(select_clicks(parsed_log(spark, data_dir, None, CONFIG)))


def user_click_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.user_click_sequences(raw_log(spark, data_dir), CONFIG.cutoff)


def product_sequence_embeddings(spark: SparkSession, data_dir: str, dim: int = 50) -> DataFrame:
    """Fifty numbers per user: the mean Word2Vec vector of their history products.

    Product vectors are learned from both cohorts' time-ordered history sequences, so products
    viewed near each other in time lie close together; a user's vector summarises what they
    looked at, for models that want a dense view of the product sets.
    """
    rows = profile.history_product_rows(raw_log(spark, data_dir), CONFIG.cutoff)
    vectors = embeddings.fit_product_vectors(embeddings.sequence_sentences(rows), dim=dim,
                                             seed=CONFIG.seed)
    return embeddings.user_mean_vectors(rows, vectors, dim)


def log_quality_report(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Quality checks of both raw cohorts, written as a small table beside the cleaned log."""
    report = profile.log_quality_report(raw_log(spark, data_dir, "train").drop("cohort"), "train", CONFIG) \
        .unionByName(profile.log_quality_report(raw_log(spark, data_dir, "test").drop("cohort"),
                                                "test", CONFIG))
    path = out_path or new_output_path(spark, "log_quality_report")
    report.coalesce(1).write.parquet(path)
    return spark.read.parquet(path).select("cohort", "check_name", F.col("n").cast("bigint"))
