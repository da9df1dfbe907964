"""Loading helpers shared by the jobs: each job reads only the tables it needs from one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import JobConfig
from ..functions.titles import RuleSpec, load_rules
from ..operators.clean import clean_event_log, light_clean
from ..sources.event_log import (
    read_both_cohorts,
    read_city_alias,
    read_city_tiers,
    read_cohort,
    read_title_rules,
)


def rules(spark: SparkSession, data_dir: str) -> dict[str, RuleSpec]:
    return load_rules(read_title_rules(spark, data_dir))


def raw_log(spark: SparkSession, data_dir: str, cohort: str | None = None) -> DataFrame:
    """One cohort (``train``/``test``) or both, with a ``cohort`` column."""
    if cohort is None:
        return read_both_cohorts(spark, data_dir)
    return read_cohort(spark, data_dir, cohort)


def clean_log(spark: SparkSession, data_dir: str, cohort: str | None = None,
              config: JobConfig = JobConfig()) -> DataFrame:
    """The fully cleaned log (with city tiers) of one cohort or both."""
    return clean_event_log(raw_log(spark, data_dir, cohort), read_city_alias(spark, data_dir),
                           read_city_tiers(spark, data_dir), config)


def parsed_log(spark: SparkSession, data_dir: str, cohort: str | None = None,
               config: JobConfig = JobConfig()) -> DataFrame:
    """The log with body parsing and click flags but no city lookups."""
    return light_clean(raw_log(spark, data_dir, cohort), config)
