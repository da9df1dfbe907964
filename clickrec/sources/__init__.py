"""Readers and writers: the raw log, its lookups and the submission file."""

from .event_log import (
    COHORT_TABLES,
    EVENT_LOG_COLUMNS,
    EVENT_LOG_SCHEMA,
    null_missing_tokens,
    read_both_cohorts,
    read_city_alias,
    read_city_tiers,
    read_cohort,
    read_event_log,
    read_recommendations,
    read_title_rules,
    table_path,
    write_recommendations,
)

__all__ = [
    "COHORT_TABLES", "EVENT_LOG_COLUMNS", "EVENT_LOG_SCHEMA", "null_missing_tokens",
    "read_both_cohorts", "read_city_alias", "read_city_tiers", "read_cohort", "read_event_log",
    "read_recommendations", "read_title_rules", "table_path", "write_recommendations",
]
