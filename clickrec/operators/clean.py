"""From the raw log to one cleaned event table.

Cleaning is a single narrow pass: ``\\N`` becomes null, the body is unpacked by position, the city
is cleaned and tiered through two broadcast lookups, and each row is flagged as a qualifying click
and as history or label. No row is dropped or merged, so exact repeats stay repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import JobConfig
from ..functions.body import extract_module, extract_product_id
from ..functions.categories import to_event_date
from ..functions.city import assign_city_tier, normalize_city
from ..sources.event_log import EVENT_LOG_COLUMNS, null_missing_tokens

CLEAN_COLUMNS = ["cohort", *EVENT_LOG_COLUMNS, "module", "product_id", "city_clean",
                 "city_tier", "is_click", "period", "event_date"]


def period_of(date: Column, cutoff: int) -> Column:
    """``history`` before the cutoff, ``label`` from it on (no upper bound)."""
    return F.when(date < F.lit(cutoff), F.lit("history")).otherwise(F.lit("label"))


def is_qualifying_click(event_name: Column, module: Column, config: JobConfig) -> Column:
    """The click event on one of the qualifying modules; never null."""
    return F.coalesce((event_name == F.lit(config.click_event)) & module.isin(*config.modules),
                      F.lit(False))


def parse_bodies(events: DataFrame) -> DataFrame:
    """Add ``module`` and ``product_id`` parsed from ``eventbody``."""
    return events.withColumns({
        "module": extract_module("eventbody"),
        "product_id": extract_product_id("eventbody"),
    })


def clean_event_log(events: DataFrame, aliases: DataFrame, tiers: DataFrame,
                    config: JobConfig = JobConfig()) -> DataFrame:
    """The cleaned event table: source columns with ``\\N`` as null, plus parsed and derived columns.

    ``events`` must carry ``cohort`` and the 13 log columns.
    """
    base = parse_bodies(null_missing_tokens(events))
    cities = assign_city_tier(normalize_city(base, aliases), tiers)
    return cities.withColumns({
        "is_click": is_qualifying_click(F.col("eventname"), F.col("module"), config),
        "period": period_of(F.col("date"), config.cutoff),
        "event_date": to_event_date("date"),
    }).select(*CLEAN_COLUMNS)


def light_clean(events: DataFrame, config: JobConfig = JobConfig()) -> DataFrame:
    """Parsing and flags without the city lookups, for jobs that never look at the city."""
    base = parse_bodies(null_missing_tokens(events, ["eventbody", "title"]))
    return base.withColumns({
        "is_click": is_qualifying_click(F.col("eventname"), F.col("module"), config),
        "period": period_of(F.col("date"), config.cutoff),
    })


def qualifying_clicks(clean: DataFrame) -> DataFrame:
    """Rows that every click feature counts; repeats are kept."""
    return (clean.filter(F.col("is_click"))
            .select("cohort", "userid", "date", "eventtime", "module", "product_id", "title",
                    "period"))


def split_by_date(events: DataFrame, cutoff: int) -> tuple[DataFrame, DataFrame]:
    """(history, label) halves of a log: ``date < cutoff`` and ``date >= cutoff``."""
    return (events.filter(F.col("date") < F.lit(cutoff)),
            events.filter(F.col("date") >= F.lit(cutoff)))
