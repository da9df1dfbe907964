"""Column-level functions: body parsing, city tiering, category clean-up and title rules."""

from .body import entry_count, entry_value, extract_module, extract_product_id, year_code
from .categories import (
    day_of_month,
    fill_missing_token,
    normalize_category,
    normalize_net,
    normalize_os,
    to_event_date,
)
from .city import assign_city_tier, normalize_city
from .lookup import bounded_rows, is_small, join_lookup
from .titles import count_matching, load_rules, rule_predicate, title_flags

__all__ = [
    "entry_count", "entry_value", "extract_module", "extract_product_id", "year_code",
    "day_of_month", "fill_missing_token", "normalize_category", "normalize_net", "normalize_os",
    "to_event_date", "assign_city_tier", "normalize_city", "bounded_rows", "is_small",
    "join_lookup", "count_matching", "load_rules", "rule_predicate", "title_flags",
]
