"""Clean-up of the network and operating-system columns (baseline features)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import MISSING_TOKEN


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fill_missing_token(c: str | Column) -> Column:
    """Null and ``\\N`` both become ``\\N``, which then counts as a category of its own."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(MISSING_TOKEN)).otherwise(c)


def normalize_net(c: str | Column) -> Column:
    """``Wifi`` becomes ``wifi``; every other value, ``WIFI`` and `` 4G`` included, is kept."""
    c = fill_missing_token(c)
    return F.when(c == F.lit("Wifi"), F.lit("wifi")).otherwise(c)


def normalize_os(c: str | Column) -> Column:
    """Any operating system starting with ``Win`` becomes ``Win``; others are kept."""
    c = fill_missing_token(c)
    return F.when(c.startswith("Win"), F.lit("Win")).otherwise(c)


def normalize_category(c: str | Column, exact: dict[str, str] | None = None,
                       prefixes: dict[str, str] | None = None) -> Column:
    """General form: exact replacements first, then prefix replacements, missing as ``\\N``."""
    out = fill_missing_token(c)
    expr = None
    for raw, new in (exact or {}).items():
        expr = (F.when(out == F.lit(raw), F.lit(new)) if expr is None
                else expr.when(out == F.lit(raw), F.lit(new)))
    for prefix, new in (prefixes or {}).items():
        expr = (F.when(out.startswith(prefix), F.lit(new)) if expr is None
                else expr.when(out.startswith(prefix), F.lit(new)))
    return out if expr is None else expr.otherwise(out)


def day_of_month(date_int: str | Column) -> Column:
    """Day of month of a ``yyyyMMdd`` integer date; null stays null."""
    return (_col(date_int) % 100).cast("int")


def to_event_date(date_int: str | Column) -> Column:
    """A ``yyyyMMdd`` integer as a DATE."""
    return F.to_date(_col(date_int).cast("string"), "yyyyMMdd")
