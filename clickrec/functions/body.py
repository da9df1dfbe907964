"""Column expressions that unpack a packed event body.

A body is a list of entries split by ``\\x02``; each entry is ``key\\x03value``. Entries are read
by position because the key names are not stable. Everything here is a native Spark expression,
so it runs inside whole-stage code generation over the whole log.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import ENTRY_SEP, KEY_VALUE_SEP, MODULE_ENTRY, MODULE_PREFIX, PRODUCT_ENTRY, PRODUCT_ID_PATTERN


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def body_entries(body: str | Column) -> Column:
    """The entries of a body; empty entries count, so ``a;;b`` has three."""
    return F.split(_col(body), ENTRY_SEP, -1)


def entry_count(body: str | Column) -> Column:
    return F.size(body_entries(body))


def entry_value(body: str | Column, index: int) -> Column:
    """Text of entry ``index`` between its first ``\\x03`` and the next one (or the end).

    Null when the body has fewer entries or the entry holds no ``\\x03`` at all.
    """
    entry = F.get(body_entries(body), index)
    return F.get(F.split(entry, KEY_VALUE_SEP, -1), 1)


def extract_module(body: str | Column, prefix: str = MODULE_PREFIX) -> Column:
    """Page module of entry 3 when it starts with ``prefix`` exactly, else null."""
    value = entry_value(body, MODULE_ENTRY)
    return F.when(value.startswith(prefix), value)


def extract_product_id(body: str | Column) -> Column:
    """Product id of entry 6 when entry 3 carries a value and the id is 11 to 14 ASCII digits."""
    module_value = entry_value(body, MODULE_ENTRY)
    product = entry_value(body, PRODUCT_ENTRY)
    return F.when(module_value.isNotNull() & product.rlike(PRODUCT_ID_PATTERN), product)


def year_code(product_id: str | Column) -> Column:
    """Characters 3 and 4 (1-based) of a product id: its year code."""
    return F.substring(_col(product_id), 3, 2)
