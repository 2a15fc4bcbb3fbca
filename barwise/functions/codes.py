"""Code tables of the gateway: quote field codes and message codes.

These are small fixed lists, so they are built as literal map expressions and
evaluated inside whole-stage code generation, not joined.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quote tick price fields and their names.  The six delayed fields all update
# one delayed price.
PRICE_FIELDS = {1: "bid", 2: "ask", 4: "last", 6: "high", 7: "low", 9: "close"}
DELAYED_FIELDS = (66, 67, 68, 72, 73, 75)

# Message severities by code; any other code is an error.  201 (order
# rejected) and 502 (cannot connect) are fatal.
MESSAGE_SEVERITY = {
    2104: "info", 2106: "info", 2158: "info",
    2137: "notice",
    202: "cancelled", 206: "cancelled",
    399: "warning",
    201: "fatal", 502: "fatal",
}
FATAL_CODES = (201, 502)
DEFAULT_SEVERITY = "error"


def _literal_map(mapping: dict) -> Column:
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))


def quote_field_name(field: Column | str) -> Column:
    """Name of a quote price field code; null for size and unknown fields."""
    col = F.col(field) if isinstance(field, str) else field
    names = dict(PRICE_FIELDS)
    names.update({code: "delayed" for code in DELAYED_FIELDS})
    return F.try_element_at(_literal_map(names), col)


def is_delayed_field(field: Column | str) -> Column:
    col = F.col(field) if isinstance(field, str) else field
    return F.coalesce(col.isin(*DELAYED_FIELDS), F.lit(False))


def message_severity(code: Column | str) -> Column:
    col = F.col(code) if isinstance(code, str) else code
    return F.coalesce(F.try_element_at(_literal_map(MESSAGE_SEVERITY), col), F.lit(DEFAULT_SEVERITY))


def is_fatal_code(code: Column | str) -> Column:
    col = F.col(code) if isinstance(code, str) else code
    return F.coalesce(col.isin(*FATAL_CODES), F.lit(False))
