"""Code lists of the sales source, decoded as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order status codes of the sales order header, in code order.
ORDER_STATUS_NAMES = {
    1: "in process",
    2: "approved",
    3: "backordered",
    4: "rejected",
    5: "shipped",
    6: "cancelled",
}

# Region groups a sales territory may belong to.
REGION_GROUPS = ("North America", "Europe", "Pacific")

# What kinds of customers there are; see ``customer_type``.
CUSTOMER_TYPES = ("individual", "store", "unknown")


def status_name(col: Column | str) -> Column:
    """Name of an order status code; 'unknown' for any other value or NULL."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for code, name in ORDER_STATUS_NAMES.items():
        expr = F.when(c == code, name) if expr is None else expr.when(c == code, name)
    return expr.otherwise("unknown")


def customer_type(person_id: Column | str, store_id: Column | str) -> Column:
    """'individual' when the account has a person, else 'store' when it has a store, else 'unknown'."""
    p = F.col(person_id) if isinstance(person_id, str) else person_id
    s = F.col(store_id) if isinstance(store_id, str) else store_id
    return F.when(p.isNotNull(), "individual").when(s.isNotNull(), "store").otherwise("unknown")


def band(col: Column | str, cuts: list[tuple[float, str]], last: str, inclusive: bool = False) -> Column:
    """Label a value by the first cut it lies below (or at, when ``inclusive``)."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for limit, label in cuts:
        cond = c <= limit if inclusive else c < limit
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(last)
