"""Shares in percent and their warehouse representation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Warehouse type of the percentage columns.
WAREHOUSE_PERCENTAGE_TYPE = "decimal(5,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percentage(count: Column | str, total: Column | str) -> Column:
    """count / total * 100 in double precision, in that order, rounded half-up
    to 2 places.  The order matters: 23 of 160 gives 14.37 this way but 14.38
    as count * 100 / total.  NULL when total is 0 or NULL."""
    total_c = _col(total)
    ratio = _col(count).cast("double") / F.when(total_c != 0, total_c).cast("double")
    return F.round(ratio * F.lit(100), 2)


def to_warehouse_percentage(c: Column | str) -> Column:
    """Round a double half-up to 2 places and convert it to DECIMAL(5,2);
    values that do not fit (beyond +-999.99) and NULL become NULL."""
    return F.round(_col(c), 2).try_cast(WAREHOUSE_PERCENTAGE_TYPE)
