"""Carrier and operating-system dimensions of the funnel reports."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# The three mobile carriers kept by name: Telecom, Unicom, Mobile.
CARRIERS = ["电信", "联通", "移动"]
OTHER = "其他"


def normalize_carrier(c: Column | str = "ispname") -> Column:
    """The carrier name when it is exactly one of the three, else 其他 (other)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isin(*CARRIERS), col).otherwise(F.lit(OTHER))


def device_os(c: Column | str = "client") -> Column:
    """Operating system named by the ``client`` code; anything else is ``other``."""
    col = F.col(c) if isinstance(c, str) else c
    return (
        F.when(col == 1, "Android")
        .when(col == 2, "iOS")
        .when(col == 3, "WinPhone")
        .otherwise("other")
    )
