"""Lenient date reading for the claim exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two day formats found in the exports.
DAY_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy")


def parse_day(c, formats=DAY_FORMATS) -> Column:
    """Date from text in one of ``formats``; NULL for blank, junk or impossible dates."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(*[F.try_to_date(col, f) for f in formats])


def iso_day(c) -> Column:
    """Date from strict yyyy-MM-dd text, else NULL."""
    return parse_day(c, formats=("yyyy-MM-dd",))
