"""Day-level predicates written so that Parquet row-group filters can use them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def day(col: Column | str) -> Column:
    """Calendar day of a wall-clock timestamp (no time-zone conversion)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("date")


def midnight(d: dt.date) -> Column:
    """Start of day ``d`` as a zone-less timestamp literal."""
    return F.lit(d).cast("timestamp_ntz")


def ts_on_or_after(col: Column | str, d: dt.date) -> Column:
    """The timestamp's day is ``d`` or later; compares the raw column so the filter pushes down."""
    c = F.col(col) if isinstance(col, str) else col
    return c >= midnight(d)


def ts_before(col: Column | str, d: dt.date) -> Column:
    """The timestamp's day is before ``d``."""
    c = F.col(col) if isinstance(col, str) else col
    return c < midnight(d)


def first_of_month(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c.cast("date"), "month")


def monday_of_week(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.date_trunc("week", c).cast("date")
