"""Join a wide table with a list of keys without moving it, where the list is short."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000   # rows of a few numbers each: under 100 MB in an executor


def broadcast_if_short(listed: DataFrame) -> DataFrame:
    """``listed``, a written table of a few numbers a row, marked to go to the other side's
    rows if it has up to ``BROADCAST_ROWS``; beyond that a join shuffles both."""
    return F.broadcast(listed) if listed.count() <= BROADCAST_ROWS else listed


def without(table: DataFrame, listed: DataFrame, match: Column) -> DataFrame:
    """``table`` without the rows that ``match`` one of ``listed``, a written table."""
    return table.join(broadcast_if_short(listed), match, "left_anti")
