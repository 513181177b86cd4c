"""Joins whose rows don't pile up in one task when a few keys have most of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_FREQUENT = 10_000  # keys that are broadcast, at most


def spread_join(rows: DataFrame, table: DataFrame, key: str, frequency: str) -> DataFrame:
    """Join ``rows`` with ``table``, which has each of their keys once and tells in ``frequency`` how many rows have it.

    Keys that over one row in MOST_FREQUENT has are fewer than MOST_FREQUENT.
    Their part of ``table`` goes to the rows, which stay where they are; the
    others are joined by shuffling both sides.  Rows without a key drop out.
    """
    total = table.agg(F.sum(frequency)).first()[0] or 0
    is_frequent = F.col(frequency) * MOST_FREQUENT > total
    frequent = F.broadcast(table.where(is_frequent).drop(frequency))
    others = rows.join(frequent.select(key), key, "left_anti").join(table.where(~is_frequent).drop(frequency), key)
    return rows.join(frequent, key).unionByName(others)
