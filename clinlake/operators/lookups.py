"""Join helpers that keep null keys and hot keys from piling into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_lookup(rows: DataFrame, key: str, lookup: DataFrame, lookup_key: str,
                spread_nulls: bool = True) -> DataFrame:
    """Left-join ``lookup`` onto ``rows`` where ``rows[key] = lookup[lookup_key]`` (a whole number).

    Rows whose key is null can never match, yet a hash shuffle would send all
    of them to a single reducer.  With ``spread_nulls`` a second join column
    spreads them: a hash of the row where the key is null, else 0, against 0
    on the other side.  That 0 is computed from the key, as a constant would
    be dropped from the join's keys.  Keys that are never null, and broadcast
    lookups, which shuffle nothing, need no spreading.  ``lookup`` must not
    carry a column named like one in ``rows`` except ``lookup_key``.
    """
    extra = [c for c in lookup.columns if c != lookup_key]
    match = F.col(key) == lookup[lookup_key]
    if spread_nulls:
        spread = F.when(F.col(key).isNull(), F.xxhash64(*rows.columns)).otherwise(F.lit(0))
        match &= spread == lookup[lookup_key].cast("long") % 1
    return rows.join(lookup, match, "left").select(*rows.columns, *extra)


def parent_concepts(obs: DataFrame) -> DataFrame:
    """obs_id -> concept_id of every observation, named as a group parent."""
    return obs.select(F.col("obs_id").alias("_parent_obs_id"), F.col("concept_id").alias("parent_concept_id"))


def with_parent_concept(rows: DataFrame, all_obs: DataFrame) -> DataFrame:
    """Add parent_concept_id: the concept of the observation named by obs_group_id (any row)."""
    return left_lookup(rows, "obs_group_id", parent_concepts(all_obs), "_parent_obs_id")


# Largest lookup, in bytes of its rows as JSON text, that is broadcast to every task of a join.
BROADCAST_BYTE_LIMIT = 64 * 2 ** 20


def broadcast_if_small(lookup: DataFrame, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Mark ``lookup`` for broadcasting after checking that its rows take at most ``max_bytes``.

    For lookups derived by joins or aggregations Spark cannot estimate the
    size before running, so without this the large side would be shuffled
    first.  The check is one small aggregation; a lookup over the limit (or
    a stream) is returned unchanged and joined by shuffling both sides.
    """
    return F.broadcast(lookup) if fits_broadcast(lookup, max_bytes) else lookup


def fits_broadcast(frame: DataFrame, max_bytes: int = BROADCAST_BYTE_LIMIT) -> bool:
    """Whether the rows of ``frame``, as JSON text, take at most ``max_bytes`` (never true for a stream)."""
    if frame.isStreaming:
        return False
    row = F.to_json(F.struct(*frame.columns), {"ignoreNullFields": "false"})
    return (frame.agg(F.sum(F.octet_length(row))).first()[0] or 0) <= max_bytes
