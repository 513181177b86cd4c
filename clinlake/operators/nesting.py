"""Nest child rows under their parent as JSON arrays.

Children are reduced to one array per parent key *before* they meet the parent,
so two child sets (say providers and orders) never multiply against each other.
The aggregation is a single hash shuffle on the parent key with map-side
de-duplication of element texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.functions.text import to_json_utc

EMPTY_JSON_ARRAY = "[]"


def json_array_text(element_texts: Column) -> Column:
    """Array of JSON texts to one JSON array text: distinct, sorted by text."""
    return F.concat(F.lit("["), F.array_join(F.sort_array(F.array_distinct(element_texts)), ","),
                    F.lit("]"))


def nest_json_array(children: DataFrame, key: str, element: Column, name: str) -> DataFrame:
    """One row per ``key`` with ``name`` = JSON array of the distinct non-null elements.

    Elements are compared and ordered by their JSON text, so the output is
    deterministic regardless of partitioning.
    """
    return (
        children.select(F.col(key), to_json_utc(element).alias("_element"))
        .where(F.col("_element").isNotNull())
        .groupBy(key)
        .agg(json_array_text(F.collect_set("_element")).alias(name))
    )


def attach_arrays(parent: DataFrame, key: str, *nested: DataFrame) -> DataFrame:
    """Left-join nested child arrays onto ``parent``; parents without children get ``[]``."""
    out = parent
    names = []
    for frame in nested:
        names.extend(c for c in frame.columns if c != key)
        out = out.join(frame, key, "left")
    return out.fillna(EMPTY_JSON_ARRAY, subset=names)
