"""A bitmap of keys, of fixed size, that rules out most rows before a join."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 2 ** 27  # 16 MB in each task, whatever the number of keys


def possible_keys(keys: DataFrame):
    """A function of long columns: false where none of them holds a key of ``keys`` (one long column), else mostly true.

    With very many keys more rows pass that have none, which costs time but
    no result, as long as a join or an equal test follows.
    """
    place = F.pmod(F.col(keys.columns[0]), F.lit(BITS)) + 1
    found = keys.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    bitmap = np.zeros(BITS // 8, dtype=np.uint8)
    for bucket, bits in found:
        bitmap[(bucket - 1) * len(bits):bucket * len(bits)] = np.frombuffer(bytes(bits), dtype=np.uint8)
    shared = keys.sparkSession.sparkContext.broadcast(bitmap)

    def possible(*columns: Column) -> Column:
        @F.pandas_udf("boolean")
        def test(*values: pd.Series) -> pd.Series:
            places = [value.to_numpy() % BITS for value in values]
            return pd.Series(np.any([shared.value[at >> 3] >> (at & 7) & 1 for at in places], axis=0))
        return test(*columns)

    return possible
