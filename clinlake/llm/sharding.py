"""Split a corpus into shards of nearly equal bytes by sampled splitters."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinlake.llm.staging import staged

# Key ranges per shard, and rows that one range may hold on average before
# more ranges are cut.  The driver holds one number per range: at most MOST_RANGES.
RANGES_PER_SHARD, ROWS_PER_RANGE, MOST_RANGES = 64, 100_000, 50_000
# Sampled keys per range: the relative error of a range's size is about the root of its inverse.
SAMPLES_PER_RANGE = 20


def shard_documents(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Deal ``documents`` (doc_id, text) into ``shards`` shards whose bytes are nearly equal.

    Returns doc_id, size (UTF-8 bytes plus 1), text_crc32, shard and slot, the
    row's gapless position in its shard.  The key is a hash of the text, so
    equal texts stay in one key range.  Splitters are the quantiles of a key
    sample drawn in proportion to size.  A range that is still overfull,
    because one text fills it or very many short ones do, is subdivided by row.  Ranges are then dealt,
    largest first, each to the emptiest shard.  Null texts count as empty, null
    and repeated doc_ids are kept as they are, and an empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = staged(documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("key"), F.monotonically_increasing_id().alias("row")), "keys")
    rows, total = keyed.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = max(shards * RANGES_PER_SHARD, min(MOST_RANGES, rows // ROWS_PER_RANGE))
    cut = _cut_at(_splitters(keyed, ranges, total))
    ranged = keyed.withColumn("range", cut("key"))

    sizes = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).toPandas()
    parts = np.ones(ranges + 1, dtype=np.int64)
    for column, whole in (("bytes", total), ("rows", rows)):
        fair = max(1.0, whole / ranges)
        needed = np.where(sizes[column] > 2 * fair, np.ceil(sizes[column] / fair), 1).astype(np.int64)
        parts[sizes["range"]] = np.maximum(parts[sizes["range"]], needed)
    spread = F.pmod(F.xxhash64("row"), _lookup(parts)("range"))
    pieces = staged(ranged.withColumn("piece", _lookup(np.concatenate([[0], np.cumsum(parts)[:-1]]))("range") + spread),
                    "pieces")

    held = pieces.groupBy("piece").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).toPandas()
    shard, offset = _deal(held.sort_values(["bytes", "piece"], ascending=[False, True]), int(parts.sum()), shards)
    within = F.row_number().over(Window.partitionBy("piece").orderBy("key", "row")) - 1
    return pieces.select("doc_id", "size", "text_crc32", _lookup(shard)("piece").cast("int").alias("shard"),
                         (_lookup(offset)("piece") + within).alias("slot"))


def _splitters(keyed: DataFrame, ranges: int, total: int) -> np.ndarray:
    """Quantile boundaries of a size-weighted key sample of about SAMPLES_PER_RANGE * ranges keys."""
    step = max(1.0, total / (ranges * SAMPLES_PER_RANGE))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(5), F.col("row")), 11) / F.lit(float(2 ** 53))
    drawn = keyed.select("key", F.floor(F.col("size") / step + draw).alias("times")).where("times > 0").groupBy(
        "key").agg(F.sum("times").alias("times")).orderBy("key").toPandas()
    if drawn.empty:
        return np.zeros(0, dtype=np.int64)
    upto = drawn["times"].cumsum().to_numpy()
    at = np.searchsorted(upto, np.arange(1, ranges) * upto[-1] / ranges)
    return np.unique(drawn["key"].to_numpy()[at])


def _cut_at(splitters: np.ndarray):
    @F.pandas_udf("long")
    def cut(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, keys.to_numpy()))
    return cut


def _lookup(values: np.ndarray):
    @F.pandas_udf("long")
    def lookup(places: pd.Series) -> pd.Series:
        return pd.Series(values[places.to_numpy()])
    return lookup


def _deal(held: pd.DataFrame, pieces: int, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Shard of each piece, and the rows that lie before it in that shard."""
    filled, rows = np.zeros(shards), np.zeros(shards, dtype=np.int64)
    shard, offset = np.zeros(pieces, dtype=np.int64), np.zeros(pieces, dtype=np.int64)
    for piece, size, count in held[["piece", "bytes", "rows"]].itertuples(index=False):
        to = int(filled.argmin())
        shard[piece], offset[piece] = to, rows[to]
        filled[to] += size
        rows[to] += count
    return shard, offset


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in shards 0 to 7 of nearly equal bytes."""
    return shard_documents(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
