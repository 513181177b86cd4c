"""Mix sources to target weights by repeating or thinning their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinlake.llm.staging import fresh, staged
from clinlake.operators.lookups import broadcast_if_small

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Number of words in ``text`` (0 for null)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """``sources`` (one row per source) with a column ``weight``: ``weights`` in code-point order, repeating, null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                     (rank % len(weights) + 1).cast("int")))


def source_targets(sources: DataFrame, cap: float = 3.0) -> DataFrame:
    """Add ``target`` and ``rate`` to (source, source_size, weight), one row per source.

    The targets share the total size by weight, but none exceeds ``cap``
    (above 1) times its source's size; what a capped source can't take goes
    to the others by weight, until none is above its cap.  That end is found
    in one pass: in ascending order of cap per unit of weight, a source is
    capped if its cap is below its share of what the ones before it leave.
    ``rate`` is how often each document of the source is taken on average.
    """
    limit = F.col("source_size") * cap
    before = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = before.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0))
    weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    shares = sources.select("*", limit.alias("_cap"), (left / weight).alias("_level"))
    capped = F.col("_cap") < F.col("_level") * F.col("weight")
    level = F.max(F.when(~capped, F.col("_level"))).over(everything)
    target = F.when(capped, F.col("_cap")).otherwise(F.least("_cap", level * F.col("weight")))
    return shares.select(*sources.columns, target.alias("target")).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))


def copies(rate: Column, *identity: Column, seed: int = 17) -> Column:
    """floor(rate) plus one more with probability equal to the fraction, drawn from a hash of ``identity``."""
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11) / F.lit(float(2 ** 53))
    return (F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)).cast("long")


def mixing_plan(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), cap: float = 3.0,
                seed: int = 17) -> DataFrame:
    """How often each document is taken: doc_id, source, size, source_size, target, rate, copies.

    ``documents`` needs doc_id, text and source; other columns are ignored.
    Sizes are in words.  A null text has size 0, null sources form one source
    of their own, rows repeated with the same doc_id and text share one draw,
    and an empty table gives no rows.  A source's sizes are summed before the
    shuffle, so one that holds most of the corpus is no heavier than others.
    """
    sizes = staged(documents.select("doc_id", "source", word_count("text").alias("size"),
                                    F.xxhash64("text").alias("text_hash")), "sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = broadcast_if_small(source_targets(cycled_weights(sources, weights), cap).withColumnRenamed("source", "_source"))
    return sizes.join(targets, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "source", "size", "source_size", "target", "rate",
        copies(F.col("rate"), F.col("doc_id"), F.col("text_hash"), seed=seed).alias("copies"))


def mixed_documents(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), cap: float = 3.0,
                    seed: int = 17) -> DataFrame:
    """The rows of ``documents`` as the mix takes them: left out, once or repeated; all columns stay."""
    sources = staged(documents.groupBy("source").agg(F.sum(word_count("text")).alias("source_size")), "source_sizes")
    rate, key, times = fresh(documents, "rate"), fresh(documents, "mixed_source"), fresh(documents, "times")
    targets = broadcast_if_small(source_targets(cycled_weights(sources, weights), cap).select(
        F.col("source").alias(key), F.col("rate").alias(rate)))
    taken = copies(F.col(rate), F.col("doc_id"), F.xxhash64("text"), seed=seed)
    return documents.join(targets, F.col("source").eqNullSafe(F.col(key))).withColumn(times, taken).where(
        F.col(times) > 0).withColumn(times, F.explode(F.sequence(F.lit(1), F.col(times).cast("int")))).select(
        *documents.columns)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix all documents: 5, 2, 1 parts by source, no document more than three times."""
    plan = mixing_plan(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                       "source", "rate", "copies")
