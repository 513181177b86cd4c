"""Near-duplicate embeddings by spherical-cap filters from random product codes."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.llm.staging import staged
from clinlake.operators.components import connected_components

CAPS_PER_VECTOR, CODES = 5, 4  # average caps that hold a vector, in each of several independent codes
LEAST_CAPS = 4  # in each code, whatever the vector
VECTORS_PER_CAP = 1_000  # on average: few wide caps find as much as many narrow ones, and each vector travels less
LEAST_DIRECTIONS, MOST_DIRECTIONS = 16, 4_096  # per block of a code
MOST_TOGETHER = 2_000  # vectors of a cap that are compared at once; larger caps are compared in pairs of parts


class ProductCode:
    """Cap directions put together from one random unit direction per block of dimensions.

    With ``d`` directions in each of ``m`` blocks there are d ** m caps, yet a
    vector's caps are found from d * m products.  A cap holds the vectors
    whose product with its direction reaches ``height``, which is set so that
    a random unit vector is in CAPS_PER_VECTOR caps on average.  Vectors are
    rotated at random first, so that a few large components spread over all
    blocks; one that still reaches few caps is in its best LEAST_CAPS.
    """

    def __init__(self, dimensions: int, vectors: int, seed: int):
        draw = np.random.default_rng(seed)
        caps = vectors * CAPS_PER_VECTOR / VECTORS_PER_CAP
        blocks = 1 if dimensions < 4 else 2 if caps < MOST_DIRECTIONS ** 2 else 3
        each = int(np.clip(np.ceil(caps ** (1 / blocks)), LEAST_DIRECTIONS, MOST_DIRECTIONS))
        self.rotation = np.linalg.qr(draw.standard_normal((dimensions, dimensions)))[0]
        self.parts = np.array_split(np.arange(dimensions), blocks)
        self.directions = [_unit(draw.standard_normal((each, len(part)))) / np.sqrt(blocks) for part in self.parts]
        low, high, sample = 0.0, 1.0, _unit(draw.standard_normal((200, dimensions)))
        for _ in range(12):
            self.height = (low + high) / 2
            crowded = len(self._reached(self._products(sample))[0]) > CAPS_PER_VECTOR * len(sample)
            low, high = (self.height, high) if crowded else (low, self.height)

    def caps(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place of the vector, number of the cap) for every cap that holds one of the unit ``vectors``."""
        products = self._products(vectors)
        place, cap = self._reached(products)
        few = np.bincount(place, minlength=len(vectors)) < LEAST_CAPS
        best = self._best([product[few] for product in products])
        return (np.concatenate([place[~few[place]], np.repeat(np.flatnonzero(few), best.shape[1])]),
                np.concatenate([cap[~few[place]], best.ravel()]))

    def _products(self, vectors: np.ndarray) -> list[np.ndarray]:
        rotated = vectors @ self.rotation
        return [rotated[:, part] @ own.T for part, own in zip(self.parts, self.directions, strict=True)]

    def _best(self, products: list[np.ndarray]) -> np.ndarray:
        """The LEAST_CAPS caps nearest to each vector; they are made of each block's LEAST_CAPS best directions."""
        rows = len(products[0])
        sums, cap = np.zeros((rows, 1)), np.zeros((rows, 1), dtype=np.int64)
        for product in products:
            top = np.argpartition(-product, LEAST_CAPS - 1, axis=1)[:, :LEAST_CAPS]
            sums = (sums[:, :, None] + np.take_along_axis(product, top, axis=1)[:, None]).reshape(rows, sums.shape[1] * LEAST_CAPS)
            cap = (cap[:, :, None] * product.shape[1] + top[:, None]).reshape(sums.shape)
            first = np.argpartition(-sums, LEAST_CAPS - 1, axis=1)[:, :LEAST_CAPS]
            sums, cap = np.take_along_axis(sums, first, axis=1), np.take_along_axis(cap, first, axis=1)
        return cap

    def _reached(self, products: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """List-decode vectors from their ``products``: (place, cap) wherever one reaches the height.

        Block by block, a partial sum goes on only if the best directions of
        the blocks to come could still lift it to the height.
        """
        best = [product.max(axis=1) for product in products]
        rows = len(products[0])
        place = np.arange(rows)
        sums, cap = np.zeros(rows), np.zeros(rows, dtype=np.int64)
        for k, product in enumerate(products):
            needed = self.height - sum(best[k + 1:], np.zeros(rows))
            found = [], [], []
            for start in range(0, len(place), 2_000):
                part = slice(start, start + 2_000)
                total = sums[part, None] + product[place[part]]
                row, direction = np.nonzero(total >= needed[place[part], None])
                for to, values in zip(found, (place[part][row], total[row, direction],
                                              cap[part][row] * product.shape[1] + direction), strict=True):
                    to.append(values)
            place, sums, cap = (np.concatenate(x) if x else np.zeros(0, dtype=np.int64) for x in found)
        return place, cap


@lru_cache(maxsize=2 * CODES)
def product_code(dimensions: int, vectors: int, seed: int) -> ProductCode:
    """The code of a seed, made once in each worker: its rotation may be too large to send around."""
    return ProductCode(dimensions, vectors, seed)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(vectors: pd.Series) -> np.ndarray:
    return _unit(np.stack(vectors.to_numpy()).astype(np.float64))


def usable(vector: str | Column) -> Column:
    """Whether a vector has a direction: not null, empty or zero, and all its components finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def linked_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """Links between ``vectors`` (key long, vector array, size long) whose cosine is ``least`` or more, summed up.

    Gives rows (key, links, root): a vector's links are the sum of ``links``
    over its rows, each linked vector counted ``size`` times, and the pairs
    (key, root) connect all that links connect.  Pairs are not listed, so the
    result grows with the vectors however many of them are near each other.
    Keys are distinct and vectors usable; those of unlike length are never
    near.

    Vectors meet in the caps of CODES independent codes.  Each takes along the
    numbers of all its caps, so that a pair counts only in the first cap that
    both are in.  Of pairs at a cosine of 0.9, under one in a hundred meets
    nowhere among a million vectors; every pair is verified in double precision.
    """
    counts = dict(vectors.groupBy(F.size("vector").alias("n")).count().collect())

    def caps(batches):
        for batch in batches:
            for n, part in batch.groupby(batch["vector"].map(len)):
                unit = _matrix(part["vector"])
                found = [product_code(n, counts[n], seed).caps(unit) for seed in range(CODES)]
                place = np.concatenate([own for own, _ in found])
                cap = np.concatenate([own * CODES + seed for seed, (_, own) in enumerate(found)])
                cap = cap[np.argsort(place, kind="stable")]
                yield part.assign(n=n, caps=np.split(cap, np.cumsum(np.bincount(place, minlength=len(part)))[:-1]))

    kind = vectors.schema["vector"].dataType.simpleString()
    held = staged(vectors.select("key", "size", "vector").mapInPandas(
        caps, f"key long, size long, vector {kind}, n int, caps array<long>"), "caps")
    crowded = staged(held.select("n", F.explode("caps").alias("cap")).groupBy("n", "cap").agg(
        F.ceil(F.count("*") / MOST_TOGETHER).cast("int").alias("parts")).where("parts > 1"), "crowded_caps")
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64("key"), parts).cast("int")
    # Each vector of a crowded cap meets its own part and all others; pair (one, two) of parts is one group.
    met = held.withColumn("cap", F.explode("caps")).join(crowded, ["n", "cap"], "left").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), parts - 1))).select(
        "key", "size", "vector", "caps", "n", "cap", "own", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))
    return met.groupBy("n", "cap", "one", "two").applyInPandas(
        lambda group, rows: _links_in_group(rows, group[1], group[2] != group[3], least), "key long, links long, root long")


def _links_in_group(rows: pd.DataFrame, cap: int, across: bool, least: float) -> pd.DataFrame:
    """Sum up links between ``rows`` that share no cap before ``cap``; if ``across``, only those between its two parts."""
    unit = _matrix(rows["vector"])
    near = unit @ unit.T >= least
    np.fill_diagonal(near, False)
    if across:
        part = rows["own"].to_numpy()
        near &= part[:, None] != part
    linked = near.any(axis=1)
    rows, near = rows[linked], near[np.ix_(linked, linked)]
    for together in _earlier_caps(rows["caps"], cap):
        near[np.ix_(together, together)] = False
    keys = rows["key"].to_numpy()
    found = pd.DataFrame({"key": keys, "links": near @ rows["size"].to_numpy(), "root": keys[_roots(near)]})
    return found[found["links"] > 0]


def _earlier_caps(caps: pd.Series, cap: int) -> list[np.ndarray]:
    """The places of the vectors in each cap before ``cap`` that holds several of them."""
    if caps.empty:
        return []
    place, number = np.repeat(np.arange(len(caps)), caps.map(len)), np.concatenate(caps.to_list())
    place, number = place[number < cap], number[number < cap]
    order = np.argsort(number, kind="stable")
    return [own for own in np.split(place[order], np.flatnonzero(np.diff(number[order])) + 1) if len(own) > 1]


def _roots(near: np.ndarray) -> np.ndarray:
    """For each place, the first place that links lead to; each row of ``near`` is read once."""
    root = np.full(len(near), -1)
    for start in range(len(near)):
        reached = np.array([start]) if root[start] < 0 else np.zeros(0, dtype=np.int64)
        while len(reached):
            root[reached] = start
            reached = np.flatnonzero(near[reached].any(axis=0) & (root < 0))
    return root


def vector_groups(vectors: DataFrame, key: str, vector: str, least: float = 0.9) -> DataFrame:
    """(key, n_links, component_id, kept) for each row of ``vectors``.

    ``n_links`` counts the other rows with a cosine of ``least`` or more,
    ``component_id`` is the smallest key reachable over such links, and only
    the row that has it is kept.  Equal vectors are compared once and counted
    as often as they occur.  Rows without a usable vector have no links.
    """
    rows = vectors.select(F.col(key).alias("key"), F.when(usable(vector), F.col(vector)).alias("vector"))
    distinct = staged(rows.where("vector is not null").groupBy("vector").agg(
        F.count("*").alias("size"), F.min("key").alias("first")).withColumn("class", F.monotonically_increasing_id()), "vectors")
    links = staged(linked_vectors(distinct.select(F.col("class").alias("key"), "vector", "size"), least), "linked_vectors")
    linked = links.groupBy(F.col("key").alias("class")).agg(F.sum("links").alias("others"))
    grouped = distinct.join(connected_components(links.select("key", "root")).withColumnRenamed("node", "class"), "class", "left").join(
        linked, "class", "left").withColumn("component", F.coalesce("component", "class"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    known = grouped.join(smallest, "component").select(
        F.col("vector").alias("own"), (F.col("size") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), "component_id")
    return rows.join(known, F.col("vector") == F.col("own"), "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "key").alias("component_id")).withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of all embeddings with a cosine of 0.9 or more, whatever their labels."""
    return vector_groups(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), "vec_id", "embedding")
