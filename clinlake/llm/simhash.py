"""Near-duplicate documents by SimHash fingerprints and a binary-trie self-join."""

from __future__ import annotations

from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.llm.hot_keys import spread_join
from clinlake.llm.staging import staged
from clinlake.llm.text_words import lowered_words
from clinlake.operators.components import connected_components

SEED = 42
# Fingerprints that one trie may hold, and about how many one task joins.
MOST_LEAVES, LEAVES_PER_TASK = 4_096, 40_000
MOST_PAIRS = 2_000_000  # of trie nodes that are held at once


def fingerprint(text: str | Column, shingle: int = 4) -> Column:
    """The 64-bit SimHash (as a signed long) of a text's lower-cased word shingles, repeats included.

    A bit is 1 if over half the shingles' hashes have it.  A text of fewer
    than ``shingle`` words is one shingle; without words, and for null, the
    fingerprint is 0.
    """
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([_simhash(lowered_words(text), shingle) for text in texts], dtype="int64")
    return hashed(text)


def _simhash(words: list[bytes], shingle: int) -> int:
    if not words:
        return 0
    shingles = zip(*[words[k:] for k in range(shingle)]) if len(words) > shingle else [words]
    hashes = np.array(list(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))), dtype=np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 100_000):
        ones += np.unpackbits(hashes[start:start + 100_000].view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def near_fingerprints(fingerprints: DataFrame, most_bits: int = 4) -> DataFrame:
    """Links (a, b) between distinct fingerprints, enough to connect all that differ in ``most_bits`` or fewer.

    ``fingerprints`` has one long column without repeats.  Of most_bits + 1
    blocks of bits, two near fingerprints agree in one at least, so each
    fingerprint goes to one trie per block, with those that share the block.
    Where a trie would hold more than MOST_LEAVES, its fingerprints are dealt
    out again by blocks of the bits they don't share yet, until each fits; so
    no task holds an unbounded group, and no near pair is missed.
    """
    everything = 2 ** 64 - 1
    todo = fingerprints.select(F.col(fingerprints.columns[0]).alias("print"), F.lit(0).cast("long").alias("shared"))
    shared, tries = [0], []
    while shared:
        inner = {_signed(mask): [_signed(mask | block) for block in _blocks(everything & ~mask, most_bits + 1)]
                 for mask in shared}
        deeper = F.create_map(*[x for mask, masks in inner.items()
                                for x in (F.lit(mask), F.array(*[F.lit(m) for m in masks]))])
        dealt = staged(todo.select("print", F.explode(deeper[F.col("shared")]).alias("shared")).withColumn(
            "key", F.col("print").bitwiseAND(F.col("shared"))), "tries")
        full = staged(dealt.groupBy("shared", "key").count().where(F.col("count") > MOST_LEAVES).select("shared", "key"),
                      "full_tries")
        shared = [row[0] & everything for row in full.select("shared").distinct().collect()]
        tries.append(dealt.join(full, ["shared", "key"], "left_anti") if shared else dealt)
        todo = dealt.join(full, ["shared", "key"], "left_semi").select("print", "shared")
    leaves = reduce(DataFrame.unionByName, tries)
    tasks = max(1, round(leaves.count() / LEAVES_PER_TASK))
    return leaves.groupBy(F.pmod(F.xxhash64("shared", "key"), F.lit(tasks)).alias("task")).applyInPandas(
        lambda rows: _connected(rows, most_bits), "a long, b long")


def _signed(mask: int) -> int:
    return mask - 2 ** 64 if mask >> 63 else mask


def _blocks(mask: int, count: int) -> list[int]:
    """Deal the set bits of ``mask`` into ``count`` runs (fewer if it has fewer bits)."""
    bits = [k for k in range(64) if mask >> k & 1]
    return [sum(1 << int(k) for k in run) for run in np.array_split(bits, count) if len(run)]


def _connected(rows: pd.DataFrame, most_bits: int) -> pd.DataFrame:
    """Star links that connect the near fingerprints of each trie."""
    rows = rows.assign(print=rows["print"].to_numpy().view(np.uint64)).sort_values(["shared", "key", "print"])
    prints = rows["print"].to_numpy()
    group = rows.groupby(["shared", "key"], sort=False).ngroup().to_numpy()
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    root = np.arange(len(prints))
    for a, b in _trie_join(prints, starts, np.append(starts[1:], len(prints)), most_bits):
        root = _merge(root, a, b)
    linked = root != np.arange(len(prints))
    return pd.DataFrame({"a": prints[linked].view(np.int64), "b": prints[root[linked]].view(np.int64)})


def _trie_join(prints: np.ndarray, starts: np.ndarray, ends: np.ndarray, most_bits: int):
    """Yield pairs of places (a, b) in ``prints`` that differ in ``most_bits`` or fewer.

    Each range of ``prints`` (sorted) is a binary trie whose nodes are ranges
    too.  Pairs of nodes go down together, first bit first: each pair splits
    into its children's pairs, those with unlike bits cost one difference, and
    a pair beyond the budget is dropped with all below it.  Pairs of a bounded
    number are taken down at a time.
    """
    stack = [(0, starts, ends, starts, ends, np.zeros(len(starts), dtype=np.int8))]
    while stack:
        depth, a, a_end, b, b_end, cost = stack.pop()
        if len(a) > MOST_PAIRS:
            half = len(a) // 2
            stack += [(depth, *(x[part] for x in (a, a_end, b, b_end, cost))) for part in (slice(half), slice(half, None))]
            continue
        leaf = (a_end - a == 1) & (b_end - b == 1)
        one, two = a[leaf & (a != b)], b[leaf & (a != b)]
        near = np.bitwise_count(prints[one] ^ prints[two]) <= most_bits
        yield one[near], two[near]
        a, a_end, b, b_end, cost = (x[~leaf] for x in (a, a_end, b, b_end, cost))
        if depth == 64 or not len(a):
            continue
        zeros = np.concatenate([[0], np.cumsum(prints >> np.uint64(63 - depth) & np.uint64(1) == 0)])
        a_mid, b_mid = a + zeros[a_end] - zeros[a], b + zeros[b_end] - zeros[b]
        other = a != b  # a node paired with itself has one pair of unlike children, not two
        pairs = [np.concatenate(x) for x in zip(
            (a, a_mid, b, b_mid, cost), (a_mid, a_end, b_mid, b_end, cost), (a, a_mid, b_mid, b_end, cost + 1),
            tuple(x[other] for x in (a_mid, a_end, b, b_mid, cost + 1)), strict=True)]
        a, a_end, b, b_end, cost = pairs
        alive = (a < a_end) & (b < b_end) & (cost <= most_bits)
        stack.append((depth + 1, *(x[alive] for x in pairs)))


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` (each place's smallest known connected place) after linking places ``a`` and ``b``."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if (low == high).all():
            return root
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]


def with_components(prints: DataFrame, most_bits: int = 4) -> DataFrame:
    """Add ``component``, the same for all reachable by near links, to rows with a column ``print`` that holds no value twice."""
    linked = connected_components(near_fingerprints(prints.select("print"), most_bits))
    return prints.join(linked, prints["print"] == linked["node"], "left").select(
        *[prints[c] for c in prints.columns], F.coalesce("component", prints["print"]).alias("component"))


def one_of_each_group(documents: DataFrame, shingle: int = 4, most_bits: int = 4) -> DataFrame:
    """``documents`` with one row per group of near duplicates: the smallest doc_id (null last), then the first row.

    Null and empty texts are alike, rows that repeat are near duplicates too,
    and an empty table gives an empty one.
    """
    whole = staged(documents.select(F.struct(*documents.columns).alias("row"), fingerprint("text", shingle).alias("print"),
                                    F.monotonically_increasing_id().alias("place")), "documents")
    firsts = whole.groupBy("print").agg(F.min(F.struct(F.col("row.doc_id").isNull(), "row.doc_id", "place")).alias("first"))
    first = with_components(staged(firsts, "prints"), most_bits).groupBy("component").agg(F.min("first").alias("first"))
    return whole.join(first.select("first.place"), "place", "left_semi").select("row.*")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest doc_id of its near-duplicate group.

    A null text counts as one without words, and each row of a repeated
    doc_id counts by itself; an empty table gives no rows.
    """
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    prints = staged(documents.select("doc_id", fingerprint("text").alias("print")), "prints")
    distinct = staged(prints.groupBy("print").agg(F.min("doc_id").alias("smallest"), F.count("*").alias("rows")), "distinct_prints")
    distinct = staged(with_components(distinct), "components")
    groups = distinct.groupBy("component").agg(F.min("smallest").alias("component_id"), F.count("*").alias("component_rows"))
    labels = staged(spread_join(distinct, groups, "component", "component_rows").select("print", "component_id", "rows"), "labels")
    return spread_join(prints, labels, "print", "rows").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
