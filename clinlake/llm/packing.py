"""Pack token ids into fixed-length rows by best-fit-decreasing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.llm.sentencepiece_codec import piece_ids, read_model

TOKENS_PER_GROUP = 2_000_000  # that are packed together, and so held in memory

PACKED = "ids binary, cumulative_lengths array<int>, positions binary, doc_ids array<long>, offsets array<long>"


def packed_rows(encoded: DataFrame, length: int = 2048, pad: int = 0) -> DataFrame:
    """Pack ``encoded`` (doc_id, ids array<int>) into rows of ``length`` ids.

    Each row has ``ids`` (``length`` little-endian uint16 numbers, filled up
    with ``pad``), ``cumulative_lengths`` (0, then the end of each segment),
    ``positions`` (uint16; they start again at 0 with each segment), and for
    each segment its doc_id and the offset of its first id in that document.
    A document longer than a row is cut into several segments, so no id is
    lost; a null or empty one gives no segment.  Ids of 65,536 or more are an
    error.

    Tasks pack what they read, in groups of a bounded number of ids, so that
    nothing is shuffled and no group outgrows a task; the price is at most a
    few half-empty rows per group.
    """
    if not 1 <= length <= 65_536:
        raise ValueError("length must be between 1 and 65,536")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for doc_id, ids in batch.itertuples(index=False):
                if ids is None or not len(ids):
                    continue
                for offset in range(0, len(ids), length):
                    segment = np.asarray(ids[offset:offset + length])
                    if segment.min() < 0 or segment.max() > 65_535:
                        raise ValueError(f"an id of document {doc_id} doesn't fit in 16 bits")
                    held.append((doc_id, offset, segment.astype("<u2")))
                    size += len(held[-1][2])
                    if size >= TOKENS_PER_GROUP:
                        yield _pack_group(held, length, pad)
                        held, size = [], 0
        if held:
            yield _pack_group(held, length, pad)

    return encoded.select(F.col("doc_id").cast("long"), "ids").mapInPandas(pack, PACKED)


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Deal items into bins of ``capacity``, longest first, each to the fullest bin that has room.

    ``room[c]`` holds the bins with ``c`` places left.  A segment tree over
    the places left tells for which values there are bins, so the smallest
    one that suffices is found in log2(capacity) steps.
    """
    leaves = 1 << int(capacity).bit_length()
    tree, room, bins = [0] * (2 * leaves), [[] for _ in range(capacity + 1)], []

    def change(left: int, by: int) -> None:
        node = left + leaves
        while node:
            tree[node] += by
            node >>= 1

    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        node = size + leaves
        while node > 1 and not tree[node]:  # up to the first subtree to the right that has a bin
            while node & 1:
                node >>= 1
            node = node + 1 if node else 0
        if node > 1:
            while node < leaves:
                node = 2 * node if tree[2 * node] else 2 * node + 1
            left = node - leaves
            own = room[left].pop()
            change(left, -1)
        else:
            left, own = capacity, len(bins)
            bins.append([])
        bins[own].append(item)
        room[left - size].append(own)
        change(left - size, 1)
    return bins


def _pack_group(held: list[tuple], length: int, pad: int) -> pd.DataFrame:
    bins = best_fit_decreasing(np.array([len(ids) for _, _, ids in held]), length)
    rows = []
    for items in bins:
        segments = [held[item] for item in items]
        ends = np.cumsum([0, *[len(ids) for _, _, ids in segments]])
        ids, positions = np.full(length, pad, dtype="<u2"), np.arange(length)
        ids[:ends[-1]] = np.concatenate([ids for _, _, ids in segments])
        positions -= np.repeat(ends, np.diff(ends, append=length))
        rows.append((ids.tobytes(), ends.astype(np.int32), positions.astype("<u2").tobytes(),
                     [doc_id for doc_id, _, _ in segments], [offset for _, offset, _ in segments]))
    return pd.DataFrame(rows, columns=["ids", "cumulative_lengths", "positions", "doc_ids", "offsets"])


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as SentencePiece ids in rows of 2,048."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return packed_rows(documents.select("doc_id", piece_ids("text", read_model()).alias("ids")))
