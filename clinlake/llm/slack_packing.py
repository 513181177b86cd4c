"""Pack documents into token windows with minimum bin slack: each window takes the lengths that fill it best."""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.llm.batches import short_arrays
from clinlake.llm.chunk_ids import read_tokenizer, word_table

HELD_TOKENS = 1_000_000  # from which a task chooses when it fills a window
ID_BYTES = 4  # ids are little-endian unsigned 32-bit numbers
BATCH = 500  # texts whose ids are made at once

PIECES = {"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary(), "doc_tokens": pa.int64(),
          "sequence_id": pa.int64(), "offset": pa.int64()}
PIECES_DDL = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


def best_fill(lengths: list[int], counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many items of each length fill ``capacity`` best, the longest that fits being one of them.

    ``lengths`` is sorted and ``counts`` says how many items have each.  The
    sums that can be reached are the set bits of a number, and taking in a
    length shifts it; the counts are then read back from the numbers before
    each length.  The search ends as soon as the window can be filled.
    """
    fitting = bisect_right(lengths, capacity)
    if not fitting:
        return {}
    longest = lengths[fitting - 1]
    room = capacity - longest
    inside, sums, steps = (1 << room + 1) - 1, 1, []
    for length in reversed(lengths[:bisect_right(lengths, room)]):
        most = min(counts[length] - (length == longest), room // length)
        steps.append((length, most, sums))
        batch = 1
        while most > 0:  # 1, 2, 4, ... items at a time reach every number of items
            sums |= sums << length * min(batch, most) & inside
            most, batch = most - batch, 2 * batch
        if sums >> room & 1:
            break
    filled, chosen = sums.bit_length() - 1, {longest: 1}
    for length, most, before in reversed(steps):
        taken = next(n for n in range(most + 1) if filled >= n * length and before >> filled - n * length & 1)
        if taken:
            chosen[length] = chosen.get(length, 0) + taken
            filled -= taken * length
    return chosen


class _Remainders:
    """Ends of documents that wait for a window, by length."""

    def __init__(self) -> None:
        self.items: dict[int, list[tuple]] = {}
        self.lengths: list[int] = []
        self.tokens = 0

    def add(self, doc_id: int | None, start: int, ids: bytes, doc_tokens: int) -> None:
        length = len(ids) // ID_BYTES
        if length not in self.items:
            self.items[length] = []
            insort(self.lengths, length)
        self.items[length].append((doc_id, start, ids, doc_tokens))
        self.tokens += length

    def take(self, length: int) -> tuple:
        items = self.items[length]
        item = items.pop()
        if not items:
            del self.items[length]
            self.lengths.pop(bisect_right(self.lengths, length) - 1)
        self.tokens -= length
        return item

    def window(self, capacity: int) -> list[tuple]:
        """Pieces that fill a window exactly; at least ``capacity`` tokens must be held.

        What the best fill leaves free is cut from the longest document left:
        all that are left are longer than the free space.
        """
        chosen = best_fill(self.lengths, {length: len(items) for length, items in self.items.items()}, capacity)
        pieces = [self.take(length) for length, count in chosen.items() for _ in range(count)]
        free = capacity - sum(length * count for length, count in chosen.items())
        if free:
            doc_id, start, ids, doc_tokens = self.take(self.lengths[-1])
            pieces.append((doc_id, start, ids[:free * ID_BYTES], doc_tokens))
            self.add(doc_id, start + free, ids[free * ID_BYTES:], doc_tokens)
        return pieces


def pack_into_windows(encoded: DataFrame, capacity: int = 4096) -> DataFrame:
    """Pack ``encoded`` (doc_id, ids binary) into sequences of ``capacity`` tokens, without any padding.

    Returns a row per piece: doc_id, start (ids of its document before it), its
    ids, doc_tokens (ids of the whole document), sequence_id and offset (ids of
    the sequence before it).  Each id is in exactly one piece.  Documents
    longer than a sequence are cut; others only where no choice of documents
    fills a sequence.  The last few sequences of a task are shorter, each a
    power of two, as ``capacity`` must be.  Documents without ids, or with null
    for them, give no piece; repeated rows are packed as often as they occur.

    Tasks pack what they read and hold a bounded number of tokens, so nothing
    is shuffled.
    """
    if capacity < 1 or capacity & capacity - 1:
        raise ValueError("capacity must be a power of two")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, sequence = _Remainders(), TaskContext.get().partitionId() << 40
        rows: list[tuple] = []

        def close(pieces: list[tuple]) -> None:
            nonlocal sequence
            offset = 0
            for piece in pieces:
                rows.append((*piece, sequence, offset))
                offset += len(piece[2]) // ID_BYTES
            sequence += 1

        def packed() -> pa.RecordBatch:
            columns = zip(*rows) if rows else [[] for _ in PIECES]
            batch = pa.record_batch([pa.array(c, t) for c, t in zip(columns, PIECES.values(), strict=True)], names=list(PIECES))
            rows.clear()
            return batch

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = ids.as_py() or b""
                tokens = len(ids) // ID_BYTES
                whole = tokens - tokens % capacity
                for start in range(0, whole, capacity):
                    close([(doc_id, start, ids[start * ID_BYTES:(start + capacity) * ID_BYTES], tokens)])
                if whole < tokens:
                    waiting.add(doc_id, whole, ids[whole * ID_BYTES:], tokens)
                while waiting.tokens > max(HELD_TOKENS, capacity):
                    close(waiting.window(capacity))
                if len(rows) >= 2_000:
                    yield packed()
        while waiting.tokens:
            close(waiting.window(min(capacity, 1 << waiting.tokens.bit_length() - 1)))
        yield packed()

    return encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(pack, PIECES_DDL)


def word_ids(text: str | Column, tokenizer: str, end: int) -> Column:
    """The ids of each text and then ``end``, as binary; a null text counts as empty."""
    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in short_arrays(batches, BATCH):
            ids, starts = word_table(tokenizer).encode(texts.to_pylist())
            ids = np.insert(ids, starts[1:], end).astype("<u4")
            starts = starts + np.arange(len(starts))
            yield pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [
                None, pa.py_buffer(starts * ID_BYTES), pa.py_buffer(ids)]).cast(pa.binary())
    return encode(text)


def packed_document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as word ids, ended by id 2, in sequences of 4,096; each piece with a checksum of its ids."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    encoded = documents.select("doc_id", word_ids("text", read_tokenizer("word_bpe_49k.json"), end=2).alias("ids"))
    return pack_into_windows(encoded).select(
        "doc_id", "start", (F.octet_length("ids") / ID_BYTES).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")
