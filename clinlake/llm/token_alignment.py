"""Align the tokens of two tokenizers over the same texts, as an Arrow pipeline inside Spark tasks."""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.llm.chunk_ids import read_tokenizer, spaced_word_table
from clinlake.llm.sentencepiece_codec import codec, read_model
from clinlake.llm.staging import staged

BATCH_BYTES = 2_000_000  # of texts that are aligned at once, on top of the first of them
COMMON_PAIRS = 500_000  # pairs of ids, those in most documents, whose counts each task gets; the rest are joined

ALIGNED = {"doc_id": pa.int64(), "row": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(),
           "n_links": pa.int64(), "groups": pa.string(), "pairs": pa.list_(pa.int64()), "times": pa.list_(pa.int64())}
ALIGNED_DDL = ("doc_id long, row long, n_a long, n_b long, n_groups long, n_links long, groups string, "
               "pairs array<long>, times array<long>")


def byte_level_tokens(tokenizer: str) -> list[bytes]:
    """The bytes of each token of a byte-level tokenizer, by id.

    Such a vocabulary writes printable bytes of Latin-1 as themselves and the
    others, in order, as the characters from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    content = json.loads(tokenizer)
    tokens = [b""] * (1 + max(content["model"]["vocab"].values()))
    for token, i in content["model"]["vocab"].items():
        tokens[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
    return tokens


class Aligner:
    """Both tokenizers of a worker and their tokens' bytes."""

    def __init__(self, tokenizer: str, model: bytes):
        self.a, self.b = spaced_word_table(tokenizer), codec(model)
        self.bytes_a = pa.array(byte_level_tokens(tokenizer), pa.binary())
        self.bytes_b = pa.array(self.b.bytes_of, pa.binary())
        self.names = pa.array(map(str, range(max(len(self.bytes_a), len(self.bytes_b)))))

    def align(self, texts: pa.StringArray) -> dict[str, pa.Array]:
        """Columns n_a to times of ALIGNED, a row per text; ``pairs`` holds id a * (number of ids b) + id b."""
        count = len(texts)
        spaced = pc.binary_join_element_wise("", texts, " ").cast(pa.binary())  # a space, then the text; null for null
        own = texts.to_pylist()
        ids_a, ids_b = _lists(*self.a.encode([f" {t}" if t else "" for t in own])), _lists(*self.b.encode(own))
        same = pc.and_(pc.equal(_joined(ids_a, self.bytes_a), spaced), pc.equal(_joined(ids_b, self.bytes_b), spaced))
        kept = pc.fill_null(pc.and_(same, pc.greater(pc.binary_length(texts), 0)), False)
        # The others get empty lists, so that they drop out by themselves.
        ids_a, ids_b = (pc.if_else(kept, ids, pa.scalar([], ids.type)) for ids in (ids_a, ids_b))

        a, b = _ends(ids_a, self.bytes_a, "a"), _ends(ids_b, self.bytes_b, "b")
        # One row per end of a token of either side; where only one side ends, the other's token goes on to its next end.
        cuts = a.join(b, "end", join_type="full outer", use_threads=False).sort_by("end")
        shared = pc.and_(pc.is_valid(cuts["a"]), pc.is_valid(cuts["b"]))
        doc = pc.shift_right(cuts["end"], 32)
        links = pa.table({"doc": doc, "pair": pc.add(pc.multiply(pc.fill_null_backward(cuts["a"]), len(self.bytes_b)),
                                                     pc.fill_null_backward(cuts["b"]))})
        pairs = links.group_by(["doc", "pair"], use_threads=False).aggregate([([], "count_all")]).sort_by("doc")

        groups = pc.binary_join_element_wise(
            *[_joined(_cut_after(pc.filter(shared, pc.is_valid(cuts[side])), pc.take(self.names, ids.flatten())), sep=",")
              for side, ids in (("a", ids_a), ("b", ids_b))], "|")
        of_doc = _starts(pc.filter(doc, shared), count)
        return {
            "n_a": pc.list_value_length(ids_a).cast(pa.int64()), "n_b": pc.list_value_length(ids_b).cast(pa.int64()),
            "n_groups": pa.array(np.diff(of_doc)), "n_links": pa.array(np.diff(_starts(doc, count))),
            "groups": _joined(_lists(groups, of_doc), sep=";"),
            **{name: _lists(_flat(pairs[column]), _starts(pairs["doc"], count))
               for name, column in (("pairs", "pair"), ("times", "count_all"))}}


def _flat(values) -> pa.Array:
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else pa.array(values)


def _lists(values, starts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), _flat(values))


def _joined(lists: pa.ListArray, table: pa.Array | None = None, sep: str = "") -> pa.Array:
    """Each list's values (or the entries of ``table`` with these numbers), one after the other."""
    if table is not None:
        lists = pa.ListArray.from_arrays(lists.offsets, pc.take(table, lists.values))
    return pc.binary_join(lists, pa.scalar(sep, lists.type.value_type))


def _starts(docs, count: int) -> np.ndarray:
    """Where the rows of each document from 0 to ``count`` start in the sorted column ``docs``."""
    return np.searchsorted(_flat(docs).to_numpy(zero_copy_only=False), np.arange(count + 1))


def _cut_after(last: pa.ChunkedArray, values: pa.Array) -> pa.ListArray:
    """``values`` in lists that end where ``last`` is true."""
    return _lists(values, np.concatenate([[0], np.flatnonzero(_flat(last).to_numpy(zero_copy_only=False)) + 1]))


def _ends(ids: pa.ListArray, table: pa.Array, name: str) -> pa.Table:
    """Each token's id and its end: its text's place in the batch, shifted, and the byte offset in that text."""
    parents, flat = pc.list_parent_indices(ids), ids.flatten()
    upto = pc.cumulative_sum(pc.binary_length(pc.take(table, flat)).cast(pa.int64()))
    sizes = pc.list_value_length(ids).to_numpy(zero_copy_only=False)
    before = np.concatenate([[0], upto.to_numpy()])[np.cumsum(sizes) - sizes]  # bytes of all texts in front
    inside = pc.subtract(upto, pc.take(pa.array(before), parents))
    return pa.table({"end": pc.add(pc.shift_left(parents.cast(pa.int64()), 32), inside), name: flat.cast(pa.int64())})


def _portions(texts: pa.Array) -> Iterator[slice]:
    """Cut ``texts`` into runs that have at most BATCH_BYTES behind their first text."""
    upto = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 100)
    edges = np.unique(np.concatenate([[0], np.flatnonzero(np.diff(upto // BATCH_BYTES)) + 1, [len(texts)]]))
    yield from (slice(int(start), int(end)) for start, end in zip(edges[:-1], edges[1:]))


_aligners: dict[int, Aligner] = {}


def _aligner(tokenizer: str, model: bytes) -> Aligner:
    """The aligner in this Python worker; it lives on between tasks."""
    key = hash((tokenizer, model))
    if key not in _aligners:
        _aligners[key] = Aligner(tokenizer, model)
    return _aligners[key]


def aligned_documents(documents: DataFrame, tokenizer: str, model: bytes) -> DataFrame:
    """Align the tokens of ``documents`` (doc_id, text) by a byte-level ``tokenizer`` (a) and a SentencePiece ``model`` (b).

    Both encode a space and the text.  Per document: numbers of tokens;
    ``groups``, the runs of tokens between byte offsets where both sides end, as
    "a1,a2|b1;a3|b2,b3"; the links, which are the pairs of tokens whose bytes
    overlap, as distinct ``pairs`` of ids and how many ``times`` each occurs.
    A text that is null, empty or not given back whole by both tokenizers has
    no tokens.  ``row`` tells repeated rows apart.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _aligner(tokenizer, model)
        for batch in batches:
            for part in _portions(batch.column("text")):
                rows = batch.slice(part.start, part.stop - part.start)
                columns = {"doc_id": rows.column("doc_id"), "row": rows.column("row"), **own.align(rows.column("text"))}
                yield pa.record_batch([columns[name].cast(kind) for name, kind in ALIGNED.items()], names=list(ALIGNED))

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"),
                            "text").mapInArrow(align, ALIGNED_DDL)


def pair_counts(aligned: DataFrame, ids_b: int) -> DataFrame:
    """pair, documents (that hold it linked) and best: whether no pair with the same id a is in more of them.

    Tasks count their own rows first; ``ids_b`` is the number of ids b.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = pa.table({"pair": batch.column(0).flatten()})
            counted = pairs.group_by("pair", use_threads=False).aggregate([([], "count_all")]).rename_columns(["pair", "documents"])
            yield from counted.combine_chunks().to_batches()

    counts = staged(aligned.select("pairs").mapInArrow(count, "pair long, documents long").groupBy("pair").agg(
        F.sum("documents").alias("documents")), "pair_counts")
    id_a = F.floor(F.col("pair") / ids_b)
    highest = counts.groupBy(id_a.alias("id_a")).agg(F.max("documents").alias("highest"))  # at most a row per id of one tokenizer
    return counts.join(F.broadcast(highest), id_a == F.col("id_a")).select(
        "pair", "documents", (F.col("documents") == F.col("highest")).alias("best"))


def _common(counts: DataFrame) -> dict[str, np.ndarray]:
    """The pairs in most documents, at most COMMON_PAIRS, sorted by pair; the bound is a power of two."""
    power = F.floor(F.log2("documents")).cast("int")
    sizes = dict(counts.groupBy(power.alias("power")).count().collect())  # at most 64 rows
    least, total = 64, 0
    while least > 0 and total + sizes.get(least - 1, 0) <= COMMON_PAIRS:
        least -= 1
        total += sizes.get(least, 0)
    found = counts.where(power >= least).toArrow().sort_by("pair")
    return {name: found[name].to_numpy() for name in found.column_names}


def with_link_counts(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Add n_best (links whose pair is the best for its id a) and count_sum (documents of their pairs, over all links).

    Most links are of a few common pairs, whose counts each task gets; only the
    others are joined by a shuffle.
    """
    common = _common(counts)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, times = (batch.column(k).flatten().to_numpy() for k in (1, 2))
            parents = pc.list_parent_indices(batch.column(1)).to_numpy()
            at = np.minimum(np.searchsorted(common["pair"], pairs), max(len(common["pair"]) - 1, 0))
            known = common["pair"][at] == pairs if len(common["pair"]) else np.zeros(len(pairs), dtype=bool)
            sums = np.zeros((2, batch.num_rows), dtype=np.int64)
            for k, name in enumerate(("best", "documents")):
                np.add.at(sums[k], parents[known], times[known] * common[name][at[known]])
            starts = np.searchsorted(parents[~known], np.arange(batch.num_rows + 1))
            yield pa.record_batch([batch.column(0), *map(pa.array, sums), _lists(pairs[~known], starts), _lists(times[~known], starts)],
                                  names=["row", "n_best", "count_sum", "pairs", "times"])

    looked_up = staged(aligned.select("row", "pairs", "times").mapInArrow(
        look_up, "row long, n_best long, count_sum long, pairs array<long>, times array<long>"), "looked_up")
    rest = looked_up.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times")).join(counts, "pair").select(
        "row", (F.col("times") * F.col("best").cast("long")).alias("n_best"), (F.col("times") * F.col("documents")).alias("count_sum"))
    sums = looked_up.select("row", "n_best", "count_sum").unionByName(rest).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("pairs", "times").join(sums, "row").drop("row")


def document_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the byte-level and the SentencePiece tokens of every document align, and how usual its links are."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = read_model()
    aligned = aligned_documents(documents, read_tokenizer("byte_bpe_50k.json"), model)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = staged(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned")
    return with_link_counts(aligned, pair_counts(aligned, len(codec(model).bytes_of))).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
