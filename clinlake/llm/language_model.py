"""Score texts with context-tree weighting over their bytes.

A text is coded as its lower-cased words with single spaces between them and
one end mark.  Every byte is a path of eight binary decisions.  For each
decision a tree of contexts, the bytes before this one, mixes the
Krichevsky-Trofimov estimates of all depths with the weights that the training
counts give them.  The code length of a byte thus depends on the byte and its
context alone: it is worked out once for each distinct sequence and added up
over the texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.llm.staging import staged
from clinlake.llm.text_words import lowered_words

DEPTH = 5  # bytes of context; a sequence and a text's place in its batch share 64 bits
END = b"\n"  # no word holds it
PIECE, PIECES = 1_000_000, 2 ** 15  # bytes and number of the texts, or parts of long ones, that are held at once
MOST_COUNTED = 300_000  # distinct words that a task gathers before it passes them on
MOST_SEQUENCES = 2_000_000  # the same for byte sequences
ROWS_PER_TREE_TASK = 400_000
# What every task gets in advance: the most frequent words up to a length, 6 MB
# at most, and the most frequent sequences with their scores, 12 MB at most.
COMMON_WORDS, COMMON_BYTES, COMMON_SEQUENCES = 100_000, 40, 1_000_000


def word_counts(documents: DataFrame) -> DataFrame:
    """(word, count) over the texts of ``documents`` (text, learn) where ``learn`` holds; each text adds one END."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(lowered_words(text))
                found[END] += 1
                if len(found) > MOST_COUNTED:
                    yield pd.DataFrame({"word": found.keys(), "count": found.values()})
                    found = Counter()
        yield pd.DataFrame({"word": found.keys(), "count": found.values()})

    return documents.where("learn").select("text").mapInPandas(count, "word binary, count long").groupBy("word").agg(
        F.sum("count").alias("count"))


def _tokens(text: str | None) -> list[bytes]:
    return [*lowered_words(text), END]


def _batches(texts: Iterable[list[bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sequences of all texts (as tokens), a bounded number at a time, and the place of each one's text in ``texts``."""
    pieces, places, size = [], [], 0
    for place, text in enumerate(texts):
        coded = b" " * DEPTH + b" ".join(text)
        for start in range(0, len(coded) - DEPTH, PIECE):
            pieces.append(coded[start:start + PIECE + DEPTH])
            places.append(place)
            size += len(pieces[-1])
            if size > PIECE or len(pieces) == PIECES:
                yield _sequences(pieces), np.repeat(places, [len(p) - DEPTH for p in pieces])
                pieces, places, size = [], [], 0
    if pieces:
        yield _sequences(pieces), np.repeat(places, [len(p) - DEPTH for p in pieces])


def _sequences(pieces: list[bytes]) -> np.ndarray:
    """For each byte but the first DEPTH of each piece, a number made of the bytes before it, nearest first, and itself."""
    coded = np.frombuffer(b"".join(pieces), dtype=np.uint8).astype(np.int64)
    sequences = coded.copy()
    for back in range(1, DEPTH + 1):
        sequences[back:] |= coded[:-back] << (8 * (DEPTH + 1 - back))
    starts = np.cumsum([0, *map(len, pieces[:-1])])
    return np.delete(sequences, (starts[:, None] + np.arange(DEPTH)).ravel())


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(values, prepend=values[0] - 1)) if len(values) else np.zeros(0, dtype=np.int64)


def _counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ones of sorted ``values`` and how often each is there."""
    starts = _run_starts(values)
    return values[starts], np.diff(starts, append=len(values))


def _summed(sequences: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    every, of = np.concatenate(sequences), np.concatenate(counts)
    order = np.argsort(every, kind="stable")  # merges runs that are sorted already
    every = every[order]
    starts = _run_starts(every)
    return every[starts], np.add.reduceat(of[order], starts)


def sequence_counts(documents: DataFrame) -> DataFrame:
    """(sequence, count) of DEPTH + 1 bytes over all texts; one met only where ``learn`` is false has count 0."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequences, counts, held = [], [], 0
        for batch in batches:
            for learn, texts in batch.groupby("learn")["text"]:
                for found, _ in _batches(map(_tokens, texts)):
                    found.sort()
                    distinct, times = _counted(found)
                    sequences.append(distinct)
                    counts.append(times * bool(learn))
                    held += len(distinct)
                    if held > MOST_SEQUENCES:
                        one, two = _summed(sequences, counts)
                        if 2 * len(one) > MOST_SEQUENCES:
                            yield pd.DataFrame({"sequence": one, "count": two})
                            one, two = one[:0], two[:0]
                        sequences, counts, held = [one], [two], len(one)
        if held:
            yield pd.DataFrame(dict(zip(("sequence", "count"), _summed(sequences, counts))))

    return documents.select("text", "learn").mapInPandas(count, "sequence long, count long").groupBy("sequence").agg(
        F.sum("count").alias("count"))


def sequence_scores(counts: DataFrame) -> DataFrame:
    """(sequence, count, score): natural log of the last byte's probability after the others, under the context trees.

    Branches of the trees are worked on where all sequences with the same two
    last context bytes lie together; a first pass gathers what the branches'
    roots add up to for the two levels above them, a small table.
    """
    tasks = max(1, round(counts.count() / ROWS_PER_TREE_TASK))
    branches = counts.groupBy(F.pmod(F.xxhash64(F.shiftright("sequence", 8 * (DEPTH - 1))), F.lit(tasks)).alias("task"))
    roots = branches.applyInPandas(_branch_roots, "decision long, byte long, ones long, zeros long, weighted double")
    top = _top(roots.groupBy("decision", "byte").agg(  # 255 decisions after 256 bytes at most
        *[F.sum(c).alias(c) for c in ("ones", "zeros", "weighted")]).toPandas())
    return branches.applyInPandas(lambda rows: _score_sequences(rows, top), "sequence long, count long, score double")


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """log of the gamma function for x > 0, by recurrence up to 8 and Stirling's series from there."""
    below = np.zeros_like(x)
    for _ in range(8):
        small = x < 8
        below += np.where(small, np.log(np.where(small, x, 1.0)), 0.0)
        x = np.where(small, x + 1, x)
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x ** 3) + 1 / (1260 * x ** 5) - below


def _log_estimate(ones: np.ndarray, zeros: np.ndarray) -> np.ndarray:
    """log of the Krichevsky-Trofimov probability of a sequence with these counts."""
    return _log_gamma(ones + 0.5) + _log_gamma(zeros + 0.5) - np.log(np.pi) - _log_gamma(ones + zeros + 1.0)


class _Trees:
    """The context trees of one decision level (the first, second ... bit of a byte) over some branches."""

    def __init__(self, sequences: np.ndarray, counts: np.ndarray, bit: int, top: int = 2):
        symbol = sequences & 255
        self.decision = (1 << bit) | (symbol >> (8 - bit))  # the bits before this one, behind a 1
        self.is_one = (symbol >> (7 - bit) & 1).astype(bool)
        keys, self.leaf = np.unique((self.decision << (8 * DEPTH)) | (sequences >> 8), return_inverse=True)
        ones = np.bincount(self.leaf, weights=counts * self.is_one, minlength=len(keys))
        zeros = np.bincount(self.leaf, weights=counts * ~self.is_one, minlength=len(keys))
        weighted = _log_estimate(ones, zeros)
        # From the leaves up: (counts, weight of a node's own estimate, each lower node's parent).
        self.levels = [(ones, zeros, np.ones(len(keys)), None)]
        for level in range(DEPTH - 1, top - 1, -1):
            keys = keys >> 8
            starts = np.flatnonzero(np.diff(keys, prepend=-1))
            parent = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(keys)))
            keys, ones, zeros, below = keys[starts], *(np.add.reduceat(x, starts) for x in (ones, zeros, weighted))
            own = _log_estimate(ones, zeros)
            weighted = np.logaddexp(own, below) - np.log(2)
            self.levels.append((ones, zeros, np.exp(own - weighted) / 2, parent))
        self.keys, self.ones, self.zeros, self.weighted = keys, ones, zeros, weighted

    def probability(self) -> tuple[np.ndarray, np.ndarray]:
        """Of each sequence's bit after its context, mixed over the depths from ``top`` down; and whether that was ever seen."""
        node, chain = self.leaf, []
        for ones, zeros, weight, parent in self.levels:
            node = node if parent is None else parent[node]
            seen = ones[node] + zeros[node]
            chain.append(((np.where(self.is_one, ones[node], zeros[node]) + 0.5) / (seen + 1), weight[node], seen > 0))
        mixed, _, known = chain[0]
        for estimate, weight, seen in chain[1:]:
            mixed = np.where(known, weight * estimate + (1 - weight) * mixed, estimate)
            known = seen
        return mixed, known


def _branch_roots(rows: pd.DataFrame) -> pd.DataFrame:
    """Counts and weighted log probability below each decision and last two context bytes, by the last one."""
    parts = []
    for bit in range(8):
        trees = _Trees(rows["sequence"].to_numpy(), rows["count"].to_numpy(), bit)
        parts.append(pd.DataFrame({"decision": trees.keys >> 16, "byte": trees.keys >> 8 & 255, "ones": trees.ones,
                                   "zeros": trees.zeros, "weighted": trees.weighted}))
    return pd.concat(parts).astype({"ones": "int64", "zeros": "int64"})


def _top(roots: pd.DataFrame) -> np.ndarray:
    """What depths 0 and 1 add, by decision and last byte.

    For a one and for a zero: the part of the mixture that these depths hold,
    and the whole when nothing deeper is known; last, the share of the rest.
    """
    ones, zeros, below = (np.zeros((256, 256)) for _ in range(3))
    at = roots["decision"].to_numpy(), roots["byte"].to_numpy()
    for grid, column in ((ones, "ones"), (zeros, "zeros"), (below, "weighted")):
        grid[at] = roots[column]
    own = _log_estimate(ones, zeros)
    weighted = np.logaddexp(own, below) - np.log(2)
    weight = np.exp(own - weighted) / 2
    all_ones, all_zeros = ones.sum(axis=1, keepdims=True), zeros.sum(axis=1, keepdims=True)
    root = _log_estimate(all_ones, all_zeros)
    root_weight = np.exp(root - np.logaddexp(root, weighted.sum(axis=1, keepdims=True)))
    parts = []
    for count, total in ((ones, all_ones), (zeros, all_zeros)):
        near, nothing = (count + 0.5) / (ones + zeros + 1), (total + 0.5) / (all_ones + all_zeros + 1)
        known = ones + zeros > 0
        parts += [root_weight * nothing + (1 - root_weight) * weight * near,
                  np.where(known, root_weight * nothing + (1 - root_weight) * near, nothing)]
    return np.stack([*parts, (1 - root_weight) * (1 - weight)])


def _score_sequences(rows: pd.DataFrame, top: np.ndarray) -> pd.DataFrame:
    sequences = rows["sequence"].to_numpy()
    scores, byte = np.zeros(len(sequences)), sequences >> (8 * DEPTH)
    for bit in range(8):
        trees = _Trees(sequences, rows["count"].to_numpy(), bit)
        deep, known = trees.probability()
        one_part, one_all, zero_part, zero_all, rest = (x[trees.decision, byte] for x in top)
        part, whole = np.where(trees.is_one, one_part, zero_part), np.where(trees.is_one, one_all, zero_all)
        scores += np.log(np.where(known, part + rest * deep, whole))
    return rows[["sequence", "count"]].assign(score=scores)


def _most_frequent(counted: DataFrame, key: str, value: Column, most: int) -> tuple[pa.Array, np.ndarray]:
    """The keys with the highest counts, ``most`` at most, and their values."""
    steps = F.floor(F.log2(F.col("count") + 1) * 64)  # few distinct values whatever the counts
    sizes = counted.groupBy(steps.alias("step")).agg(F.count("*").alias("rows")).orderBy(F.desc("step")).toPandas()
    fit = sizes["step"][sizes["rows"].cumsum() <= most]
    found = counted.where(steps >= (int(fit.min()) if len(fit) else 2 ** 31)).select(key, value.alias("value")).toArrow()
    return found[key].combine_chunks(), found["value"].to_numpy()


def scored_documents(documents: DataFrame, learn: Column) -> DataFrame:
    """Score each row of ``documents`` (doc_id, text) by a model of those where ``learn`` holds or is null.

    ``doc_id`` is a whole number.  Returns doc_id, learn, n_tokens, n_known, train_tokens, base_score and
    score, the last two as log10 probabilities: by the words' own frequencies
    with half a count added, and by the context trees.  A null text is empty
    and has just its end mark; repeated doc_ids are scored row by row; without
    training texts every decision is even.  Tasks hold the most frequent words
    and sequences (tables of bounded size).  The rest are joined by word or
    sequence, and as none of them is frequent, no key of these joins is hot.
    """
    own = documents.select(F.col("doc_id").cast("long"), "text", F.coalesce(learn, F.lit(True)).alias("learn"))
    words = staged(word_counts(own), "word_counts")
    total, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    words = words.withColumn("base", F.log((F.col("count") + 0.5) / (total + 0.5 * (distinct + 1))))
    unknown = float(np.log(0.5 / (total + 0.5 * (distinct + 1))))
    sequences = staged(sequence_scores(staged(sequence_counts(own), "sequence_counts")), "sequence_scores")
    shared = documents.sparkSession.sparkContext.broadcast((
        *_most_frequent(words.where(F.length("word") <= COMMON_BYTES), "word", F.col("base"), COMMON_WORDS),
        *_most_frequent(sequences, "sequence", F.col("score").cast("float"), COMMON_SEQUENCES)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, base, known, scores = shared.value
        place = {name: k for k, name in enumerate(names.to_pylist())}
        known = known.to_numpy()
        order = np.argsort(known)
        known, scores, base = known[order], scores[order], np.append(base, 0.0)  # the last is for words not in place
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                texts = list(map(_tokens, part["text"].to_pylist()))
                yield from _score_words(part, texts, place, base)
                yield from _score_bytes(part["row"].to_numpy(), texts, known, scores)

    parts = staged(own.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        score, "row long, doc_id long, learn boolean, word binary, sequence long, times long, known long, base double, score double"), "scores")
    rare_words = parts.where("word is not null").select("row", "word", "times").join(words, "word", "left").select(
        "row", "times", F.when(F.col("count").isNull(), 0).otherwise(F.col("times")).alias("known"),
        (F.col("times") * F.coalesce("base", F.lit(unknown))).alias("base"), F.lit(0.0).alias("score"))
    rare_sequences = parts.where("sequence is not null").select("row", "sequence", "times").join(
        sequences.select("sequence", F.col("score").alias("each")), "sequence").select(
        "row", F.lit(0).alias("times"), F.lit(0).alias("known"), F.lit(0.0).alias("base"),
        (F.col("times") * F.col("each")).alias("score"))
    sums = parts.where("word is null and sequence is null").drop("word", "sequence").unionByName(
        rare_words, allowMissingColumns=True).unionByName(rare_sequences, allowMissingColumns=True).groupBy("row").agg(
        *[F.max(c).alias(c) for c in ("doc_id", "learn")],  # null but in a text's own row
        *[F.sum(c).alias(c) for c in ("times", "known", "base", "score")])
    return sums.select(
        "doc_id", "learn", F.col("times").alias("n_tokens"), F.col("known").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        *[(F.col(c) / float(np.log(10))).alias(name) for c, name in (("base", "base_score"), ("score", "score"))])


def _score_words(batch: pa.RecordBatch, texts: list[list[bytes]], place: dict[bytes, int],
                 base: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A row for each text with what its common words add up to, and one for each of its other distinct words."""
    every = list(chain.from_iterable(texts))
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    at = np.fromiter(map(place.get, every, repeat(-1)), np.int64, len(every))
    starts = np.cumsum(sizes) - sizes
    common = np.add.reduceat(at >= 0, starts, dtype=np.int64)
    yield _part(row=batch["row"], doc_id=batch["doc_id"], learn=batch["learn"], times=common, known=common,
                base=np.add.reduceat(base[at], starts))
    rest = np.flatnonzero(at < 0)
    rows = np.repeat(batch["row"].to_numpy(), sizes)[rest]
    counted = Counter(zip(rows.tolist(), map(every.__getitem__, rest.tolist())))
    if counted:
        rows, words = zip(*counted)
        yield _part(row=rows, word=words, times=list(counted.values()))


def _score_bytes(rows: np.ndarray, texts: list[list[bytes]], known: np.ndarray,
                 scores: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The same for byte sequences: sorted with their text's place behind them, each distinct one is looked up once."""
    total = np.zeros(len(rows))
    for sequences, places in _batches(texts):
        keys = sequences.astype(np.uint64) << 16 | places.astype(np.uint64)
        keys.sort()
        keys, times = _counted(keys)
        sequences, places = (keys >> 16).view(np.int64), (keys & 0xFFFF).view(np.int64)
        starts = _run_starts(sequences)
        distinct, sizes = sequences[starts], np.diff(starts, append=len(keys))
        at = np.minimum(np.searchsorted(known, distinct), max(0, len(known) - 1))
        found = known[at] == distinct if len(known) else np.zeros(len(distinct), dtype=bool)
        each = np.where(found, scores[at], 0.0) if len(known) else np.zeros(len(distinct))
        total += np.bincount(places, weights=np.repeat(each, sizes) * times, minlength=len(rows))
        rare = np.repeat(~found, sizes)
        if rare.any():
            yield _part(row=rows[places[rare]], sequence=sequences[rare], times=times[rare])
    yield _part(row=rows, score=total)


PARTS = pa.schema({"row": pa.int64(), "doc_id": pa.int64(), "learn": pa.bool_(), "word": pa.binary(), "sequence": pa.int64(),
                   "times": pa.int64(), "known": pa.int64(), "base": pa.float64(), "score": pa.float64()})


def _part(row, **values) -> pa.RecordBatch:
    """Rows of a score's parts; columns that aren't given are null."""
    values = {"row": row, **values}
    return pa.record_batch([pa.array(values[field.name], field.type) if field.name in values
                            else pa.nulls(len(row), field.type) for field in PARTS], schema=PARTS)


def held_out_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents by a model of four fifths of them; the fifth with crc32(doc_id) mod 5 = 1 is held out."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return scored_documents(documents, ~held_out).select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
