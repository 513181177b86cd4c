"""Remove lines that repeat an earlier line, exactly or but for one word."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.llm.bitmaps import possible_keys
from clinlake.llm.staging import fresh, staged
from clinlake.llm.text_words import lowered_words

LEAST_CHARS = 20  # of a line that counts as a repeat wherever it stands; shorter ones recur by nature
LEAST_WORDS = 5  # of a line that may differ in a word, so that four fifths of it are the same
FIRM_WORDS = 10  # of one that may do so wherever it stands; in shorter ones a word matters more
FACTOR = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2 ** 64
LINES = 2_000  # whose words are held at once
HALVES = ("first_0", "last_0", "first_1", "last_1")


def document_key(documents: DataFrame) -> Column:
    """One number for a row's doc_id and text."""
    return F.xxhash64(documents["doc_id"].cast("long"), documents["text"])


def _whole(number: int) -> Column:
    return F.lit(Decimal(number)).cast("decimal(38,0)")


def _line_at(doc_id: Column, document: Column, line: Column) -> Column:
    """A decimal that orders lines by doc_id (null last), document key and line number; it ends in the latter's 31 bits."""
    first = F.coalesce(doc_id.cast("decimal(38,0)") + _whole(2 ** 63),
                       _whole(2 ** 64) + F.shiftrightunsigned(document, 1).cast("decimal(38,0)"))
    low = F.shiftleft(document.bitwiseAND(F.lit(2 ** 30 - 1)), 31) + line
    return (first * _whole(2 ** 61) + low.cast("decimal(38,0)")).cast("decimal(38,0)")


def line_of(at: Column) -> Column:
    return (at % _whole(2 ** 31)).cast("int")


def doc_id_of(at: Column) -> Column:
    """The doc_id in a line's place, null if it had none."""
    first = (at - at % _whole(2 ** 61)) / _whole(2 ** 61)
    return F.when(first < _whole(2 ** 64), (first - _whole(2 ** 63)).cast("long"))


class _LineHashes:
    """Hashes of runs of words in many lines at once.

    Sums of word hashes times rising powers of FACTOR, modulo 2 ** 64: the
    difference of two sums, times the power that shifts it to the start, is
    the hash of the words between, wherever they stand.
    """

    def __init__(self, lines: list[list[bytes]]):
        self.sizes = np.fromiter(map(len, lines), np.int64, len(lines))
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)])[:-1]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, (word for line in lines for word in line)), np.uint64, self.sizes.sum())
        powers = np.full(len(hashes) + 1, FACTOR, dtype=np.uint64)
        inverses = np.full(len(hashes) + 1, pow(FACTOR, -1, 2 ** 64), dtype=np.uint64)
        powers[0] = inverses[0] = 1
        self.powers, self.inverses = np.cumprod(powers, dtype=np.uint64), np.cumprod(inverses, dtype=np.uint64)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * self.powers[:-1], dtype=np.uint64)])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return ((self.sums[end] - self.sums[start]) * self.inverses[start]).view(np.int64)

    def without_each(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each word: its line, its place there, and the hash of the line without it."""
        line = np.repeat(np.arange(len(self.sizes)), self.sizes)
        at, start, end = np.arange(len(line)), self.starts[line], (self.starts + self.sizes)[line]
        before, behind = self.between(start, at).view(np.uint64), self.between(at + 1, end).view(np.uint64)
        return line, at - start, (before + behind * self.powers[at - start]).view(np.int64)


def _line_hashes(documents: DataFrame) -> DataFrame:
    """A row per line with words: document, at, place, places, short, words, hash, and hashes of its halves.

    ``place`` numbers the ``places`` lines with words of a document.  Lines of
    few characters or words have null for halves.
    """
    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            places, lines = [], []
            for row, text in enumerate(batch["text"]):
                own = [(number, len(line) < LEAST_CHARS, found) for number, line in enumerate((text or "").split("\n"))
                       if (found := lowered_words(line))]
                places += [(row, number, place, len(own), short) for place, (number, short, _) in enumerate(own)]
                lines += [found for _, _, found in own]
                if len(lines) > LINES:
                    yield hashed(batch, places, lines)
                    places, lines = [], []
            if lines:
                yield hashed(batch, places, lines)

    def hashed(batch: pd.DataFrame, places: list[tuple], lines: list[list[bytes]]) -> pd.DataFrame:
        own = _LineHashes(lines)
        end = own.starts + own.sizes
        rows, numbers, place, of, short = zip(*places)
        found = batch[["doc_id", "document"]].iloc[list(rows)].assign(
            line=numbers, place=place, places=of, short=short, words=own.sizes, hash=own.between(own.starts, end))
        # One edit leaves the first or the last half as it is; the half is that of the shorter line of the two.
        for k, half in enumerate((own.sizes // 2, (own.sizes - 1) // 2)):
            found[f"first_{k}"] = own.between(own.starts, own.starts + half) + half
            found[f"last_{k}"] = ~(own.between(end - half, end) + half)
        return found

    return documents.select(F.col("doc_id").cast("long"), document_key(documents).alias("document"), "text").mapInPandas(
        hashes, "doc_id long, document long, line int, place int, places int, short boolean, words int, hash long, "
                "first_0 long, last_0 long, first_1 long, last_1 long"
    ).select("document", _line_at(F.col("doc_id"), F.col("document"), F.col("line")).alias("at"), "place", "places", "short",
             "words", "hash", *[F.when(~F.col("short") & (F.col("words") >= LEAST_WORDS), F.col(c)).alias(c) for c in HALVES])


def repeated_lines(documents: DataFrame) -> DataFrame:
    """Lines of ``documents`` (doc_id, text) that repeat an earlier one.

    Gives document (its key), at, source (the earlier line's at), place,
    places, exact (the same words) and firm (a repeat wherever it stands).
    Lines are compared by their lower-cased words.  Those of LEAST_WORDS and
    LEAST_CHARS or more also count as repeats if one word is added, left out
    or changed.  Firm are exact repeats of LEAST_CHARS and others of FIRM_WORDS.
    Earlier means a smaller doc_id (null last), then a smaller document key,
    then a smaller line number.  Rows alike in both doc_id and text are cut
    alike; null and empty texts have no lines.

    Near lines meet by deletion neighbourhoods: two lines with one changed
    word are equal without it, and a line with one more word equals the other
    without that.  Only lines that share a half with another one can have
    such a partner, so only they emit their variants.  In each set of equal
    variants all that counts is the earliest line, a minimum that is taken
    before the shuffle; no pairs are listed.
    """
    lines = staged(_line_hashes(documents), "lines")
    long = lines.where(~F.col("short") & (F.col("words") >= LEAST_WORDS))
    halves = long.select("hash", F.explode(F.array_distinct(F.array(*HALVES))).alias("half"))
    shared = possible_keys(halves.groupBy("half").agg(F.min("hash").alias("one"), F.max("hash").alias("two")).where(
        "one != two").select("half"))
    candidates = long.where(shared(*map(F.col, HALVES))).groupBy("hash", "words").agg(
        F.min("at").alias("at"), F.min_by("document", "at").alias("document"))
    texts = staged(_line_texts(documents, staged(candidates, "near_lines")), "line_texts")

    earlier = _earlier_neighbours(texts).join(
        texts.select(F.col("at").alias("source"), F.col("text").alias("source_text")), "source").where(
        _one_edit("text", "source_text")).groupBy("hash").agg(F.min("source").alias("source"))
    exact = lines.groupBy("hash").agg(F.min("at").alias("source"), F.count("*").alias("lines")).where("lines > 1")
    sources = staged(exact.select("hash", "source", F.col("source").alias("same")).unionByName(
        earlier, allowMissingColumns=True).groupBy("hash").agg(F.min("source").alias("source"), F.min("same").alias("same")),
        "line_sources")
    repeated = possible_keys(sources.select("hash"))
    is_exact = F.coalesce(F.col("same") < F.col("at"), F.lit(False))
    return lines.select("document", "at", "hash", "place", "places", "short", "words").where(repeated(F.col("hash"))).join(
        sources, "hash").where("source < at").select(
        "document", "at", "source", "place", "places", is_exact.alias("exact"),
        (~F.col("short") & (is_exact | (F.col("words") >= FIRM_WORDS))).alias("firm"))


def _copied(repeats: Column, places: Column) -> Column:
    """Those of a document's ``repeats`` (structs with place, exact and firm, sorted by place) that belong to copied text.

    A short line may equal another by chance, as the last word of a paragraph
    does, and one of few words may be near another.  Such a line is a copy if
    only repeats lie between it and a firm one.  Exact repeats also are if the
    document has nothing but repeats.
    """
    runs = F.transform(repeats, lambda x, k: F.struct(x.alias("own"), (x["place"] - k).alias("run")))  # alike in unbroken runs
    firm = F.array_distinct(F.transform(F.filter(runs, lambda x: x["own"]["firm"]), lambda x: x["run"]))
    kept = F.filter(runs, lambda x: ((F.size(repeats) == places) & x["own"]["exact"]) | F.array_contains(firm, x["run"]))
    return F.transform(kept, lambda x: x["own"])


def _line_texts(documents: DataFrame, lines: DataFrame) -> DataFrame:
    """Add their text to ``lines`` (hash, words, at, document), read from the documents they are in."""
    wanted = lines.groupBy("document").agg(F.collect_list(F.struct("hash", "words", "at")).alias("wanted"))  # no longer than it
    held = possible_keys(lines.select("document"))
    return documents.select(document_key(documents).alias("document"), "text").where(held(F.col("document"))).join(
        wanted, "document").select(F.split("text", "\n").alias("lines"), F.explode("wanted").alias("own")).select(
        "own.*", F.element_at("lines", line_of(F.col("own.at")) + 1).alias("text")).dropDuplicates(["hash"])


def _earlier_neighbours(texts: DataFrame) -> DataFrame:
    """(hash, text, source) for lines of ``texts`` that an equal variant ties to an earlier line, ``source``."""
    @F.pandas_udf("array<long>")
    def variants(lines: pd.Series) -> pd.Series:
        found = []
        for start in range(0, len(lines), LINES):
            line, _, variant = _LineHashes(list(map(lowered_words, lines.iloc[start:start + LINES]))).without_each()
            found += np.split(variant, np.flatnonzero(np.diff(line)) + 1)
        return pd.Series(found)

    emitted = texts.select("hash", "words", "at", F.posexplode(variants("text")).alias("place", "variant"))
    changed = emitted.select("hash", "at", F.xxhash64("variant", "place", "words").alias("key"))
    first = changed.groupBy("key").agg(F.min("at").alias("source"), F.count("*").alias("lines")).where("lines > 1")
    shorter = texts.select(F.col("hash").alias("variant"), (F.col("words") + 1).alias("words"),
                           F.col("hash").alias("short_hash"), F.col("at").alias("short_at"))
    added = staged(emitted.join(shorter, ["variant", "words"]).select("hash", "at", "short_hash", "short_at"), "added_words")
    links = changed.join(first, "key").where("source < at").select("hash", "source").unionByName(
        added.where("short_at < at").select("hash", F.col("short_at").alias("source"))).unionByName(
        added.where("at < short_at").select(F.col("short_hash").alias("hash"), F.col("at").alias("source")))
    return links.distinct().join(texts.select("hash", "text"), "hash")


def _one_edit(one: str, two: str) -> Column:
    """Whether the words of two lines are one added, left-out or changed word apart, or none."""
    @F.pandas_udf("boolean")
    def near(ones: pd.Series, twos: pd.Series) -> pd.Series:
        return pd.Series([within_one_edit(lowered_words(a), lowered_words(b)) for a, b in zip(ones, twos)], dtype=bool)
    return near(one, two)


def within_one_edit(a: list[bytes], b: list[bytes]) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and a[same + (len(a) == len(b)):] == b[same + 1:]


def with_repeats(documents: DataFrame, repeats: str = "repeats") -> DataFrame:
    """``documents`` with a column ``repeats``: structs (line, source) of its lines that repeat earlier ones, or null.

    ``source`` is the doc_id of the document with the earlier line.  Repeats
    that aren't firm count only within copied text.  Only documents that may
    have such lines are shuffled to join these.
    """
    found = repeated_lines(documents).groupBy("document").agg(F.sort_array(F.collect_set(F.struct(
        "place", line_of(F.col("at")).alias("line"), doc_id_of(F.col("source")).alias("source"), "exact", "firm"))).alias("found"),
        F.max("places").alias("places")).select("document", _copied(F.col("found"), F.col("places")).alias("found"))
    own = staged(found.where(F.size("found") > 0).select("document", F.transform(
        "found", lambda x: F.struct(x["line"].alias("line"), x["source"].alias("source"))).alias("found")), "repeats")
    cut = possible_keys(own.select("document"))
    key = fresh(documents, "key")
    rows = documents.withColumn(key, document_key(documents))
    joined = rows.where(cut(F.col(key))).join(own, F.col(key) == own["document"], "left").select(
        *[rows[c] for c in documents.columns], own["found"].alias(repeats))
    return joined.unionByName(rows.where(~cut(F.col(key))).select(
        *documents.columns, F.lit(None).cast(own.schema["found"].dataType).alias(repeats)))


def kept_text(text: str | Column, repeats: str | Column) -> Column:
    """``text`` without the lines that ``repeats`` names; null stays null."""
    dropped = F.transform(repeats, lambda x: x["line"])
    lines = F.filter(F.split(text, "\n"), lambda _, k: ~F.array_contains(dropped, k))
    return F.when(F.col(repeats).isNull(), F.col(text)).otherwise(F.array_join(lines, "\n"))


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated lines cut from their texts; a text of which no word is left goes, with its row."""
    repeats = fresh(documents, "repeats")
    marked = with_repeats(documents, repeats)
    text = kept_text("text", repeats)
    return marked.where(F.col(repeats).isNull() | text.rlike(r"[^\x20\x09-\x0D]")).withColumn("text", text).select(
        *documents.columns)


def line_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the numbers of its repeated lines, the documents they repeat, and the text that stays."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return with_repeats(documents).select(
        "doc_id", F.coalesce(F.transform("repeats", lambda x: x["line"]), F.array().cast("array<int>")).alias("repeated_lines"),
        F.coalesce(F.transform("repeats", lambda x: x["source"]), F.array().cast("array<long>")).alias("source_doc_ids"),
        kept_text("text", "repeats").alias("text"))
