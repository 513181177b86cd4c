"""Encode texts to SentencePiece ids and back, segmenting each distinct word once."""

from __future__ import annotations

import hashlib
import itertools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.llm.batches import short_arrays
from clinlake.llm.staging import fresh

MARK = "▁"  # stands for a space in pieces
MOST_WORDS = 300_000  # of a worker's table, after which it starts anew
BATCH = 200  # texts whose ids are held at once

_codecs: dict[bytes, Codec] = {}


class Codec:
    """A table of distinct marked words and their ids, filled as words turn up.

    No piece holds a marker after another character, so a text may be cut in
    front of every run of spaces: a run and the word behind it is a marked
    word, and its ids don't depend on its neighbours.
    """

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(re.search(f"[^{MARK}]{MARK}", piece) for piece in pieces):
            raise ValueError("the model has pieces that cross white space")
        self.bytes_of = [self._bytes(i, piece) for i, piece in enumerate(pieces)]
        self._clear()

    def _bytes(self, i: int, piece: str) -> bytes | None:
        if self.model.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        if self.model.is_control(i):
            return b""
        return None if self.model.is_unknown(i) else piece.replace(MARK, " ").encode()

    def _clear(self) -> None:
        self.places = _Places()
        self.ids = np.zeros(0, dtype=np.int32)
        self.ends = np.zeros(1, dtype=np.int64)  # word k has ids[ends[k]:ends[k + 1]]

    def _learn(self, new: list[str]) -> None:
        ids = [[self.model.piece_to_id(MARK)] if word == MARK else own
               for word, own in zip(new, self.model.encode(new, num_threads=1), strict=True)]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, np.fromiter((i for own in ids for i in own), np.int32, int(sizes.sum()))])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the offset at which each text starts (and the last ends)."""
        if len(self.places) > MOST_WORDS:
            self._clear()
        known, words, counts = len(self.places), [], np.zeros(len(texts) + 1, dtype=np.int64)
        for k, text in enumerate(texts):
            words.extend(map(self.places.__getitem__, marked_words(text or "")))
            counts[k + 1] = len(words)
        if len(self.places) > known:
            self._learn(list(self.places)[known:])
        at = np.array(words, dtype=np.int64)
        sizes = self.ends[at + 1] - self.ends[at]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[np.repeat(self.ends[at] - upto[:-1], sizes) + np.arange(upto[-1])], upto[counts]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, as the model's own decoder gives it."""
        try:
            text = b"".join([self.bytes_of[i] for i in ids]).decode()
        except (TypeError, UnicodeDecodeError):  # unknown pieces or broken characters
            return self.model.decode(ids)
        return text[1:] if text[:1] == " " else text


class _Places(dict):
    def __missing__(self, word: str) -> int:
        self[word] = place = len(self)
        return place


def marked_words(text: str) -> list[str]:
    """Cut ``text`` in front of each run of spaces; of each run, the space that the encoder adds is left off.

    A single space at the very end leaves nothing then, and is given as MARK.
    """
    text = text.replace(MARK, " ")
    if text[:1] != " " and text[-1:] != " " and "  " not in text:
        return text.split(" ")
    return [word[1:] or MARK for word in re.findall(" +[^ ]*", f" {text}")]


def codec(model: bytes) -> Codec:
    """The codec of ``model`` in this Python worker; it lives on between tasks."""
    key = hashlib.sha256(model).digest()
    if key not in _codecs:
        _codecs[key] = Codec(model)
    return _codecs[key]


def pieces(text: str | Column, model: bytes) -> Column:
    """struct<ids array<int>, decoded string>: each text's SentencePiece ids, and the text decoded from these.

    There are no begin or end ids, and a null text counts as empty.
    """
    @F.arrow_udf("ids array<int>, decoded string")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in short_arrays(batches, BATCH):
            yield _pieces(codec(model), texts.to_pylist())
    return encode(text)


def piece_ids(text: str | Column, model: bytes) -> Column:
    """The ids alone."""
    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in short_arrays(batches, BATCH):
            yield _id_lists(*codec(model).encode(texts.to_pylist()))
    return encode(text)


def _id_lists(ids: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))


def _pieces(own: Codec, texts: list[str | None]) -> pa.StructArray:
    ids, offsets = own.encode(texts)
    decoded = [own.decode(ids[start:end].tolist()) for start, end in itertools.pairwise(offsets)]
    return pa.StructArray.from_arrays([_id_lists(ids, offsets), pa.array(decoded, pa.string())], ["ids", "decoded"])


def piece_text(ids: str | Column, model: bytes) -> Column:
    """The text that array<int> ``ids`` stand for; null for null."""
    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = codec(model)
        for lists in short_arrays(batches, BATCH):
            yield pa.array([None if ids is None else own.decode(ids) for ids in lists.to_pylist()], pa.string())
    return decode(ids)


def read_model(path: str | None = None) -> bytes:
    """The model file's bytes, which tasks get along with their code; by default the one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encoded_documents(documents: DataFrame, model: bytes, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``documents`` with their ids and the text decoded from these (a clashing name gets underscores in front)."""
    both, ids, decoded = (fresh(documents, name) for name in ("pieces", ids, decoded))
    return documents.withColumn(both, pieces("text", model)).select(
        *documents.columns, F.col(f"{both}.ids").alias(ids), F.col(f"{both}.decoded").alias(decoded))


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and digest of every document's ids, and digest of the text decoded from them."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return encoded_documents(documents, read_model()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
