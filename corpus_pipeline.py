"""Clean, mix and encode a text corpus, stage by stage.

Each stage takes the documents that the one before it left, as a DataFrame
read from Parquet, and returns those that go on.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from clinlake.llm.line_dedup import without_repeated_lines
from clinlake.llm.mixing import mixed_documents
from clinlake.llm.quality_votes import good_documents
from clinlake.llm.sentencepiece_codec import encoded_documents, read_model
from clinlake.llm.simhash import one_of_each_group
from clinlake.session import shared_work_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return good_documents(docs)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that an earlier document has too; a document without a word left goes."""
    return without_repeated_lines(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints are near."""
    return one_of_each_group(docs, shingle=4, most_bits=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents so that the sources reach their target weights."""
    return mixed_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add SentencePiece ids and the text decoded from them."""
    return encoded_documents(docs, read_model())


STAGES = [
    ("quality rules", keep_good_quality),
    ("line dedup", cut_repeated_lines),
    ("near duplicates", keep_one_of_near_copies),
    ("source mix", mix_sources),
    ("piece ids", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents table of a folder through all stages; each one's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{shared_work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
