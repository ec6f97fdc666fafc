"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before kept, is written as Parquet and read again, so a
failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridelake.llm.common import read_corpus
from stridelake.llm.decontamination import drop_contaminated
from stridelake.llm.exact_dedup import drop_exact_duplicates
from stridelake.llm.packing import pack_documents, tokenizer_file
from stridelake.llm.quality import drop_low_quality
from stridelake.llm.simhash_dedup import drop_near_duplicates
from stridelake.sources.storage import settle


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the compression classifier rejects."""
    return drop_low_quality(docs, read_corpus(spark, data_dir, "labels"))


def dedup_exact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each distinct text."""
    return drop_exact_duplicates(docs)


def dedup_near(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of similar fingerprints."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs what is left into sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", dedup_exact),
    ("near_dedup", dedup_near),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = read_corpus(spark, data_dir)
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, data_dir), name)
    return docs
