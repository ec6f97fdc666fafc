"""Exact duplicates by text digest, with frequent digests split off.

A text copied into a third of all rows would send a third of all rows to one task if
digests were simply shuffled. So every task keeps a Misra-Gries summary of the digests
it reads; the merged summaries name every digest that could be frequent. Their exact
counts decide which really are, and those few winners are broadcast and resolved where
the rows lie. All other digests take the ordinary shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridelake.llm.common import id_and_text, read_corpus
from stridelake.sources.storage import settle

#: Counters in each Misra-Gries summary. It bounds the broadcast, and every digest that
#: holds more than 2/COUNTERS of all rows is found.
COUNTERS = 1024


def text_digest(text: Column) -> Column:
    """SHA-256 (binary) of the text with every run of ASCII white space as one space."""
    joined = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.unhex(F.sha2(joined.cast("binary"), 256))


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counters: dict[bytes, int] = {}
    for batch in batches:
        for item in pc.value_counts(batch.column(0)).to_pylist():
            counters[item["values"]] = counters.get(item["values"], 0) + item["counts"]
        if len(counters) > COUNTERS:
            cut = sorted(counters.values(), reverse=True)[COUNTERS]
            counters = {k: v - cut for k, v in counters.items() if v > cut}
    yield pa.RecordBatch.from_arrays([pa.array(list(counters), pa.binary()),
                                      pa.array(list(counters.values()), pa.int64())],
                                     names=["digest", "n"])


def frequent_digests(digests: DataFrame) -> DataFrame:
    """Digests that hold over 1/COUNTERS of the rows: (digest, keep_id, group_size)."""
    merged = (digests.select("digest").mapInArrow(_summaries, "digest binary, n long")
              .groupBy("digest").agg(F.sum("n").alias("n"))
              .orderBy(F.desc("n"), "digest").limit(COUNTERS).select("digest"))
    least = max(2, digests.count() // COUNTERS)
    exact = (digests.join(F.broadcast(merged), "digest", "left_semi").groupBy("digest")
             .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    return exact.where(F.col("group_size") >= least)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` the document that stands for its text.

    Returns (doc_id, keep_id, group_size, kept, digest), one row per input row. Texts
    that differ only in runs of ASCII white space are equal; null counts as empty. The
    smallest id of a group stays; a null id stays only where the whole group has none.
    Rows that repeat the id that stays are all marked as kept.
    """
    digests = settle(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                                 text_digest(F.col("text")).alias("digest")), "digests")
    frequent = settle(frequent_digests(digests), "frequent-digests")
    marked = digests.join(F.broadcast(frequent), "digest", "left")
    hot = marked.where(F.col("group_size").isNotNull())
    rest = marked.where(F.col("group_size").isNull()).select("digest", "doc_id")
    groups = rest.groupBy("digest").agg(F.min("doc_id").alias("keep_id"),
                                        F.count("*").alias("group_size"))
    both = hot.unionByName(rest.join(groups, "digest"))
    return both.select("doc_id", "keep_id", "group_size",
                       F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each distinct text, all columns as they were.

    Where several rows repeat both id and text, one of them stays.
    """
    found = settle(exact_duplicates(docs), "exact-duplicates")
    # Dropped rows go by id and digest, as an id may come back with another text.
    repeated = (found.where("kept").groupBy("doc_id", "digest").count().where("count > 1")
                .select("doc_id", "digest"))
    gone = found.where("NOT kept").select("doc_id", "digest").distinct()

    def matches(other: DataFrame) -> Column:
        return (docs["doc_id"].cast("long").eqNullSafe(other["doc_id"])
                & (text_digest(docs["text"]) == other["digest"]))

    kept = docs.join(gone, matches(gone), "left_anti")
    if repeated.isEmpty():
        return kept
    once = docs.join(repeated, matches(repeated), "left_semi")
    order = Window.partitionBy("doc_id", text_digest(F.col("text"))).orderBy(F.lit(1))
    once = once.withColumn("_row_of_copy", F.row_number().over(order)).where("_row_of_copy = 1")
    return (docs.join(gone.unionByName(repeated), matches(gone.unionByName(repeated)), "left_anti")
            .unionByName(once.drop("_row_of_copy")))


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the id that stays for its text, the group's size and the digest."""
    found = exact_duplicates(id_and_text(read_corpus(spark, data_dir)))
    return found.select("doc_id", "keep_id", "group_size", "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))
