"""How far the wording of each source departs from that of others in the same language.

Only terms found in several documents of a language count. A corpus holds far more rare
terms than common ones, so they are found by refining prefixes: a first pass counts the
documents per short prefix of each term, and every further pass extends only prefixes that
enough documents hold. What falls below the threshold is dropped inside the tasks and is
never shuffled. Prefixes that passed are remembered in a bitmap of fixed size; two prefixes
that share a bit cost some work, never a wrong result, as complete terms are counted exactly.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridelake.llm.common import read_corpus, text_slices
from stridelake.sources.storage import settle

#: Documents of a language that must hold a term.
LEAST_DOCUMENTS = 3
#: Length in bytes of the first prefixes, and the factor by which each pass extends them.
FIRST_PREFIX, EXTEND = 4, 4
#: Bits of the map of prefixes that passed (4 MB).
MAP_BITS = 25
#: Distinct keys that a task counts before it hands them on.
COUNTED_AT_ONCE = 300_000
#: Ranks reported of a group's terms.
TOP_TERMS = 200
#: Shares are whole numbers of this many parts.
PARTS = 1_000_000_000
#: Shares, and sums of them, held at once while sources are compared.
SHARES_AT_ONCE = 1 << 20

# A to Z in lower case; other letters and all bytes of non-ASCII characters as they are.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """All runs of letters and non-ASCII characters in UTF-8 text, A to Z in lower case."""
    return text.translate(_TERM_BYTES).split()


def _passed(bitmap: np.ndarray, lang: bytes, terms: Iterable[bytes], count: int) -> np.ndarray:
    """Whether the bitmap holds each of ``count`` prefixes or terms of a language."""
    seed = zlib.crc32(lang + b" ")
    keys = np.fromiter(map(zlib.crc32, terms, repeat(seed)), np.uint32, count) >> np.uint32(32 - MAP_BITS)
    return (bitmap[keys >> np.uint32(5)] >> (keys & np.uint32(31)) & np.uint32(1)).astype(bool)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, bytes, list[bytes]]]:
    for batch in text_slices(batches):
        lang, source, text = (batch.column(i).cast(pa.binary()).to_pylist() for i in range(3))
        for i, body in enumerate(text):
            yield lang[i], source[i], terms_of(body)


def _count_prefixes(length: int, before: int, bitmap: np.ndarray) -> Callable:
    """Documents per language and prefix of ``length`` bytes, for terms longer than ``before``
    bytes whose prefix of that length has passed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[bytes, Counter] = {}

        def emit() -> Iterator[pa.RecordBatch]:
            for lang, counts in found.items():
                rows = pa.RecordBatch.from_arrays(
                    [pa.repeat(pa.scalar(lang, pa.binary()), len(counts)), pa.array(counts.keys(), pa.binary()),
                     pa.array(counts.values(), pa.int64())], names=["lang", "prefix", "documents"])
                if before:
                    parents = (p[:before] for p in counts)
                    rows = rows.filter(pa.array(_passed(bitmap, lang, parents, len(counts))))
                yield rows
            found.clear()

        for lang, _, terms in _documents(batches):
            counts = found.setdefault(lang, Counter())
            counts.update({t[:length] for t in set(terms) if len(t) > before})
            if sum(map(len, found.values())) > COUNTED_AT_ONCE:
                yield from emit()
        yield from emit()
    return run


def _count_terms(bitmap: np.ndarray) -> Callable:
    """Documents and occurrences per language, source and complete term that may be kept."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[bytes, bytes], tuple[Counter, Counter]] = {}

        def emit() -> Iterator[pa.RecordBatch]:
            for (lang, source), (documents, occurrences) in found.items():
                rows = pa.RecordBatch.from_arrays(
                    [pa.repeat(pa.scalar(lang, pa.binary()), len(documents)),
                     pa.repeat(pa.scalar(source, pa.binary()), len(documents)),
                     pa.array(documents.keys(), pa.binary()), pa.array(documents.values(), pa.int64()),
                     pa.array(map(occurrences.__getitem__, documents), pa.int64())],
                    names=["lang", "source", "term", "documents", "n"])
                yield rows.filter(pa.array(_passed(bitmap, lang, documents, len(documents))))
            found.clear()

        for lang, source, terms in _documents(batches):
            documents, occurrences = found.setdefault((lang, source), (Counter(), Counter()))
            documents.update(set(terms))
            occurrences.update(terms)
            if sum(len(d) for d, _ in found.values()) > COUNTED_AT_ONCE:
                yield from emit()
        yield from emit()
    return run


def frequent_prefixes(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> np.ndarray:
    """The bitmap of prefixes and complete terms that may lie in ``least`` documents of a language.

    ``docs`` holds lang, source and text without nulls. Each pass reads the texts once; the
    passes end when no prefix that can still grow has passed.
    """
    bitmap = np.zeros(1 << (MAP_BITS - 5), np.uint32)
    before, length = 0, FIRST_PREFIX
    while True:
        counts = docs.mapInArrow(_count_prefixes(length, before, bitmap),
                                 "lang binary, prefix binary, documents long")
        passed = counts.groupBy("lang", "prefix").agg(F.sum("documents").alias("n")).where(F.col("n") >= least)
        key = F.shiftrightunsigned(F.crc32(F.concat("lang", F.lit(b" "), "prefix")), 32 - MAP_BITS)
        words = (passed.select(key.alias("key"), (F.length("prefix") == length).alias("may_grow"))
                 .groupBy(F.shiftright("key", 5).cast("int").alias("word"))
                 .agg(F.bit_or(F.expr("shiftleft(1L, cast(key & 31 AS int))")).alias("bits"),
                      F.bool_or("may_grow").alias("may_grow")).toArrow())
        at = words.column("word").to_numpy()
        bitmap[at] |= words.column("bits").to_numpy().astype(np.uint32)
        if not any(words.column("may_grow").to_pylist()):
            return bitmap
        before, length = length, length * EXTEND


def _share(n: Column, total: Column, terms: Column) -> Column:
    """1 + floor(PARTS * (n + 1) / (total + terms)), exact."""
    wide = F.lit(PARTS).cast("decimal(10,0)") * (n + 1).cast("decimal(19,0)")
    return F.call_function("div", wide, (total + terms).cast("decimal(19,0)")) + 1


def _excess(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _compare_sources(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over terms of the excess of source number a of a language over each source b."""
    sums: dict[tuple[str, int], np.ndarray] = {}

    def emit() -> Iterator[pa.RecordBatch]:
        for (lang, a), values in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(values)), pa.repeat(pa.scalar(a, pa.int32()), len(values)),
                 pa.array(np.arange(len(values)), pa.int32()), pa.array(values)], names=["lang", "a", "b", "value"])
        sums.clear()

    for batch in batches:
        for lang in pc.unique(batch.column("lang")).to_pylist():
            rows = batch.filter(pc.equal(batch.column("lang"), lang))
            base = np.array(rows.column("base")[0].as_py(), np.int64)
            step = max(1, SHARES_AT_ONCE // len(base))
            for start in range(0, rows.num_rows, step):
                seen = rows.column("seen").slice(start, step)
                shares = np.tile(base, (len(seen), 1))
                row = np.repeat(np.arange(len(seen)), pc.list_value_length(seen).to_numpy())
                no, p = pc.list_flatten(seen).flatten()
                shares[row, no.to_numpy()] = p.to_numpy()
                for a in range(len(base)):
                    value = ((shares[:, a, None] - shares) ** 2 // shares).sum(axis=0)
                    sums[lang, a] = sums.get((lang, a), 0) + value
                    if len(sums) * len(base) > SHARES_AT_ONCE:
                        yield from emit()
    yield from emit()


def source_divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Ranks, for each source of each language, the sources and terms it differs from or by.

    Returns (lang, source, part, item, value, rank). A share is the smoothed part that a
    term has in all kept terms of a source. Part ``pair`` compares the source with each other
    source of its language over all kept terms; part ``term`` lists the ``top`` terms whose
    share in the source exceeds the language's. Null text, lang and source count as empty.
    Repeated rows count as documents of their own. A language without kept terms gives pairs
    of value 0 and no terms; an empty table gives no rows.
    """
    texts = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = texts.mapInArrow(_count_terms(frequent_prefixes(texts, least)),
                               "lang binary, source binary, term binary, documents long, n long")
    per_source = counted.groupBy("lang", "term", "source").agg(F.sum("documents").alias("documents"),
                                                               F.sum("n").alias("n"))
    kept = settle(per_source.groupBy("lang", "term")
                  .agg(F.sum("documents").alias("documents"), F.sum("n").alias("lang_n"),
                       F.collect_list(F.struct("source", "n")).alias("sources"))
                  .where(F.col("documents") >= least)
                  .select(F.col("lang").cast("string").alias("lang"), F.col("term").cast("string").alias("term"),
                          "lang_n", "sources"), "kept-terms")
    rows = kept.select("lang", "term", "lang_n", F.inline("sources")).withColumn(
        "source", F.col("source").cast("string"))

    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = rows.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    numbered = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = settle(texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
                    .join(langs, "lang", "left").na.fill(0, ["total", "terms", "lang_total"])
                    .withColumn("no", numbered), "groups")

    shares = (rows.join(groups, ["lang", "source"])
              .withColumn("p", _share(F.col("n"), F.col("total"), F.col("terms")))
              .withColumn("q", _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))))
    terms = (shares.where("p > q")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                     _excess(F.col("p"), F.col("q")).alias("value")))

    unseen = (groups.where("terms > 0")
              .withColumn("p", _share(F.lit(0).cast("long"), F.col("total"), F.col("terms"))).groupBy("lang")
              .agg(F.transform(F.array_sort(F.collect_list(F.struct("no", "p"))), lambda g: g["p"]).alias("base")))
    seen = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("no", "p")).alias("seen"))
    sums = (seen.join(unseen, "lang").select("lang", "base", "seen")
            .mapInArrow(_compare_sources, "lang string, a int, b int, value long")
            .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    one, other = groups.alias("one"), groups.alias("other")
    pairs = (one.join(other, (F.col("one.lang") == F.col("other.lang"))
                      & (F.col("one.source") != F.col("other.source")))
             .select("one.lang", "one.source", F.lit("pair").alias("part"), F.col("other.source").alias("item"),
                     F.col("one.no").alias("a"), F.col("other.no").alias("b"))
             .join(sums, ["lang", "a", "b"], "left")
             .select("lang", "source", "part", "item", F.coalesce("value", F.lit(0)).alias("value")))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (pairs.withColumn("rank", F.row_number().over(order))
            .unionByName(terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)))


def audit_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The divergence of all sources in the ``documents`` table."""
    return source_divergence(read_corpus(spark, data_dir))
