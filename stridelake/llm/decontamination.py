"""Benchmark items hidden in documents, found by MinHash containment.

An item is contained in a document when at least ``CONTAINED`` of its five-word shingles
occur there. Items are partitioned by size. Each partition keeps as many of an item's
smallest shingle hashes as a contained item could miss, plus one: at least one of them is
then in every document that holds the item, however long the document is, so the search
loses nothing. What it finds is verified by looking the shingles themselves up.

The benchmark is the query set and goes to the tasks in blocks of bounded size. The
documents are only scanned, never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.llm.common import SLICE_BYTES, id_and_text, read_corpus, text_bytes, text_slices, without
from stridelake.sources.storage import settle

SHINGLE_WORDS = 5
CONTAINED = 0.8
#: Benchmark text in one block, and so in one broadcast.
BLOCK_BYTES = 16 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Letters, digits and all bytes beyond ASCII make words; A-Z counts as a-z.
_FOLD = np.zeros(256, np.uint8)
for _b in (*range(48, 58), *range(97, 123), *range(128, 256)):
    _FOLD[_b] = _b
_FOLD[65:91] = np.arange(97, 123)


def words_of(text: str) -> list[bytes]:
    """Lower-case runs of letters and digits."""
    return _WORD.findall(text.encode("utf-8", "surrogatepass").lower())


class ShingleHasher:
    """Hashes all word shingles of a run of bytes with a few array operations.

    A word's hash is its polynomial in an odd base modulo 2**64. The base has an inverse,
    so one running sum over the bytes gives the hash of every word.
    """

    def __init__(self, size: int = SLICE_BYTES):
        self._grow(size)

    def _grow(self, size: int) -> None:
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        self.powers = np.cumprod(np.full(size + 1, _BASE, np.uint64))
        self.inverses = np.cumprod(np.full(size + 1, inverse, np.uint64))

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every word, and for each text where its words begin and end."""
        if len(data) >= len(self.powers):
            self._grow(len(data))
        folded = _FOLD[data]
        inside = folded > 0
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(data))]
        begins[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
        sums = np.cumsum(folded * self.powers[:len(data)])
        hashes = (sums[ends] - np.where(begins > 0, sums[begins - 1], np.uint64(0))) * self.inverses[begins]
        return (hashes ^ (hashes >> np.uint64(29))) * _MIX, np.searchsorted(begins, offsets)

    @staticmethod
    def shingles(words: np.ndarray, width: int) -> np.ndarray:
        """Hash of every ``width`` words in a row; those across two texts are not cut out."""
        total = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for i in range(width):
            total = (total ^ words[i:i + len(total)]) * _MIX
            total ^= total >> np.uint64(31)
        return total


@dataclass
class BenchmarkBlock:
    """Items by shingle width, with the sketch hashes that lead to them."""

    items: list[tuple[int, int, list[bytes]]] = field(default_factory=list)  # id, width, shingles
    sketches: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)  # width: hash, item


def sketch_length(n_shingles: int) -> int:
    """Hashes that an item's size partition keeps; partitions end at powers of two."""
    largest = (1 << n_shingles.bit_length()) - 1
    return min(n_shingles, int(largest * (1 - CONTAINED) + 1e-9) + 1)


def benchmark_block(rows: list[tuple[int, str]]) -> BenchmarkBlock:
    """The search structure for some benchmark items.

    Items with the same words count once, under their smallest id. One of fewer than five
    words is a single shingle; one without words is contained in nothing.
    """
    hasher, block = ShingleHasher(1 << 16), BenchmarkBlock()
    known: dict[tuple[bytes, ...], int] = {}
    for item_id, text in rows:
        words = tuple(words_of(text or ""))
        if words and item_id is not None:
            known[words] = min(item_id, known.get(words, item_id))
    found: dict[int, list[tuple[np.ndarray, int]]] = {}
    for words, item_id in sorted(known.items(), key=lambda x: x[1]):
        width = min(SHINGLE_WORDS, len(words))
        shingles = sorted({b" ".join(words[i:i + width]) for i in range(len(words) - width + 1)})
        data = np.frombuffer(b" ".join(words), np.uint8)
        hashes = np.unique(hasher.shingles(hasher.words(data, np.array([0, len(data)]))[0], width))
        found.setdefault(width, []).append((hashes[:sketch_length(len(hashes))], len(block.items)))
        block.items.append((item_id, width, shingles))
    for width, parts in found.items():
        hashes = np.concatenate([h for h, _ in parts])
        owner = np.concatenate([np.full(len(h), i) for h, i in parts])
        by = np.argsort(hashes, kind="stable")
        block.sketches[width] = hashes[by], owner[by]
    return block


def _candidates(block: BenchmarkBlock, filters: dict[int, np.ndarray], words: np.ndarray,
                bounds: np.ndarray) -> np.ndarray:
    """(text, item) for every sketch hash that a text holds, each pair once."""
    pairs = [np.zeros((0, 2), np.int64)]
    for width, (hashes, owner) in block.sketches.items():
        shingles = ShingleHasher.shingles(words, width)
        at = np.flatnonzero(filters[width][shingles >> np.uint64(42)])
        low, high = (np.searchsorted(hashes, shingles[at], side=s) for s in ("left", "right"))
        at, low, n = at[high > low], low[high > low], (high - low)[high > low]
        text = np.searchsorted(bounds, at, side="right") - 1
        whole = at + width <= bounds[text + 1]
        text, low, n = text[whole], low[whole], n[whole]
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        pairs.append(np.column_stack([np.repeat(text, n), owner[np.repeat(low, n) + step]]))
    return np.unique(np.concatenate(pairs), axis=0)


def _search(docs: DataFrame, block: BenchmarkBlock) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(block)

    def contained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, hasher = shared.value, ShingleHasher()
        filters = {}
        for width, (hashes, _) in block.sketches.items():
            filters[width] = np.zeros(1 << 22, bool)
            filters[width][hashes >> np.uint64(42)] = True
        for batch in text_slices(batches):
            words, bounds = hasher.words(*text_bytes(batch.column(1)))
            rows, last, text = [], -1, b""
            for i, k in _candidates(block, filters, words, bounds).tolist():
                if i != last:
                    last, text = i, b" " + b" ".join(words_of(batch.column(1)[i].as_py())) + b" "
                item_id, _, shingles = block.items[k]
                present = sum(b" " + s + b" " in text for s in shingles)
                if present >= CONTAINED * len(shingles):
                    rows.append((batch.column(0)[i].as_py(), item_id, present, len(shingles)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                 names=["doc_id", "item_id", "n_found", "n_shingles"])

    return id_and_text(docs).mapInArrow(contained, "doc_id long, item_id long, n_found long, n_shingles long")


def contained_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, n_found, n_shingles) for each item that a document contains.

    ``benchmark`` has (item_id, text). Items with the same words are reported under the
    smallest id among them. Documents that hold no item have no row; null and empty
    texts hold none. Repeated rows of a document are reported each.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where(
        "item_id IS NOT NULL AND text IS NOT NULL").groupBy("text").agg(F.min("item_id").alias("item_id"))
    items = settle(items.select("item_id", "text"), "benchmark-items")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    found = None
    for i in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == i).collect()
        part = _search(docs, benchmark_block([(r["item_id"], r["text"]) for r in rows]))
        found = part if found is None else found.unionByName(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that contain a benchmark item; columns unchanged."""
    return without(docs, settle(contained_items(docs, benchmark).select("doc_id").distinct(), "contaminated"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and how much of it."""
    found = contained_items(read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark"))
    return found.withColumn("containment", F.col("n_found") / F.col("n_shingles"))
