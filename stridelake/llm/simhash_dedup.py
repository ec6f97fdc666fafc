"""Near duplicates by SimHash fingerprints, compared bit plane by bit plane.

A fingerprint holds 64 bits. Two that differ in at most ``RADIUS`` of them agree in all
but ``RADIUS`` of ``BLOCKS`` equal blocks, so distinct fingerprints are grouped by every
choice of agreeing blocks. Inside the groups the bits are stored vertically, one plane
per bit: a 64-bit word then holds the same bit of 64 fingerprints, and a handful of word
operations adds one bit's difference to 64 distances at once. Words in which all pairs
are already too far apart are abandoned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.llm.common import id_and_text, read_corpus, without
from stridelake.llm.components import connected_components, local_roots
from stridelake.sources.storage import settle

SHINGLE_WORDS = 3
RADIUS = 2
BLOCKS = 4
SEED = 42
#: Larger groups are cut into tiles of two parts of this size each.
PART_ROWS = 4096
#: Planes compared between two looks for words to abandon.
PLANES_AT_ONCE = 4

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_PLACE = 256 * np.arange(8)


def fingerprint(text: str) -> int:
    """The SimHash of a text's word shingles, as an unsigned 64-bit number.

    A-Z is lower-cased and words are what ASCII white space separates. A text of fewer
    words than a shingle is one shingle; one without words has fingerprint zero.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    width = min(SHINGLE_WORDS, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:len(words) - width])).tolist()
    hashed = xxhash.xxh64_intdigest
    h = np.array([hashed(joined[s:e], SEED) for s, e in zip(starts, (ends[width - 1:] - 1).tolist())],
                 dtype="<u8")
    counts = np.bincount((h.view(np.uint8).reshape(-1, 8) + _BYTE_PLACE).ravel(), minlength=2048)
    ones = (counts.reshape(8, 256) @ _BYTE_BITS).ravel()
    return int(np.packbits(2 * ones > len(h), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.fromiter((fingerprint(t.as_py()) for t in batch.column(1)), np.uint64, batch.num_rows)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))],
                                         names=["doc_id", "print"])


def _planes(prints: np.ndarray, order: list[int]) -> np.ndarray:
    """Row k holds bit ``order[k]`` of all fingerprints, 64 to a word, and one spare word."""
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    packed = np.packbits(bits[:, order].T, axis=1, bitorder="little")
    words = len(prints) // 64 + 2
    return np.pad(packed, ((0, 0), (0, words * 8 - packed.shape[1]))).view("<u8")


def close_pairs(prints: np.ndarray, groups: np.ndarray, order: list[int],
                radius: int = RADIUS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of fingerprints of one group that differ in at most ``radius`` bits.

    ``groups`` is sorted so that larger groups come first: then the rows that still have a
    partner ``gap`` places on are always the first ones, whatever the gap.
    """
    planes = _planes(prints, order)
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    sizes = np.diff(np.r_[starts, len(groups)])
    slices = radius.bit_length()
    for gap in range(1, int(sizes[0])):
        active = int(sizes[:np.searchsorted(-sizes, -gap)].sum())
        at = np.arange(active // 64 + 1)
        at = at[at < planes.shape[1] - 1]
        skip, shift = divmod(gap, 64)
        count = np.zeros((slices, len(at)), np.uint64)
        over = np.zeros(len(at), np.uint64)
        for k in range(0, 64, PLANES_AT_ONCE):
            for plane in planes[k:k + PLANES_AT_ONCE]:
                here = np.minimum(at + skip, len(plane) - 1)
                other = plane[here] >> np.uint64(shift)
                if shift:
                    other |= plane[np.minimum(here + 1, len(plane) - 1)] << np.uint64(64 - shift)
                carry = plane[at] ^ other
                for s in range(slices):  # carry-save: add one bit to 64 counters
                    count[s], carry = count[s] ^ carry, count[s] & carry
                over |= carry
            far = over | _above(count, radius)
            alive = far != np.uint64(0xFFFFFFFFFFFFFFFF)
            if not alive.any():
                at = at[:0]
                break
            if alive.sum() < 0.7 * len(at):
                at, count, over = at[alive], count[:, alive], over[alive]
        if not len(at):
            continue
        near = ~(over | _above(count, radius))
        word, bit = np.nonzero(np.unpackbits(near.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        first = at[word] * 64 + bit
        first = first[first + gap < len(groups)]
        first = first[groups[first] == groups[first + gap]]
        if len(first):
            yield first, first + gap


def _above(count: np.ndarray, radius: int) -> np.ndarray:
    """Bits set where the vertical counter is over ``radius``."""
    above, equal = np.zeros_like(count[0]), ~np.zeros_like(count[0])
    for s in reversed(range(len(count))):
        if radius >> s & 1:
            equal &= count[s]
        else:
            above |= equal & count[s]
            equal &= ~count[s]
    return above


def _group_links(prints: np.ndarray, keys: np.ndarray, order: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever is near inside the groups: a tree for each cluster."""
    _, groups, sizes = np.unique(keys, return_inverse=True, return_counts=True)
    by = np.lexsort((groups, -sizes[groups]))
    prints, groups = prints[by], groups[by]
    a, b, waiting = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    for x, y in close_pairs(prints, groups, order):
        a.append(x)
        b.append(y)
        waiting += len(x)
        if waiting > 4 * len(prints) + 100_000:
            root = local_roots(len(prints), np.concatenate(a), np.concatenate(b))
            linked = np.flatnonzero(root != np.arange(len(root)))
            a, b, waiting = [linked], [root[linked]], 0
    root = local_roots(len(prints), np.concatenate(a), np.concatenate(b))
    linked = np.flatnonzero(root != np.arange(len(root)))
    return prints[linked], prints[root[linked]]


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (choice, key, print) come sorted by choice and key; groups may cross batches."""
    width = 64 // BLOCKS
    choices = list(combinations(range(BLOCKS), BLOCKS - RADIUS))
    kept: list[np.ndarray] = []

    def linked(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        for c in np.unique(rows[:, 0]):
            own = rows[rows[:, 0] == c]
            # Bits in the agreeing blocks are equal, so the others are compared first.
            order = sorted(range(64), key=lambda bit: (bit // width in choices[int(c)], bit))
            a, b = _group_links(own[:, 2].view(np.uint64), own[:, 1], order)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))],
                                             names=["a", "b"])

    for batch in batches:
        rows = np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
        if not len(rows):
            continue
        last = np.flatnonzero((rows[:, :2] != rows[-1, :2]).any(axis=1))
        cut = last[-1] + 1 if len(last) else 0
        if cut:
            yield from linked(np.concatenate([*kept, rows[:cut]]))
            kept = []
        elif kept and (kept[-1][-1, :2] != rows[0, :2]).any():
            yield from linked(np.concatenate(kept))
            kept = []
        kept.append(rows[cut:])
    if kept:
        yield from linked(np.concatenate(kept))


def near_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column ``print``) within the radius.

    Every pair within the radius is connected by a path of the links returned.
    """
    width = 64 // BLOCKS
    mask = (1 << width) - 1
    keys = []
    for i, blocks in enumerate(combinations(range(BLOCKS), BLOCKS - RADIUS)):
        parts = [F.shiftleft(F.shiftrightunsigned("print", width * b).bitwiseAND(F.lit(mask)), width * j)
                 for j, b in enumerate(blocks)]
        key = parts[0]
        for p in parts[1:]:
            key = key.bitwiseOR(p)
        keys.append(F.struct(F.lit(i).alias("choice"), key.alias("key")))
    rows = prints.select("print", F.explode(F.array(*keys)).alias("k")).select("k.choice", "k.key", "print")
    groups = rows.groupBy("choice", "key").count().where("count > 1")
    rows = rows.join(groups, ["choice", "key"])
    # A group of several parts becomes tiles, one for each two parts, so no task holds it whole.
    parts = F.ceil(F.col("count") / PART_ROWS).cast("int")
    own = F.pmod(F.xxhash64("print"), parts).cast("int")
    other = F.explode(F.when(parts == 1, F.array(F.lit(0))).otherwise(
        F.sequence(F.lit(0), parts - 1)))
    tiles = rows.select("choice", "key", "print", own.alias("own"), other.alias("other"))
    tile = F.xxhash64("choice", "key", F.least("own", "other"), F.greatest("own", "other"))
    return (tiles.select(F.col("choice").cast("long"), tile.alias("key"), "print")
            .repartition("choice", "key").sortWithinPartitions("choice", "key")
            .mapInArrow(_links, "a long, b long"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, print, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over fingerprints that differ
    in at most ``RADIUS`` bits, the row's own included. Null and empty texts have
    fingerprint zero and link like all others. Rows that repeat an id are reported each.
    """
    prints = settle(id_and_text(docs).mapInArrow(_fingerprints, "doc_id long, print long"), "fingerprints")
    distinct = settle(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    found = connected_components(near_links(distinct.select("print")))
    named = distinct.join(found, F.col("print") == F.col("node"), "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("component"))
    lowest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = settle(named.join(lowest, "component").select("print", "component_id"), "fingerprint-groups")
    return prints.join(named, "print").select("doc_id", "print", "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without those that are near a document of smaller id, columns unchanged.

    Rows that share an id stay or go together; rows without an id stay.
    """
    found = near_duplicates(docs)
    return without(docs, found.where("doc_id <> component_id").select("doc_id").distinct())


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest id among its near duplicates."""
    return near_duplicates(read_corpus(spark, data_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
