"""Byte strings that earlier documents already hold, by a bounded suffix array.

Sorting the suffixes of a whole corpus in one place is out of the question, so the text is
first cut into pieces that can be compared apart. Every string of ``MIN_BYTES`` bytes has
one anchor, the 8 bytes in it with the lowest hash. Neighbouring strings with the same
anchor form a piece, and pieces go to partitions by their anchor: equal strings always
meet. Of equal pieces only that of the smallest document matters to others; the rest are
repeats as a whole. They are settled in each slice of the input, so a passage that a third
of all documents share is sent once per slice, and again where the slices meet.

In each partition the distinct pieces, taken in groups of anchors, get a suffix array and its Burrows-Wheeler transform. Common
prefixes are then derived in order of length: intervals of suffixes that share ``n``
characters are extended backwards through the transform and give those that share
``n + 1``. The expansion stops at ``MIN_BYTES``; suffixes still together are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.llm.common import id_and_text, read_corpus, text_bytes, text_slices
from stridelake.sources.storage import settle

MIN_BYTES = 50
ANCHOR_BYTES = 8
#: Text whose pieces one partition compares.
PARTITION_BYTES = 4 << 20
#: Groups of anchors in a partition, which are compared one after another.
GROUPS = 8
#: A byte that UTF-8 never uses parts the pieces.
_PART = 0xFF
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _words(data: np.ndarray) -> np.ndarray:
    """The 8 bytes that begin at each place, as one number; the end is padded."""
    padded = np.concatenate([data, np.full(8, _PART, np.uint8)])
    value = np.zeros(len(data), np.uint64)
    for i in range(8):
        value = (value << np.uint64(8)) | padded[i:i + len(data)]
    return value


def cut_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first byte, end, anchor) of each run of strings with the same anchor within a text."""
    n = len(data) - MIN_BYTES + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3
    hashed = (_words(data) * _MIX) >> np.uint64(32)
    low = (hashed << np.uint64(32)) | np.arange(len(data), dtype=np.uint64)
    width, span = 1, MIN_BYTES - ANCHOR_BYTES + 1
    while 2 * width <= span:  # the lowest of ever longer stretches, the first one where equal
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    rest = span - width
    anchor = np.minimum(low[:n], low[rest:rest + n]).astype(np.uint32).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = text[:n] == text[MIN_BYTES - 1:]
    starts = np.flatnonzero(whole)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 3
    new = np.r_[True, (np.diff(starts) > 1) | (np.diff(anchor[starts]) != 0) | (np.diff(text[starts]) != 0)]
    first = np.flatnonzero(new)
    last = np.r_[first[1:], len(starts)] - 1
    return starts[first], starts[last] + MIN_BYTES, anchor[starts[first]]


def _gather(data: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The bytes of several stretches, one after another."""
    shift = np.repeat(begin - (np.cumsum(length) - length), length)
    return data[np.arange(len(shift)) + shift]


def _anchor_group(words: np.ndarray, partitions: int) -> tuple[np.ndarray, np.ndarray]:
    """The partition of each anchor, and its group there."""
    keys = (words * _MIX) ^ np.uint64(0x5851F42D4C957F2D)
    keys = ((keys ^ (keys >> np.uint64(31))) * _MIX >> np.uint64(20)).astype(np.int64)
    return keys % partitions, keys // partitions % GROUPS


def _runs(text: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of stretches of one text that touch; the input is in order."""
    first = np.flatnonzero(np.r_[True, (begin[1:] > end[:-1]) | (text[1:] != text[:-1])])
    return first, np.r_[first[1:], len(text)] - 1


def _equal_to_smaller(data: np.ndarray, begin: np.ndarray, length: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which pieces equal, byte for byte, a piece of a smaller document."""
    sums = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(len(data), _MIX))]
    hashed = (sums[begin + length] - sums[begin]) * _powers(len(data), np.uint64(pow(int(_MIX), -1, 1 << 64)))[begin]
    by = np.lexsort((doc, length, hashed))
    new = np.r_[True, (np.diff(hashed[by]) != 0) | (np.diff(length[by]) != 0)]
    lowest = by[np.flatnonzero(new)[np.cumsum(new) - 1]]
    later = doc[by] > doc[lowest]
    again, first = by[later], lowest[later]
    repeated = np.zeros(len(begin), bool)
    if len(again):
        same = _gather(data, begin[again], length[again]) == _gather(data, begin[first], length[first])
        repeated[again] = np.logical_and.reduceat(same, np.cumsum(length[again]) - length[again])
    return repeated


def _powers(n: int, base: np.uint64) -> np.ndarray:
    return np.cumprod(np.full(n, base, np.uint64))


def _send_pieces(partitions: int):
    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows (bucket, packed pieces); bucket -1-b holds places found repeated already."""
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in text_slices(batches):
            data, offsets = text_bytes(batch.column(1))
            begin, end, anchor = cut_pieces(data, offsets)
            if not len(begin):
                continue
            row = np.searchsorted(offsets, begin, side="right") - 1
            doc = batch.column(0).to_numpy(zero_copy_only=False)[row]
            length, place = end - begin, begin - offsets[row]
            done = _equal_to_smaller(data, begin, length, doc)
            rows = []
            if done.any():
                first, last = _runs(row[done], begin[done], end[done])
                rows.append((-1 - int(doc[0]) % partitions, pack(_join(
                    doc[done][first], place[done][first], end[done][last] - begin[done][first]))))
            bucket, _ = _anchor_group(_words(data)[anchor], partitions)
            left = np.flatnonzero(~done)
            left = left[np.argsort(bucket[left], kind="stable")]
            edges = np.flatnonzero(np.r_[True, np.diff(bucket[left]) != 0]) if len(left) else []
            for own in np.split(left, edges[1:]) if len(left) else []:
                rows.append((int(bucket[own[0]]), pack(_join(
                    doc[own], place[own], length[own], anchor[own] - begin[own]) + _gather(data, begin[own], length[own]).tobytes())))
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()),
                                              pa.array([r[1] for r in rows], pa.binary())], names=["bucket", "pieces"])
    return sent


def _join(doc: np.ndarray, *numbers: np.ndarray) -> bytes:
    return np.int64(len(doc)).tobytes() + doc.astype("<i8").tobytes() + b"".join(x.astype("<u4").tobytes() for x in numbers)


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Suffixes in the order of their first 64 bytes, by doubling the length that is sorted."""
    key = _words(data)
    for width in (8, 16, 32, 64):
        order = np.argsort(key)
        if width == 64:
            return order
        rank = np.empty(len(data), np.int64)
        ordered = key[order]
        rank[order] = np.cumsum(np.r_[0, ordered[1:] != ordered[:-1]]) + 1
        later = np.zeros(len(data), np.int64)
        later[:-width or None] = rank[width:]
        key = (rank * (len(data) + 1) + later)


def long_common_prefixes(data: np.ndarray, order: np.ndarray, least: int = MIN_BYTES) -> np.ndarray:
    """For each suffix in order, whether it shares ``least`` bytes with the one before it."""
    before = data[order - 1]  # the Burrows-Wheeler transform
    source = np.argsort(before, kind="stable")  # where the backward extension of each interval comes from
    low, high = source[:-1], source[1:]
    split = np.zeros(len(data) + 1, bool)  # suffixes known to share fewer bytes with their forerunner
    split[0] = True
    open_ = np.flatnonzero(before[low] == before[high])
    split[1:-1] = before[low] != before[high]
    low, high = np.minimum(low, high)[open_], np.maximum(low, high)[open_]
    for _ in range(least - 1):
        seen = np.cumsum(split[:-1], dtype=np.int32)
        parted = seen[high] > seen[low]
        if not parted.any():
            break
        split[open_[parted] + 1] = True
        open_, low, high = open_[~parted], low[~parted], high[~parted]
    return ~split[:-1]


def repeated_strings(data: np.ndarray, begin: np.ndarray, length: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Places in ``data`` where a string begins that a smaller document holds as well."""
    order = suffix_array(data)
    together = long_common_prefixes(data, order)
    piece = np.searchsorted(begin, order, side="right") - 1
    whole = order + MIN_BYTES <= begin[piece] + length[piece]
    first = np.flatnonzero(~together)
    lowest = np.minimum.reduceat(np.where(whole, doc[piece], np.iinfo(np.int64).max), first)
    later = whole & (doc[piece] > lowest[np.cumsum(~together) - 1])
    return np.sort(order[later])


def _may_repeat(data: np.ndarray, begin: np.ndarray, anchor: np.ndarray, length: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Pieces that can share a string with another document.

    A string reaches ``side`` bytes beyond its anchor to the left or to the right, so a
    repeat shows in one of these two stretches.
    """
    side = (MIN_BYTES - ANCHOR_BYTES) // 2
    words, at = _words(data), begin + anchor
    likely = np.zeros(len(begin), bool)
    for shifts, reaches in (((-side, -side + 8, -8, 0), anchor >= side),
                            ((0, 8, 16, side), anchor + ANCHOR_BYTES + side <= length)):
        own = np.flatnonzero(reaches)
        if not len(own):
            continue
        key = np.zeros(len(own), np.uint64)
        for s in shifts:
            key = (key ^ words[at[own] + s]) * _MIX
            key ^= key >> np.uint64(29)
        by = np.lexsort((doc[own], key))
        new = np.r_[True, np.diff(key[by]) != 0]
        group = np.cumsum(new) - 1
        first = np.flatnonzero(new)
        last = np.r_[first[1:], len(by)] - 1
        likely[own[by]] |= (doc[own[by]][last] > doc[own[by]][first])[group]
    return likely


def _spans(doc: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(doc.astype(np.int64)), pa.array(begin.astype(np.int32)),
                                       pa.array(end.astype(np.int32))], names=["doc_id", "begin", "end"])


def _compare(data: np.ndarray, doc: np.ndarray, place: np.ndarray, length: np.ndarray,
             anchor: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The repeated spans among pieces that lie one after another in ``data``."""
    begin = np.cumsum(length) - length
    whole = _equal_to_smaller(data, begin, length, doc)
    if whole.any():
        yield _spans(doc[whole], place[whole], place[whole] + length[whole])
    own = np.flatnonzero(~whole)
    own = own[_may_repeat(data, begin[own], anchor[own], length[own], doc[own])]
    if not len(own):
        return
    doc, place, length, begin = doc[own], place[own], length[own], begin[own]
    # Each piece is followed by the byte that parts it from the next.
    parted = np.full(int(length.sum()) + len(length), _PART, np.uint8)
    start = np.cumsum(length + 1) - length - 1
    parted[np.arange(length.sum()) + np.repeat(np.arange(len(length)), length)] = _gather(data, begin, length)
    at = repeated_strings(parted, start, length, doc)
    if len(at):
        piece = np.searchsorted(start, at, side="right") - 1
        first, last = _runs(piece, at, at + 1)
        offset = place[piece[first]] - start[piece[first]]
        yield _spans(doc[piece[first]], at[first] + offset, at[last] + offset + MIN_BYTES)


def _find_repeats(partitions: int):
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        parts: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            for bucket, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                raw = unpack(packed)
                n = int(np.frombuffer(raw, "<i8", 1)[0])
                doc = np.frombuffer(raw, "<i8", n, 8)
                numbers = [np.frombuffer(raw, "<u4", n, 8 + 8 * n + 4 * n * i).astype(np.int64)
                           for i in range(2 if bucket < 0 else 3)]
                if bucket < 0:
                    yield _spans(doc, numbers[0], numbers[0] + numbers[1])
                else:
                    parts.append((doc, *numbers, np.frombuffer(raw, np.uint8, offset=8 + 20 * n)))
        if not parts:
            return
        doc, place, length, anchor, data = (np.concatenate(p) for p in zip(*parts))
        parts.clear()
        begin = np.cumsum(length) - length
        at = begin + anchor
        words = np.zeros(len(at), np.uint64)
        for i in range(ANCHOR_BYTES):
            words = (words << np.uint64(8)) | data[at + i]
        _, group = _anchor_group(words, partitions)
        for g in range(GROUPS):
            own = np.flatnonzero(group == g)
            if len(own):
                yield from _compare(_gather(data, begin[own], length[own]), doc[own], place[own], length[own], anchor[own])
    return found


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, begin, end): bytes covered by strings that also begin in a smaller document.

    The spans of a document may overlap. Rows without an id take no part.
    """
    docs = id_and_text(docs).where("doc_id IS NOT NULL")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = size // PARTITION_BYTES + 1
    pieces = docs.mapInArrow(_send_pieces(partitions), "bucket long, pieces binary")
    return (pieces.repartition(partitions, F.when(F.col("bucket") < 0, -1 - F.col("bucket")).otherwise(F.col("bucket")))
            .mapInArrow(_find_repeats(partitions), "doc_id long, begin int, end int"))


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    for batch in text_slices(batches):
        rows = []
        for doc_id, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
            raw = text.encode("utf-8", "surrogatepass")
            kept, end, removed, runs = [], 0, 0, 0
            for span in sorted((s["begin"], min(s["end"], len(raw))) for s in spans or ()):
                runs += span[0] > end or not runs
                if span[0] > end:
                    kept.append(raw[end:span[0]])
                removed += max(0, span[1] - max(span[0], end))
                end = max(end, span[1])
            rest = b"".join([*kept, raw[end:]])
            rows.append((doc_id, len(raw), removed, runs, hashlib.sha256(rest).hexdigest(), rest))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """Each row's text without the bytes that smaller documents hold in strings of 50 or more.

    Returns (doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept): sizes in bytes,
    the number of maximal removed runs, and the remaining bytes with their digest. Null
    counts as empty. Ids name documents: rows that repeat one with its text get equal
    results, and rows without an id keep all bytes and take none from others.
    """
    spans = settle(repeated_spans(docs).groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("spans")),
                   "repeated-spans")
    joined = id_and_text(docs).join(spans, "doc_id", "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(_cut_out, "doc_id long, n_bytes long, n_removed long, n_spans long, "
                                       "kept_sha256 string, kept binary")


def find_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats smaller ones, and the digest of what is left."""
    return remove_repeated_strings(read_corpus(spark, data_dir)).drop("kept")
