"""Packing tokenized documents into training sequences of a fixed length.

Lengths are whole numbers up to the capacity, so a histogram says all there is to know
about the packing problem, however many documents there are. The plan is made from it:

1. Long pieces are sorted and cut into groups of equal cardinality; every length in a
   group is rounded up to the group's longest.
2. For these few sizes, column generation finds the best mix of configurations (which
   sizes share a sequence) as a linear programme.
3. The real lengths take the places of the rounded ones.
4. Short pieces, and what the rounded-down mix leaves over, go where they fit best.

The plan is a list of runs: so many sequences filled with the same lengths. Each piece
finds its place in it by its rank among the pieces of equal length.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stridelake.llm.common import id_and_text, read_corpus, text_slices
from stridelake.sources.storage import settle

CAPACITY = 1024
END_ID = 2
#: Pieces longer than this share of a sequence take part in the linear programme.
LONG_SHARE = 1 / 3
GROUPS = 60
#: The usual split of text before byte-pair merging in byte-level vocabularies.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space in a row that the fast encoder isn't given.
LONG_BLANK = 200_000
_LONG_BLANK = re.compile(r"\s{%d}" % LONG_BLANK)


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def load_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int], str]:
    """Ranks, special tokens and the text of a byte-level BPE file whose ids follow its merges."""
    with open(path, encoding="utf-8") as f:
        text = f.read()
    spec = json.loads(text)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    letters = _byte_letters()
    return {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()
            if token not in special}, special, text


def encoder(vocabulary: tuple[dict[bytes, int], dict[str, int], str]):
    """A function from text to token ids.

    The fast encoder can't split white space in very long runs, so texts that hold some go
    through the slower tokenizer, which gives the same ids.
    """
    ranks, special, file_text = vocabulary
    encoding = tiktoken.Encoding("corpus", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
    slower: list[Tokenizer] = []

    def encode(text: str) -> list[int]:
        if len(text) >= LONG_BLANK and _LONG_BLANK.search(text):
            if not slower:
                slower.append(Tokenizer.from_str(file_text))
            return slower[0].encode(text, add_special_tokens=False).ids
        if any(s in text for s in special):
            return encoding.encode(text, allowed_special="all")
        return encoding.encode_ordinary(text)

    return encode


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY,
                 keep_ids: bool = False) -> DataFrame:
    """Tokenize whole texts, end each with ``END_ID`` and cut those over ``capacity``.

    Returns (doc_id, piece, start, length, ids_crc32) and, on request, the ids of each
    piece. Of a cut document the first piece takes the odd length and the others are full.
    A null text is an empty one, which leaves the end id alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(tokenizer_file))
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()] + [pa.list_(pa.int32())] * keep_ids

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value)
        for batch in text_slices(batches):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.array([*encode(text), END_ID], dtype="<u4")
                first = len(ids) % capacity or capacity
                cuts = [0, *range(first, len(ids) + 1, capacity)]
                for k, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                    own = ids[start:stop]
                    row = (doc_id, k, start, stop - start, zlib.crc32(own.tobytes()))
                    rows.append((*row, own.astype(np.int32)) if keep_ids else row)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return id_and_text(docs).mapInArrow(pieces, schema + ", ids array<int>" * keep_ids)


def _best_configuration(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The unbounded knapsack: the sizes that fit the capacity with the highest value."""
    best, take = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    low = int(sizes.min())
    for room in range(low, capacity + 1):
        fits = np.flatnonzero(sizes <= room)
        worth = values[fits] + best[room - sizes[fits]]
        k = int(worth.argmax())
        if worth[k] > best[room - 1] + 1e-12:
            best[room], take[room] = worth[k], fits[k]
        else:
            best[room] = best[room - 1]
    config, room = np.zeros(len(sizes)), capacity
    while room >= low:
        if take[room] < 0 or best[room] == best[room - 1]:
            room -= 1
            continue
        config[take[room]] += 1
        room -= int(sizes[take[room]])
    return float(best[capacity]), config


def best_configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, float]]:
    """The fewest sequences, fractions allowed, that hold ``demand[i]`` pieces of ``sizes[i]``.

    Simplex with generated columns: the prices of the present mix ask the knapsack for a
    configuration that is worth more than the sequence it takes.
    """
    basis = np.diag(capacity // sizes).astype(float)
    for _ in range(50 * len(sizes)):
        amounts = np.linalg.solve(basis, demand)
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        worth, config = _best_configuration(prices, sizes, capacity)
        if worth <= 1 + 1e-6:
            break
        change = np.linalg.solve(basis, config)
        ratio = np.where(change > 1e-9, np.maximum(amounts, 0) / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, int(ratio.argmin())] = config
    return [(basis[:, j], max(0.0, float(a))) for j, a in enumerate(np.linalg.solve(basis, demand))]


def packing_plan(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, list[int]]]:
    """Runs (number of sequences, lengths in each) that hold exactly the pieces counted.

    ``histogram`` counts pieces by length, 1 to ``capacity``.
    """
    left = {n: c for n, c in histogram.items() if c > 0}
    runs: list[tuple[int, list[int]]] = []
    if capacity in left:
        runs.append((left.pop(capacity), [capacity]))
    long = sorted((n for n in left if n > capacity * LONG_SHARE), reverse=True)
    if long:
        runs += _configured(left, long, capacity)
    return _best_fit(left, runs, capacity)


def _grouped(left: dict[int, int], long: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The longest length of each group of equal cardinality, and how many pieces it has."""
    counts = np.array([left[n] for n in long])
    ends = np.cumsum(counts)
    first = np.searchsorted(ends, np.arange(GROUPS) * ends[-1] / GROUPS, side="right")
    first = np.unique(first)
    return np.array(long)[first], np.add.reduceat(counts, first).astype(float)


def _configured(left: dict[int, int], long: list[int], capacity: int) -> list[tuple[int, list[int]]]:
    """Steps 1 to 3 for the lengths ``long``, which fall; takes what it places out of ``left``."""
    sizes, demand = _grouped(left, long)
    stock = sorted(long)
    runs = []
    mix = sorted(best_configurations(sizes, demand, capacity), key=lambda c: -float(sizes[c[0] > 0.5].max()))
    for config, amount in mix:
        bins = int(amount + 1e-9)
        slots = [int(s) for s, k in zip(sizes, config) for _ in range(round(k))]
        while bins > 0 and stock:
            lengths: list[int] = []
            for i, size in enumerate(slots):
                # The last place may be longer than planned where the others left room.
                room = capacity - sum(lengths)
                at = bisect_right(stock, room if i == len(slots) - 1 else min(size, room)) - 1
                while at >= 0 and left[stock[at]] <= lengths.count(stock[at]):
                    at -= 1
                if at >= 0:
                    lengths.append(stock[at])
            if not lengths:
                break
            run = min([bins, *(left[n] // lengths.count(n) for n in set(lengths))])
            runs.append((run, lengths))
            for n in lengths:
                left[n] -= run
            for n in set(lengths):
                if not left[n]:
                    del left[n]
                    stock.remove(n)
            bins -= run
    return runs


def _best_fit(left: dict[int, int], runs: list[tuple[int, list[int]]], capacity: int) -> list[tuple[int, list[int]]]:
    """Put each remaining length, longest first, into the fullest sequences with room for it."""
    rooms: list[int] = []
    by_room: dict[int, list[tuple[int, list[int]]]] = {}

    def add(run: int, lengths: list[int]) -> None:
        room = capacity - sum(lengths)
        if room not in by_room:
            insort(rooms, room)
            by_room[room] = []
        by_room[room].append((run, lengths))

    for run, lengths in runs:
        add(run, lengths)
    for n in sorted(left, reverse=True):
        count = left[n]
        while count:
            at = bisect_left(rooms, n)
            if at == len(rooms):
                each = min(capacity // n, count)
                add(count // each, [n] * each)
                count -= count // each * each
                continue
            room = rooms[at]
            run, lengths = by_room[room].pop()
            if not by_room[room]:
                del by_room[room], rooms[at]
            each = min(room // n, count)
            taken = min(run, count // each)
            if run > taken:
                add(run - taken, lengths)
            add(taken, lengths + [n] * each)
            count -= taken * each
    return [r for room in rooms for r in by_room[room]]


def _places(plan: list[tuple[int, list[int]]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, end rank, first sequence, offset) for each place in each run."""
    ranks: dict[int, int] = {}
    places, sequence = [], 0
    for run, lengths in plan:
        offset = 0
        for n in lengths:
            first = ranks.get(n, 0)
            places.append((n, first, first + run, sequence, offset))
            ranks[n] = first + run
            offset += n
        sequence += run
    return places


def _ranked(pieces: DataFrame) -> DataFrame:
    """Adds ``rank``: 0, 1, ... among the pieces of equal length.

    Each length is split into parts by a hash; their counts give every part its first
    rank, so a length that a third of all pieces share is never sorted in one task.
    """
    parts = 64 + pieces.count() // 1_000_000
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(parts)))
    counts = pieces.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    order = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    return (pieces.withColumn("nth", F.row_number().over(order)).join(firsts, ["length", "part"])
            .withColumn("rank", F.col("first") + F.col("nth") - 1).drop("part", "nth", "first"))


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY,
                   keep_ids: bool = False) -> DataFrame:
    """Every piece of every document with its sequence and its offset there.

    Sequences hold at most ``capacity`` tokens and have no gaps. Columns are those of
    ``token_pieces`` with ``sequence_id`` and ``offset``. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    pieces = settle(token_pieces(docs, tokenizer_file, capacity, keep_ids), "token-pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = spark.createDataFrame(_places(packing_plan(histogram, capacity)),
                                   "length long, low long, high long, first_sequence long, offset long")
    ranked = _ranked(pieces)
    # The plan's size depends on the capacity alone.
    placed = ranked.join(F.broadcast(places), (ranked["length"] == places["length"])
                         & (ranked["rank"] >= places["low"]) & (ranked["rank"] < places["high"]))
    return placed.select(*[ranked[c] for c in pieces.columns],
                         (F.col("first_sequence") + F.col("rank") - F.col("low")).alias("sequence_id"), "offset")


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(read_corpus(spark, data_dir), tokenizer_file())
