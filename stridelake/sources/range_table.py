"""A keyed table whose versions share folders, so a write costs what it changes.

Rows lie in folders by range of key. A version is only a list of folders, kept as a small
table of its own; committing one is what makes a write visible. Appending adds folders to
the list, a merge replaces the folders whose keys it touches, and going back to an earlier
version lists its folders again. Folders are never changed or deleted, so a reader of any
version stays undisturbed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stridelake.operators.merge import upsert
from stridelake.sources.storage import VersionedTable, list_dir

FOLDERS_SCHEMA = T.StructType([
    T.StructField("key_range", T.LongType()),
    T.StructField("folder", T.StringType()),
    T.StructField("keys_per_range", T.LongType()),
])

#: Rows that a range is meant to hold when the table is first laid out.
ROWS_PER_RANGE = 2_000_000
#: Range of keys that are NULL or no whole number.
OTHER_KEYS = -1


class RangeTable:
    """A table in folders by range of ``key`` (text holding a whole number).

    ``base`` optionally names an existing table that serves as the first version; it is
    read, never written, and laid out in ranges by the first merge. One writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, base: str | None = None,
                 key: str = "id", rows_per_range: int = ROWS_PER_RANGE):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.base = base
        self.key = key
        self.rows_per_range = rows_per_range
        self.versions = VersionedTable(spark, f"{self.root}/versions", schema=FOLDERS_SCHEMA)

    # -- versions ------------------------------------------------------------------
    def folders(self, tag: str | None = None) -> list[tuple[int | None, str, int | None]]:
        """(range, folder, keys per range) of the newest version, or of the one tagged ``tag``.

        Folders without a range may hold any key.
        """
        path = self.versions.tagged_path(tag) if tag else self.versions.latest_path()
        if path is None:
            return [(None, self.base, None)] if self.base else []
        return [tuple(r) for r in self.versions.read_path(path).collect()]

    def has(self, tag: str) -> bool:
        return self.versions.tagged_path(tag) is not None

    def _load(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        # Folders written here are named below the table's own, the base by its full path.
        paths = [f if f == self.base else f"{self.root}/{f}" for f in folders]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self, tag: str | None = None) -> DataFrame:
        """The newest version, or the one tagged ``tag``."""
        return self._load([folder for _, folder, _ in self.folders(tag)])

    def _commit(self, folders: list[tuple], tag: str | None) -> None:
        self.versions.write(self.spark.createDataFrame(folders, FOLDERS_SCHEMA).coalesce(1), tag=tag)

    # -- writing -------------------------------------------------------------------
    def _range(self, span: int) -> Column:
        number = F.col(self.key).try_cast("long")
        return F.coalesce(F.call_function("div", number, F.lit(span).cast("long")), F.lit(OTHER_KEYS).cast("long"))

    def _span(self, rows: DataFrame) -> int:
        """Keys per range such that most ranges hold about ``rows_per_range`` rows."""
        number = F.col(self.key).try_cast("long")
        n, ends = rows.agg(F.count("*"), F.percentile_approx(number, [0.01, 0.99])).first()
        return max(1, (ends[1] - ends[0]) * self.rows_per_range // n) if n and ends else self.rows_per_range

    def _write(self, rows: DataFrame, span: int | None) -> list[tuple]:
        """Write rows to new folders, one per range, and return their entries."""
        folder = f"data/{uuid.uuid4().hex[:12]}"
        rows = rows.select(*self.schema.names)
        if span is None:
            rows.write.parquet(f"{self.root}/{folder}")
            return [(None, folder, None)]
        # Rebalancing gathers each range in few files and splits those that are too large.
        (rows.withColumn("key_range", self._range(span)).hint("rebalance", "key_range")
         .write.partitionBy("key_range").parquet(f"{self.root}/{folder}"))
        return [(int(name.split("=")[1]), f"{folder}/{name}", span)
                for name in list_dir(self.spark, f"{self.root}/{folder}") if name.startswith("key_range=")]

    def _known_span(self, folders: list[tuple]) -> int | None:
        return next((span for _, _, span in folders if span), None)

    def write(self, rows: DataFrame, tag: str | None = None) -> None:
        """Replace the whole table by ``rows``; a committed version with ``tag`` is left as it is."""
        if tag is None or not self.has(tag):
            self._commit(self._write(rows, self._known_span(self.folders()) or self._span(rows)), tag)

    def append(self, rows: DataFrame, tag: str | None = None) -> None:
        """Add ``rows``; only they are written. Does nothing where ``tag`` is committed."""
        if tag is None or not self.has(tag):
            folders = self.folders()
            self._commit(folders + self._write(rows, self._known_span(folders)), tag)

    def matching(self, staged: DataFrame) -> DataFrame:
        """Rows of the newest version whose key is staged, read from likely ranges only."""
        folders = self.folders()
        span = self._known_span(folders)
        likely = self._ranges(staged, span) if span else set()
        old = self._load([f for r, f, _ in folders if r is None or r in likely])
        keys = staged.select(self.key).where(F.col(self.key).isNotNull()).distinct()
        return old.join(keys, self.key, "left_semi").select(*self.schema.names)

    def merge(self, staged: DataFrame, tag: str | None = None) -> None:
        """Upsert ``staged``; does nothing where ``tag`` is committed.

        Only ranges that hold a staged key are read and written again; staged rows of other
        ranges go to folders of their own. ``staged`` is read several times, so pass a
        stored table.
        """
        if tag is not None and self.has(tag):
            return
        folders = self.folders()
        span = self._known_span(folders) or self._span(self.read())
        touched = self._touched(folders, staged, span)
        old = self._load([f for r, f, _ in folders if r is None or r in touched])
        kept = [entry for entry in folders if entry[0] is not None and entry[0] not in touched]
        self._commit(kept + self._write(upsert(old, staged), span), tag)

    def _ranges(self, rows: DataFrame, span: int) -> set[int]:
        return {r[0] for r in rows.select(self._range(span)).distinct().collect()}

    def _touched(self, folders: list[tuple], staged: DataFrame, span: int) -> set[int]:
        """Ranges that hold a staged key. Only the key column of likely ranges is read."""
        keys = staged.select(self.key).where(F.col(self.key).isNotNull()).distinct()
        likely = self._ranges(keys, span)
        old = self._load([f for r, f, _ in folders if r in likely]).select(self.key)
        return self._ranges(old.join(keys, self.key, "left_semi"), span)

    def restore(self, before: str, tag: str) -> None:
        """Commit, as ``tag``, the version that preceded the one tagged ``before``."""
        if self.has(tag):
            return
        committed = self.versions.committed()
        at = next(i for i, (_, t, _) in enumerate(committed) if t == before)
        if at:
            folders = [tuple(r) for r in self.versions.read_path(committed[at - 1][2]).collect()]
        else:
            folders = [(None, self.base, None)] if self.base else []
        self._commit(folders, tag)
