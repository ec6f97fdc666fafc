"""Versioned table folders on any Hadoop-compatible file system.

Plain Parquet has no MERGE or DELETE, and overwriting a table that a query is
reading destroys its input. So every write here goes to a folder that did not
exist before, and a version counts as committed once Spark has written its
``_SUCCESS`` marker. Readers take the newest committed version, so they see either
the old table or the new one, never a mix. No version is deleted by a write: a half-written
one is skipped by readers and a later write takes the next number.

Versions are named ``v=<zero-padded number>`` or, when a writer must be idempotent
across retries (a rerun of the same weekly run, a replayed stream batch),
``v=<number>-<tag>``; a committed version carrying the same tag is reused instead of
written again.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_VERSION = re.compile(r"^v=(\d{8})(?:-(.+))?$")


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _jvm_path(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _jvm_path(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, jpath = _jvm_path(spark, path)
    if not fs.exists(jpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(jpath)]


def mounted_folder(spark: SparkSession, path: str) -> str | None:
    """``path`` as plain Python opens it; None where only Hadoop's file systems reach it."""
    fs, jpath = _jvm_path(spark, path)
    return jpath.toUri().getPath() if fs.getUri().getScheme() == "file" else None


def mark_written(spark: SparkSession, path: str) -> None:
    """Commit a folder that Spark's own writers did not write."""
    fs, marker = _jvm_path(spark, f"{path}/_SUCCESS")
    fs.create(marker).close()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder. Only for folders that the caller wrote itself in this run."""
    fs, jpath = _jvm_path(spark, path)
    fs.delete(jpath, True)


def shared_work_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Jobs write their intermediate tables below it, so every executor can read them
    and they survive the loss of any one machine. The setting is read from the
    session; it is an error to run a writing job without it.
    """
    ckpt = spark.sparkContext.getCheckpointDir()
    if not ckpt:
        conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if conf:
            spark.sparkContext.setCheckpointDir(conf)
            ckpt = spark.sparkContext.getCheckpointDir()
    if not ckpt:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: writing jobs need a folder shared by the cluster")
    return ckpt


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint root for one run of a job."""
    return f"{shared_work_root(spark)}/stridelake/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """List many folders or files in a few tasks per core.

    By default each path gets a task of its own, up to 10,000, and starting a task takes far
    longer than listing one small folder.
    """
    before = spark.conf.get(_LISTING_TASKS)
    spark.conf.set(_LISTING_TASKS, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(_LISTING_TASKS, before)


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh work folder and return the stored table.

    Cuts the lineage: later passes read the files and never repeat the work. So the shuffle
    files of the write are removed as soon as it is done.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    before = spark.conf.get(_REMOVE_SHUFFLES, "false")
    spark.conf.set(_REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_REMOVE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


class VersionedTable:
    """A table whose every state is a separate, immutable, committed folder.

    ``base`` optionally names an existing table (any path Spark can read) that
    serves as version zero, so a job can start from a large existing table
    without copying it.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet",
                 base: str | None = None, schema=None, options: dict | None = None,
                 partition_by: list[str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.base = base
        self.schema = schema
        self.options = dict(options or {})
        self.partition_by = list(partition_by or [])

    # -- listing -----------------------------------------------------------------
    def committed(self) -> list[tuple[int, str | None, str]]:
        """(number, tag, folder) of every committed version, oldest first."""
        out = []
        for name in list_dir(self.spark, self.root):
            m = _VERSION.match(name)
            if m and path_exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                out.append((int(m.group(1)), m.group(2), f"{self.root}/{name}"))
        return sorted(out)

    def _next_number(self) -> int:
        numbers = [int(m.group(1)) for m in map(_VERSION.match, list_dir(self.spark, self.root)) if m]
        return max(numbers, default=0) + 1

    def latest_path(self) -> str | None:
        committed = self.committed()
        if committed:
            return committed[-1][2]
        return self.base

    def tagged_path(self, tag: str) -> str | None:
        """Path of the newest committed version carrying ``tag``, if any."""
        hits = [p for _, t, p in self.committed() if t == tag]
        return hits[-1] if hits else None

    def has_data(self) -> bool:
        return self.latest_path() is not None

    # -- reading and writing -------------------------------------------------------
    def read_path(self, path: str) -> DataFrame:
        reader = self.spark.read.format(self.fmt).options(**self.options)
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.load(path)

    def read(self) -> DataFrame:
        path = self.latest_path()
        if path is None:
            if self.schema is None:
                raise FileNotFoundError(f"table {self.root} has no committed version")
            return self.spark.createDataFrame([], self.schema)
        return self.read_path(path)

    def write(self, df: DataFrame, tag: str | None = None, write_options: dict | None = None) -> str:
        """Commit ``df`` as a new version and return its folder.

        With ``tag``, a committed version with the same tag is returned unchanged
        instead, which makes retried writes idempotent.
        """
        if tag is not None:
            existing = self.tagged_path(tag)
            if existing is not None:
                return existing
        name = f"v={self._next_number():08d}" + (f"-{tag}" if tag else "")
        path = f"{self.root}/{name}"
        writer = df.write.format(self.fmt).options(**self.options).options(**(write_options or {}))
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.mode("errorifexists").save(path)
        return path


def safe_tag(value) -> str:
    """A folder-safe tag from a run time or batch id."""
    return re.sub(r"[^0-9A-Za-z]+", "", str(value))


class AppendOnlyTable:
    """A table that only grows: an optional existing base plus one folder per append.

    Each append is committed under ``<root>/part-<tag>/``; appending the same tag
    again is a no-op, so retried runs never add a row twice and earlier entries are
    never rewritten. A part that a crash left half-written is passed over, and the next
    attempt gets a folder of its own.
    """

    def __init__(self, spark: SparkSession, root: str, schema, base: str | None = None,
                 fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.base = base
        self.fmt = fmt

    def _attempts(self, tag: str) -> list[str]:
        """Folders begun for ``tag``; a crash may have left some of them half-written."""
        return [f"{self.root}/{n}" for n in sorted(list_dir(self.spark, self.root))
                if n == f"part-{tag}" or n.startswith(f"part-{tag}.try")]

    def _committed(self, tag: str) -> list[str]:
        return [p for p in self._attempts(tag) if p in self.parts()][:1]

    def has(self, tag: str) -> bool:
        return bool(self._committed(tag))

    def parts(self) -> list[str]:
        names = list_dir(self.spark, self.root)
        return [f"{self.root}/{n}" for n in sorted(names)
                if n.startswith("part-") and f"withdrawn-{n}" not in names
                and path_exists(self.spark, f"{self.root}/{n}/_SUCCESS")]

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.format(self.fmt).schema(self.schema).load(paths)

    def read(self) -> DataFrame:
        paths = ([self.base] if self.base else []) + self.parts()
        return self._read(paths)

    def read_tag(self, tag: str) -> DataFrame:
        return self._read(self._committed(tag))

    def read_parts(self) -> DataFrame:
        """What was appended, without the base."""
        return self._read(self.parts())

    def append(self, df: DataFrame, tag: str) -> bool:
        """Commit ``df`` as the part for ``tag`` unless that part exists; True if written."""
        if self.has(tag):
            return False
        begun = len(self._attempts(tag))
        path = f"{self.root}/part-{tag}" + (f".try{begun:04d}" if begun else "")
        (df.select(*[f.name for f in self.schema.fields]).write.format(self.fmt)
         .mode("errorifexists").save(path))
        return True

    def withdraw(self, tag: str) -> None:
        """Hide the part of ``tag`` from readers; its files stay."""
        for path in self._committed(tag):
            part = path.rsplit("/", 1)[1]
            fs, marker = _jvm_path(self.spark, f"{self.root}/withdrawn-{part}")
            fs.mkdirs(marker)
