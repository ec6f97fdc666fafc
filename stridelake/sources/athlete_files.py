"""Text records in one folder per athlete, on a file system that every machine mounts.

With many athletes nearly every file is tiny. Hadoop's local file system starts a process for
each file it creates, and Spark's CSV reader sets up a parser for each one it opens, which
takes far longer than moving the records. Here the tasks open the files themselves, in plain
Python; Spark divides, sorts and parses the records.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

_FOLDER = "athlete_id="
# Spark's name for the folder of rows without a value.
_NO_ATHLETE = "__HIVE_DEFAULT_PARTITION__"
# Bytes of records handed to Spark at once.
_BATCH_BYTES = 8 << 20


def _write_folders(root: str, most: int) -> Callable:
    """Write batches sorted by athlete, at most ``most`` records to a file.

    A file gets its name once it is complete, and a repeated task gives the same names.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        rows = (row for b in batches for row in zip(b.column(0).to_pylist(), b.column(1).cast(pa.binary()).to_pylist()))
        for athlete, records in groupby(rows, lambda row: row[0]):
            folder = f"{root}/{_FOLDER}{_NO_ATHLETE if athlete is None else athlete}"
            os.makedirs(folder, exist_ok=True)
            for number, part in groupby(enumerate(records), lambda at: at[0] // most):
                unfinished = f"{folder}/.{uuid.uuid4().hex}"
                with open(unfinished, "wb") as file:
                    file.writelines(record + b"\n" for _, (_, record) in part)
                os.replace(unfinished, f"{folder}/part-{task:05d}-{number:04d}.csv")
        yield from ()
    return run


def write_folders(records: DataFrame, root: str, most: int) -> None:
    """Write (athlete_id, record), sorted by athlete in each partition, below the folder ``root``."""
    records.mapInArrow(_write_folders(root, most), "done int").write.format("noop").mode("overwrite").save()


def _list_files(root: str, tasks: int) -> Callable:
    """The files of those athletes that fall to a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task in (n for b in batches for n in b.column(0).to_pylist()):
            folders = [name for name in os.listdir(root)
                       if name.startswith(_FOLDER) and zlib.crc32(name.encode()) % tasks == task]
            files = [f"{folder}/{name}" for folder in folders for name in os.listdir(f"{root}/{folder}")
                     if not name.startswith((".", "_"))]
            yield pa.RecordBatch.from_arrays([pa.array(files, pa.string())], names=["file"])
    return run


def _records(file: Iterator[bytes]) -> Iterator[bytes]:
    """The records of a file; a line break inside quotes belongs to its record."""
    record = b""
    for line in file:
        record += line
        if record.count(b'"') % 2 == 0:
            yield record.removesuffix(b"\n")
            record = b""
    if record:
        yield record


def _read_files(root: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        athletes: list[int | None] = []
        records: list[bytes] = []
        size = 0

        def emit() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(athletes, pa.int64()), pa.array(records, pa.binary()).cast(pa.string())],
                names=["athlete_id", "record"])

        for name in (n for b in batches for n in b.column(0).to_pylist()):
            value = name.split("/", 1)[0].removeprefix(_FOLDER)
            athlete = None if value == _NO_ATHLETE else int(value)
            with open(f"{root}/{name}", "rb") as file:
                for record in _records(file):
                    athletes.append(athlete)
                    records.append(record)
                    size += len(record)
                    if size > _BATCH_BYTES:
                        yield emit()
                        athletes, records, size = [], [], 0
        yield emit()
    return run


def read_folders(spark: SparkSession, root: str) -> DataFrame:
    """(athlete_id, record) of all files below the folder ``root``."""
    tasks = 4 * spark.sparkContext.defaultParallelism
    files = spark.range(0, tasks, 1, tasks).mapInArrow(_list_files(root, tasks), "file string")
    # An athlete with many activities has many files, so files are dealt out anew.
    return files.repartition(tasks).mapInArrow(_read_files(root), "athlete_id long, record string")
