"""Headerless pipe-delimited exports: parse records into typed staging rows, write
batches as delimited files, and file batches under their run date.

Conventions shared by reader and writer: separator ``|``, a field is quoted with
``"`` only when it holds ``|``, ``"`` or a line break, inner quotes are doubled,
NULL is an empty field, times are ``yyyy-MM-dd HH:mm:ss``. Records bind to the 24
warehouse columns by position.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stridelake.functions.columns import (
    computed_once,
    parse_plain_timestamp,
    text_to_decimal,
    text_to_double,
    text_to_int,
)
from stridelake.schemas import FACT_COLUMNS, WAREHOUSE_COLUMNS, WAREHOUSE_FIELDS
from stridelake.sources.athlete_files import read_folders, write_folders
from stridelake.sources.storage import (
    VersionedTable,
    few_listing_tasks,
    list_dir,
    mark_written,
    mounted_folder,
    path_exists,
    settle,
)

# Options of Spark's CSV reader and writer for the export format.
CSV_OPTIONS = {
    "sep": "|",
    "quote": '"',
    "escape": '"',
    "header": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}
# The writer must not trim names and writes empty strings as empty fields.
CSV_WRITE_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
    "lineSep": "\n",
}
# Quoted records may span lines, so files are read whole. Naming the line separator keeps
# the reader from turning carriage returns inside a field into line feeds.
CSV_READ_OPTIONS = {"multiLine": "true", "mode": "PERMISSIVE", "lineSep": "\n"}
# Rows per export file. A file is read by one task, so this bounds a task's work.
MAX_RECORDS_PER_FILE = 1_000_000
# Values of DOUBLE fields that are written as words.
NON_FINITE = ["NaN", "Infinity", "-Infinity"]

# A quoted field: it opens at the start of the record or right after a separator,
# and doubled quotes inside it are part of the value.
_QUOTED_FIELD = r'(?:^|(?<=\|))"[^"]*+(?:""[^"]*+)*+"'
# A quote that begins a field and has no partner, once all quoted fields are removed.
_OPEN_QUOTE = r'(?:^|\|)"'
_TRAILING_CR = "\r\\z"

_TEXT_DDL = ", ".join(f"`{c}` string" for c in WAREHOUSE_COLUMNS)

REJECT_COLUMNS = ["source", "page_id", "landed_at", "export_date", "athlete_id", "line_no",
                  "element_index", "raw", "reason"]


def field_count(record: Column) -> Column:
    """Number of ``|``-separated fields, not counting separators inside quotes.

    NULL when a quote is left open, as nothing tells where its field ends.
    """
    unquoted = F.regexp_replace(record, _QUOTED_FIELD, "")
    return F.when(~unquoted.rlike(_OPEN_QUOTE), F.size(F.split(unquoted, r"\|", -1)))


def text_to_any_double(text: Column) -> Column:
    """Decimal text or one of the words for NaN and the infinities to DOUBLE."""
    return F.when(text.isin(NON_FINITE), text.try_cast("double")).otherwise(text_to_double(text))


def coerce_texts(df: DataFrame, texts: dict[str, Column], keep: list,
                 to_double: Callable[[Column], Column] = text_to_double) -> DataFrame:
    """Typed warehouse columns and ``_problems`` ('' when fine) from field texts.

    Empty text is NULL. Numbers must be decimal text; INT and DECIMAL(18,0) fields
    round half away from zero. ``start_date`` must read ``yyyy-MM-dd HH:mm:ss``. A
    non-empty field that does not convert is a problem. Fields of one type are
    converted together by a higher-order function over an array, which keeps the
    generated code small; the result keeps ``keep`` columns in front.
    """
    names = {kind: [n for n, t in WAREHOUSE_FIELDS if isinstance(t, kind)]
             for kind in (T.DoubleType, T.IntegerType, T.DecimalType)}
    stage = df.select(*keep, *[F.nullif(texts[c], F.lit("")).alias(f"_s_{c}")
                               for c in WAREHOUSE_COLUMNS])

    def arr(kind) -> Column:
        return F.array(*[F.col(f"_s_{c}") for c in names[kind]])

    converters = {
        T.DoubleType: lambda x: to_double(x),
        T.IntegerType: lambda x: text_to_int(x),
        T.DecimalType: lambda x: text_to_decimal(x, 18),
    }
    converted = stage.select(
        *keep, *[F.col(f"_s_{c}") for c in WAREHOUSE_COLUMNS],
        *[F.transform(arr(kind), fn).alias(f"_a_{kind.__name__}") for kind, fn in converters.items()],
        parse_plain_timestamp(F.col("_s_start_date")).alias("_ts"))

    problems: list[Column] = []
    for kind in converters:
        pairs = F.arrays_zip(arr(kind).alias("t"), F.col(f"_a_{kind.__name__}").alias("v"))
        labels = F.array(*[F.lit(f"{c}: cannot read value") for c in names[kind]])
        bad = F.transform(pairs, lambda p, i: F.when(p["t"].isNotNull() & p["v"].isNull(), labels[i]))
        values_missing = F.size(F.array_compact(F.col(f"_a_{kind.__name__}"))) < F.size(F.array_compact(arr(kind)))
        problems.append(F.when(values_missing, F.array_join(bad, "; ")))
    problems.append(F.when(F.col("_s_start_date").isNotNull() & F.col("_ts").isNull(),
                           F.lit("start_date: cannot read value")))

    values: dict[str, Column] = {}
    for name, dtype in WAREHOUSE_FIELDS:
        if isinstance(dtype, T.StringType):
            values[name] = F.col(f"_s_{name}")
        elif isinstance(dtype, T.TimestampNTZType):
            values[name] = F.col("_ts")
        else:
            kind = next(k for k in converters if isinstance(dtype, k))
            values[name] = F.col(f"_a_{kind.__name__}")[names[kind].index(name)]
    return computed_once(
        converted, *keep, *[values[n].cast(t).alias(n) for n, t in WAREHOUSE_FIELDS],
        F.concat_ws("; ", *[F.nullif(p, F.lit("")) for p in problems]).alias("_problems"))


def parse_export_records(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed staging rows and rejects from export rows ``(export_date, athlete_id,
    line_no, record)``.

    One trailing carriage return is ignored and nothing is trimmed. A record must
    hold exactly 24 fields. Returns ``(staged, rejects)``; ``staged`` has the fact
    columns (``athlete_id`` from the row) plus ``export_date`` and ``line_no``.
    """
    record = F.regexp_replace(F.col("record"), _TRAILING_CR, "")
    parsed = rows.select(
        "export_date", "athlete_id", "line_no", "record",
        field_count(record).alias("_fields"),
        F.from_csv(record, _TEXT_DDL, {"sep": "|", "quote": '"', "escape": '"',
                                      "mode": "PERMISSIVE"}).alias("_t"),
    )
    keep = ["export_date", "athlete_id", "line_no", "record", "_fields"]
    typed = coerce_texts(parsed, {c: F.col(f"_t.`{c}`") for c in WAREHOUSE_COLUMNS}, keep)
    reason = (F.when(F.col("_fields").isNull(), F.lit("a quote is left open"))
              .when(F.col("_fields") != 24,
                     F.format_string("expected 24 fields, found %d", F.col("_fields")))
              .otherwise(F.col("_problems")))
    typed = typed.withColumn("_reason", reason)
    staged = typed.where(F.col("_reason") == "").select(*FACT_COLUMNS, "export_date", "line_no")
    rejects = (typed.where(F.col("_reason") != "")
               .select(F.lit("export").alias("source"),
                       F.lit(None).cast("bigint").alias("page_id"),
                       F.lit(None).cast("timestamp_ntz").alias("landed_at"),
                       "export_date", "athlete_id", "line_no",
                       F.lit(None).cast("int").alias("element_index"),
                       F.col("record").alias("raw"), F.col("_reason").alias("reason")))
    return staged, rejects


def latest_export_date(export_rows: DataFrame) -> Column:
    """The newest ``export_date``, as a scalar subquery (evaluated lazily, once)."""
    return export_rows.agg(F.max("export_date")).scalar()


def export_rows_for_date(export_rows: DataFrame, export_date=None) -> DataFrame:
    """Rows of one export date (default: the newest), copies of a record counted once."""
    if export_date is None:
        wanted = latest_export_date(export_rows)
    elif isinstance(export_date, Column):
        wanted = export_date
    else:
        wanted = F.lit(str(export_date)).cast("date")
    return (export_rows.where(F.col("export_date") == wanted)
            .dropDuplicates(["export_date", "athlete_id", "line_no"]))


def load_staging(export_rows: DataFrame, export_date=None) -> tuple[DataFrame, DataFrame]:
    """The stage step: ``(staged fact rows, rejects)`` for one export date."""
    staged, rejects = parse_export_records(export_rows_for_date(export_rows, export_date))
    return staged.select(*FACT_COLUMNS), rejects


# -- files -------------------------------------------------------------------------

def _export_frame(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c) for c in WAREHOUSE_COLUMNS], "athlete_id")


def write_pipe_files(df: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write fact rows as headerless pipe-delimited files, one folder per athlete.

    Rows are range-partitioned by ``(athlete_id, id)`` first: tasks get equal shares
    of rows, an athlete with many activities is split over several tasks, and small
    athletes share a task, so every folder holds few files and no task is skewed.
    Unless given, the number of tasks follows the number of rows, and no file holds more
    than ``MAX_RECORDS_PER_FILE``. ``path`` must not exist yet; the write commits with a
    ``_SUCCESS`` marker.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"{path} exists already")
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                          df.count() // MAX_RECORDS_PER_FILE + 1)
    shared = _export_frame(df).repartitionByRange(n, "athlete_id", "id")
    folder = mounted_folder(spark, path)
    if folder is None:
        (shared.write.options(**CSV_OPTIONS).options(**CSV_WRITE_OPTIONS)
         .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
         .partitionBy("athlete_id").mode("errorifexists").csv(path))
        return
    record = F.to_csv(F.struct(*WAREHOUSE_COLUMNS), {**CSV_OPTIONS, **CSV_WRITE_OPTIONS})
    write_folders(shared.sortWithinPartitions("athlete_id").select("athlete_id", record.alias("record")),
                  folder, MAX_RECORDS_PER_FILE)
    mark_written(spark, path)


def read_pipe_files(spark: SparkSession, path: str, save: bool = False) -> tuple[DataFrame, DataFrame]:
    """Read files written by :func:`write_pipe_files` back into typed fact rows.

    Fields bind by position and convert by the staging rules, NaN and infinite distances
    and speeds included; ``athlete_id`` comes from the folder. Returns ``(rows, rejects)``.
    With ``save``, the typed records are written once to the shared work folder and both
    results read them there; jobs that use both open each file only once.
    """
    folder = mounted_folder(spark, path)
    if folder is None:
        with few_listing_tasks(spark):
            raw = (spark.read.options(**CSV_OPTIONS).options(**CSV_READ_OPTIONS)
                   .schema(f"{_TEXT_DDL}, athlete_id long").csv(path))
    else:
        fields = F.from_csv("record", _TEXT_DDL, {**CSV_OPTIONS, **CSV_READ_OPTIONS})
        raw = computed_once(read_folders(spark, folder), "athlete_id", fields.alias("_t")).select("_t.*", "athlete_id")
    raw = raw.withColumn("_raw", F.concat_ws("|", *[F.coalesce(F.col(c), F.lit(""))
                                                     for c in WAREHOUSE_COLUMNS]))
    typed = coerce_texts(raw, {c: F.col(c) for c in WAREHOUSE_COLUMNS}, ["athlete_id", "_raw"],
                         to_double=text_to_any_double)
    typed = typed.withColumn("_reason", F.col("_problems"))
    if save:
        typed = settle(typed.withColumn("_raw", F.when(F.col("_reason") != "", F.col("_raw"))), "typed-exports")
    rows = typed.where(F.col("_reason") == "").select(*FACT_COLUMNS)
    rejects = (typed.where(F.col("_reason") != "")
               .select(F.lit("export").alias("source"),
                       F.lit(None).cast("bigint").alias("page_id"),
                       F.lit(None).cast("timestamp_ntz").alias("landed_at"),
                       F.lit(None).cast("date").alias("export_date"), "athlete_id",
                       F.lit(None).cast("int").alias("line_no"),
                       F.lit(None).cast("int").alias("element_index"),
                       F.col("_raw").alias("raw"), F.col("_reason").alias("reason")))
    return rows, rejects


class DatedExportStore:
    """Exports filed by run date: ``<root>/export_date=<date>/v=<n>/athlete_id=<id>/``.

    Writing a date again replaces what that date held for every reader (the newer
    committed version wins) and leaves other dates untouched. With a ``tag`` (such
    as the run time), a retried write of the same run is not written twice.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _table(self, export_date) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/export_date={_as_date(export_date)}",
                              fmt="csv")

    def write(self, df: DataFrame, export_date, tag: str | None = None) -> str:
        table = self._table(export_date)
        if tag is not None:
            existing = table.tagged_path(tag)
            if existing is not None:
                return existing
        path = f"{table.root}/v={table._next_number():08d}" + (f"-{tag}" if tag else "")
        write_pipe_files(df, path)
        return path

    def path_for(self, export_date) -> str | None:
        return self._table(export_date).latest_path()

    def dates(self) -> list[str]:
        return sorted(n.split("=", 1)[1] for n in list_dir(self.spark, self.root)
                      if n.startswith("export_date="))

    def read(self, export_date, save: bool = False) -> tuple[DataFrame, DataFrame]:
        """``(rows, rejects)`` of the newest committed export for a date.

        ``save`` works as in :func:`read_pipe_files`.
        """
        path = self.path_for(export_date)
        if path is None:
            from stridelake.schemas import FACT_SCHEMA, REJECTS_SCHEMA
            return (self.spark.createDataFrame([], FACT_SCHEMA),
                    self.spark.createDataFrame([], REJECTS_SCHEMA))
        rows, rejects = read_pipe_files(self.spark, path, save)
        date = F.lit(_as_date(export_date)).cast("date")
        return rows, rejects.withColumn("export_date", date)


def _as_date(value) -> str:
    if isinstance(value, _dt.datetime):
        return value.date().isoformat()
    if isinstance(value, _dt.date):
        return value.isoformat()
    return str(value)[:10]
