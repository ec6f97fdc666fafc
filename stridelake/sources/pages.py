"""Flatten landed activity API pages into typed fact rows, with a reject side output.

A landed page is one row ``(page_id, athlete_id, landed_at, body)`` whose body
should be a JSON array of activity objects. The body is parsed once into Spark's
VARIANT type, exploded into elements, and every field is read by key. VARIANT keeps
the JSON kind of each value, so "text where a number belongs" is detected in the
JVM without a Python UDF, and a value's text is never re-encoded.

Rules:

* A body that is not a JSON array (error object, empty, not JSON, cut off) rejects
  the whole page; ``[]`` yields nothing.
* Absent keys and JSON nulls give NULL; unknown keys are ignored.
* ``id`` and ``workout_type`` become their decimal text; integer and DECIMAL(18,0)
  fields round half away from zero (``165.0`` becomes 165).
* A present value of the wrong kind rejects the element.
* ``start_date`` is read only in the form ``yyyy-MM-ddTHH:mm:ssZ`` (UTC wall time);
  any other text gives NULL.
* ``timezone`` loses its bracketed spans and outer white space.
* ``start_latlng`` of exactly two numbers gives ``lat`` and ``lng``; anything else
  gives two NULLs.
* An element with neither ``id`` nor ``start_date`` is rejected.

Copies of one page (equal ``page_id``) count once. They are removed after
flattening, on the compact typed rows. Raw bodies are spread over the cluster first, as
parsing them takes far longer than moving them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.functions.columns import (
    clean_timezone,
    computed_once,
    parse_iso_utc,
    plain_number_text,
    text_to_decimal,
    text_to_int,
)
from stridelake.schemas import FACT_COLUMNS, WAREHOUSE_FIELDS
from stridelake.sources.storage import settle

# Raw keys read from each activity object, grouped by how they are converted.
RAW_DOUBLE_FIELDS = ["distance", "moving_time", "elapsed_time", "average_speed", "max_speed",
                     "average_cadence", "average_temp", "average_heartrate"]
RAW_INT_FIELDS = ["achievement_count", "kudos_count", "comment_count", "athlete_count",
                  "max_heartrate", "suffer_score"]
RAW_DECIMAL_FIELDS = ["total_elevation_gain"]
RAW_TEXT_FIELDS = ["name", "type", "location_country", "timezone", "start_date"]
RAW_CODE_FIELDS = ["id", "workout_type"]
RAW_KEYS = (RAW_CODE_FIELDS + RAW_TEXT_FIELDS + RAW_DOUBLE_FIELDS + RAW_INT_FIELDS
            + RAW_DECIMAL_FIELDS + ["start_latlng"])

# Kinds of JSON numbers, beside decimals of any precision.
NUMBER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE"]

PAGE_KEY_COLUMNS = ["athlete_id", "page_id", "landed_at"]
FLAT_COLUMNS = FACT_COLUMNS + ["page_id", "landed_at"]

# Reasons for elements that no key identifies.
NO_KEY = "neither id nor start_date"
NOT_AN_OBJECT = "element is not a JSON object"


def _kind(v: Column) -> Column:
    """JSON kind of a VARIANT value: NULL when the key is absent, VOID for JSON null."""
    return F.schema_of_variant(v)


def explode_pages(pages: DataFrame) -> DataFrame:
    """One row per array element, and one per page that has to be rejected.

    Holds the page columns plus ``body``, ``element_index`` (0-based), ``element``
    (VARIANT) and ``page_problem``. A rejected page has a problem and no element.
    """
    parsed = pages.select(*PAGE_KEY_COLUMNS, "body",
                          F.try_parse_json(F.concat(F.lit('{"body":['), "body", F.lit('],"end":0}')))
                          .alias("_wrapped"))
    # The parser stops after the first value. Inside a wrapper, text after the array makes
    # the whole invalid or gives a second element, so it can't pass unseen.
    alone = F.variant_get("_wrapped", "$.body[1]", "variant").isNull()
    parsed = parsed.select(*PAGE_KEY_COLUMNS, "body", "_wrapped", alone.alias("_alone"),
                           F.when(alone, F.try_variant_get("_wrapped", "$.body[0]", "array<variant>"))
                           .alias("_elements"))
    # Naming the kind of a value spells out all that it holds, so only other values are asked for it.
    kind = _kind(F.when(F.col("_alone"), F.variant_get("_wrapped", "$.body[0]", "variant")))
    problem = (F.when(F.col("_elements").isNotNull(), F.lit(None))
               .when(F.col("body").isNull() | (F.trim(F.col("body")) == ""), F.lit("empty body"))
               .otherwise(F.coalesce(F.concat(F.lit("body is not a JSON array: "), kind),
                                     F.lit("body is not valid JSON"))))
    judged = parsed.select(*PAGE_KEY_COLUMNS, "body", problem.alias("page_problem"), "_elements")
    return (judged.select(*PAGE_KEY_COLUMNS, "body", "page_problem",
                          F.posexplode_outer("_elements").alias("element_index", "element"))
            .where(F.col("element_index").isNotNull() | F.col("page_problem").isNotNull()))


# Expected JSON kind of each raw key: a number or text (coordinates are checked
# separately and never reject an element).
NUMBER_FIELDS = RAW_CODE_FIELDS + RAW_DOUBLE_FIELDS + RAW_INT_FIELDS + RAW_DECIMAL_FIELDS
# Fields whose number must also fit the target type (integers, DECIMAL(18,0)).
CHECKED_CONVERSIONS = RAW_CODE_FIELDS + RAW_INT_FIELDS + RAW_DECIMAL_FIELDS

# An element's values as they are, and converted as far as VARIANT does it.
_VALUES = ", ".join(f"`{k}`: variant" for k in RAW_KEYS)
_CONVERTED = ", ".join([*[f"`{k}`: string" for k in CHECKED_CONVERSIONS + RAW_TEXT_FIELDS],
                        *[f"`{k}`: double" for k in RAW_DOUBLE_FIELDS], "`start_latlng`: array<variant>"])


def _is_number(kind: Column) -> Column:
    return kind.isin(NUMBER_KINDS) | kind.startswith("DECIMAL")


def flatten_elements(elements: DataFrame) -> DataFrame:
    """Typed columns for the output of :func:`explode_pages`, with ``reason`` and ``raw``.

    ``reason`` says why a row is rejected and is empty for accepted rows; ``raw`` is the
    page's body for rejected rows only.

    An element is gone through twice, however many keys there are: once for the values and
    once for their conversions.
    """
    keep = [*PAGE_KEY_COLUMNS, "element_index", "body", "page_problem"]
    read = elements.select(*keep, F.try_variant_get("element", "$", f"struct<{_VALUES}>").alias("_v"),
                           F.try_variant_get("element", "$", f"struct<{_CONVERTED}>").alias("_t"))
    kinds = read.select(*keep, F.col("_v").isNotNull().alias("_is_object"), "_t",
                        *[_kind(F.col(f"_v.{k}")).alias(f"_k_{k}") for k in NUMBER_FIELDS + RAW_TEXT_FIELDS])

    values: dict[str, Column] = {k: F.col(f"_t.{k}") for k in RAW_TEXT_FIELDS + RAW_DOUBLE_FIELDS}
    values |= {k: plain_number_text(F.col(f"_t.{k}")) for k in RAW_CODE_FIELDS}
    values |= {k: text_to_int(F.col(f"_t.{k}")) for k in RAW_INT_FIELDS}
    values |= {k: text_to_decimal(F.col(f"_t.{k}"), 18) for k in RAW_DECIMAL_FIELDS}
    values["start_date"] = parse_iso_utc(F.col("_t.start_date"))
    values["timezone"] = clean_timezone(F.col("_t.timezone"))
    first, second = F.get(F.col("_t.start_latlng"), 0), F.get(F.col("_t.start_latlng"), 1)
    pair = F.coalesce((F.size("_t.start_latlng") == 2) & _is_number(_kind(first)) & _is_number(_kind(second)), F.lit(False))
    values["lat"] = F.when(pair, F.try_variant_get(first, "$", "double"))
    values["lng"] = F.when(pair, F.try_variant_get(second, "$", "double"))
    typed = kinds.select(*keep, "_is_object", *[c for c in kinds.columns if c.startswith("_k_")],
                         *[values[name].cast(t).alias(name) for name, t in WAREHOUSE_FIELDS])

    def wrong(k: str) -> Column:
        kind = F.col(f"_k_{k}")
        fits = _is_number(kind) if k in NUMBER_FIELDS else kind == "STRING"
        return F.when(~fits & (kind != "VOID"), F.lit(f"{k}: wrong kind"))

    unfit = [F.when(_is_number(F.col(f"_k_{k}")) & F.col(k).isNull(), F.lit(f"{k}: out of range"))
             for k in CHECKED_CONVERSIONS]
    problems = F.concat_ws("; ", F.concat_ws("; ", *[wrong(k) for k in RAW_KEYS if k != "start_latlng"]), *unfit)
    checked = typed.withColumn("_problems", F.when(~F.col("_is_object"), F.lit(NOT_AN_OBJECT)).otherwise(problems))
    identified = F.col("id").isNotNull() | F.col("start_date").isNotNull()
    reason = F.coalesce("page_problem", F.when((F.col("_problems") == "") & ~identified, F.lit(NO_KEY))
                        .otherwise(F.col("_problems")))
    return computed_once(checked.withColumn("reason", reason), *FLAT_COLUMNS, "element_index", "reason",
                         F.when(F.col("reason") != "", F.col("body")).alias("raw"))


def flatten_pages(pages: DataFrame, dedupe: bool = True, where: Column | None = None,
                  save: bool = False) -> tuple[DataFrame, DataFrame]:
    """Typed activity rows and rejects from landed pages.

    Returns ``(rows, rejects)``. ``rows`` has the fact columns, then ``page_id``,
    ``landed_at`` and ``element_index``; ``rejects`` has the quarantine columns
    (source ``page``). With ``dedupe``, copies of a page count once. Rows that fail
    ``where`` are dropped before copies are looked for.
    With ``save``, the parsed elements are written once to the shared work folder and
    both results read them there; jobs that use both parse each page only once.
    """
    if not pages.isStreaming:
        # One row group can hold all pages, however many splits its file has. Spread by id, they
        # are parsed by every core.
        pages = pages.repartition(4 * pages.sparkSession.sparkContext.defaultParallelism, "page_id")
    parsed = flatten_elements(explode_pages(pages))
    if where is not None:
        parsed = parsed.where((F.col("reason") != "") | where)
    if save:
        parsed = settle(parsed, "parsed-pages")
    rows = parsed.where(F.col("reason") == "").select(*FLAT_COLUMNS, "element_index")
    rejects = (parsed.where(F.col("reason") != "")
               .select(F.lit("page").alias("source"), "page_id", "landed_at",
                       F.lit(None).cast("date").alias("export_date"), "athlete_id",
                       F.lit(None).cast("int").alias("line_no"), "element_index", "raw", "reason"))
    if dedupe:
        rows = rows.dropDuplicates(["page_id", "element_index"])
        rejects = rejects.dropDuplicates(["page_id", "element_index"])
    return rows, rejects


def read_page_files(spark, landing_dir: str) -> DataFrame:
    """Landed page files as page rows ``(page_id, athlete_id, landed_at, body)``.

    Each file holds one page body exactly as the API returned it, under
    ``<landing_dir>/athlete_id=<id>/``. The whole file is the body (no line
    splitting); ``page_id`` is a 64-bit hash of the file path and ``landed_at`` the
    file's modification time as UTC wall time.
    """
    raw = spark.read.option("wholetext", "true").text(landing_dir)
    modified = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    return raw.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("page_id"),
        F.col("athlete_id").cast("bigint").alias("athlete_id"),
        F.convert_timezone(F.current_timezone(), F.lit("UTC"), modified).alias("landed_at"),
        F.col("value").alias("body"))


def page_file_stream(spark, landing_dir: str) -> DataFrame:
    """Raw page files as a stream of page rows ``(page_id, athlete_id, landed_at, body)``.

    Each file holds one page body exactly as the API returned it. Its place tells the rest:
    ``.../athlete_id=<id>/<yyyyMMddHHmmss.SSSSSS>-<page_id>.json``, with the landing time in UTC.
    Files in other places are read as pages without id.
    """
    raw = (spark.readStream.schema("value string").option("wholetext", "true")
           .option("recursiveFileLookup", "true").text(landing_dir))
    path = F.col("_metadata.file_path")

    def part(n: int) -> Column:
        return F.regexp_extract(path, r"athlete_id=(\d+)/(\d{14}\.\d{6})-(\d+)\.json$", n)

    return raw.select(part(3).try_cast("long").alias("page_id"), part(1).try_cast("long").alias("athlete_id"),
                      F.try_to_timestamp(part(2), F.lit("yyyyMMddHHmmss.SSSSSS")).cast("timestamp_ntz").alias("landed_at"),
                      F.col("value").alias("body"))
