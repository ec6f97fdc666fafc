"""Audits of loads: the extraction log, late and rejected records, kudos over time, and exports against the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelake.schemas import FACT_COLUMNS, FACT_SCHEMA
from stridelake.sources.pages import NO_KEY, NOT_AN_OBJECT
from stridelake.sources.storage import settle
from stridelake.sources.watermark import watermark_value


def watermark_run_audit(log: DataFrame) -> DataFrame:
    """Each distinct logged run time, the previous distinct one, the gap in hours and
    how often it was logged.

    The previous value is found with a two-level scan: a lag inside each calendar
    year, and for a year's first run the latest run of all earlier years (a window
    over one row per year), so no window holds the whole log in one partition.
    """
    runs = (log.where(F.col("last_updated").isNotNull())
            .groupBy(F.col("last_updated").alias("run_at"))
            .agg(F.count(F.lit(1)).alias("times_logged"))
            .withColumn("_year", F.year("run_at")))
    in_year = Window.partitionBy("_year").orderBy("run_at")
    runs = runs.withColumn("_prev_in_year", F.lag("run_at").over(in_year))
    years = runs.groupBy("_year").agg(F.max("run_at").alias("_year_last"))
    years = years.withColumn(
        "_prev_years_last",
        F.max("_year_last").over(Window.orderBy("_year").rowsBetween(Window.unboundedPreceding, -1)))
    # One row per calendar year: bounded by the log's time span.
    runs = runs.join(F.broadcast(years.select("_year", "_prev_years_last")), "_year", "left")
    prev = F.coalesce(F.col("_prev_in_year"), F.col("_prev_years_last"))
    gap = F.timestamp_diff("MICROSECOND", prev, F.col("run_at")) / F.lit(3_600_000_000.0)
    return (runs.select("run_at", prev.alias("previous_run_at"), gap.alias("gap_hours"),
                        "times_logged")
            .orderBy("run_at"))


def late_rows_missed_by_watermark(flat_rows: DataFrame, log: DataFrame, activities: DataFrame
                                  ) -> DataFrame:
    """Landed elements the strict watermark filter drops (start at or before it).

    ``known_id`` tells a refetch of an already loaded activity from a late upload.
    The fact table is only probed for the late ids: the distinct late ids are the
    build side, and adaptive execution broadcasts them when they are small. The late
    elements are stored, as both uses would parse the pages otherwise.
    """
    late = settle(flat_rows.where(F.col("start_date").isNotNull() & (F.col("start_date") <= watermark_value(log)))
                  .select("id", "athlete_id", "page_id", "landed_at", "start_date", "kudos_count"), "late-rows")
    late_ids = late.select("id").where(F.col("id").isNotNull()).distinct()
    known = (activities.select("id").join(late_ids, "id", "left_semi").distinct()
             .withColumn("known_id", F.lit(True)))
    return (late.join(known, "id", "left")
            .select("id", "athlete_id", "page_id", "landed_at", "start_date", "kudos_count",
                    F.coalesce(F.col("known_id"), F.lit(False)).alias("known_id")))


def rejects_by_reason(rejects: DataFrame) -> DataFrame:
    """Number of distinct rejected pages, elements and records per day, source and kind of fault.

    The day is that of the page's landing or of the export. A page, element or record
    that landed more than once counts once, on its first day.
    """
    reason = F.col("reason")
    is_record = F.col("source") == "export"
    is_page = ~is_record & F.col("element_index").isNull()
    source = F.when(is_record, "record").when(is_page, "page").otherwise("element")
    fault = (F.when(is_record, F.when(reason.rlike("^(a quote is left open|expected 24 fields)"), "field count")
                    .otherwise("bad value"))
             .when(is_page, F.when(reason.startswith("body is not a JSON array"), "not an array").otherwise("not json"))
             .otherwise(F.when(reason.isin(NO_KEY, NOT_AN_OBJECT), "no key").otherwise("wrong type")))
    each = (rejects.select(source.alias("source"), fault.alias("reason"), "page_id", "element_index", "export_date",
                           F.when(is_record, F.col("athlete_id")).alias("athlete_id"), "line_no",
                           F.coalesce("export_date", F.col("landed_at").cast("date")).alias("day"))
            .groupBy("source", "page_id", "element_index", "export_date", "athlete_id", "line_no")
            .agg(F.min(F.struct("day", "reason")).alias("first")))
    return (each.groupBy(F.col("first.day").alias("reject_date"), "source", F.col("first.reason").alias("reason"))
            .agg(F.count(F.lit(1)).alias("rejected_count")))


def kudos_history(flat_rows: DataFrame) -> DataFrame:
    """Every landed version of an activity, with the change in kudos since the one before.

    ``flat_rows`` are flattened page elements; copies of a page change nothing. The first
    element with an id stands for it in its page. Versions follow each other by landing
    time, then by page id.
    """
    versions = (flat_rows.where(F.col("id").isNotNull() & F.col("kudos_count").isNotNull())
                .groupBy("id", "page_id")
                .agg(F.min(F.struct("element_index", "landed_at", "athlete_id", "start_date", "kudos_count")).alias("v"))
                .select("id", "page_id", "v.*"))
    previous = F.lag("kudos_count").over(Window.partitionBy("id").orderBy("landed_at", "page_id"))
    hours = F.timestamp_diff("MICROSECOND", F.col("start_date"), F.col("landed_at")) / F.lit(3_600_000_000.0)
    return (versions.withColumn("previous_kudos_count", previous)
            .select("id", "page_id", "athlete_id", "landed_at", hours.alias("hours_after_start"), "kudos_count",
                    "previous_kudos_count",
                    (F.col("kudos_count").cast("long") - F.col("previous_kudos_count")).alias("kudos_change")))


def reconcile_exports(staged: DataFrame, activities: DataFrame) -> DataFrame:
    """Exported activities that the fact table lacks or holds with other values.

    ``staged`` has the typed export records of all dates with their ``export_date``; the
    records of its newest date stand for an id. A field differs when no value that the
    exports give an id is among those of the fact table. NULL equals NULL and empty text.

    Both sides are reduced to the distinct values of each field per id, so repeated
    records are never paired with each other.
    """
    fields = [c for c in FACT_COLUMNS if c != "id"]
    texts = {f.name for f in FACT_SCHEMA if f.dataType.typeName() == "string"}
    # A struct keeps NULL as a value of its set.
    values = [F.struct(F.nullif(F.col(c), F.lit("")) if c in texts else F.col(c)).alias(c) for c in fields]
    newest = F.max("export_date").over(Window.partitionBy("id"))
    exported = (staged.where(F.col("id").isNotNull()).withColumn("_newest", newest)
                .where(F.col("export_date").eqNullSafe(F.col("_newest"))))
    known = activities.join(exported.select("id").distinct(), "id", "left_semi")
    both = (exported.select("id", "export_date", F.lit(True).alias("_exported"), *values)
            .unionByName(known.select("id", F.lit(None).cast("date").alias("export_date"),
                                      F.lit(False).alias("_exported"), *values)))
    sets = [F.collect_set(F.when(side, F.col(c))).alias(f"{prefix}{c}") for c in fields
            for prefix, side in (("_e_", F.col("_exported")), ("_f_", ~F.col("_exported")))]
    by_id = both.groupBy("id").agg(F.max("export_date").alias("export_date"),
                                   F.every("_exported").alias("missing"), *sets)
    differing = F.array_compact(F.array(*[
        F.when(F.size(F.array_intersect(f"_e_{c}", f"_f_{c}")) == 0, F.lit(c)) for c in fields]))
    return (by_id.select("id", "export_date", "missing", F.when(~F.col("missing"), differing).alias("differing_fields"))
            .where(F.col("missing") | (F.size("differing_fields") > 0)))
