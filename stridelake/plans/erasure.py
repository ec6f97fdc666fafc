"""Erase an athlete who withdrew consent from everything stored.

All tables that hold rows of athletes lie below one root, in a folder called an edition.
Erasing writes a new edition without the athlete and points readers to it, so no table of
it has an older version that still holds them. Their id is kept, and pages that land later
are checked against it: neither a new load nor a replay brings them back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stridelake.functions.columns import timestamp_literal
from stridelake.operators.running_sums import MONTHLY, PLACES, dashboard_of, monthly_summary_of
from stridelake.plans.ingest import DEFAULT_RUN_TS
from stridelake.plans.weekly_load import WeeklyLoad
from stridelake.sources.storage import AppendOnlyTable, VersionedTable, list_dir, new_work_dir, remove_folder
from stridelake.sources.tables import SCHEMAS, read_pages, read_table

CLUB_ACCOUNT = 7000001
_START = "start"
_EARLIER = "earlier"


class AthleteRecords:
    """The five input tables and the weekly load over them, below ``root``. One writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.editions = VersionedTable(spark, f"{self.root}/editions", schema="folder string")
        self.erased = AppendOnlyTable(spark, f"{self.root}/erased_athletes",
                                      T.StructType([T.StructField("athlete_id", T.LongType())]))
        self._made: set[str] = set()

    # -- where things lie ------------------------------------------------------------
    def edition(self) -> str:
        """Folder of the edition that readers see."""
        return f"{self.root}/{self.editions.read().first()['folder']}"

    def table(self, name: str) -> AppendOnlyTable:
        return AppendOnlyTable(self.spark, f"{self.edition()}/{name}", SCHEMAS[name])

    def report(self, name: str) -> VersionedTable:
        """``activity_summary_monthly`` or ``kudos_by_time_and_place``."""
        return VersionedTable(self.spark, f"{self.edition()}/reports/{name}")

    def load(self) -> WeeklyLoad:
        """The weekly load that starts from this edition's tables."""
        edition = self.edition()
        return WeeklyLoad(self.spark, f"{edition}/load", self.table("activity_pages").read(),
                          fact_base=f"{edition}/activities/part-{_START}",
                          log_base=f"{edition}/last_extracted/part-{_START}")

    # -- writing -----------------------------------------------------------------------
    def _new_edition(self, tables: dict[str, DataFrame]) -> str:
        """Write the tables to a new folder; readers see it once :meth:`_publish` names it."""
        folder = f"edition-{uuid.uuid4().hex[:12]}"
        self._made.add(f"{self.root}/{folder}")
        for name, rows in tables.items():
            AppendOnlyTable(self.spark, f"{self.root}/{folder}/{name}", SCHEMAS[name]).append(rows, _START)
        return folder

    def _publish(self, folder: str, tag: str) -> None:
        self.editions.write(self.spark.createDataFrame([(folder,)], "folder string").coalesce(1), tag=tag)

    def start_from(self, data_dir: str) -> None:
        """Copy the tables of ``data_dir`` in; does nothing where that is done."""
        if not self.editions.has_data():
            tables = {name: read_table(self.spark, data_dir, name) for name in SCHEMAS}
            self._publish(self._new_edition(tables), _START)

    def land(self, pages: DataFrame, tag: str) -> None:
        """Add landed pages, those of erased athletes left out."""
        self.table("activity_pages").append(pages.join(self.erased.read(), "athlete_id", "left_anti"), tag)

    def run(self, run_ts: str) -> DataFrame:
        """The weekly load for ``run_ts``; returns the fact table after it."""
        load = self.load()
        # Runs finished before an erasure are known from the log alone.
        if load.log.read_tag(_EARLIER).where(F.col("last_updated") == timestamp_literal(run_ts)).isEmpty():
            load.run(run_ts)
            self._rebuild_reports(load.fact.read())
        return load.fact.read()

    def _rebuild_reports(self, fact: DataFrame) -> None:
        self.report("activity_summary_monthly").write(monthly_summary_of(MONTHLY.of(fact)))
        self.report("kudos_by_time_and_place").write(dashboard_of(PLACES.of(fact)))

    def erase(self, athlete_id: int) -> list[str]:
        """Erase the athlete from every table, export, reject and report.

        Returns the folders that still hold their rows and are for the storage's owner to
        delete: editions of earlier runs. An edition that this object wrote itself is removed
        at once, so results read from it before must not be used any more. Loads made before
        an erasure can't be undone after it. An erasure that stopped half-way is finished by
        calling again; erasing someone twice, or someone without rows, changes nothing.
        """
        tag = f"erased{athlete_id}"
        if self.editions.tagged_path(tag) is None:
            self.erased.append(self.spark.createDataFrame([(athlete_id,)], "athlete_id long").coalesce(1), tag)
            old, before = self.edition(), self.load()
            tables = {name: self.table(name).read() for name in SCHEMAS}
            tables["activities"] = before.fact.read()
            others = ~F.col("athlete_id").eqNullSafe(F.lit(athlete_id))
            folder = self._new_edition({name: rows.where(others) if "athlete_id" in rows.columns else rows
                                        for name, rows in tables.items()})
            after = WeeklyLoad(self.spark, f"{self.root}/{folder}/load")
            after.log.append(before.log.read_parts(), _EARLIER)
            after.rejects.append(before.rejects.read().where(others), tag)
            for date in before.exports.dates():
                after.exports.write(before.exports.read(date)[0].where(others), date)
            self._publish(folder, tag)
            self._rebuild_reports(self.load().fact.read())
            if old in self._made:
                remove_folder(self.spark, old)
                self._made.remove(old)
        return self.superseded()

    def superseded(self) -> list[str]:
        """Folders of editions that readers no longer see and that still exist."""
        return [f"{self.root}/{name}" for name in list_dir(self.spark, self.root)
                if name.startswith("edition-") and f"{self.root}/{name}" != self.edition()]


def erase_athlete(spark: SparkSession, data_dir: str, athlete_id: int = CLUB_ACCOUNT, run_ts: str = DEFAULT_RUN_TS,
                  work_root: str | None = None) -> DataFrame:
    """Erase an athlete from saved state, then let all pages land again and run the weekly load.

    Returns the fact table after that load: as if the athlete had never been there. The state
    lies below ``work_root`` (default: a fresh work folder) and starts as a copy of the tables.
    """
    records = AthleteRecords(spark, work_root or new_work_dir(spark, "erasure"))
    records.start_from(data_dir)
    records.erase(athlete_id)
    records.land(read_pages(spark, data_dir), "again")
    return records.run(run_ts)
