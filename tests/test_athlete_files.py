"""Files in one folder per athlete, written and read by the tasks themselves."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from stridelake.sources.athlete_files import read_folders, write_folders
from stridelake.sources.exports import read_pipe_files, write_pipe_files
from stridelake.sources.storage import mounted_folder, new_work_dir, path_exists
from tests.rows import facts


def test_an_athlete_costs_one_folder_and_one_file(spark):
    path = f"{new_work_dir(spark, 'test-athletes')}/files"
    write_pipe_files(facts(spark, [{"id": str(i), "athlete_id": i // 2} for i in range(40)]), path, partitions=1)
    found = {os.path.basename(at): names for at, _, names in os.walk(mounted_folder(spark, path)) if "athlete_id=" in at}
    assert set(found) == {f"athlete_id={i}" for i in range(20)}
    # No checksum files either: Hadoop would start a process for each of them.
    assert all(len(names) == 1 for names in found.values())
    assert path_exists(spark, f"{path}/_SUCCESS")
    assert read_pipe_files(spark, path)[0].count() == 40


def test_records_survive_full_files_line_breaks_and_missing_athletes(spark):
    folder = mounted_folder(spark, new_work_dir(spark, "test-athletes"))
    # Made-up records, some with quoted line breaks.
    rows = [(athlete, f'{n}|"a\n""b""\r\n{n}"|é' if n % 2 else f"{n}||") for athlete in (None, 5, 6) for n in range(7)]
    records = spark.createDataFrame(rows, "athlete_id long, record string")
    write_folders(records.repartition(2).sortWithinPartitions("athlete_id"), folder, most=2)
    assert len(os.listdir(f"{folder}/athlete_id=5")) >= 4
    # Left behind by a task that stopped half-way.
    with open(f"{folder}/athlete_id=5/.unfinished", "w") as file:
        file.write("9||\n")
    back = read_folders(spark, folder)
    assert sorted(map(str, back.collect())) == sorted(map(str, records.collect()))


def test_an_empty_batch_is_committed_and_read(spark):
    path = f"{new_work_dir(spark, 'test-athletes')}/files"
    write_pipe_files(facts(spark, [{"id": "1"}]).where(F.lit(False)), path)
    assert path_exists(spark, f"{path}/_SUCCESS")
    assert read_pipe_files(spark, path)[0].count() == 0
