"""Flattening landed API pages: field rules, rejects and page copies."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from stridelake.sources.pages import flatten_pages
from tests.helpers import optimized_plan
from tests.rows import pages

LANDED = dt.datetime(2026, 1, 2, 10, 0, 0)


def _activity(**extra):
    # An invented activity object in the API's shape.
    a = {"id": 9000000001, "name": "  Café | \"loop\"\nback ", "distance": 10000.5,
         "moving_time": 3000, "elapsed_time": 3200, "total_elevation_gain": 120.5,
         "type": "Run", "workout_type": 2, "location_country": "France",
         "achievement_count": 1, "kudos_count": 12.0, "comment_count": 0, "athlete_count": 2,
         "average_speed": 3.333, "max_speed": 5.1, "average_cadence": 84.5, "average_temp": 18,
         "average_heartrate": 141.2, "max_heartrate": 170.0, "suffer_score": 35.0,
         "start_date": "2022-03-06T08:15:00Z", "timezone": "(GMT+01:00) Europe/Paris",
         "start_latlng": [48.5, 2.25], "map": {"id": "a1", "summary_polyline": "abc"},
         "athlete": {"id": 7}}
    a.update(extra)
    return a


def _flatten(spark, bodies):
    rows = [(i + 1, 7, LANDED, b) for i, b in enumerate(bodies)]
    flat, rejects = flatten_pages(pages(spark, rows))
    return flat.orderBy("page_id", "element_index").collect(), rejects.collect()


def test_well_formed_element(spark):
    flat, rejects = _flatten(spark, [json.dumps([_activity()])])
    assert rejects == []
    r = flat[0]
    assert r.id == "9000000001" and r.workout_type == "2"
    assert r.name == "  Café | \"loop\"\nback "
    assert r.total_elevation_gain == 121 and r.kudos_count == 12 and r.max_heartrate == 170
    assert r.start_date == dt.datetime(2022, 3, 6, 8, 15, 0)
    assert r.timezone == "Europe/Paris"
    assert (r.lat, r.lng) == (48.5, 2.25)
    assert r.athlete_id == 7 and r.page_id == 1 and r.landed_at == LANDED


def test_escaped_unicode_is_decoded(spark):
    body = json.dumps([_activity(name="Café")], ensure_ascii=True)
    assert "\\u00e9" in body
    flat, _ = _flatten(spark, [body])
    assert flat[0].name == "Café"


def test_bad_pages_are_rejected_and_empty_array_yields_nothing(spark):
    flat, rejects = _flatten(spark, ["[]", '{"message": "limit"}', "not json", "",
                                     json.dumps([_activity()])[:40]])
    assert flat == []
    assert sorted(r.page_id for r in rejects) == [2, 3, 4, 5]
    assert all(r.element_index is None and r.source == "page" for r in rejects)


def test_field_rules(spark):
    bodies = [json.dumps([
        _activity(timezone="UTC", start_latlng=[]),
        _activity(timezone=None, start_latlng=[1.0]),
        _activity(timezone="[GMT] Etc/UTC", start_latlng=[1, 2, 3]),
        _activity(start_date="2022-03-06 08:15:00", start_latlng=None),
        _activity(start_date="2022-03-06T08:15:00.5Z"),
        {k: v for k, v in _activity().items() if k not in ("timezone", "start_latlng", "kudos_count")},
    ])]
    flat, rejects = _flatten(spark, bodies)
    assert rejects == []
    assert [r.timezone for r in flat] == ["UTC", None, "Etc/UTC", "Europe/Paris",
                                          "Europe/Paris", None]
    assert all(r.lat is None and r.lng is None for r in flat[:4])
    assert flat[3].start_date is None and flat[4].start_date is None
    assert flat[5].kudos_count is None


def test_wrong_kind_and_unidentified_elements_are_rejected(spark):
    bodies = [json.dumps([_activity(max_heartrate="165"), {"foo": 1}, 5,
                          _activity(id=None, start_date="bad"), _activity()])]
    flat, rejects = _flatten(spark, bodies)
    assert [r.element_index for r in flat] == [4]
    assert sorted(r.element_index for r in rejects) == [0, 1, 2, 3]
    assert all(r.raw == bodies[0] for r in rejects)


def test_page_copies_count_once(spark):
    body = json.dumps([_activity(), _activity(id=9000000002)])
    rows = [(1, 7, LANDED, body), (1, 7, LANDED, body), (2, 7, LANDED, "oops")]
    flat, rejects = flatten_pages(pages(spark, rows + [(2, 7, LANDED, "oops")]))
    assert flat.count() == 2
    assert rejects.count() == 1


def test_landed_json_files(spark, tmp_path):
    from stridelake.sources.pages import read_page_files
    folder = tmp_path / "landing" / "athlete_id=7"
    folder.mkdir(parents=True)
    (folder / "page-1.json").write_text(json.dumps([_activity(), _activity(id=9000000002)]))
    (folder / "page-2.json").write_text('{"message": "limit"}')
    landed = read_page_files(spark, str(tmp_path / "landing"))
    rows, rejects = flatten_pages(landed)
    assert sorted(r.id for r in rows.collect()) == ["9000000001", "9000000002"]
    assert {r.athlete_id for r in rows.collect()} == {7}
    assert rejects.count() == 1
    assert rows.first().landed_at is not None


def _page(spark, body):
    return spark.createDataFrame([(1, 7, None, body)], "page_id long, athlete_id long, landed_at timestamp_ntz, body string")


def test_text_after_the_array_rejects_the_page(spark):
    for tail in ('[{"id":3}]', " x", "]", ",5", "}", ', "x":1'):
        rows, rejects = flatten_pages(_page(spark, '[{"id":2}]' + tail))
        assert rows.count() == 0 and rejects.count() == 1, tail
    assert flatten_pages(_page(spark, ' [{"id":2}] \n'))[0].count() == 1


def test_numbers_are_rounded_once_and_ids_never(spark):
    body = ('[{"id":6.5,"workout_type":3.0,"kudos_count":3.4999999999999,"comment_count":2.5},'
            '{"id":123456789012345678901234567890,"kudos_count":-2.5}]')
    rows = {r.id: r for r in flatten_pages(_page(spark, body))[0].collect()}
    assert set(rows) == {"6.5", "123456789012345678901234567890"}
    assert (rows["6.5"].workout_type, rows["6.5"].kudos_count, rows["6.5"].comment_count) == ("3", 3, 3)
    assert rows["123456789012345678901234567890"].kudos_count == -3


def test_choosing_rows_does_not_repeat_the_conversions(spark):
    for part in flatten_pages(pages(spark, [(1, 7, LANDED, '[{"id":2}]')])):
        filters = [line for line in optimized_plan(part).splitlines() if "Filter" in line]
        assert filters and not any("regexp_replace" in line for line in filters)


def test_pages_of_one_row_group_are_parsed_by_many_tasks(spark, tmp_path):
    rows = [(i, 7, LANDED, json.dumps([_activity(id=9000000000 + i)])) for i in range(400)]
    pages(spark, rows).coalesce(1).write.parquet(str(tmp_path / "pages"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        landed = spark.read.parquet(str(tmp_path / "pages"))
        assert landed.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
        flat, _ = flatten_pages(landed, dedupe=False)
        tasks = flat.select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert tasks > 1
