"""Tables whose versions share folders: what is written, what is read, and going back."""

from __future__ import annotations

from collections import Counter

from stridelake.operators.merge import upsert
from stridelake.schemas import FACT_SCHEMA
from stridelake.sources.range_table import RangeTable
from stridelake.sources.storage import new_work_dir
from tests.rows import facts


def _bag(df) -> Counter:
    return Counter((r.id, r.kudos_count) for r in df.collect())


def _table(spark, ids):
    root = new_work_dir(spark, "test-ranges")
    facts(spark, [{"id": i, "kudos_count": 0} for i in ids]).write.parquet(f"{root}/base")
    return RangeTable(spark, f"{root}/table", FACT_SCHEMA, base=f"{root}/base", rows_per_range=100)


def test_merge_writes_only_ranges_that_hold_staged_ids(spark):
    table = _table(spark, [str(n) for n in range(1000, 2000)] + [None, None, "x7", "1000"])
    first = facts(spark, [{"id": "1000", "kudos_count": 1}, {"id": None, "kudos_count": 2}])
    expected = upsert(table.read(), first)
    table.merge(first)
    assert _bag(table.read()) == _bag(expected)
    before = table.folders()
    assert len({r for r, _, _ in before}) > 8

    batch = facts(spark, [{"id": "1555", "kudos_count": 3}, {"id": "1555", "kudos_count": 4}, {"id": "5000", "kudos_count": 5},
                          {"id": "x7", "kudos_count": 6}, {"id": "x8", "kudos_count": 7}, {"id": None, "kudos_count": 8}])
    expected = upsert(table.read(), batch)
    assert _bag(table.matching(batch)) == Counter({("1555", 0): 1, ("x7", 0): 1})
    table.merge(batch, tag="second")
    assert _bag(table.read()) == _bag(expected)
    kept = set(before) & set(table.folders())
    # Rewritten: the range of 1555 and that of ids without a number. New: the range of 5000.
    assert len(kept) == len(before) - 2
    assert len(set(table.folders()) - kept) == 3
    written = table.read("second").count()
    table.merge(facts(spark, [{"id": "1"}]), tag="second")
    assert table.read().count() == written


def test_append_writes_only_the_batch(spark):
    table = _table(spark, ["1", "1", None])
    batch = facts(spark, [{"id": "1", "kudos_count": 9}, {"id": None, "kudos_count": 9}])
    expected = _bag(table.read().unionByName(batch))
    table.append(batch)
    assert _bag(table.read()) == expected
    new = [f for _, f, _ in table.folders() if f != table.base]
    assert len(table.folders()) == 2 and _bag(spark.read.parquet(f"{table.root}/{new[0]}")) == _bag(batch)
    table.merge(batch)
    assert _bag(table.read()) == Counter({("1", 9): 1, (None, 0): 1, (None, 9): 2})


def test_restore_lists_the_former_folders(spark):
    table = _table(spark, ["1", "2"])
    start = _bag(table.read())
    table.merge(facts(spark, [{"id": "2", "kudos_count": 5}]), tag="a")
    middle, folders = _bag(table.read()), table.folders()
    table.merge(facts(spark, [{"id": "1", "kudos_count": 6}]), tag="b")
    table.restore(before="b", tag="undo-b")
    assert _bag(table.read()) == middle and table.folders() == folders
    table.restore(before="a", tag="undo-a")
    assert _bag(table.read()) == start


def test_empty_table_and_batch(spark):
    table = RangeTable(spark, new_work_dir(spark, "test-ranges"), FACT_SCHEMA)
    assert table.read().count() == 0
    table.merge(facts(spark, []))
    table.merge(facts(spark, [{"id": "3"}]))
    table.merge(facts(spark, []))
    assert _bag(table.read()) == Counter({("3", None): 1})
