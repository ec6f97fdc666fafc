"""Keyed merges of a staged batch into the fact table.

The upsert is an anti-join plus a bag union. The join side is the batch's distinct
non-NULL keys; Spark's adaptive execution broadcasts it when its measured size is
small and otherwise shuffles both sides by key, so a large backfill never has to
fit in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def delete_matching_keys(target: DataFrame, staged: DataFrame, key: str = "id") -> DataFrame:
    """Target rows whose key is NULL or equals no staged key; kept rows are unchanged."""
    keys = staged.select(key).where(F.col(key).isNotNull()).distinct()
    return target.join(keys, on=key, how="left_anti").select(*target.columns)


def append_batch(target: DataFrame, staged: DataFrame) -> DataFrame:
    """Bag union of the target and the staged rows, by column name."""
    return target.unionByName(staged.select(*target.columns))


def upsert(target: DataFrame, staged: DataFrame, key: str = "id") -> DataFrame:
    """Staged rows replace every target row with the same key; all staged rows are added.

    NULL keys never match, so target rows with a NULL key stay and staged rows with
    a NULL key are added. A staged row replaces the whole old row, NULLs included.
    """
    return append_batch(delete_matching_keys(target, staged, key), staged)


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """What turns the bag of rows ``before`` into ``after``: those rows with ``change`` in front.

    A row held n times before and m times after appears |n - m| times, as ``removed`` or
    ``added``. NULL equals NULL and NaN equals NaN.
    """
    after = after.select(*before.columns)
    return (before.exceptAll(after).select(F.lit("removed").alias("change"), "*")
            .unionByName(after.exceptAll(before).select(F.lit("added").alias("change"), "*")))


def rank_copies(rows: DataFrame, order: list, key: str = "id") -> DataFrame:
    """``rows`` with ``_rank``: 1 for the first row of each key by ``order``, then 2 and so on.

    Rows with a NULL key all have rank 1 and take no part in the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return (rows.where(F.col(key).isNotNull()).withColumn("_rank", rank)
            .unionByName(rows.where(F.col(key).isNull()).withColumn("_rank", F.lit(1))))


def latest_versions(rows: DataFrame, order: list, key: str = "id") -> DataFrame:
    """One row per non-NULL key: the first row by ``order`` (a list of sort columns).

    Rows with a NULL key are all kept. The window partitions by key; one key holds
    only its few versions, so no partition grows with the data.
    """
    return rank_copies(rows, order, key).where(F.col("_rank") == 1).drop("_rank")
