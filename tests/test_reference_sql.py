"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from stridelake.plans import ingest, quality, reports
from stridelake.reference_sql import ORACLE_SQL
from tests.helpers import assert_same_bag, duck_rows

JOBS = {**{k: getattr(reports, k) for k in reports.REFERENCE_SQL},
        **{k: getattr(quality, k) for k in quality.REFERENCE_SQL},
        **{k: getattr(ingest, k) for k in ingest.REFERENCE_SQL}}


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    df = JOBS[name](spark, data_dir)
    cols, expected = duck_rows(data_dir, ORACLE_SQL[name])
    assert df.columns == cols
    assert_same_bag(df.collect(), expected, rel=1e-6, label=name)
