"""Each report with reference SQL gives the same rows as that SQL in DuckDB,
on the smallest scale and on the tables with odd rows."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.compare import assert_rows_close, duck, spark_rows
from treeline.plans import reports

SQL_DIR = Path(reports.__file__).parent / "sql"
QUERIES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_report_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    expected = duck(data_dir).execute((SQL_DIR / f"{name}.sql").read_text()).fetchall()
    from collections import Counter
    from tests.compare import _norm
    want = Counter(tuple(_norm(v) for v in row) for row in expected)
    got = spark_rows(getattr(reports, name)(spark, data_dir))
    assert_rows_close(got, want)
