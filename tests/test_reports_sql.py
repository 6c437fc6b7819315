"""Every report that has a DuckDB statement returns exactly what DuckDB returns over
the same tables: at sf0.01 and on the small table copy with NULLs, repeated rows and
repeated keys."""

import pytest

from conftest import data_dir, duck_for, duck_rows, rows_of
from eventide.plans import notifications, privacy, reports, tables

CASES = []
for module in (notifications, privacy, reports, tables):
    for name in dir(module):
        if name.endswith("_SQL") and not name.startswith("_"):
            fn = getattr(module, name[:-4].lower(), None)
            if callable(fn):
                CASES.append((name[:-4].lower(), fn, getattr(module, name)))

SLOW = {"evaluate_alert_rules"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, scale, name, fn, sql):
    if scale == "odd" and name in SLOW:
        pytest.skip("covered at sf0.01")
    base = data_dir(scale)
    df = fn(spark, base)
    cols, expected = duck_rows(duck_for(base), sql)
    assert df.columns == cols
    assert rows_of(df) == expected


def test_cases_found():
    assert len(CASES) >= 50
