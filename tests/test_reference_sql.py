"""Every operator that has reference SQL returns the same rows as DuckDB running it."""

import pytest

from conftest import data_dir, duck
from helpers import bag
from tablewatch.operators.reference_sql import reference_sql
from tablewatch.plans import tables

SQL = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, folder):
    base = data_dir(folder)
    got = getattr(tables, name)(spark, base)
    want = duck(base).execute(SQL[name])
    want_cols = [d[0] for d in want.description]
    want_rows = want.fetchall()
    assert [c.lower() for c in got.columns] == [c.lower() for c in want_cols]
    assert bag(got.collect()) == bag(want_rows)
