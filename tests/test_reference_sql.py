"""Every job that has reference SQL must return the same multiset of rows
as DuckDB running that SQL over the same raw tables."""

from __future__ import annotations

import pytest

from compare import diff, duck_connection
from conftest import data_root, odd_dir
from forkcast import jobs
from forkcast.plans.sql import available, reference_sql

NAMES = available()


def _sets():
    sets = [("sf0.01", data_root() / "sf0.01"), ("sf0.001", data_root() / "sf0.001")]
    odd = odd_dir()
    if odd is not None:
        sets.append(("odd", odd))
    return sets


@pytest.mark.parametrize("table_set", [s[0] for s in _sets()])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, table_set):
    folder = str(dict(_sets())[table_set])
    con = duck_connection(folder)
    result = getattr(jobs, name)(spark, folder)
    problem = diff(result, con, reference_sql(name))
    assert problem is None, f"{name} on {table_set}: {problem}"


def test_every_sql_file_names_a_job():
    assert NAMES, "no reference SQL found"
    for name in NAMES:
        assert callable(getattr(jobs, name, None)), name
