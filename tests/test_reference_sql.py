"""Every report that plain SQL can state is compared with its reference SQL, run in DuckDB over
the same raw tables, on the small tables and on the odd ones (NULLs, repeats, repeated keys)."""

import pytest

from innledger import jobs
from innledger.reference_sql import REFERENCE_SQL

from .helpers import bag, duck

NAMES = sorted(REFERENCE_SQL)


def test_every_reference_has_a_job():
    assert len(NAMES) >= 50
    for n in NAMES:
        assert hasattr(jobs, n + "_job"), n


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    cols, expected = duck(folder, REFERENCE_SQL[name])
    df = getattr(jobs, name + "_job")(spark, folder)
    got = [tuple(r) for r in df.collect()]
    assert df.columns == cols
    assert bag(got) == bag(expected)
    assert len(got) > 0
