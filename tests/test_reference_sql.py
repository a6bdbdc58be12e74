"""Each job with reference SQL returns what that SQL returns in DuckDB."""

import pytest

from lodgestar import jobs
from lodgestar.plans.sql import reference_sql
from tests.conftest import data_dir
from tests.helpers import duck, rows, same_rows

SQL = reference_sql()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, name, scale):
    root = data_dir(scale)
    expected = rows(duck(root).execute(SQL[name]).fetchall())
    df = getattr(jobs, name)(spark, root)
    actual = rows(df.collect())
    assert len(df.columns) == len(expected[0]) if expected else True
    problem = same_rows(actual, expected)
    assert problem is None, f"{name}: {problem}"
