"""Jobs compared with their reference SQL over the sf0.01 tables and over the
small tables with nulls, repeated rows and repeated keys."""

import pytest

from jobloom import jobs
from jobloom.reference_sql import load_all
from tests.helpers import assert_same_bag, duck

JOB = {
    "filter_recent": jobs.filter_recent_listings,
    "trim_page_chains": jobs.trim_page_chains_job,
}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(load_all()))
def test_job_matches_reference_sql(spark, request, tables, name):
    folder = request.getfixturevalue(tables)
    sql = load_all()[name]
    fn = JOB.get(name) or getattr(jobs, name)
    df = fn(spark, folder)
    cols, expected = duck(folder, sql)
    assert df.columns == cols
    assert_same_bag([tuple(r) for r in df.collect()], expected)
