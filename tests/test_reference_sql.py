"""Every job that has reference SQL returns exactly the rows DuckDB computes from it."""

import pytest

from compare import assert_same_rows, data_dir
from fxvault.plans import jobs
from fxvault.plans.reference_sql import reference_queries

SQL = reference_queries()


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, dataset, name):
    folder = data_dir(dataset)
    assert_same_rows(getattr(jobs, name)(spark, folder), folder, SQL[name])
