"""Check that each job with a reference SQL query returns the same result as that query."""

import re

import pytest

from tests.support import assert_matches_sql, get_physical_plan
from txrisk.plans import (
    datasets,
    datasets_sql,
    deployed,
    deployed_sql,
    drift,
    drift_sql,
    ingest,
    ingest_sql,
    requests,
    requests_sql,
    runs,
    runs_sql,
)
from txrisk.streaming import (
    aggregates,
    aggregates_sql,
    progress,
    progress_sql,
    serving,
    serving_sql,
)

MODULES = {
    ingest: ingest_sql,
    datasets: datasets_sql,
    drift: drift_sql,
    runs: runs_sql,
    deployed: deployed_sql,
    requests: requests_sql,
    serving: serving_sql,
    progress: progress_sql,
    aggregates: aggregates_sql,
}
JOB_SQL_CASES = [
    pytest.param(getattr(job_module, name.lower()), sql, id=name.lower())
    for job_module, sql_module in MODULES.items()
    for name, sql in vars(sql_module).items()
    if name.isupper()
    and not name.startswith("_")
    and getattr(getattr(job_module, name.lower(), None), "__module__", None)
    == job_module.__name__
]


@pytest.mark.parametrize(("job", "sql"), JOB_SQL_CASES)
def test_job_matches_reference_sql(spark, tables, job, sql):
    result_df = job(spark, tables)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )
    assert_matches_sql(result_df, tables, sql)
