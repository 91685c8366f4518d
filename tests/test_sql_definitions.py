"""Test that every job with a SQL definition returns exactly the same rows as that definition.

All jobs, with or without a SQL definition, must also handle empty tables and return the schema in the job guide.
"""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from alertworth import sql_definitions
from alertworth.jobs import JOBS
from alertworth.session import create_isolated_session
from tests.support import CLUSTER_LIKE_CONF, assert_same_rows, sql_over

JOBS_WITH_SQL_DEFINITIONS = [name for name in JOBS if name in sql_definitions.names()]
JOB_GUIDE = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
DOCUMENTED_COLUMNS = dict(
    re.findall(r"^### (\w+)$.*?^Returns: `(.*?)`", JOB_GUIDE, re.MULTILINE | re.DOTALL)
)


@pytest.fixture(scope="class")
def results(request, spark):
    """Yield a future for each selected job in the test class. Small jobs mostly wait, so they run concurrently."""
    input_dir = request.getfixturevalue(request.cls.data)
    session = create_isolated_session(spark)
    for key, value in request.cls.options.items():
        session.conf.set(key, value)
    selected_jobs = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.cls is request.cls
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(lambda job: job(session, input_dir).toArrow(), JOBS[name])
        for name in selected_jobs
    }
    pool.shutdown(cancel_futures=True)


class TestOnSampleData:
    data, options = "sample_dir", {}

    @pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITIONS)
    def test_job_matches_sql_definition(self, results, sample_dir, name):
        assert_same_rows(results[name].result(), sql_over(sample_dir).table(name))


class TestOnAwkwardData:
    data, options = "awkward_dir", CLUSTER_LIKE_CONF

    @pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITIONS)
    def test_job_matches_sql_definition(self, results, awkward_dir, name):
        expected = sql_over(awkward_dir).table(name)
        assert expected.num_rows > 0
        assert_same_rows(results[name].result(), expected)


class TestOnEmptyTables:
    data, options = "empty_dir", {}

    @pytest.mark.parametrize("name", JOBS)
    def test_job_returns_documented_schema_and_expected_rows(
        self, results, empty_dir, name
    ):
        result = results[name].result()
        assert (
            from_arrow_schema(result.schema).simpleString()
            == StructType.fromDDL(DOCUMENTED_COLUMNS[name]).simpleString()
        )
        if name in JOBS_WITH_SQL_DEFINITIONS:
            assert_same_rows(result, sql_over(empty_dir).table(name))
        else:
            emits_no_data_notice = name in (
                "report_sections",
                "chat_delivery",
                "run_notices",
            )
            assert result.num_rows == (
                5 if name == "daily_run_resume" else emits_no_data_notice
            )
