"""Tests comparing each job with its reference SQL on realistic, edge-case and empty tables."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

from pacekeeper.cluster import joins
from pacekeeper.operators import competition, geo_cells
from pacekeeper.plans.catalog import JOBS
from tests.support import assert_same_rows, get_job_sql, sql, write_tables

# These jobs have no exact expected result. Their own test modules check output quality.
JOBS_WITHOUT_SQL = {
    "approx_campaign_sessions",
    "approx_load_lag",
    "approx_manufacturer_reach",
    "approx_similar_audiences",
    "audience_expansion",
    "category_suggestions",
    "daypart_clusters",
    "month_end_forecast",
    "session_audit_sample",
    "underdelivery_risk",
    "upstream_monitor_rebuild",
}

# Treat the edge-case tables as too large to broadcast, so every skew-handling path is exercised.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.shuffle.partitions": "3",
}


def run_selected_jobs(
    request, spark, test_func, source, spark_conf
) -> Iterator[dict[str, Future]]:
    """Submit the jobs selected for ``test_func`` and yield their futures, keyed by job name.

    Jobs run concurrently because each one uses only a few cores.
    """

    def run_job(name: str) -> pa.Table:
        session = spark.newSession()
        for key, value in spark_conf.items():
            session.conf.set(key, value)
        return JOBS[name](session, source).toArrow()

    items = (item for item in request.session.items if item.function is test_func)
    job_names = [item.callspec.params["name"] for item in items]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


def test_every_job_is_documented():
    docs = (Path(__file__).resolve().parents[1] / "docs" / "jobs.md").read_text()
    assert re.findall(r"^### (\w+)$", docs, re.MULTILINE) == list(JOBS)


class TestOnSample:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, sample):
        yield from run_selected_jobs(request, spark, cls.test_job, sample, {})

    @pytest.mark.parametrize(
        "name", [name for name in JOBS if name not in JOBS_WITHOUT_SQL]
    )
    def test_job(self, name, results, sample):
        expected = sql(sample, get_job_sql(name))
        assert expected.num_rows > 0
        assert_same_rows(results[name].result(), expected)


class TestOnAwkwardTables:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, awkward):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(joins, "ROWS_PER_SLICE", 5)
            patch.setattr(joins, "LOOKUP_ROWS_PER_KEY", 3)
            patch.setattr(competition, "KIOSK_CAMPAIGNS", 3)
            patch.setattr(geo_cells, "BROAD_ONE_IN", 25)
            yield from run_selected_jobs(
                request, spark, cls.test_job, awkward, LARGE_SCALE_CONF
            )

    @pytest.mark.parametrize("name", JOBS)
    def test_job(self, name, results, awkward):
        assert results[name].result().num_rows > 0
        if name not in JOBS_WITHOUT_SQL:
            assert_same_rows(results[name].result(), sql(awkward, get_job_sql(name)))


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, empty):
        yield from run_selected_jobs(request, spark, cls.test_job, empty, {})

    @pytest.mark.parametrize("name", JOBS)
    def test_job(self, name, results, empty):
        if name in JOBS_WITHOUT_SQL:
            assert results[name].result().num_rows == 0
        else:
            assert_same_rows(results[name].result(), sql(empty, get_job_sql(name)))
