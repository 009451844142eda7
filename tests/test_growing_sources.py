"""Tests for rerunning incremental jobs and stream replays into the same output with new data."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pacekeeper.plans.catalog import JOBS
from pacekeeper.sources.growth import find_new_rows
from tests.support import (
    assert_same_rows,
    make_df,
    get_job_sql,
    collect_sorted_tuples,
    sql,
)

GROWING_TABLES = ("campaign_hits", "monitor_history", "campaign_changes", "geo_lists")
INCREMENTAL_JOBS = [
    *(name for name in JOBS if name.startswith("stream_")),
    "approx_manufacturer_reach",
    "hit_log_ingest",
    "monthly_delivery_backfill",
    "proposal_history_backfill",
    "session_ledger_upsert",
    "throttle_rule_history",
]


@pytest.fixture(scope="module")
def reruns(request, spark, awkward, tmp_path_factory):
    """Run each job on two thirds of the rows, then rerun it on the full source.

    Holding out every third row gives the rerun late, new, tied, duplicate and invalid rows.
    """
    partial_dir = Path(
        shutil.copytree(awkward, tmp_path_factory.mktemp("growing") / "part")
    )
    for name in GROWING_TABLES:
        full_table = pq.read_table(f"{awkward}/{name}.parquet")
        mask = [index % 3 > 0 for index in range(len(full_table))]
        pq.write_table(full_table.filter(mask), partial_dir / f"{name}.parquet")

    def run_incrementally(name: str) -> pa.Table:
        session = spark.newSession()
        output_dir = str(partial_dir.with_name(name))
        session.conf.set("spark.sql.shuffle.partitions", 2)
        JOBS[name](session, str(partial_dir), output_dir)
        return JOBS[name](session, awkward, output_dir).toArrow()

    items = (item for item in request.session.items if "reruns" in item.fixturenames)
    job_names = [item.callspec.params["name"] for item in items]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {name: pool.submit(run_incrementally, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", INCREMENTAL_JOBS)
def test_incremental_run_matches_full_run(spark, awkward, reruns, name):
    is_estimate = name.startswith("approx_")
    expected = (
        JOBS[name](spark, awkward) if is_estimate else sql(awkward, get_job_sql(name))
    )
    assert_same_rows(reruns[name].result(), expected)


def test_find_new_rows_includes_added_duplicates_and_ignores_deletions(spark):
    def make_values_df(*values):
        return make_df(spark, "value string", [(value,) for value in values])

    seen_df = make_values_df("a", "b", None)
    assert collect_sorted_tuples(
        find_new_rows(make_values_df("a", "a", None, None, "c"), seen_df)
    ) == [(value,) for value in (None, "a", "c")]
    assert find_new_rows(make_values_df("b", "a"), seen_df) is None
