"""Run every job on sample, edge-case and empty tables, and compare it with its SQL definition if one exists."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from settlemill.definitions import get_definition_path
from settlemill.operators.blocks import BLOCK_LINES_SETTING
from settlemill.registry import discover_jobs
from settlemill.sources.landing import NoFeedFilesError
from tests.support import assert_matches_sql_definition, create_session, write_tables

JOBS = discover_jobs()

# For the edge-case ("odd") tables, every settlement spans blocks, broadcast joins are off, and the dates cross DST changes.
SETTINGS = {
    "sample": {},
    "odd": {
        BLOCK_LINES_SETTING: 7,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.session.timeZone": "America/New_York",
    },
    "empty": {"spark.sql.shuffle.partitions": 2},
}


@pytest.fixture(scope="module")
def folders(sample_data, odd_tables, tmp_path_factory):
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"))
    return {
        "sample": str(sample_data / "sf0.01"),
        "odd": odd_tables,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield futures for the selected cases, run concurrently because query planning dominates a small job's runtime."""

    def run_job(tables: str, name: str):
        return JOBS[name](
            create_session(spark, SETTINGS[tables]), folders[tables]
        ).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["tables"], case["name"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", SETTINGS)
def test_job(results, folders, tables, name):
    future = results[tables, name]
    if (tables, name) == ("empty", "feed_landing_scan"):
        assert isinstance(future.exception(), NoFeedFilesError)
    elif get_definition_path(JOBS[name]).exists():
        assert_matches_sql_definition(JOBS[name], folders[tables], future.result())
        assert (
            tables == "empty" or future.result().num_rows
        ), "the tables give the job nothing to find"
    else:
        assert future.result().num_rows or tables == "empty"
