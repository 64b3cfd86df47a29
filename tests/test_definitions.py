"""Compare each job's output with its SQL definition on sample, edge-case and empty datasets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from barloom.catalog import get_full_table_jobs
from barloom.definitions import list_sql_definitions
from tests.awkward_market import generate_edge_case_tables
from tests.builders import write_input_tables
from tests.comparison import assert_matches_definition

JOBS = get_full_table_jobs()
JOBS_WITH_DEFINITIONS = [name for name in JOBS if name in list_sql_definitions()]


@pytest.fixture(scope="module")
def markets(spark, strained, data_root, tmp_path_factory):
    """Map dataset names to (session, data directory). The edge-case dataset also forces all large-data code paths."""
    return {
        "sample": (spark, str(data_root / "sf0.01")),
        "awkward": (
            strained(160),
            write_input_tables(
                tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
            ),
        ),
        "empty": (spark, write_input_tables(tmp_path_factory.mktemp("empty"))),
    }


@pytest.fixture(scope="module")
def results(request, markets):
    """Yield a future for each selected test case. Jobs run concurrently because one small job leaves cores idle."""

    def run_job(market: str, name: str):
        return JOBS[name](*markets[market]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["market"], case["name"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
@pytest.mark.parametrize("market", ["sample", "awkward", "empty"])
def test_job_matches_sql_definition(results, markets, market, name):
    assert_matches_definition(results[market, name].result(), name, markets[market][1])


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in JOBS_WITH_DEFINITIONS]
)
@pytest.mark.parametrize("market", ["awkward", "empty"])
def test_job_without_sql_definition_handles_edge_case_and_empty_input(
    results, market, name
):
    assert (results[market, name].result().num_rows > 0) == (market == "awkward")
