"""Salted, split and numbered results stay the same when shuffle files are lost, as they are with an executor."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor, wait

from barloom.plans import extract, loads, metrics
from tests.awkward_market import generate_edge_case_tables
from tests.builders import write_input_tables
from tests.comparison import assert_matches_definition

JOBS = [
    metrics.drawdown_series,
    extract.extract_batch,
    loads.warehouse_incremental_load,
    loads.ticker_history_merge,
]


def test_results_survive_the_repeated_loss_of_all_shuffle_output(strained, tmp_path):
    session = strained(160)
    data_dir = write_input_tables(tmp_path, **generate_edge_case_tables(seed=1))
    executor = session.sparkContext._jsc.sc().env()
    with ThreadPoolExecutor(max_workers=len(JOBS)) as pool:
        results = [
            pool.submit(lambda job: job(session, data_dir).toArrow(), job)
            for job in JOBS
        ]
        while wait(results, timeout=1).not_done:
            executor.mapOutputTracker().removeOutputsOnExecutor(executor.executorId())
    for job, result in zip(JOBS, results):
        assert_matches_definition(result.result(), job.__name__, data_dir)
