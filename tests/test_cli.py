from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path
from unittest.mock import patch

import pytest

from barloom.catalog import get_all_jobs
from barloom.cli import main
from tests.builders import bars, write_input_tables, with_record_ids, collect_sorted


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(get_all_jobs()) <= set(capsys.readouterr().out.split())


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs/jobs.md").read_text(encoding="utf-8")
    assert [name for name in get_all_jobs() if f"`{name}`" not in jobs_doc] == []


@pytest.mark.parametrize(
    "options, trigger",
    [([], {"processingTime": "30 seconds"}), (["--once"], {"availableNow": True})],
)
def test_once_flag_controls_load_cycle_trigger(spark, tmp_path, options, trigger):
    with patch("barloom.streaming.runner.run_stream") as run_stream:
        assert (
            main(
                ["scheduled_load_cycle", write_input_tables(tmp_path), *options], spark
            )
            == 0
        )
    assert run_stream.call_args.args[-1].trigger == trigger


def test_options_are_passed_to_job(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path / "in", raw_bars=with_record_ids(bars("A", [10, 12, 14, 16, 18]))
    )
    options = [
        "--short-period",
        "2",
        "--no-risk-metrics",
        "--output-dir",
        str(tmp_path / "out"),
    ]
    assert main(["transform_records", data_dir, *options], spark) == 0
    enriched_df = spark.read.parquet(str(tmp_path / "out/enriched"))
    assert collect_sorted(enriched_df, "ma_7", "sharpe_ratio") == [
        (mean, None) for mean in (10, 11, 13, 15, 17)
    ]


def test_save_result_writes_parquet(spark, tmp_path):
    assert (
        main(
            [
                "scheduler_summary",
                write_input_tables(tmp_path / "in"),
                "--save-result",
                str(tmp_path / "out"),
            ],
            spark,
        )
        == 0
    )
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "out")), "status", "health"
    ) == [("initialized", "degraded")]


def test_expected_error_is_logged_and_returns_nonzero_exit_code(
    spark, tmp_path, caplog
):
    assert (
        main(["latest_facts", write_input_tables(tmp_path), "--ticker", "nope"], spark)
        == 1
    )
    assert "Ticker not found: NOPE" in caplog.text


def test_spark_submit_conf_overrides_session_defaults():
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.session.timeZone"]
    script = f"import barloom; print(*map(barloom.build_session('local[1]').conf.get, {keys}))"
    submit_env = {
        "PYSPARK_SUBMIT_ARGS": f"--conf spark.ui.enabled=false --conf {keys[0]}=7m pyspark-shell"
    }
    stdout = subprocess.check_output(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[1],
        env={**os.environ, **submit_env},
        timeout=120,
    )
    assert stdout.split()[-2:] == [b"7m", b"UTC"]
