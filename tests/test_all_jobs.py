"""Tests for the invariants shared by all jobs, and for the CLI that runs them."""

import pytest

from callcast import cli
from callcast.plans import exploration_sql
from tests.support import SLOW_PLAN_OPERATORS, assert_same_rows, measured, run_sql

JOBS = {
    name: job for name, job in cli.discover_jobs().items() if "with_saved" not in name
}

# These jobs report on columns, model terms or settings, so they return rows even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_profile": 38,
    "feature_drift": 7,
    "fit_forest": 500,
    "fit_hotel_effects": 6,
    "fit_logistic": 6,
    "forest_importance": 7,
    "forest_out_of_bag": 5,
    "label_leak_scan": 11,
    "leakage_impact": 3,
    "logistic_term_tests": 9,
    "predictor_correlations": 21,
    "profile_table": 17,
    "retrain_with_outcomes": 6,
    "stepwise_logistic": 1,
    "tune_forest": 6,
    "validation_report": 4,
}


@pytest.mark.usefixtures("coalescing")
@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables_without_slow_plan_operators_or_cache_leaks(
    spark, empty_data, name
):
    with measured(spark) as metrics:
        assert len(
            JOBS[name](spark, empty_data).collect()
        ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    assert metrics.plans and not [
        operator for operator in SLOW_PLAN_OPERATORS if operator in metrics.plans
    ]
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_cli_runs_job_and_saves_or_shows_result(spark, small_data, tmp_path, capsys):
    cli.main(["class_counts", small_data, "--save", str(tmp_path / "result")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")),
        run_sql(exploration_sql.CLASS_COUNTS, small_data),
    )
    cli.main(
        [
            "sample_fraction",
            small_data,
            "--fraction",
            "0.5",
            "--seed",
            "3",
            "--show",
            "2",
        ]
    )
    assert "only showing top 2 rows" in capsys.readouterr().out


def test_cli_prints_help_for_every_job(capsys):
    for argv in (["--help"], *([name, "--help"] for name in cli.discover_jobs())):
        with pytest.raises(SystemExit) as exc_info:
            cli.main(argv)
        assert exc_info.value.code == 0
    assert "--out-dir" in capsys.readouterr().out
