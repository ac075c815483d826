"""Test the output of report jobs run through the CLI."""

import re

import pytest

from tests.comparing import read_csv_export, find_report_dir
from tillbook import cli
from tillbook.plans.etl import feeds
from tillbook.sources.tables import read_table

# Maps each report job to its expected output tables and an optional regex that its findings must match.
REPORTS = {
    "returns.root_cause_report": (
        "by_category by_channel by_delivery_bucket by_month reasons",
        r"Worst channel: \w.* \(\d+\.\d%\)",
    ),
    "sales.dashboard_report": ("orders revenue_breakdowns top_reps", None),
    "kpi.monthly_report": (
        "cards monthly_kpis",
        r"Dec 2023 revenue: [\d,]+\.\d\d \([▲▼] \d+\.\d%\)",
    ),
    "cohorts.retention_report": (
        "cohort_sizes mean_retention retention_matrix",
        r"Mean month-3 retention: \d+\.\d%",
    ),
    "social.engagement_report": (
        "correlations day_by_hour group_engagement histograms posts",
        None,
    ),
    "funnel.report": (
        "by_channel by_device by_month summary visits",
        r"Best channel: \w.*\nWorst channel: \w",
    ),
    "funnel.channel_device_matrix": ("channel_by_device", None),
    "platforms.monthly_metrics": ("engagement_by_month reach_by_month", None),
    "platforms.content_matrix": ("content_matrix", None),
}


@pytest.mark.parametrize("job", REPORTS)
def test_report_writes_tables_and_findings(spark, sample_dir, tmp_path, job):
    expected_tables, findings_pattern = REPORTS[job]
    cli.main(["run", job, sample_dir, "--out-dir", str(tmp_path)])
    report_dir = find_report_dir(tmp_path)
    assert (
        sorted(
            path.name
            for path in report_dir.iterdir()
            if path.is_dir() and read_csv_export(path)
        )
        == expected_tables.split()
    )
    assert findings_pattern is None or re.search(
        findings_pattern, (report_dir / "findings.txt").read_text()
    )


def test_anomalies_are_sorted_by_severity_then_date(spark, sample_dir, tmp_path):
    cli.main(["run", "anomalies.report", sample_dir, "--out-dir", str(tmp_path)])
    report_dir = find_report_dir(tmp_path)
    levels = ["critical", "warning", "info"]
    sort_keys = [
        (levels.index(row["severity"]), row["date"])
        for row in read_csv_export(report_dir / "anomalies")
    ]
    assert sort_keys == sorted(sort_keys)
    counts = {
        row["label"]: int(row["anomalies"])
        for row in read_csv_export(report_dir / "severity_counts")
    }
    assert list(counts) == levels
    assert sum(counts.values()) == len(sort_keys) > 0
    assert len(read_csv_export(report_dir / "kpi_cards")) == 5
    assert {row["dataset"] for row in read_csv_export(report_dir / "sales_totals")} == {
        "daily",
        "month",
        "category",
        "region",
    }


def test_budget_report_accepts_weights_and_budget_options(spark, sample_dir, tmp_path):
    options = [
        "--out-dir",
        str(tmp_path),
        "--weights",
        '{"total_spend": 1}',
        "--budget",
        "1000",
    ]
    cli.main(["run", "platforms.budget_report", sample_dir, *options])
    allocations = read_csv_export(find_report_dir(tmp_path) / "budget_recommendation")
    assert [allocations[0]["platform_score"], allocations[-1]["platform_score"]] == [
        "10.0",
        "0.0",
    ]
    assert allocations == sorted(
        allocations, key=lambda row: -float(row["total_spend"])
    )
    assert sum(
        float(row["recommended_budget"]) for row in allocations
    ) == pytest.approx(1000, abs=3)
    assert (
        f"Best total_spend: {allocations[0]['platform']}"
        in (find_report_dir(tmp_path) / "findings.txt").read_text()
    )


def test_run_saves_result_for_custom_as_of_date(spark, sample_dir, tmp_path):
    cli.main(
        [
            "run",
            "churn.by_tenure",
            sample_dir,
            "--as-of",
            "2030-01-01",
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert [
        (row["tenure_bucket"], row["churn_rate_pct"])
        for row in read_csv_export(tmp_path)
    ] == [("36+ months", "100.0")]


def test_load_ingests_files_from_source_dir(spark, awkward_dir, tmp_path, capsys):
    feeds.extract_all(spark, awkward_dir, str(tmp_path / "source"))
    cli.main(["load", str(tmp_path / "source"), str(tmp_path / "target"), "monday"])
    assert re.search(r"\|\s+60\|\s+240\|", capsys.readouterr().out)


def test_stream_processes_available_data_and_stops(
    spark, awkward_dir, tmp_path, capsys
):
    read_table(spark, awkward_dir, "funnel_visits").write.parquet(
        str(tmp_path / "inbox")
    )
    cli.main(["stream", "funnel", str(tmp_path / "inbox"), str(tmp_path / "out")])
    assert "conv_pct" in capsys.readouterr().out


def test_every_job_is_listed_in_help_and_has_docstring(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and job.__doc__
        for name, job in cli.discover_batch_jobs().items()
    )
