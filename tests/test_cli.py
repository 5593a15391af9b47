"""The command-line jobs run end to end on a folder of tables."""

from __future__ import annotations

import json

from cdrlake.cli import main


def test_extract_then_report_from_the_command_line(spark, sf001, scratch_dir, capsys):
    main(["extract", "--tables", sf001, "--root", scratch_dir, "--mode", "full",
          "--now", "2025-04-01 00:00:00", "--run-id", "cli"])
    landed = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert landed["extract_mode"] == "full" and landed["cdr_count"] > 0
    main(["report", "--root", scratch_dir, "--run-id", "cli_report"])
    result = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert result["total_records"] == landed["cdr_count"]
    assert result["source_object"].startswith("cdr-data/2025/04/01/run_cli/")


def test_notebook_entry_points_keep_a_given_session(spark, sf001, scratch_dir):
    from cdrlake.plans.notebook import run_extract, run_report
    landed = run_extract(spark, tables=sf001, root=scratch_dir, mode="full", run_id="nb")
    result = run_report(spark, root=scratch_dir, run_id="nb_report")
    assert result["total_records"] == landed["cdr_count"] > 0
    assert spark.range(1).count() == 1  # the session given in is still usable


def test_pipeline_and_backfill_commands(spark, sf001, scratch_dir, capsys):
    main(["pipeline", "--tables", sf001, "--root", scratch_dir, "--end", "2025-03-02 00:00:00",
          "--hours", "24", "--run-id", "p"])
    row = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert row["reports_skipped"] is False and row["total_records"] == row["cdr_count"] > 0
    main(["backfill", "--tables", sf001, "--root", scratch_dir, "--start", "2025-03-01 00:00:00",
          "--end", "2025-03-04 00:00:00", "--hours", "24"])
    rows = [json.loads(x) for x in capsys.readouterr().out.strip().splitlines()]
    assert [r["window_start"] for r in rows] == ["2025-03-01 00:00:00", "2025-03-02 00:00:00",
                                                 "2025-03-03 00:00:00"]
