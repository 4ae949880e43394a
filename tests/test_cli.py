"""The command-line entry point lists jobs and writes a job's result."""

import tempfile

from chartpulse.__main__ import jobs, main


def test_cli_lists_and_runs(spark, sf_small, capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out
    assert "position_changes" in listed and "fit_scoring_model" not in listed
    assert "rank_band_hours" in jobs()
    out = tempfile.mkdtemp(prefix="cli-") + "/bands"
    assert main(["rank_band_hours", sf_small, "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
