"""The command-line runner."""

from __future__ import annotations

from chillwatch.__main__ import jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "reroute_recommendations" in listed and "stream_container_summary" in listed
    assert len(listed) == len(jobs()) >= 50


def test_runs_a_job_to_parquet(spark, small_dir, tmp_path):
    out = str(tmp_path / "counts")
    assert main(["alert_counts", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1
