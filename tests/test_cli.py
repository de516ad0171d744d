"""The command-line runner."""

from __future__ import annotations

from fundlens.__main__ import job_names, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out.splitlines()
    assert len(out) == len(job_names()) and any(line.startswith("income_by_year: ") for line in out)


def test_runs_a_job(spark, small_dir, capsys):
    assert main(["disease_cost_by_year", small_dir]) == 0
    assert int(capsys.readouterr().out.strip().splitlines()[-1]) > 0
