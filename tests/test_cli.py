"""The command line lists every job and runs one over a warehouse root."""

from __future__ import annotations

import pytest

from storylens import __main__ as cli
from storylens import jobs


def test_every_job_is_listed_with_a_description(capsys):
    registry = cli.available()
    assert {"daily_stats_all_dates", "backfill_runs", "feed_churn", "read_landing"} <= set(registry)
    assert cli.main(["--list"]) == 0
    out = capsys.readouterr().out.splitlines()
    assert len(out) == len(registry)
    assert all(len(line.split(maxsplit=1)) == 2 for line in out)
    assert all(fn.__module__ == jobs.__name__ for fn in registry.values())


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        cli.main(["no_such_job", "/nowhere"])


def test_runs_a_job(spark, sf001, capsys):
    assert cli.main(["best_hour", sf001, "--show", "5"]) == 0
    assert "hour_posted" in capsys.readouterr().out
