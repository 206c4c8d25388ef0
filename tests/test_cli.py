"""The command line lists the queries and runs one."""

from __future__ import annotations

from salesmart.__main__ import main


def test_runs_a_query(spark, sf0001, capsys):
    assert main(["query", "order_status_counts", "--folder", sf0001, "--show", "3"]) == 0
    assert "order_status" in capsys.readouterr().out
