"""The command line runs a named query over a data folder."""

from __future__ import annotations

from storepulse.__main__ import main
from storepulse.plans.catalog import QUERIES, run


def test_list_names_every_query(capsys):
    main(["--list"])
    names = capsys.readouterr().out.split()
    assert names == sorted(QUERIES) and "dau_total" in names


def test_run_writes_parquet(spark, sf001, tmp_path):
    out = str(tmp_path / "dau")
    main(["dau_hourly", sf001, "--day", "2024-03-10", "--out", out])
    assert spark.read.parquet(out).count() == run(spark, "dau_hourly", sf001, day="2024-03-10").count() > 0
