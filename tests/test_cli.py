"""The command line runs a report and stores its result."""

from __future__ import annotations

from lakeshore import cli
from lakeshore.plans import warehouse
from tests.conftest import rows_of, same_bag


def test_run_writes_the_report(spark, root, tmp_path):
    out = str(tmp_path / "top")
    assert cli.main(["run", "top_stores", "--root", root, "--output", out], spark=spark) == 0
    same_bag(rows_of(spark.read.parquet(out)), rows_of(warehouse.top_stores(spark, root)))


def test_list_names_every_report(capsys):
    assert cli.main(["list"]) == 0
    assert set(capsys.readouterr().out.split()) == set(cli.REPORTS)
