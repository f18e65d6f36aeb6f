"""The command line runs a stage end to end on the smallest tables."""

from __future__ import annotations

from plantline.__main__ import main
from plantline.sinks.store import Store
from tests.conftest import data_dir


def test_quality_stage_writes_run_log(spark, tmp_path, capsys):
    warehouse = str(tmp_path / "wh")
    main(["quality", "--seed", data_dir("sf0.001"), "--warehouse", warehouse, "--run-id", "cli_run"])
    log = Store(spark, warehouse).read_appended("run_log")
    assert log.where("dag_run_id = 'cli_run'").count() == 6
    assert "raw_excel_realisations" in capsys.readouterr().out
