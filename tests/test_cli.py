"""The standalone runner writes the main and side outputs of a job."""

from __future__ import annotations

import os

import pytest

from tabula.__main__ import main
from tabula.plans.catalog import JOBS


def test_runner_writes_all_outputs(spark, small_dir, tmp_path, capsys):
    out = tmp_path / "out"
    assert main(["run", "flower_csv_decision_tree", "--input", small_dir, "--output", str(out)]) == 0
    for part in ("main", "quarantine", "predictions"):
        assert os.path.isdir(out / "flower_csv_decision_tree" / part)
    assert spark.read.parquet(str(out / "flower_csv_decision_tree" / "main")).count() == 1
    with pytest.raises(Exception):
        main(["run", "flower_csv_decision_tree", "--input", small_dir, "--output", str(out)])


def test_every_job_is_listed(capsys):
    assert main(["list"]) == 0
    assert capsys.readouterr().out.split() == sorted(JOBS)
