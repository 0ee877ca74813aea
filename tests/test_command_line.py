"""The command-line entry runs the stages on table paths and refuses a reload."""

from __future__ import annotations

import os

import pytest

from txsieve.__main__ import main
from txsieve.plans.stages import BronzeNotEmpty


def test_stage_commands_and_full_run(spark, small_root, scratch):
    landing = os.path.join(small_root, "landing_csv.parquet")
    root = os.path.join(scratch, "lake")
    ts = "2026-01-01T06:00:00"
    bronze = main(["bronze", "--landing", landing, "--root", root, "--run-ts", ts], spark=spark)
    assert bronze.startswith("rows_appended=")
    silver = main(["silver", "--root", root, "--run-ts", ts], spark=spark)
    assert silver.startswith("clean_rows=")
    assert main(["gold", "--root", root], spark=spark).startswith("daily_revenue_rows=")
    with pytest.raises(BronzeNotEmpty):
        main(["run", "--landing", landing, "--root", root, "--run-ts", ts], spark=spark)
    summary = main(["run", "--landing", landing, "--root", root, "--run-ts", ts, "--full-refresh"], spark=spark)
    counts = dict(part.split("=") for part in summary.split(", "))
    assert counts["rows_appended"] == bronze.split("=")[1]
    assert int(counts["clean_rows"]) + int(counts["quarantined_rows"]) <= int(counts["rows_appended"])
