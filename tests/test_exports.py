"""Tests for CSV exports and CSV files with an unknown schema. All records are synthetic."""

import csv

import pandas as pd
import pytest

from reelsift import cli

RECORDS = [
    ["id", "gap", "Mixed", "mixed", "a.b`c", "big", "none"],
    ["+1", "2", "1e3", " 7", 'say "hi",\r\nthen\\', "9223372036854775808", "NA"],
    ["-007", "n/a", ".5", "8", "1d", "1", ""],
    ["3", "4", "-6.", "9", "None", "2", "null"],
    ["3", "4", "-6.", "9", "None", "2", "null"],
]


def test_cli_inspect_handles_header_only_csv(spark, tmp_path):
    (tmp_path / "bare.csv").write_text("a,,a\n")
    cli.main(
        ["inspect", str(tmp_path / "bare.csv"), str(tmp_path), "--one-line-records"]
    )
    table = pd.read_parquet(tmp_path / "table")
    assert table.empty and list(table.columns) == ["a", "column_2", "a,2"]
