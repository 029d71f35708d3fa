"""Tests for CSV files, raw records and versioned tables. All malformed text is synthetic."""

import csv

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, raise_error, when
from reelsift.runtime import create_local_table
from reelsift.sources.files import read_csv, write_csv
from reelsift.sources.versioned import UpsertTable
from tests.odd_tables import EDGE_CASE_TITLES

SPECIAL_CHARACTER_TEXT = st.text(
    alphabet="a\"',\\ \t\n\r\0#éル ", min_size=1, max_size=6
)


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(texts=st.lists(SPECIAL_CHARACTER_TEXT, min_size=100, max_size=200))
def test_csv_round_trip_preserves_special_characters(spark, tmp_path, texts):
    rows = [(text, i / 7, text) for i, text in enumerate(texts + EDGE_CASE_TITLES[2:])]
    schema = "first string, number double, last string"
    write_csv(create_local_table(spark, rows, schema), str(tmp_path / "out"))
    assert sorted(read_csv(spark, str(tmp_path / "out"), schema).collect()) == sorted(
        rows
    )

    stdlib_rows = []
    for path in (tmp_path / "out").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            stdlib_rows += [(a, float(b), c) for a, b, c in list(csv.reader(file))[1:]]
    assert sorted(stdlib_rows) == sorted(rows)


def test_read_csv_rejects_header_schema_mismatch(spark, tmp_path):
    write_csv(
        create_local_table(spark, [(1, 2)], "a int, b int"), str(tmp_path / "out")
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE|header does not conform"):
        read_csv(spark, str(tmp_path / "out"), "b int, a int").collect()


def test_upserts_apply_once_per_version_and_survive_compaction(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "key int, value int", ["key"])
    expected = {}
    for version in range(7):
        changes = {version % 3: version, 10 + version: version}
        table.write_rows(changes.items(), version)
        table.write_rows([(0, -1)], version)
        table.compact(after_versions=4)
        expected |= changes
        assert sorted(table.read().collect()) == sorted(expected.items())
    files = [path.split(f"{tmp_path}/")[1] for path in table.read().inputFiles()]
    scanned_dirs = {path.rpartition("/")[0] for path in files}
    assert scanned_dirs == {"_snapshots/version=4", "version=5", "version=6"}


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "key bigint, value bigint", ["key"])
    table.write_rows([(1, 1)], version=0)
    value = when(col("id") < 99, col("id")).otherwise(raise_error("stopped"))
    with pytest.raises(Exception, match="stopped"):
        table.write(
            spark.range(100).select(col("id").alias("key"), value.alias("value")), 1
        )
    assert table.read().collect() == [(1, 1)]
    table.write_rows([(1, 2)], version=1)
    assert table.read().collect() == [(1, 2)]
