"""Tests for task file I/O under retries and for DataFrame helpers across partitions."""

import pytest

from reelsift.llm import storage
from reelsift.llm.frames import hash_sample, replicate_rows, with_start_offset
from reelsift.llm.storage import Folder


def test_writes_are_atomic_and_idempotent(spark, tmp_path):
    folder = Folder.create(spark, str(tmp_path))
    with pytest.raises(InterruptedError), folder.write("part.bin") as file:
        file.write(b"half")
        raise InterruptedError
    assert not list(tmp_path.glob("[!.]*"))
    for _ in range(2):
        with folder.write("part.bin") as file:
            file.write(b"whole")
    assert [path.read_bytes() for path in tmp_path.glob("[!.]*")] == [b"whole"]


def test_read_ranges_supports_random_access_and_validates_header(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "BUFFER_BYTES", 4)
    (tmp_path / "a").write_bytes(b"H0123456789")
    (tmp_path / "b").write_bytes(b"Habc")
    folder = Folder.at(spark, str(tmp_path))
    entries = [
        ("a", 1, 3),
        ("a", 4, 3),
        ("a", 7, 2),
        ("b", 2, 2),
        ("a", 2, 1),
        ("a", 2, 1),
    ]
    actual = [data for _, data in folder.read_ranges(entries, header=b"H")]
    assert actual == [b"012", b"345", b"67", b"bc", b"1", b"1"]
    with pytest.raises(ValueError, match="does not belong"):
        list(folder.read_ranges(entries, header=b"X"))


def test_start_offsets_accumulate_across_partitions(spark):
    actual = with_start_offset(
        spark.range(1_000).repartition(5), "id", ["id"]
    ).collect()
    assert sorted(actual) == [(row_id, sum(range(row_id))) for row_id in range(1_000)]


def test_replicate_rows_distributes_copies_across_partitions(spark):
    df = spark.range(3).selectExpr("id", "1 + 250 * id AS times")
    replicas = replicate_rows(df, "times", piece=10).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    replicas = replicas.toPandas().groupby("id")
    assert replicas["copy"].apply(sorted).tolist() == [
        list(range(1, n + 1)) for n in (1, 251, 501)
    ]
    assert replicas.task.value_counts().max() < 200


def test_hash_sample_is_bounded_and_independent_of_partitioning(spark):
    expected, actual = (
        hash_sample(spark.range(0, 9_000, 1, n), ["id"], 50).collect() for n in (1, 7)
    )
    assert expected == actual and len(expected) == 50
