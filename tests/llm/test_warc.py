"""Exact round-trip tests for WARC archives. All records, including corrupt ones, are synthetic."""

import gzip
import json
import random

import pytest

from reelsift.llm import warc
from reelsift.runtime import create_local_table
from tests.llm.corpus import with_conflicting_columns

BLOCKS = [
    b"",
    b"WARC/1.0\r\n\r\n",
    random.Random(0).randbytes(3 * 2**20),
    b"end\r\n\r\n",
]
RECORDS = [
    b"WARC/1.0\r\nWARC-Type: resource\r\nwarc-target-uri: http://a.example/%d\r\n"
    % index
    + b"X-Note: folded\r\n\tline\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
    % (len(block), block)
    for index, block in enumerate(BLOCKS)
]
STREAM = b"".join(RECORDS)


def normalize(spark, tmp_path, **files):
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    paths = [str(tmp_path / name) for name in files]
    archives_df = create_local_table(spark, zip([*paths, *paths, None]), "path string")
    results = warc.normalize_archives(archives_df, str(tmp_path / "out")).collect()
    assert len(results) == len(files)
    return {row.source.rpartition("/")[2]: row for row in results}


def test_each_record_is_gzip_member_at_indexed_offset(spark, tmp_path):
    members = b"".join(map(gzip.compress, RECORDS))
    results = normalize(
        spark, tmp_path, whole=gzip.compress(STREAM), plain=STREAM, split=members
    )
    for result in results.values():
        assert (result.n_records, result.error) == (len(RECORDS), None)
        data = (tmp_path / "out" / result.file).read_bytes()
        index_lines = (tmp_path / "out" / f"{result.file}.idx").read_text().splitlines()
        spans = [
            (entry["offset"], entry["length"]) for entry in map(json.loads, index_lines)
        ]
        assert [
            gzip.decompress(data[offset : offset + length]) for offset, length in spans
        ] == RECORDS
        assert gzip.decompress(data) == STREAM

    records = warc.read_records(spark, str(tmp_path / "out")).collect()
    assert sorted(bytes(row.payload) for row in records) == sorted(BLOCKS * 3)
    filtered_df = warc.read_records(
        spark, str(tmp_path / "out"), "url = 'http://a.example/3'"
    )
    assert [row.payload for row in filtered_df.collect()] == [BLOCKS[3]] * 3


def test_corrupt_archive_keeps_complete_records_and_reports_error(spark, tmp_path):
    results = normalize(
        spark,
        tmp_path,
        cut=gzip.compress(STREAM)[: 2**20],
        short=STREAM[:-10],
        garbage=RECORDS[0] + b"<html>",
        no_length=b"WARC/1.1\r\n\r\n",
        empty=b"",
    )
    recovered_counts = {
        name: result.n_records for name, result in results.items() if result.error
    }
    assert recovered_counts == {"cut": 2, "short": 3, "garbage": 1, "no_length": 0}
    assert warc.read_records(spark, str(tmp_path / "out")).count() == 6


@pytest.mark.parametrize("copies", [1, 300])
def test_pages_round_trip_as_response_or_revisit_records(spark, tmp_path, copies):
    html = "<p>é\r\n\r\n" * 30
    rows = [
        (n, "http://a.example/\r\nWARC-Type: x", html) for n in range(5, 5 + copies)
    ]
    rows += [rows[0], rows[-1], (None, None, html), (1, "", None)]
    pages_df = with_conflicting_columns(
        create_local_table(spark, rows, "page_id int, url string, html string")
    )
    archives_df = warc.write_archives(pages_df, str(tmp_path / "streams"))
    warc.normalize_archives(archives_df, str(tmp_path / "seekable"))
    records = warc.read_records(spark, str(tmp_path / "seekable")).toPandas()

    assert len(records) == len(rows)
    responses, revisits = (
        records[records.record_type == kind] for kind in ("response", "revisit")
    )
    assert set(map(bytes, responses.payload)) == {html.encode(), b""}
    assert len(revisits) == (copies if copies > 1 else 0) and not any(revisits.payload)
    assert set(revisits.refers_to) <= set(responses.record_id)
    assert "http://a.example/%0D%0AWARC-Type:%20x" in set(records.url)
    assert copies == 1 or records.file.value_counts().max() < copies / 2
