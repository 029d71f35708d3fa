"""Write pages to WARC archives, deduplicating payloads with revisit records."""

import gzip
import string
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    spark_partition_id,
    when,
    xxhash64,
)

from reelsift.functions.columns import named
from reelsift.llm.batches import map_rows, sanitize_text
from reelsift.llm.storage import Folder, file_count
from reelsift.llm.warc.records import format_header, format_record
from reelsift.operators.joins import join_aggregate
from reelsift.runtime import materialize, settle

# Below this size, a payload is smaller than the revisit header fields that would replace it.
MIN_REVISIT_BYTES = 100
FILE_BYTES = 128 * 2**20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_OVERHEAD_BYTES = 400
_PAGE_KEY = ["page_id", "url_hash", "digest"]
_FILE_SCHEMA = pa.schema({"path": pa.string(), "n_records": pa.int64()})


def page_id_of(record_id: Column | str) -> Column:
    """Extract the page id from a record id generated by `write_archives`."""
    return regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("bigint")


def _format_urn(page_id: int | None, digest: str) -> str:
    return f"urn:page:{'' if page_id is None else page_id}:{digest[:16]}"


def _format_page_record(
    date: str,
    page_id: int | None,
    url: str,
    digest: str,
    size: int,
    original_id: int | None,
    body: bytes,
) -> bytes:
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": f"<{_format_urn(page_id, digest)}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=string.punctuation)
        or _format_urn(page_id, digest),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if original_id is not None:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{_format_urn(original_id, digest)}>",
        }
    http_fields = {"Content-Type": "text/html; charset=utf-8", "Content-Length": size}
    return format_record(fields, format_header("HTTP/1.1 200 OK", http_fields) + body)


def _find_revisits(digests: DataFrame, min_bytes: int) -> DataFrame:
    """Return each duplicate page's key and `first`, the smallest page id with the same payload."""
    candidates = digests.filter(col("size") >= min_bytes).select(_PAGE_KEY)
    digest_stats = candidates.groupBy("digest").agg(
        F.min("page_id").alias("first"), count("*").alias("n")
    )
    duplicates = join_aggregate(
        candidates, digest_stats.filter("n > 1").drop("n"), ["digest"]
    )
    return duplicates.filter("page_id > first").distinct()


def write_archives(
    pages: DataFrame,
    path: str,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
    level: int = 1,
) -> DataFrame:
    """Write one record per row to the new directory `path`; each file is a single gzip stream.

    Among pages with identical payloads of at least `min_revisit_bytes`, the smallest integer id
    gets a response record and the rest get revisit records. Duplicate rows produce duplicate
    records, and a page with a null id is always a response. Null HTML becomes an empty payload.
    A missing URL defaults to the record id, and whitespace in URLs is percent-encoded. Other columns
    are ignored. `captured_at` is the timestamp for all records and defaults to the current time.

    Returns (path, n_records) for each file. Files hold up to about `file_bytes` before compression.
    """
    spark = pages.sparkSession
    folder = Folder.create(spark, path)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.select(
        named(page_id).cast("bigint").alias("page_id"),
        sanitize_text(url).alias("url"),
        xxhash64(named(url)).alias("url_hash"),
        coalesce(named(html).cast("binary"), lit(b"")).alias("payload"),
    ).withColumns({"digest": sha2("payload", 256), "size": octet_length("payload")})

    # Detect duplicates from digests alone to avoid shuffling identical payloads to a single task.
    digests = materialize(payloads.select(*_PAGE_KEY, "size"))
    total_bytes = (
        digests.agg(F.sum(col("size") + _RECORD_OVERHEAD_BYTES)).first()[0] or 0
    )
    n_files = file_count(spark, total_bytes, file_bytes)
    # Write one file per join partition so the payloads are shuffled only once.
    revisits = _find_revisits(digests, min_revisit_bytes).repartition(
        n_files, *_PAGE_KEY
    )
    joined = payloads.repartition(n_files, *_PAGE_KEY).join(
        revisits.hint("merge"), _PAGE_KEY, "left"
    )
    entries = joined.sortWithinPartitions(_PAGE_KEY).select(
        spark_partition_id(),
        *["page_id", "url", "digest", "size", "first"],
        when(col("first").isNull(), col("payload")).otherwise(lit(b"")).alias("body"),
    )

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for partition_id, partition_rows in groupby(rows, itemgetter(0)):
            name = f"pages-{partition_id:07}.warc.gz"
            n_records = 0
            with folder.write(name) as file, gzip.GzipFile(
                "", "wb", level, file, 0
            ) as stream:
                for _, *page in partition_rows:
                    stream.write(_format_page_record(date, *page))
                    n_records += 1
            yield folder.file_uri(name), n_records

    return settle(map_rows(entries, write_partition, _FILE_SCHEMA))
