"""Convert single-stream gzip archives into splittable archives for parallel reads.

A single gzip stream can only be decompressed from its first byte. This module does that once, in a
streaming pass with one task per file. Each record is rewritten as a separate gzip member, and a
sidecar index stores the member offsets. Readers then partition the index across tasks and fetch
only the records they need.
"""

import gzip
import hashlib
import json
import math
import posixpath
import re
import zlib
from collections.abc import Iterator
from io import BufferedReader
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.functions.columns import named
from reelsift.llm.batches import map_rows
from reelsift.llm.storage import Folder, open_file
from reelsift.llm.warc import records
from reelsift.runtime import materialize, get_task_count

SIDECAR_SUFFIX = ".idx"
# Target compressed bytes per read task.
TASK_BYTES = 32 * 2**20

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_SIDECAR_SCHEMA = "file string, offset bigint, length bigint, record_type string, record_id string, url string"
_FILE_RESULT_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "file": pa.string(),
        "n_records": pa.int64(),
        "error": pa.string(),
    }
)
_RECORD_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "declared_digest": "warc-payload-digest",
}
_RECORD_SCHEMA = pa.schema(
    {"file": pa.string(), "offset": pa.int64()}
    | dict.fromkeys(_RECORD_FIELDS, pa.string())
    | {"http_fields": pa.map_(pa.string(), pa.string()), "payload": pa.binary()}
)


def normalize_archives(
    archives: DataFrame, path: str, uri: str = "path", level: int = 6
) -> DataFrame:
    """Rewrite the archives listed in column `uri` to the new directory `path`, with sidecars.

    Inputs may be single-stream gzip, multi-member gzip or uncompressed. Headers and blocks are
    copied byte for byte. Sidecars have one JSON line per record. Null and duplicate URIs are skipped.

    Returns (source, file, n_records, error) for each archive. For a corrupt archive, records before
    the corruption are kept and `error` describes the failure; otherwise `error` is null.
    """
    spark = archives.sparkSession
    folder = Folder.create(spark, path)

    def normalize_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (_normalize_file(source, folder, level) for (source,) in rows)

    sources = archives.select(named(uri).alias("source")).dropna().distinct()
    partitioned_sources = sources.repartitionByRange(max(sources.count(), 1), "source")
    return materialize(
        map_rows(partitioned_sources, normalize_partition, _FILE_RESULT_SCHEMA)
    )


def _normalize_file(source: str, folder: Folder, level: int) -> tuple:
    stem = re.sub(r"[^A-Za-z0-9-]+", "-", posixpath.basename(source).split(".warc")[0])
    name = f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
    n_records, offset, error = 0, 0, None
    # Context managers exit in reverse order, so the archive is committed before its sidecar.
    with (
        open_file(source) as source_file,
        folder.write(name + SIDECAR_SUFFIX) as sidecar,
        folder.write(name) as archive,
    ):
        is_gzip = source_file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
        source_file.seek(0)
        stream = (
            gzip.GzipFile(fileobj=source_file, mode="rb")
            if is_gzip
            else BufferedReader(source_file)
        )
        try:
            for fields, member in _members(stream, level):
                archive.write(member)
                sidecar.write(_format_sidecar_line(name, offset, len(member), fields))
                n_records, offset = n_records + 1, offset + len(member)
        except (
            records.CorruptRecordError,
            gzip.BadGzipFile,
            zlib.error,
            EOFError,
        ) as exc:
            error = str(exc)
    return source, name, n_records, error


def _members(stream: BinaryIO, level: int) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (header fields, gzip member) for each record in a decompressed stream."""
    while header := records.read_header(stream):
        fields = records.parse_header_fields(header)
        compressor = zlib.compressobj(level, wbits=_GZIP_FORMAT)
        parts = [compressor.compress(header)]
        parts += map(compressor.compress, records.read_block(stream, fields))
        parts += [compressor.compress(records.END_OF_RECORD), compressor.flush()]
        yield fields, b"".join(parts)


def _format_sidecar_line(
    file: str, offset: int, length: int, fields: dict[str, str]
) -> bytes:
    entry = {"file": file, "offset": offset, "length": length}
    entry |= {
        key: fields.get(_RECORD_FIELDS[key])
        for key in ("record_type", "record_id", "url")
    }
    return json.dumps(entry).encode() + b"\n"


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read normalized archives' sidecars as (file, offset, length, record_type, record_id, url)."""
    return spark.read.json(
        path, _SIDECAR_SCHEMA, mode="FAILFAST", pathGlobFilter=f"*{SIDECAR_SUFFIX}"
    )


def read_records(
    spark: SparkSession, path: str, where: Column | str = "true"
) -> DataFrame:
    """Read the records whose index rows match `where` from a directory of normalized archives.

    The columns are file, offset, record_type, record_id, url, date, refers_to, declared_digest,
    http_fields and payload. The payload is the body for HTTP messages and the full block otherwise.
    """
    folder = Folder.at(spark, path)

    def read_partition(entries: Iterator[tuple]) -> Iterator[tuple]:
        for (file, offset, _), member in folder.read_ranges(entries):
            fields, content = records.split_message(
                zlib.decompress(member, _GZIP_FORMAT)
            )
            http_fields = None
            payload = content.removesuffix(records.END_OF_RECORD)
            if fields.get("content-type", "").startswith("application/http"):
                http_fields, payload = records.split_message(payload)
            yield file, offset, *map(
                fields.get, _RECORD_FIELDS.values()
            ), http_fields, payload

    entries = materialize(
        read_index(spark, path).filter(where).select("file", "offset", "length")
    )
    total_bytes = entries.agg(F.sum("length")).first()[0] or 0
    n_tasks = get_task_count(spark, math.ceil(total_bytes / TASK_BYTES))
    partitioned_entries = entries.repartitionByRange(n_tasks, "file", "offset")
    return map_rows(
        partitioned_entries.sortWithinPartitions("file", "offset"),
        read_partition,
        _RECORD_SCHEMA,
    )
