"""Binary file I/O for Spark tasks, in a directory shared by all executors.

Tasks access files through PyArrow, which supports mounted file systems, HDFS, S3, GCS and Azure.
"""

import math
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import Self

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import SparkSession

BUFFER_BYTES = 4 * 2**20


def qualify_path(spark: SparkSession, path: str) -> str:
    """Resolve `path`, which may be relative or lack a scheme, to the full URI Spark would use."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
    uri = file_system.makeQualified(hadoop_path).toUri().toASCIIString()
    return uri.replace("s3a://", "s3://", 1)


def file_count(spark: SparkSession, total_bytes: int, file_bytes: int) -> int:
    """Return the file count: one per shuffle partition, or more to stay within `file_bytes`."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, math.ceil(total_bytes / file_bytes))


def open_file(uri: str) -> pa.NativeFile:
    """Open a file by URI or absolute path for reading raw bytes, without decompression."""
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_input_file(path)


@dataclass(frozen=True)
class Folder:
    """A shared directory. Spark readers and writers use `path`; tasks use `uri`."""

    path: str
    uri: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Self:
        """Return a handle to the existing directory at `path`."""
        return cls(path, qualify_path(spark, path))

    @classmethod
    def create(cls, spark: SparkSession, path: str) -> Self:
        """Create an output directory. Raise `FileExistsError` if it exists and is not empty."""
        folder = cls.at(spark, path)
        file_system, fs_path = FileSystem.from_uri(folder.uri)
        file_system.create_dir(fs_path)
        if file_system.get_file_info(FileSelector(fs_path)):
            raise FileExistsError(f"The output folder {path} is not empty.")
        return folder

    def file_uri(self, name: str) -> str:
        """Return the URI of a file in this directory."""
        return f"{self.uri}/{name}"

    @contextmanager
    def write(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a temporary file and rename it to `name` on success.

        A failed attempt leaves behind a hidden temporary file, which readers ignore.
        """
        file_system, fs_path = FileSystem.from_uri(self.uri)
        temp_path = posixpath.join(fs_path, f".{uuid.uuid4().hex}.draft")
        with file_system.open_output_stream(
            temp_path, buffer_size=BUFFER_BYTES
        ) as stream:
            yield stream
        file_system.move(temp_path, posixpath.join(fs_path, name))

    def read_ranges(
        self, entries: Iterable[tuple], header: bytes = b""
    ) -> Iterator[tuple[tuple, bytes]]:
        """Yield (entry, bytes) for each index entry of the form (file, offset, length, ...).

        Contiguous byte ranges are coalesced into a single read. Every file must start with
        `header`.
        """
        for name, file_entries in groupby(entries, itemgetter(0)):
            with open_file(self.file_uri(name)) as file:
                if file.read(len(header)) != header:
                    raise ValueError(
                        f"{name} does not belong with the other files in {self.path}."
                    )
                for group in _group_contiguous_entries(file_entries):
                    start = group[0][1]
                    data = file.read_at(group[-1][1] + group[-1][2] - start, start)
                    for entry in group:
                        yield entry, data[
                            entry[1] - start : entry[1] - start + entry[2]
                        ]


def _group_contiguous_entries(entries: Iterable[tuple]) -> Iterator[list[tuple]]:
    group, end = [], None
    for entry in entries:
        _, offset, length, *_ = entry
        if group and (offset != end or end - group[0][1] >= BUFFER_BYTES):
            yield group
            group = []
        group.append(entry)
        end = offset + length
    if group:
        yield group
