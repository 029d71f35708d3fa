"""Compressed token id storage with random access by document.

Each document is a separate zstandard frame. Short frames compress poorly on their own, so all
frames share a dictionary trained on serialized id arrays. A store directory contains:

- `dictionary.zdict`: the compression dictionary.
- `ids-<part>-<attempt>.bin`: a header followed by frames. The header contains `MAGIC`, the bytes
  per id (2 or 4, little-endian) and the SHA-256 hash of the dictionary.
- `index/`: a Parquet table of (doc_id, file, offset, length, n_tokens, start), where `start` is the
  token count of all preceding documents. Data files not in the index are orphans from lost tasks.
- `store.json`: store metadata, including the header values. Written last.
"""

import hashlib
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    octet_length,
    when,
    xxhash64,
)

from reelsift.functions.columns import named
from reelsift.llm.batches import (
    rows_to_batches,
    map_batches,
    map_rows,
    iter_slices,
    sanitize_text,
)
from reelsift.llm.frames import add_partition_offsets, hash_sample
from reelsift.llm.storage import Folder, file_count, open_file
from reelsift.llm.tokens.tokenizer import (
    BATCH_BYTES,
    BatchTokenizer,
    broadcast_tokenizer,
)
from reelsift.runtime import materialize, settle, get_task_count

MAGIC = b"TOKENZ01"
# Target compressed bytes per read task.
TASK_BYTES = 64 * 2**20

_DICTIONARY_FILE = "dictionary.zdict"
_DESCRIPTION_FILE = "store.json"
_INDEX_SCHEMA = "doc_id bigint, file string, offset bigint, length bigint, n_tokens bigint, start bigint"
_FRAME_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_tokens": pa.int64(), "frame": pa.binary()}
)
_INDEX_ENTRY_SCHEMA = pa.schema(
    {"part": pa.int32(), "doc_id": pa.int64(), "file": pa.string()}
    | dict.fromkeys(["offset", "length", "n_tokens", "start"], pa.int64())
)
_DOCUMENT_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "start", "n_tokens"], pa.int64()) | {"ids": pa.binary()}
)
# The two write steps: text batches to `_FRAME_SCHEMA` rows, then to `_INDEX_ENTRY_SCHEMA` rows.
_Compressor = Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]]
_FileWriter = Callable[[Iterator[tuple]], Iterator[tuple]]


@dataclass(frozen=True)
class StoreSettings:
    """Compression and file size settings. These do not affect the stored token ids.

    The dictionary is trained on at most `sample_documents` documents of at most
    `sample_text_bytes` each, since short documents benefit from it most.
    """

    level: int = 3
    dictionary_bytes: int = 2**16
    sample_documents: int = 2_000
    sample_text_bytes: int = 2**12
    file_bytes: int = 64 * 2**20


@dataclass(frozen=True)
class _Codec:
    """The id width and dictionary used to compress and decompress a store's frames."""

    id_bytes: int
    dictionary: bytes

    def header(self) -> bytes:
        return MAGIC + bytes([self.id_bytes]) + hashlib.sha256(self.dictionary).digest()

    def description(self) -> dict:
        digest = hashlib.sha256(self.dictionary).hexdigest()
        return {
            "format": MAGIC.decode(),
            "id_bytes": self.id_bytes,
            "dictionary_sha256": digest,
        }

    def compressor(self, level: int) -> zstandard.ZstdCompressor:
        zstd_dict = zstandard.ZstdCompressionDict(self.dictionary)
        return zstandard.ZstdCompressor(
            level, zstd_dict, write_checksum=True, write_dict_id=False
        )

    def decompressor(self) -> zstandard.ZstdDecompressor:
        return zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        )


def _serialize(
    tokenizer: BatchTokenizer, texts: pa.Array, end_id: int, id_bytes: int
) -> Iterator[bytes]:
    """Yield each text's token ids, followed by `end_id`, as little-endian unsigned integers."""
    terminator = end_id.to_bytes(id_bytes, "little")
    for ids, offsets in tokenizer.encode(texts):
        data = ids.astype(f"<u{id_bytes}").tobytes()
        for start, end in pairwise(offsets.tolist()):
            yield data[start * id_bytes : end * id_bytes] + terminator


def _train_codec(
    texts: DataFrame, tokenizer_bc: Broadcast, end_id: int, settings: StoreSettings
) -> _Codec:
    tokenizer = BatchTokenizer(tokenizer_bc.value)
    id_bytes = 2 if max(tokenizer.largest_id, end_id) < 2**16 else 4
    short_text = when(octet_length("text") <= settings.sample_text_bytes, col("text"))
    sample_df = hash_sample(
        texts.withColumn("text", short_text), ["doc_id"], settings.sample_documents
    )
    sample_texts = sample_df.toArrow()["text"].drop_null().combine_chunks()
    samples = list(_serialize(tokenizer, sample_texts, end_id, id_bytes))
    if sum(map(len, samples)) <= settings.dictionary_bytes or len(samples) < 10:
        # Not enough training data, so use the raw samples as the dictionary.
        return _Codec(
            id_bytes, (bytes(8) + b"".join(samples))[: settings.dictionary_bytes]
        )
    zstd_dict = zstandard.train_dictionary(
        settings.dictionary_bytes, samples, k=256, d=8, level=settings.level
    )
    return _Codec(id_bytes, zstd_dict.as_bytes())


def _build_compressor(
    tokenizer_bc: Broadcast, end_id: int, codec: _Codec, level: int
) -> _Compressor:
    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        tokenizer = BatchTokenizer(tokenizer_bc.value)
        compressor = codec.compressor(level)
        for batch in batches:
            for row_slice in iter_slices(batch["text"], BATCH_BYTES):
                payloads = _serialize(
                    tokenizer, batch["text"][row_slice], end_id, codec.id_bytes
                )
                for doc_id, payload in zip(
                    batch["doc_id"][row_slice].to_pylist(), payloads
                ):
                    yield doc_id, len(payload) // codec.id_bytes, compressor.compress(
                        payload
                    )

    return compress


def _write_file(
    folder: Folder, header: bytes, frames: Iterator[tuple]
) -> Iterator[tuple]:
    """Write a task's frames to one file and yield their index entries."""
    first_row = next(frames, None)
    if first_row is None:
        return
    task_context = TaskContext.get()
    partition_id = task_context.partitionId()
    offset = len(header)
    token_offset = 0
    # Row order can differ between task attempts, so they must not overwrite each other's files.
    name = f"ids-{partition_id:07}-{task_context.taskAttemptId()}.bin"
    with folder.write(name) as file:
        file.write(header)
        for doc_id, n_tokens, frame in chain([first_row], frames):
            file.write(frame)
            yield partition_id, doc_id, name, offset, len(frame), n_tokens, token_offset
            offset, token_offset = offset + len(frame), token_offset + n_tokens


def _write_range_partitioned(
    texts: DataFrame, compress: _Compressor, write: _FileWriter, file_bytes: int
) -> DataFrame:
    """Write files range-partitioned by `doc_id` and return their index entries."""
    # Compress before sorting: frames are smaller than texts, and the sort reads its input twice.
    frames = map_batches(
        texts,
        lambda batches: rows_to_batches(_FRAME_SCHEMA, compress(batches)),
        _FRAME_SCHEMA,
    )
    frames = materialize(frames.withColumn("serial", monotonically_increasing_id()))
    total_bytes = frames.agg(F.sum(octet_length("frame"))).first()[0] or 0
    n_files = file_count(texts.sparkSession, total_bytes, file_bytes)
    sort_keys = ["doc_id", xxhash64("frame"), "serial"]
    sorted_frames = frames.repartitionByRange(n_files, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return settle(map_rows(sorted_frames.drop("serial"), write, _INDEX_ENTRY_SCHEMA))


def _write_existing_partitions(
    texts: DataFrame, compress: _Compressor, write: _FileWriter
) -> DataFrame:
    """Write one file per partition of `texts` and return the index entries."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(_INDEX_ENTRY_SCHEMA, write(compress(batches)))

    return materialize(map_batches(texts, write_partition, _INDEX_ENTRY_SCHEMA))


class TokenStore:
    """A fully written token store. Opening it validates the dictionary against its stored hash."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder.at(spark, path)
        with open_file(self._folder.file_uri(_DESCRIPTION_FILE)) as file:
            self.description = json.loads(file.read())
        with open_file(self._folder.file_uri(_DICTIONARY_FILE)) as file:
            self._codec = _Codec(self.description["id_bytes"], file.read())
        if not self._codec.description().items() <= self.description.items():
            raise ValueError(
                f"The dictionary in {path} is not the one the store was written with."
            )

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_file: str,
        end_id: int,
        doc_id: str = "doc_id",
        text: str = "text",
        settings: StoreSettings = StoreSettings(),
        keep_order: bool = False,
    ) -> Self:
        """Tokenize each full text, append `end_id`, and write the token ids to a new directory.

        Each row is one document; null or empty text is stored as just `end_id`. Documents are
        sorted by integer id, nulls first. Rows with duplicate ids are all kept and are adjacent.
        Other columns are ignored, and empty input produces an empty store.

        With `keep_order`, there is no sort or shuffle: each partition of `docs` becomes one file,
        in its existing row order. Use this to preserve the order of a pre-shuffled data mix.
        """
        spark = docs.sparkSession
        folder = Folder.create(spark, path)
        tokenizer_bc = broadcast_tokenizer(spark, tokenizer_file)
        id_col = named(doc_id).cast("bigint")
        texts = docs.select(id_col.alias("doc_id"), sanitize_text(text).alias("text"))
        codec = _train_codec(texts, tokenizer_bc, end_id, settings)

        compress = _build_compressor(tokenizer_bc, end_id, codec, settings.level)
        write = partial(_write_file, folder, codec.header())
        if keep_order:
            entries = _write_existing_partitions(texts, compress, write)
        else:
            entries = _write_range_partitioned(
                texts, compress, write, settings.file_bytes
            )
        add_partition_offsets(entries, "n_tokens").write.parquet(f"{path}/index")
        total_bytes = entries.agg(F.sum("length")).first()[0] or 0

        with folder.write(_DICTIONARY_FILE) as file:
            file.write(codec.dictionary)
        with folder.write(_DESCRIPTION_FILE) as file:
            tokenizer_hash = hashlib.sha256(tokenizer_bc.value.encode()).hexdigest()
            metadata = {
                "end_id": end_id,
                "tokenizer_sha256": tokenizer_hash,
                "frame_bytes": total_bytes,
            }
            file.write(json.dumps(codec.description() | metadata, indent=2).encode())
        return cls(spark, path)

    def index(self) -> DataFrame:
        """Return each document's file location, token count and global token offset."""
        return self._spark.read.schema(_INDEX_SCHEMA).parquet(
            f"{self._folder.path}/index"
        )

    def read(self, where: Column | str = "true") -> DataFrame:
        """Return (doc_id, start, n_tokens, ids) for documents whose index rows match `where`.

        Only matching frames are fetched. `ids` contains little-endian unsigned 32-bit integers.
        """
        folder, codec = self._folder, self._codec

        def read_partition(entries: Iterator[tuple]) -> Iterator[tuple]:
            decompressor = codec.decompressor()
            for (*_, doc_id, token_offset), frame in folder.read_ranges(
                entries, codec.header()
            ):
                ids = np.frombuffer(
                    decompressor.decompress(frame), f"<u{codec.id_bytes}"
                )
                yield doc_id, token_offset, len(ids), ids.astype("<u4").tobytes()

        entries = (
            self.index()
            .filter(where)
            .select("file", "offset", "length", "doc_id", "start")
        )
        n_splits = file_count(self._spark, self.description["frame_bytes"], TASK_BYTES)
        n_tasks = get_task_count(self._spark, n_splits)
        sorted_entries = entries.repartitionByRange(
            n_tasks, "start"
        ).sortWithinPartitions("start")
        return map_rows(sorted_entries, read_partition, _DOCUMENT_SCHEMA)
