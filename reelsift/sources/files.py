"""I/O for Parquet tables, CSV with headers and text reports on any Spark-supported file system."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, when, xxhash64
from pyspark.sql.types import StringType, StructField, StructType

from reelsift.functions.columns import deduplicate_column_names
from reelsift.runtime import create_local_table

# RFC 4180: quotes are doubled, backslashes are literal and whitespace is part of the value.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_STRICT_READ_OPTIONS = {
    **_CSV_DIALECT,
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}
_ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` and return a DataFrame that reads from it."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str, header: Sequence[str] | None = None) -> None:
    """Overwrite `path` with CSV files with headers. Nulls and empty strings become empty fields.

    `header` defaults to the column names and may contain names that differ only by case.
    """
    options = {"lineSep": "\n", "emptyValue": "", "timestampNTZFormat": _ISO_TIMESTAMP}
    with _with_column_names(df, list(header or df.columns)) as renamed:
        renamed.write.mode("overwrite").options(**_CSV_DIALECT, **options).csv(path)


@contextmanager
def _with_column_names(df: DataFrame, names: list[str]) -> Iterator[DataFrame]:
    """Yield `df` with columns renamed to `names`, in a separate case-sensitive session if needed."""
    if len({name.lower() for name in names}) == len(names):
        yield df.toDF(*names)
        return
    view = f"renamed_{uuid.uuid4().hex}"
    session = df.sparkSession.newSession()
    session.conf.set("spark.sql.caseSensitive", True)
    df.createGlobalTempView(view)
    try:
        database = session.conf.get("spark.sql.globalTempDatabase")
        yield session.table(f"{database}.{view}").toDF(*names)
    finally:
        session.catalog.dropGlobalTempView(view)


def write_csv_report(
    df: DataFrame, path: str, order_by: Sequence[Column | str] = ()
) -> None:
    """Write an aggregated result as a single CSV file, sorted by `order_by` if given."""
    report = df.repartition(1)
    write_csv(report.sortWithinPartitions(*order_by) if order_by else report, path)


def read_csv(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read `write_csv` output. A header or value that does not match `schema` fails the job."""
    # An explicit line separator preserves line breaks inside quoted fields.
    return (
        spark.read.schema(schema)
        .options(**_STRICT_READ_OPTIONS, lineSep="\n")
        .csv(path)
    )


def read_csv_fields(
    spark: SparkSession,
    path: str,
    null_tokens: Sequence[str],
    quoted_line_breaks: bool = True,
    line_ending: str | None = None,
) -> tuple[list[str], DataFrame]:
    """Read arbitrary CSV files, returning the header and string columns `field_0`, `field_1`, etc.

    With `quoted_line_breaks`, files are not splittable and each is read by a single task. Otherwise
    they are split across tasks. By default, `line_ending` is detected from the header line.
    """
    line_ending = line_ending or _detect_line_ending(spark, path)
    options = {**_CSV_DIALECT, "multiLine": quoted_line_breaks, "lineSep": line_ending}
    preview = spark.read.options(**options).csv(path, header=False)
    header = preview.first()
    if header is None:
        raise ValueError(f"There is no CSV header at {path}.")
    names = [name or f"column_{index}" for index, name in enumerate(header, start=1)]

    # Spark validates each file's header against the schema only if the names are usable unchanged.
    is_valid_header = deduplicate_column_names(names) == list(header)
    schema = StructType(
        [StructField(name, StringType()) for name in deduplicate_column_names(names)]
    )
    reader = spark.read.options(
        **options, mode="FAILFAST", enforceSchema=not is_valid_header
    )
    raw = reader.csv(path, schema).toDF(
        *(f"field_{index}" for index in range(len(names)))
    )
    fields = [when(~col(c).isin(*null_tokens), col(c)).alias(c) for c in raw.columns]
    return names, raw.select(fields)


def _detect_line_ending(spark: SparkSession, path: str) -> str:
    first_line = spark.read.text(path, lineSep="\n").first()
    return "\r\n" if first_line and first_line.value.endswith("\r") else "\n"


def write_text_report(lines: DataFrame, path: str, order_by: Sequence[str]) -> None:
    """Overwrite `path` with a single UTF-8 file of the `line` column, sorted by `order_by`."""
    ordered = lines.repartition(1).sortWithinPartitions(*order_by)
    ordered.select("line").write.mode("overwrite").text(path)


def write_lines(spark: SparkSession, lines: Sequence[str], path: str) -> None:
    """Overwrite the report at `path` with the given lines."""
    numbered = create_local_table(spark, enumerate(lines), "line_no int, line string")
    write_text_report(numbered, path, ["line_no"])


def list_complete_outputs(spark: SparkSession, pattern: str) -> list[str]:
    """List the names of directories that match the glob `pattern` and have a `_SUCCESS` marker."""
    context = spark.sparkContext
    markers = context._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    statuses = markers.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(
        markers
    )
    return sorted(status.getPath().getParent().getName() for status in statuses or [])


def fingerprint(spark: SparkSession, path: str) -> str:
    """Fingerprint the files at `path` by name, size and modification time, without opening them."""
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    summary = files.agg(
        count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    )
    return "{} files, hash {}".format(*summary.first())


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether Spark finished writing the output at `path`."""
    return bool(list_complete_outputs(spark, path))
