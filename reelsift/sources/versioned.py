"""Versioned Parquet tables for merges and streaming sinks.

Each version has its own directory and is visible only after Spark commits the write. An interrupted
write therefore leaves the previous table state readable, and retrying a committed write is a no-op.
Committed versions are never rewritten or deleted.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelsift.operators.joins import prefilter_by_keys
from reelsift.operators.ordering import latest_per_key
from reelsift.runtime import create_local_table, materialize
from reelsift.sources.files import list_complete_outputs, is_complete

COMPACT_AFTER_VERSIONS = 32


class AppendTable:
    """An append-only table, read as the union of all its versions."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self._schema = schema
        self._empty = create_local_table(spark, [], f"{schema}, version bigint")
        self.columns = self._empty.columns[:-1]

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        dir_names = list_complete_outputs(self.spark, f"{self.path}/version=*")
        return sorted(int(name.removeprefix("version=")) for name in dir_names)

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self._scan(self.versions()).drop("version")

    def read_version(self, version: int) -> DataFrame:
        """Read one committed version without listing the others. Version -1 is empty."""
        return self._scan([version] if version >= 0 else []).drop("version")

    def write(self, df: DataFrame, version: int) -> DataFrame:
        """Write `df` as `version` unless already committed, and return that version's rows."""
        if not is_complete(self.spark, self._folder(version)):
            df.select(self.columns).write.mode("overwrite").parquet(
                self._folder(version)
            )
        return self.read_version(version)

    def write_rows(self, rows: Iterable[Sequence], version: int) -> DataFrame:
        """Like `write`, but for a small number of local tuples, such as fitted parameters."""
        return self.write(
            create_local_table(self.spark, rows, self._schema).coalesce(1), version
        )

    def add(self, df: DataFrame) -> None:
        """Write `df` as the next version, unless it is empty."""
        df = materialize(df)
        if not df.isEmpty():
            self.write(df, max(self.versions(), default=-1) + 1)

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def _scan(self, versions: Sequence[int]) -> DataFrame:
        if not versions:
            return self._empty
        reader = self.spark.read.schema(self._empty.schema).option(
            "basePath", self.path
        )
        return reader.parquet(*map(self._folder, versions))


class SnapshotTable(AppendTable):
    """A table in which each version is a full snapshot that supersedes the previous one."""

    def read(self) -> DataFrame:
        return self._scan(self.versions()[-1:]).drop("version")


class UpsertTable(AppendTable):
    """A merge-on-read table with one row per key. Each version holds only the upserted rows.

    Writes never read existing data. `compact` merges all versions into a snapshot, so readers scan
    only that and later versions, and older ones can be expired by the storage retention policy.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self._snapshots = SnapshotTable(spark, f"{path}/_snapshots", schema)

    def read(self, needed_by: DataFrame | None = None) -> DataFrame:
        """Read the latest row per key. If `needed_by` is given, keys not in it may be omitted.

        Prefiltering lets a small merge find its existing rows without shuffling the whole table.
        """
        return self._overlay(*self._base_and_changes(), needed_by)

    def compact(self, after_versions: int = COMPACT_AFTER_VERSIONS) -> None:
        """Write a snapshot if at least `after_versions` versions were added since the last one."""
        base_df, delta_versions = self._base_and_changes()
        if delta_versions and len(delta_versions) >= after_versions:
            self._snapshots.write(
                self._overlay(base_df, delta_versions), delta_versions[-1]
            )

    def _base_and_changes(self) -> tuple[DataFrame, list[int]]:
        """Return the latest snapshot (or the first version, if none) and later version numbers."""
        snapshot_versions = self._snapshots.versions()
        versions = self.versions()
        if not snapshot_versions:
            return self._scan(versions[:1]), versions[1:]
        delta_versions = [
            version for version in versions if version > snapshot_versions[-1]
        ]
        return self._snapshots.read_version(snapshot_versions[-1]), delta_versions

    def _overlay(
        self,
        base_df: DataFrame,
        delta_versions: list[int],
        needed_by: DataFrame | None = None,
    ) -> DataFrame:
        def prefilter(df: DataFrame) -> DataFrame:
            return (
                df if needed_by is None else prefilter_by_keys(df, needed_by, self.key)
            )

        base_df = prefilter(base_df).select(self.columns)
        if not delta_versions:
            return base_df
        changes_df = prefilter(self._scan(delta_versions))
        if len(delta_versions) > 1:
            changes_df = latest_per_key(changes_df, self.key, ["version"])
        unchanged_df = base_df.join(changes_df.select(self.key), self.key, "left_anti")
        return unchanged_df.select(self.columns).unionByName(
            changes_df.select(self.columns)
        )
