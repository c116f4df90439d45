"""Versioned Parquet tables that persist across runs and are updated atomically.

Each change is written to its own directory, `<table>/version=<n>`, and is committed once Spark writes its _SUCCESS
marker. An interrupted write is invisible to readers and is overwritten by the next attempt; committed data is
immutable. A table supports only one writer at a time.
"""

from abc import ABC, abstractmethod
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, when
from pyspark.sql.types import StructType

from meterworks import storage
from meterworks.operators.frames import (
    to_struct_type,
    collect_distinct_values,
    is_one_of,
    create_empty_df,
)
from meterworks.operators.joins import without_keys
from meterworks.session import cached
from meterworks.sinks.tables import rebalance_by, replace_table

FOLDERS_PER_LEVEL = 8

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _parse_version(folder: str) -> int:
    return int(folder.split("/")[0].removeprefix("version="))


def _parse_level(folder: str) -> int:
    return int(folder.rpartition("/level=")[2])


class VersionedTable:
    """A table stored as one folder per version. Partition columns must be low-cardinality, such as days or months."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = to_struct_type(schema)
        self.partition_by = list(partition_by)

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return sorted(
            map(
                _parse_version,
                storage.glob_paths(self.spark, self.path, "version=*/_SUCCESS"),
            )
        )

    def next_version(self) -> int:
        return max(self.versions(), default=-1) + 1

    def commit(self, rows: DataFrame, version: int | None = None) -> None:
        version = self.next_version() if version is None else version
        replace_table(
            rows.select(self.schema.names),
            f"{self.path}/version={version}",
            self.partition_by,
        )

    def read(self) -> DataFrame:
        return self.read_versions(self.versions())

    def read_versions(self, versions: Sequence[int]) -> DataFrame:
        return self._read_folders([f"version={version}" for version in versions])

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        df = reader.parquet(
            *(storage.escape_glob(f"{self.path}/{folder}") for folder in folders)
        )
        return df.select(self.schema.names)


class _SupersedingTable(VersionedTable, ABC):
    """A versioned table in which newer partition folders can supersede older ones."""

    def read(self) -> DataFrame:
        folders = self._partition_folders()
        active_folders = self._current(folders)
        # Read a fully active version through a single path instead of one path per partition.
        partial_versions = set(map(_parse_version, set(folders) - set(active_folders)))
        paths = {
            (
                folder
                if _parse_version(folder) in partial_versions
                else folder.partition("/")[0]
            )
            for folder in active_folders
        }
        return self._read_folders(sorted(paths))

    def superseded_folders(self) -> list[str]:
        """Return the partition folders that are no longer read, for the owner's retention policy to remove."""
        folders = self._partition_folders()
        return [
            f"{self.path}/{folder}"
            for folder in sorted(set(folders) - set(self._current(folders)))
        ]

    def _partition_folders(self) -> list[str]:
        committed_versions = set(self.versions())
        pattern = "/".join(["version=*", *(f"{name}=*" for name in self.partition_by)])
        folders = storage.glob_paths(self.spark, self.path, pattern)
        return sorted(
            (
                folder
                for folder in folders
                if _parse_version(folder) in committed_versions
            ),
            key=_parse_version,
        )

    @abstractmethod
    def _current(self, folders: list[str]) -> list[str]:
        """Return the folders that have not been superseded. `folders` must be sorted oldest first."""


class AppendTable(_SupersedingTable):
    """An append table with automatic tiered compaction.

    Each partition's folders are organized into levels. A batch is written at level 0 unless it would fill that
    level, in which case it is compacted with the level's rows and promoted to the next, in the same commit. Read
    and write amplification therefore grow logarithmically with the number of batches.

    With `committed_by`, a version is visible only once that table commits the same version, so both change atomically.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str],
        committed_by: VersionedTable | None = None,
    ):
        schema_with_level = StructType(list(to_struct_type(schema))).add(
            "level", "integer"
        )
        super().__init__(spark, path, schema_with_level, [*partition_by, "level"])
        self._keys = list(partition_by)
        self._committed_by = committed_by

    def versions(self) -> list[int]:
        return (
            self._committed_by.versions() if self._committed_by else super().versions()
        )

    def read(self) -> DataFrame:
        return super().read().drop("level")

    def append(
        self,
        rows: DataFrame,
        partitions: Sequence[tuple],
        keep: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Append `rows`, which must span exactly `partitions`. `keep` filters existing rows during compaction."""
        folders_by_partition = self._by_partition(self._partition_folders())
        promotions = defaultdict(list)
        folders_to_compact = []
        for values in partitions:
            segments = (
                f"{key}={_NULL_PARTITION if value is None else value}"
                for key, value in zip(self._keys, values)
            )
            active_folders = folders_by_partition["/".join(segments)]
            level_counts = Counter(map(_parse_level, active_folders))
            if level := next(
                level
                for level in count()
                if level_counts[level] < FOLDERS_PER_LEVEL - 1
            ):
                promotions[level].append(values)
                folders_to_compact += [
                    folder for folder in active_folders if _parse_level(folder) < level
                ]
        if folders_to_compact:
            rows = rebalance_by(
                rows.unionByName(
                    keep(self._read_folders(folders_to_compact).drop("level"))
                ),
                self._keys,
            )
        level_exprs = (
            when(is_one_of(self._keys, values), level)
            for level, values in promotions.items()
        )
        if partitions:
            self.commit(rows.withColumn("level", coalesce(*level_exprs, lit(0))))

    def append_missing(
        self, rows: DataFrame, keys: Sequence[str], among: Column | None = None
    ) -> None:
        """Insert rows whose keys are not in the table, using null-safe equality. `rows` must be unique on `keys`.

        `among` prunes the comparison to the partitions that could contain matching keys, so the cost scales with
        the size of the batch rather than the table. Nothing is written if there are no new rows.
        """
        existing_df = self.read() if among is None else self.read().filter(among)
        with cached(
            without_keys(rows, existing_df, keys).select(existing_df.columns)
        ) as new_df:
            self.append(
                rebalance_by(new_df, self._keys),
                collect_distinct_values(new_df, self._keys),
            )

    def _current(self, folders: list[str]) -> list[str]:
        return [
            folder
            for active_folders in self._by_partition(folders).values()
            for folder in active_folders
        ]

    @staticmethod
    def _by_partition(folders: list[str]) -> dict[str, list[str]]:
        """Group the active folders by partition. A compacted folder supersedes all earlier ones at lower levels."""
        active = defaultdict(list)
        for folder in folders:
            partition = "/".join(folder.split("/")[1:-1])
            active[partition] = [
                *(
                    old
                    for old in active[partition]
                    if _parse_level(old) >= _parse_level(folder)
                ),
                folder,
            ]
        return active


class MergeTable(_SupersedingTable):
    """A copy-on-write table: each version rewrites the affected partitions, and reads use the latest copy of each."""

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        version: int | None = None,
    ) -> None:
        """Rewrite the partitions affected by `changes_df` with `merge_fn(existing_df, changes_df)`."""
        with cached(changes_df):
            affected_partitions = collect_distinct_values(changes_df, self.partition_by)
            if affected_partitions:
                existing_df = self.read().filter(
                    is_one_of(self.partition_by, affected_partitions)
                )
                self.commit(
                    rebalance_by(merge_fn(existing_df, changes_df), self.partition_by),
                    version,
                )

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Insert `rows`, replacing any existing rows with the same keys."""
        self.merge(
            rows,
            lambda existing_df, changes_df: without_keys(
                existing_df, changes_df, keys
            ).unionByName(changes_df),
        )

    def _current(self, folders: list[str]) -> list[str]:
        return list({folder.partition("/")[2]: folder for folder in folders}.values())
