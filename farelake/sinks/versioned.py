"""A keyed Parquet table with atomic merges.

Parquet cannot swap files atomically, so every write goes to a new directory and becomes visible only once
a small pointer file references it:

    <root>/write=w_<id>/<partition directories>/part-*.parquet
    <root>/_pointer_0.json and _pointer_1.json

Commits alternate between the two pointers, so a crash while writing one leaves the other intact. No version
history is kept. Only one writer at a time is supported; a commit that detects a concurrent change fails.
"""

from __future__ import annotations

import json
import time
from collections import Counter, deque
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake.operators.frames import rebalance_for_write
from farelake.operators.merge import find_new_rows, upserted
from farelake.sinks import catalog
from farelake.storage import ManagedFolder, Storage

# How long a replaced directory is retained so that in-flight queries can finish.
RETENTION_SECONDS = 24 * 3600

Partition = tuple[str | None, ...]


@dataclass(frozen=True)
class Version:
    number: int
    schema: dict
    partition_by: list[str]
    folders: list[str]
    batch_id: int


_EMPTY_VERSION = Version(number=0, schema={}, partition_by=[], folders=[], batch_id=-1)


def partition_of(folder: str) -> Partition:
    """Parse the partition values, as strings, from a directory path listed in a version."""
    values = (unquote(segment.partition("=")[2]) for segment in folder.split("/")[1:])
    return tuple(
        None if value == "__HIVE_DEFAULT_PARTITION__" else value for value in values
    )


def partition_values_as_strings(columns: Sequence[str]) -> Column:
    """Return a row's partition values in the format of ``partition_of``, with empty strings as null."""
    return F.array(
        *(F.nullif(F.col(column).cast("string"), F.lit("")) for column in columns)
    ).cast("array<string>")


class VersionedTable:
    """A Parquet table with atomic commits.

    For merges, the keys must determine ``partition_by``, so that matching rows are in the same partition.

    Writes take an optional ``batch_id``. A batch whose ID is not greater than the last committed ID is
    skipped as already applied, which makes micro-batch replays idempotent.
    """

    def __init__(
        self, spark: SparkSession, root: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.partition_by = tuple(partition_by)
        self._storage = Storage(spark)
        self.root = self._storage.qualify(root)
        self._own_folders: dict[str, ManagedFolder] = {}
        self._replaced: deque[tuple[float, ManagedFolder]] = deque()

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> VersionedTable:
        """Open an existing table using its stored partition columns."""
        return cls(spark, root, cls(spark, root)._current().partition_by)

    def exists(self) -> bool:
        return self._latest() is not _EMPTY_VERSION

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._commit(_EMPTY_VERSION, schema, add=[])

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the current version, optionally pruned to ``partitions``. Only the selected directories are listed."""
        version = self._current()
        folders = (
            version.folders
            if partitions is None
            else _filter_partition_folders(version.folders, partitions)
        )
        return self._read(folders, StructType.fromJson(version.schema))

    def has_applied(self, batch_id: int | None) -> bool:
        return batch_id is not None and batch_id <= self._latest().batch_id

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append rows without reading existing data."""
        if not self.has_applied(batch_id):
            self._commit(
                self._latest(), df.schema, add=self._write(df), batch_id=batch_id
            )

    def replace(self, df: DataFrame) -> None:
        base_version = self._latest()
        self._commit(
            base_version, df.schema, add=self._write(df), drop=base_version.folders
        )

    def merge(
        self,
        source_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> set[Partition]:
        """Overwrite the affected partitions with ``merge_fn(target_df, source_df)`` and return those partitions.

        Source rows for new partitions are written unchanged. ``source_df`` is evaluated only once.
        """
        if self.has_applied(batch_id):
            return set()
        base_version = self._latest()
        schema = source_df.schema
        staged_folders = self._write(source_df)
        affected_partitions = set(map(partition_of, staged_folders))
        target_folders = _filter_partition_folders(
            base_version.folders, affected_partitions
        )
        overlapping_folders = _filter_partition_folders(
            staged_folders, set(map(partition_of, target_folders))
        )
        new_folders = sorted(set(staged_folders) - set(overlapping_folders))
        if overlapping_folders:
            new_folders += self._write(
                merge_fn(
                    self._read(target_folders, schema),
                    self._read(overlapping_folders, schema),
                )
            )
        self._commit(
            base_version,
            schema,
            add=new_folders,
            drop=target_folders,
            batch_id=batch_id,
        )
        return affected_partitions

    def upsert(
        self, source_df: DataFrame, keys: Sequence[str], batch_id: int | None = None
    ) -> None:
        """Update matched rows and insert unmatched rows. ``source_df`` must be unique on ``keys``."""
        self.merge(
            source_df,
            lambda target_df, updates_df: upserted(target_df, updates_df, keys),
            batch_id,
        )

    def insert_unseen(
        self, source_df: DataFrame, keys: Sequence[str], batch_id: int | None = None
    ) -> None:
        """Insert rows whose key is not in the table, scanning only the key columns of the affected partitions.

        ``source_df`` should be materialized or cached, because its partition columns are read in a separate pass.
        """
        if self.has_applied(batch_id):
            return
        base_version = self._latest()
        if base_version.folders:
            partitions_df = (
                source_df.select(*self.partition_by)
                .distinct()
                .select(partition_values_as_strings(self.partition_by))
            )
            target_folders = _filter_partition_folders(
                base_version.folders,
                {tuple(values) for (values,) in partitions_df.collect()},
            )
            source_df = find_new_rows(
                self._read(target_folders, source_df.schema), source_df, keys
            )
        self._commit(
            base_version,
            source_df.schema,
            add=self._write(source_df),
            batch_id=batch_id,
        )

    def rewrite(
        self,
        partitions: Collection[Partition],
        layout_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the given partitions using the task partitioning and sort order produced by ``layout_fn``."""
        base_version = self._current()
        if target_folders := _filter_partition_folders(
            base_version.folders, partitions
        ):
            schema = StructType.fromJson(base_version.schema)
            df = layout_fn(self._read(target_folders, schema))
            self._commit(
                base_version,
                schema,
                add=self._write(df, arranged=True),
                drop=target_folders,
            )

    def partitions(self) -> Counter[Partition]:
        """Return the directory count of each non-empty partition, using only table metadata."""
        return Counter(map(partition_of, self._latest().folders))

    def unused_folders(self) -> list[str]:
        """List directories not referenced by the current version, for a retention job to delete.

        Delete them only while no writer is active. A running job cleans up only the directories it wrote itself.
        """
        referenced_paths = {
            f"{self.root}/{folder}" for folder in self._latest().folders
        }
        return [
            path
            for path in self._leaf_folders(f"{self.root}/write=*")
            if path not in referenced_paths
        ]

    def register(self, table: str) -> None:
        """Register the current version in the catalog as an external table."""
        version = self._current()
        columns = ["write", *self.partition_by]
        schema = StructType.fromJson(version.schema).add("write", "string").toDDL()
        catalog.create_external_table(
            self.spark, table, self.root, schema, partition_by=columns
        )
        locations = {
            partition_of("/" + folder): f"{self.root}/{folder}"
            for folder in version.folders
        }
        catalog.add_partitions(self.spark, table, columns, locations)

    def _pointer(self, number: int) -> str:
        return f"{self.root}/_pointer_{number % 2}.json"

    def _pointed_at(self, path: str) -> Version:
        """Read a pointer file. Return the empty version if it is missing or partially written; raise on other errors."""
        try:
            return (
                Version(**json.loads(self._storage.read_text(path)))
                if self._storage.exists(path)
                else _EMPTY_VERSION
            )
        except json.JSONDecodeError:
            return _EMPTY_VERSION
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() in (
                "ChecksumException",
                "EOFException",
            ):
                return _EMPTY_VERSION
            raise

    def _latest(self) -> Version:
        return max(
            (self._pointed_at(self._pointer(number)) for number in (0, 1)),
            key=lambda version: version.number,
        )

    def _current(self) -> Version:
        if (version := self._latest()) is _EMPTY_VERSION:
            raise FileNotFoundError(f"there is no table at {self.root}")
        return version

    def _leaf_folders(self, pattern: str) -> list[str]:
        partition_glob = "".join(f"/{column}=*" for column in self.partition_by)
        return list(self._storage.glob(pattern + partition_glob))

    def _read(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(schema).option("basePath", self.root)
        return reader.parquet(*(f"{self.root}/{folder}" for folder in folders)).select(
            *schema.names
        )

    def _write(self, df: DataFrame, arranged: bool = False) -> list[str]:
        """Write ``df`` to a new, uncommitted directory and return its partition directories."""
        folder = self._storage.new_folder(self.root, "write=w")
        self._own_folders[folder.name] = folder
        df = df if arranged else rebalance_for_write(df, self.partition_by)
        df.write.parquet(
            folder.path, mode="append", partitionBy=list(self.partition_by)
        )
        return [path[len(self.root) + 1 :] for path in self._leaf_folders(folder.path)]

    def _commit(
        self,
        base_version: Version,
        schema: StructType,
        add: Sequence[str],
        drop: Sequence[str] = (),
        batch_id: int | None = None,
    ) -> None:
        """Commit a new version on top of ``base_version``, the snapshot that the change was computed from."""
        if self._latest() != base_version:
            raise RuntimeError(
                f"another job changed {self.root} meanwhile; run this one again"
            )
        retained_folders = set(base_version.folders) - set(drop)
        if retained_folders and _column_types(
            StructType.fromJson(base_version.schema)
        ) != _column_types(schema):
            raise ValueError(f"the rows do not have the columns of {self.root}")
        if retained_folders and tuple(base_version.partition_by) != self.partition_by:
            raise ValueError(
                f"{self.root} is partitioned by {base_version.partition_by}"
            )
        new_version = Version(
            number=base_version.number + 1,
            schema=schema.toNullable().jsonValue(),
            partition_by=list(self.partition_by),
            folders=sorted(retained_folders.union(add)),
            batch_id=base_version.batch_id if batch_id is None else batch_id,
        )
        self._storage.write_text(
            self._pointer(new_version.number), json.dumps(asdict(new_version))
        )
        self._clear_own_folders(base_version, new_version)

    def _clear_own_folders(self, base_version: Version, new_version: Version) -> None:
        """Delete unreferenced directories written by this instance.

        Uncommitted directories are deleted immediately, and replaced ones after the retention period.
        """
        previous_refs, current_refs = (
            {folder.split("/")[0] for folder in version.folders}
            for version in (base_version, new_version)
        )
        for name in self._own_folders.keys() - current_refs:
            folder = self._own_folders.pop(name)
            if name in previous_refs:
                self._replaced.append((time.monotonic() + RETENTION_SECONDS, folder))
            else:
                folder.remove()
        while self._replaced and self._replaced[0][0] <= time.monotonic():
            self._replaced.popleft()[1].remove()


def _filter_partition_folders(
    folders: Iterable[str], partitions: Collection[Partition]
) -> list[str]:
    return [folder for folder in folders if partition_of(folder) in partitions]


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
