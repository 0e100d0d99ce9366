"""A file-based table store with atomic multi-table commits.

Spark commits one folder at a time, but a load must update several tables atomically. Every write
therefore goes to a new folder, and a small versioned JSON manifest, the release, lists the folders
that make up each table. Writing the next release commits a change. If a job fails before that,
readers stay on the previous release. Published files are never modified or deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bondmill.model import TableSchema, to_ddl
from bondmill.operators.frames import conform_to_schema, empty_table
from bondmill.operators.sizing import partitions_for
from bondmill.sources.files import FileSystem
from bondmill.sources.scratch import new_scratch_path

WriteTransform = Callable[[DataFrame], DataFrame]


@dataclass
class TableMetadata:
    """A table's schema, data folders and partition column, as recorded in a release."""

    layout: dict[str, str]
    folders: list[str] = field(default_factory=list)
    partitioned_by: str | None = None


class TableStore:
    """The tables under ``root``. Supports a single writer and any number of concurrent readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = FileSystem(spark, root)
        self.root = self.files.absolute(root)
        self._seen = 0

    @classmethod
    def scratch(cls, spark: SparkSession) -> TableStore:
        """Create an empty store in the shared scratch folder, for dry runs."""
        return cls(spark, new_scratch_path(spark, "store"))

    def latest(self) -> Release:
        """Return the most recently published release."""
        # Only the first call lists the releases, so micro-batches do not slow down as releases accumulate.
        if not self._seen and (
            name := self.files.last_name(f"{self.root}/_releases/*.json")
        ):
            self._seen = int(name.removesuffix(".json"))
        while self.files.exists(self._release_path(self._seen + 1)):
            self._seen += 1
        if not self._seen:
            return Release(self)
        manifest = json.loads(self.files.read_text(self._release_path(self._seen)))
        tables = {
            name: TableMetadata(
                entry["layout"], entry["folders"], entry["partitioned_by"]
            )
            for name, entry in manifest["tables"].items()
        }
        for table in tables.values():
            table.folders = [self._from_saved(folder) for folder in table.folders]
        return Release(self, manifest["number"], tables, manifest["applied_batches"])

    def read(self, name: str) -> DataFrame:
        return self.latest().read(name)

    @contextmanager
    def change(self) -> Iterator[Release]:
        """Yield the latest release to edit, and publish it unless the block raises."""
        release = self.latest()
        yield release
        self.publish(release)

    def publish(self, release: Release) -> None:
        """Commit all changes atomically. Raises ``FileExistsError`` if another job published first."""
        tables = {
            name: {
                **asdict(table),
                "folders": [self._to_saved(folder) for folder in table.folders],
            }
            for name, table in release.tables.items()
        }
        manifest = {
            "number": release.number + 1,
            "tables": tables,
            "applied_batches": release.applied_batches,
        }
        self.files.create_text(
            self._release_path(release.number + 1), json.dumps(manifest, indent=1)
        )
        release.number += 1

    def unused_folders(self) -> list[str]:
        """List the folders orphaned by table overwrites and failed jobs, for use by a retention policy.

        A running job's unpublished folders are listed too, so call this only when no job is running.
        """
        referenced = {
            folder
            for table in self.latest().tables.values()
            for folder in table.folders
        }
        in_use = referenced | {folder.rsplit("/", 1)[0] for folder in referenced}
        all_folders = [
            f"{self.root}/{table}/{name}"
            for table in self.files.names(f"{self.root}/[!_]*")
            for name in self.files.names(f"{self.root}/{table}/{'[0-9]' * 10}-*")
        ]
        return [folder for folder in all_folders if folder not in in_use]

    def _release_path(self, number: int) -> str:
        return f"{self.root}/_releases/{number:010d}.json"

    def _to_saved(self, folder: str) -> str:
        """Make paths inside the store relative to its root, so the store can be copied elsewhere."""
        return (
            "." + folder.removeprefix(self.root)
            if folder.startswith(f"{self.root}/")
            else folder
        )

    def _from_saved(self, folder: str) -> str:
        return (
            self.root + folder.removeprefix(".") if folder.startswith("./") else folder
        )


@dataclass
class Release:
    """A consistent snapshot of a store. Changes are visible only to this object until published."""

    store: TableStore
    number: int = 0
    tables: dict[str, TableMetadata] = field(default_factory=dict)
    applied_batches: dict[str, int] = field(default_factory=dict)

    def read(self, name: str) -> DataFrame:
        if name not in self.tables:
            raise FileNotFoundError(f"No table {name} in {self.store.root}")
        return self._read(self.tables[name], self.tables[name].folders)

    def read_unshared(self, name: str, other: Release) -> DataFrame:
        """Read the table's folders that are not shared with ``other``. Only these rows can differ."""
        table = self.tables[name]
        other_folders = set(other.tables[name].folders)
        return self._read(
            table, [folder for folder in table.folders if folder not in other_folders]
        )

    def ensure(self, name: str, schema: TableSchema) -> None:
        """Create the table if absent and add any missing columns, which are null for existing rows."""
        table = self.tables.setdefault(name, TableMetadata({}))
        for column, dtype in schema.items():
            table.layout.setdefault(column, dtype)

    def adopt(self, name: str, path: str, schema: TableSchema) -> None:
        """Register existing files as a table. The files are never copied or modified."""
        location = FileSystem(self.store.spark, path).absolute(path)
        self.tables[name] = TableMetadata(dict(schema), [location])

    def truncate(self, name: str) -> None:
        """Remove all rows from the table, keeping its schema."""
        self.tables[name].folders = []

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table's schema, append it and return the written rows."""
        table = self.tables[name]
        folder = self._new_folder(name)
        conform_to_schema(df, table.layout).write.parquet(folder)
        table.folders.append(folder)
        table.partitioned_by = None
        return self._read(table, [folder])

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self.tables[name] = TableMetadata(dict(df.dtypes))
        return self.append(name, df)

    def replace_partitions(self, name: str, df: DataFrame, partition_col: str) -> None:
        """Overwrite only the partitions whose ``partition_col`` value appears in ``df``.

        Intended for aggregate tables: each partition is written as a single file.
        """
        table = self.tables[name]
        if table.folders and table.partitioned_by != partition_col:
            table.folders = self._write_partitions(name, self.read(name), partition_col)
        table.partitioned_by = partition_col
        folders = table.folders + self._write_partitions(name, df, partition_col)
        # Partition folders are named by value, so a new folder replaces the old one with the same name.
        table.folders = list(
            {folder.rsplit("/", 1)[1]: folder for folder in folders}.values()
        )

    def compact(
        self, name: str, start_index: int = 0, transform: WriteTransform | None = None
    ) -> None:
        """Compact the small folders left by appends into one, skipping those before ``start_index``.

        ``transform`` may sort the rewritten rows or drop superseded ones.
        """
        table = self.tables[name]
        df, table.folders = (
            self._read(table, table.folders[start_index:]),
            table.folders[:start_index],
        )
        self.append(name, transform(df) if transform else df.hint("rebalance"))

    def _new_folder(self, name: str) -> str:
        return (
            f"{self.store.root}/{name}/{self.number + 1:010d}-{uuid.uuid4().hex[:12]}"
        )

    def _write_partitions(
        self, name: str, df: DataFrame, partition_col: str
    ) -> list[str]:
        folder = self._new_folder(name)
        output_df = conform_to_schema(df, self.tables[name].layout).withColumn(
            "part", col(partition_col)
        )
        output_df.repartition(partitions_for(df), "part").write.partitionBy(
            "part"
        ).parquet(folder)
        return [
            f"{folder}/{partition}"
            for partition in self.store.files.names(f"{folder}/part=*")
        ]

    def _read(self, table: TableMetadata, folders: list[str]) -> DataFrame:
        spark = self.store.spark
        if not folders:
            return empty_table(spark, table.layout)
        return spark.read.schema(to_ddl(table.layout)).parquet(*folders)
