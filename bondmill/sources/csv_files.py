"""Read and write UTF-8 CSV with a header row, quotes escaped by doubling and whitespace preserved."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from bondmill.concurrency import run_concurrently_on_frames
from bondmill.model import TableSchema, to_ddl
from bondmill.sources.files import FileSystem
from bondmill.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

# Part files may contain multiline fields, so each is read by a single task. This caps that task's input.
_MAX_RECORDS_PER_FILE = 1_000_000
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_READ_OPTIONS = {
    **_DIALECT,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "multiLine": True,
}
_WRITE_OPTIONS = {
    **_DIALECT,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, folder: str, compression: str | None = None) -> None:
    """Write part files to a new folder. Values round-trip, except that empty strings read back as null."""
    df.write.options(**_WRITE_OPTIONS, maxRecordsPerFile=_MAX_RECORDS_PER_FILE).csv(
        folder, compression=compression
    )


def read_csv(
    spark: SparkSession, paths: Sequence[str], schema: TableSchema
) -> DataFrame:
    """Read files written by :func:`write_csv`. Their headers must match ``schema`` exactly."""
    return spark.read.schema(to_ddl(schema)).options(**_READ_OPTIONS).csv(list(paths))


class CsvFolder:
    """A folder that exposes the latest CSV output to external tools at stable paths.

    Replaced output is not deleted. It is archived in the sibling folder ``<folder>.superseded``,
    where a retention policy can expire it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = FileSystem(spark, root)
        self.root = self._files.absolute(root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> CsvFolder:
        """Return an empty folder in shared scratch storage, for trial runs."""
        return cls(spark, f"{new_scratch_path(spark, 'csv')}/latest")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        return self._files.exists(self.path(name))

    def read(self, name: str, schema: TableSchema) -> DataFrame:
        return read_csv(self.spark, [self.path(name)], schema)

    def publish(
        self, tables: Mapping[str, DataFrame], *, single_files: bool = False
    ) -> None:
        """Publish each table under its name as a folder of part files. All are staged before any is replaced.

        ``single_files`` writes one file per table instead. Use it only for tables of bounded size.
        """
        staging_folder = self._files.new_folder(self.root, "_unfinished")
        archive_path = (
            f"{self.root}.superseded/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
        )

        def stage_table(name: str, df: DataFrame) -> str:
            folder = f"{staging_folder.path}/{name}"
            if not single_files:
                write_csv(df, folder)
                return folder
            df.coalesce(1).write.options(**_WRITE_OPTIONS).csv(folder)
            return f"{folder}/{self._files.last_name(f'{folder}/part-*')}"

        try:
            for name, staged_path in run_concurrently_on_frames(
                tables, stage_table
            ).items():
                if self.has(name):
                    self._files.move(self.path(name), f"{archive_path}/{name}")
                    log.info("The earlier %s is kept in %s", name, archive_path)
                self._files.move(staged_path, self.path(name), with_checksum=False)
        finally:
            staging_folder.remove()
