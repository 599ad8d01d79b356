"""Versioned Parquet tables with atomic commits.

Every write follows the write-audit-publish pattern: Spark writes the rows to new directories, the caller's checks run
on the written data, and only then does a small version file commit those directories to the table. Readers resolve the
latest version file and scan plain Parquet, so they never see the output of an interrupted or rejected job, and a job
can read the same table that it overwrites. Files are never modified or deleted; see :meth:`Table.unused_folders`.

Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from beatbook.errors import (
    ConcurrentWriteError,
    SchemaMismatchError,
    TableNotPublishedError,
)
from beatbook.functions.measures import null_safe_isin
from beatbook.runtime.files import FileSystem
from beatbook.runtime.scratch import COMPACT_PARQUET_OPTIONS
from beatbook.runtime.session import map_concurrently, default_setting, create_local_df

_VERSIONS_DIR = "_versions"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Data files are stored in data/<write>, or in data/<column>=<value>/write_id=<write> if the table is partitioned.
_DATA, _WRITE = "data", "write_id"

# Each task writes to only a few partitions. Keeping one file open per partition avoids a sort and spill before writing.
MAX_OPEN_FILES = 32
_MAX_OPEN_FILES_SETTING = (
    "spark.sql.maxConcurrentOutputFileWriters",
    str(MAX_OPEN_FILES),
)

Audit = Callable[[DataFrame], Mapping[str, int]]
"""A validation of newly written rows. It raises to reject the write, or returns metrics to publish with it."""

CommitMetadata = Mapping[str, Any]
"""A writer's progress metadata. It is committed atomically with the data, so the two are always consistent."""

Partitions = Collection[int | None]
"""Values of a table's partition column."""


def count_rows(written: DataFrame) -> dict[str, int]:
    """Return the number of rows written as an audit metric."""
    return {"rows_written": written.count()}


@dataclass(frozen=True)
class Version:
    """A published snapshot of a table."""

    number: int = 0
    published_at: str = ""
    schema: dict = field(default_factory=dict)
    partition_by: str | None = None
    folders: list[str] = field(default_factory=list)
    metrics: dict[str, int] = field(default_factory=dict)
    """Audit metrics from the write that created this version."""
    notes: dict[str, Any] = field(default_factory=dict)
    """Commit metadata. Each entry is carried forward until a later version overwrites it."""


class Table:
    """A versioned Parquet table stored in a directory."""

    def __init__(
        self, spark: SparkSession, path: str, *, partition_by: str | None = None
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self._files = FileSystem(spark, path)

    def current(self) -> Version | None:
        """Return the latest published version, or ``None`` if there is none."""
        latest_file = self._files.last_match(f"{self.path}/{_VERSIONS_DIR}/*.json")
        return self._load(latest_file) if latest_file else None

    def require(self) -> Version:
        """Return the latest published version, or raise :class:`TableNotPublishedError` if there is none."""
        version = self.current()
        if version is None:
            raise TableNotPublishedError(f"No table has been published at {self.path}")
        return version

    def history(self, after: int = 0) -> list[Version]:
        """Return the versions with a number greater than ``after``, oldest first."""
        file_names = self._files.names(f"{self.path}/{_VERSIONS_DIR}")
        return [
            self._load(name) for name in file_names if name > _version_file_name(after)
        ]

    def note(self, name: str, default: Any = None) -> Any:
        """Return a commit metadata value from the latest version."""
        return (self.current() or Version()).notes.get(name, default)

    def read(
        self, version: Version | None = None, partitions: Partitions | None = None
    ) -> DataFrame:
        """Read a version (default: the latest), optionally pruned to ``partitions``. Later writes do not affect it."""
        version = version or self.require()
        return self._scan(
            version,
            [
                path
                for path in version.folders
                if partitions is None or _parse_partition_value(path) in partitions
            ],
        )

    def create(
        self, schema: StructType, notes: CommitMetadata | None = None
    ) -> Version:
        """Publish an empty table with the given schema. Pass another table's schema to clone its layout."""
        empty_version = Version(
            schema=schema.jsonValue(),
            partition_by=self.partition_by,
            notes=dict(notes or {}),
        )
        return self._publish(
            replace(empty_version, number=(self.current() or Version()).number)
        )

    def create_if_absent(self, schema: StructType) -> Version:
        """Publish an empty table if it does not already exist."""
        return self.current() or self.create(schema)

    def replace(
        self,
        rows: DataFrame,
        *,
        audit: Audit | None = None,
        notes: CommitMetadata | None = None,
    ) -> Version:
        """Overwrite the entire table with ``rows``."""
        version, new_folders = self._write(self.current(), rows, audit, notes)
        return self._publish(replace(version, folders=new_folders))

    def append(
        self,
        rows: DataFrame,
        *,
        audit: Audit | None = count_rows,
        notes: CommitMetadata | None = None,
    ) -> Version:
        """Append rows without rewriting existing data. Table columns missing from ``rows`` are filled with null."""
        base_version = self.current()
        aligned_df = (
            align_to_schema(rows, StructType.fromJson(base_version.schema))
            if base_version
            else rows
        )
        version, new_folders = self._write(base_version, aligned_df, audit, notes)
        return self._publish(replace(version, folders=version.folders + new_folders))

    def replace_partitions(
        self,
        rows: DataFrame,
        values: Partitions | None,
        *,
        audit: Audit | None = None,
        notes: CommitMetadata | None = None,
    ) -> Version:
        """Overwrite the partitions in ``values`` with the matching rows, or the entire table if ``values`` is ``None``.

        Other partitions keep their files, and input rows for those partitions are ignored. A listed partition
        with no input rows is dropped.
        """
        if values is None:
            return self.replace(rows, audit=audit, notes=notes)
        matching_df = rows.filter(null_safe_isin(col(self.partition_by), values))
        version, new_folders = self._write(self.current(), matching_df, audit, notes)
        retained_folders = [
            folder
            for folder in version.folders
            if _parse_partition_value(folder) not in values
        ]
        return self._publish(replace(version, folders=retained_folders + new_folders))

    def unused_folders(self) -> list[str]:
        """List the unreferenced directories left by older versions and by incomplete or rejected writes.

        They can be expired once no reader or writer of the table is using them.
        """
        root = f"{self._files.qualified}/{_DATA}"
        all_folders = [
            *self._files.matches(f"{root}/w{'[0-9a-f]' * 12}"),
            *self._files.matches(f"{root}/*=*/{_WRITE}=*"),
        ]
        return sorted(set(all_folders) - set((self.current() or Version()).folders))

    def copy(self, path: str) -> None:
        """Copy the current data to a new table at ``path``, preserving the version number, metrics and metadata."""
        target = Table(self.spark, path)
        version = self.current()
        if target.current():
            raise ConcurrentWriteError(f"A table has already been published at {path}")
        if version:
            new_folders = (
                target._write(version, self.read(version), None, None)[1]
                if version.folders
                else []
            )
            target._record(replace(version, folders=new_folders))

    def _write(
        self,
        base_version: Version | None,
        rows: DataFrame,
        audit: Audit | None,
        notes: CommitMetadata | None,
    ) -> tuple[Version, list[str]]:
        """Write and audit rows. Return the base version with updated metrics and metadata, and the new directories."""
        root = f"{self._files.qualified}/{_DATA}"
        write_id = f"w{uuid.uuid4().hex[:12]}"
        partition_by = self.partition_by or (base_version and base_version.partition_by)
        if partition_by:
            with default_setting(rows.sparkSession, *_MAX_OPEN_FILES_SETTING):
                writer = rows.withColumn(_WRITE, lit(write_id)).write.options(
                    **COMPACT_PARQUET_OPTIONS
                )
                writer.parquet(root, "append", [partition_by, _WRITE])
            new_folders = self._files.matches(
                f"{root}/{partition_by}=*/{_WRITE}={write_id}"
            )
        else:
            rows.write.options(**COMPACT_PARQUET_OPTIONS).parquet(f"{root}/{write_id}")
            new_folders = [f"{root}/{write_id}"]

        version = replace(
            base_version or Version(),
            schema=rows.schema.jsonValue(),
            partition_by=partition_by,
        )
        metrics = dict(audit(self._scan(version, new_folders))) if audit else {}
        version = replace(
            version, metrics=metrics, notes={**version.notes, **(notes or {})}
        )
        return version, [] if metrics.get("rows_written") == 0 else new_folders

    def _scan(self, version: Version, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        if not folders:
            return create_local_df(self.spark, [], schema)
        if not version.partition_by:
            return self.spark.read.schema(schema).parquet(*folders)
        root = f"{self._files.qualified}/{_DATA}"
        return (
            self.spark.read.schema(schema)
            .option("basePath", root)
            .parquet(*folders)
            .drop(_WRITE)
        )

    def _publish(self, pending: Version) -> Version:
        """Publish ``pending`` as the next version after the one it was derived from."""
        return self._record(
            replace(
                pending,
                number=pending.number + 1,
                published_at=datetime.now(UTC).isoformat(),
            )
        )

    def _record(self, version: Version) -> Version:
        # Store paths relative to the table root so that a file-level copy is an independent table.
        manifest = replace(
            version,
            folders=[
                path.removeprefix(f"{self._files.qualified}/")
                for path in version.folders
            ],
        )
        path = f"{self.path}/{_VERSIONS_DIR}/{_version_file_name(version.number)}"
        if not self._files.create_text(path, json.dumps(asdict(manifest))):
            raise ConcurrentWriteError(
                f"Version {version.number} of {self.path} was published by another writer"
            )
        return version

    def _load(self, file_name: str) -> Version:
        manifest = Version(
            **json.loads(
                self._files.read_text(f"{self.path}/{_VERSIONS_DIR}/{file_name}")
            )
        )
        folders = [
            f"{self._files.qualified}/{path}" if path.startswith(f"{_DATA}/") else path
            for path in manifest.folders
        ]
        return replace(manifest, folders=folders)


class Warehouse:
    """A collection of tables under one root directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def table(self, name: str, *, partition_by: str | None = None) -> Table:
        return Table(self.spark, f"{self.path}/{name}", partition_by=partition_by)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def store(
        self, name: str, rows: DataFrame, notes: CommitMetadata | None = None
    ) -> DataFrame:
        """Overwrite the table ``name`` with ``rows`` and return a DataFrame that reads the written data."""
        table = self.table(name)
        return table.read(table.replace(rows, notes=notes))

    def copy(self, path: str, tables: Collection[str] | None = None) -> Warehouse:
        """Deep-copy the given tables (default: all) to a new warehouse at ``path``. No files are shared."""
        target = Warehouse(self.spark, path)
        table_names = (
            FileSystem(self.spark, self.path).names(self.path)
            if tables is None
            else tables
        )
        map_concurrently(
            self.spark,
            lambda name: self.table(name).copy(f"{target.path}/{name}"),
            table_names,
        )
        return target


def align_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Align ``rows`` to ``schema``, filling missing columns with null. Extra columns raise an error."""
    extra_columns = sorted(set(rows.columns) - set(schema.names))
    if extra_columns:
        raise SchemaMismatchError(f"The table has no column {', '.join(extra_columns)}")
    return rows.to(schema.toNullable())


def _version_file_name(version_number: int) -> str:
    return f"{version_number:010d}.json"


def _parse_partition_value(folder: str) -> int | None:
    """Parse the partition value from a data directory path."""
    value = folder.rsplit("/", 2)[1].partition("=")[2]
    return None if value == _NULL_PARTITION else int(value)
