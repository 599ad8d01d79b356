"""Read and validate the Parquet exports that the source systems deliver to a landing folder."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    expr,
    format_string,
    lit,
    when,
)
from pyspark.sql.types import StructField, StructType

from beatbook.errors import SchemaMismatchError
from beatbook.runtime.files import FileSystem
from beatbook.runtime.session import map_concurrently
from beatbook.sources.schemas import BIGINT, CASE_TABLES, INT, SCHEMAS, TEXT, TIMESTAMP

Tables = Mapping[str, DataFrame]
"""Source DataFrames keyed by table name. They can come from any reader, such as a catalog or JDBC."""

# Spark reads a column missing from a file as null, unless the schema defines a default. These sentinel defaults
# cannot occur in source data, so they distinguish a missing column from one that contains nulls.
_MISSING_COLUMN_SENTINELS = {
    BIGINT: "-9223372036854775783L",
    INT: "-2147483629",
    TEXT: r"'\U0010FFFFabsent'",
    TIMESTAMP: "TIMESTAMP_NTZ '9999-12-31 23:59:58.765432'",
}


class Exports(Mapping[str, DataFrame]):
    """Source tables stored as ``<folder>/<table>.parquet``, each a single file or a folder of files.

    The folder may contain additional exports of the case tables, identified by a table name ``prefix``. All exports
    share the lookup tables. Tables are always read with their declared schemas rather than inferred ones.
    """

    def __init__(self, spark: SparkSession, folder: str, prefix: str = ""):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._prefix = prefix
        self._files = FileSystem(spark, self.folder)

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)

    def path(self, table: str) -> str:
        return f"{self.folder}/{self._stored_name(table)}.parquet"

    def stream(self, table: str, *, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream, processing the oldest files first.

        A file with a missing column or a type mismatch fails its micro-batch as soon as it is read.
        """
        reader = self.spark.readStream.schema(_with_sentinel_defaults(SCHEMAS[table]))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source requires a folder or a glob, so match a single file with a glob.
        glob_pattern = f"{self.folder}/{{{self._stored_name(table)}.parquet}}"
        df = reader.parquet(
            glob_pattern if self._files.is_file(self.path(table)) else self.path(table)
        )
        # Use a separate filter per column. Spark's constraint propagation copies a predicate for every combination
        # of its columns' aliases, so a single predicate over n columns would need O(2^n) memory.
        validated_df = df
        for field in SCHEMAS[table]:
            validated_df = validated_df.filter(
                assert_true(
                    ~_any_column_missing([field]), self._complaint(table, [field])
                ).isNull()
            )
        return validated_df.select(
            *[
                col(name).alias(name, metadata={"checked": True})
                for name in SCHEMAS[table].names
            ]
        )

    def verify(self, tables: Iterable[str]) -> None:
        """Raise :class:`SchemaMismatchError` unless every file in these tables has the declared columns.

        Without this check, Spark would read a column that was dropped or renamed upstream as all null.
        """
        map_concurrently(self.spark, self._verify, tables)

    def fingerprint(self, tables: Iterable[str]) -> str:
        """Return a hash that changes when a file in these tables is added, removed or rewritten. Reads metadata only."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = reader.load([self._existing_path(table) for table in tables])
        coalesced_df = files_df.coalesce(self.spark.sparkContext.defaultParallelism)
        return coalesced_df.selectExpr(
            "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
        ).first()[0]

    def _verify(self, table: str) -> None:
        path = self._existing_path(table)
        name = self._stored_name(table)
        expected_schema = SCHEMAS[table]
        try:
            merged_schema = self.spark.read.parquet(path, mergeSchema=True).schema
        except (Py4JJavaError, PySparkException) as error:
            if "CANNOT_MERGE" not in str(error):
                raise
            raise SchemaMismatchError(
                f"The files of {name} disagree on the type of a column"
            ) from error
        require_columns(name, merged_schema, expected_schema)
        if self._files.is_file(path):
            return
        # Parquet statistics rule out sentinels for all types except timestamps, so only those columns need a scan.
        df = self.spark.read.schema(_with_sentinel_defaults(expected_schema)).parquet(
            path
        )
        for is_timestamp in (False, True):
            if fields := [
                field
                for field in expected_schema
                if (field.dataType == TIMESTAMP) == is_timestamp
            ]:
                if (
                    error_message := df.filter(_any_column_missing(fields))
                    .agg(F.min(self._complaint(table, fields)))
                    .first()[0]
                ):
                    raise SchemaMismatchError(error_message)

    def _complaint(self, table: str, fields: Iterable[StructField]) -> Column:
        missing_column = coalesce(
            *[when(_any_column_missing([field]), field.name) for field in fields]
        )
        return format_string(
            "%s.%s is absent from %s",
            lit(self._stored_name(table)),
            missing_column,
            "_metadata.file_name",
        )

    def _stored_name(self, table: str) -> str:
        return self._prefix + table if table in CASE_TABLES else table

    def _existing_path(self, table: str) -> str:
        if not self._files.exists(self.path(table)):
            raise SchemaMismatchError(
                f"{self.folder} has no table {self._stored_name(table)}"
            )
        return self.path(table)


def require_columns(
    table: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    """Raise :class:`SchemaMismatchError` for the first expected column that is missing or has the wrong type."""
    actual_types = {field.name: field.dataType for field in actual_schema}
    for field in expected_schema:
        if field.name not in actual_types:
            raise SchemaMismatchError(f"{table}.{field.name} is absent")
        if actual_types[field.name] != field.dataType:
            raise SchemaMismatchError(
                f"{table}.{field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
            )


def _with_sentinel_defaults(schema: StructType) -> StructType:
    return StructType(
        [
            StructField(
                f.name,
                f.dataType,
                metadata={"EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[f.dataType]},
            )
            for f in schema
        ]
    )


def _any_column_missing(fields: Sequence[StructField] | StructType) -> Column:
    return expr(
        " OR ".join(
            f"{field.name} <=> {_MISSING_COLUMN_SENTINELS[field.dataType]}"
            for field in fields
        )
    )
