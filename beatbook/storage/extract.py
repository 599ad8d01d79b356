"""Plain CSV or Parquet extracts, for tools that cannot read the mart's tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from beatbook.errors import TableNotPublishedError
from beatbook.runtime.files import FileSystem

# RFC 4180 quoting, configured so that any string round-trips unchanged. Null is written as an empty field and an
# empty string as a pair of quotes. The fixed line separator preserves carriage returns inside values.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

FORMATS = {"csv": CSV_DIALECT, "parquet": {}}

_EXPORT_PREFIX = "export-"


def write_extract(df: DataFrame, folder: str, file_format: str = "csv") -> str:
    """Write ``df`` to a new subfolder of ``folder`` in one of the ``FORMATS``, and return its path.

    Exports are numbered sequentially. A new export supersedes the previous one only once it is complete, so
    readers never see partial or missing data.
    """
    exports = _list_exports(FileSystem(df.sparkSession, folder), folder)
    export_number = int(exports[-1].removeprefix(_EXPORT_PREFIX)) + 1 if exports else 1
    path = f"{folder.rstrip('/')}/{_EXPORT_PREFIX}{export_number:06d}"
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.save(path, file_format, **FORMATS[file_format])
    return path


def get_latest_extract_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest complete export."""
    fs = FileSystem(spark, folder)
    for name in reversed(_list_exports(fs, folder)):
        if fs.exists(f"{folder}/{name}/_SUCCESS"):
            return f"{folder.rstrip('/')}/{name}"
    raise TableNotPublishedError(f"There is no complete export in {folder}")


def read_extract(
    spark: SparkSession, folder: str, schema: StructType, file_format: str = "csv"
) -> DataFrame:
    """Read the latest complete export in ``folder`` with the given ``schema``."""
    path = get_latest_extract_path(spark, folder)
    return (
        read_csv(spark, path, schema)
        if file_format == "csv"
        else spark.read.load(path, file_format, schema)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files using ``CSV_DIALECT``. A header or value that does not match ``schema`` fails the job."""
    strict_options = {
        "enforceSchema": "false",
        "mode": "FAILFAST",
        "multiLine": "true",
        "columnPruning": "false",
    }
    # Spark reads an empty field as nullValue. The default is the empty string, which would turn empty strings to null.
    return (
        spark.read.schema(schema)
        .options(**CSV_DIALECT, **strict_options, nullValue=uuid.uuid4().hex)
        .csv(path)
    )


def _list_exports(fs: FileSystem, folder: str) -> list[str]:
    return [
        name
        for name in fs.names(folder)
        if name.startswith(_EXPORT_PREFIX)
        and name.removeprefix(_EXPORT_PREFIX).isdigit()
    ]
