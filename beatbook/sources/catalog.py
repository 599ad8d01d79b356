"""Read source tables from the Spark catalog, which can also expose the source databases over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from beatbook.errors import SchemaMismatchError
from beatbook.sources.exports import Tables, require_columns
from beatbook.sources.schemas import SCHEMAS


def read_catalog_tables(
    spark: SparkSession, names: Mapping[str, str], *, convert: bool = False
) -> Tables:
    """Refresh and read catalog tables or views, given a mapping such as ``{"wales_offence": "police.wales.OFFENCE"}``.

    Column names are matched case-insensitively, and undeclared columns are never read. A missing column or a type
    mismatch raises :class:`SchemaMismatchError`. Set ``convert`` to cast mismatched types instead, for example when
    a database stores IDs as decimals.
    """

    def read_table(table: str, catalog_table: str) -> DataFrame:
        if not spark.catalog.tableExists(catalog_table):
            raise SchemaMismatchError(f"The catalog has no table {catalog_table}")
        spark.catalog.refreshTable(catalog_table)
        df, expected_schema = spark.table(catalog_table), SCHEMAS[table]
        df = df.toDF(*map(str.lower, df.columns))
        if convert:
            df = df.withColumns(
                {
                    f.name: col(f.name).cast(f.dataType)
                    for f in expected_schema
                    if f.name in df.columns
                }
            )
        require_columns(catalog_table, df.schema, expected_schema)
        return df.select(*expected_schema.names)

    return {
        table: read_table(table, catalog_table)
        for table, catalog_table in names.items()
    }
