"""Test helpers for building inputs, running DuckDB queries, and comparing results."""

from __future__ import annotations

import math
import uuid
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from beatbook.runtime.session import create_local_df
from beatbook.sources.schemas import CASE_TABLES, SCHEMAS

# Table schemas for a source directory that also contains a later export.
SOURCE_SCHEMAS = {
    **SCHEMAS,
    **{f"later_{table}": SCHEMAS[table] for table in CASE_TABLES},
}


def create_df(spark, schema_ddl: str, rows) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(schema_ddl)
    return create_local_df(
        spark, [dict(zip(schema.names, row)) for row in rows], schema
    )


def bag(rows) -> Counter:
    """Return the rows as a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def append_source_file(source_dir, table: str, rows) -> None:
    """Append rows, given as dictionaries, to a source table as one Parquet file."""
    path = Path(source_dir) / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it, so that a running stream never reads a partial file.
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SOURCE_SCHEMAS[table])),
        path / ".arriving",
    )
    (path / ".arriving").rename(path / f"{uuid.uuid4()}.parquet")


def write_source_tables(source_dir, tables) -> str:
    """Write all source tables. Any table missing from ``tables`` is written empty."""
    for table in SOURCE_SCHEMAS:
        append_source_file(source_dir, table, tables.get(table, []))
    return str(source_dir)


def run_sql(source_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB over the source tables."""
    with duckdb.connect() as connection:
        for table in SOURCE_SCHEMAS:
            path = Path(source_dir) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, *, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match. Floating-point values are compared with a tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    if not ordered:
        sort_keys = [
            (field.name, "ascending")
            for field in expected.schema
            if not pa.types.is_floating(field.type)
        ]
        actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for actual_row, expected_row in zip(to_tuples(actual), to_tuples(expected)):
        assert all(map(_values_equal, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )


def assert_matches_sql(rows: DataFrame, source_dir: str, sql: str) -> None:
    """Assert that ``rows`` matches a SQL query over the source tables, comparing only the query's columns."""
    expected = run_sql(source_dir, sql)
    assert_same_rows(rows.select(*expected.column_names).toArrow(), expected)


def get_physical_plan(rows: DataFrame) -> str:
    """Return the formatted physical plan, including the details of each operator."""
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )


def count_shuffled_rows(spark, job) -> int:
    """Run a job and return the total shuffle write records across its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )


def find_connected_components(nodes, edges) -> set[frozenset]:
    """Find connected components by breadth-first search, as a reference for the distributed implementation."""
    neighbours = {node: set() for node in nodes}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    components = set()
    while neighbours:
        component, frontier = set(), {next(iter(neighbours))}
        while frontier:
            component |= frontier
            frontier = (
                set().union(*(neighbours.pop(node) for node in frontier)) - component
            )
        components.add(frozenset(component))
    return components


def is_one_edit_apart(left: str, right: str) -> bool:
    """Return whether the Levenshtein distance between two strings is exactly one."""
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(
        longer[:index] + longer[index + 1 :] == shorter for index in range(len(longer))
    )


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
