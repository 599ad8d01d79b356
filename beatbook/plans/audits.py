"""Pre-load audits of the sources and post-load audits of the mart."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, isnull, lit, year
from pyspark.sql.types import StructField

from beatbook.errors import ReconciliationError
from beatbook.functions.measures import percentage
from beatbook.operators.constraints import find_primary_key_violations
from beatbook.operators.joins import union_all
from beatbook.plans import quality
from beatbook.plans.layouts import CONSOLIDATED, CRIME_KEY, STAGING
from beatbook.plans.mart import Mart
from beatbook.plans.staging import read_conformed
from beatbook.plans.vocabulary import PRCS, WALES, is_closed
from beatbook.runtime.session import create_local_df
from beatbook.sources.exports import Tables
from beatbook.sources.schemas import (
    BIGINT,
    EXPORT_TABLES,
    SCHEMAS,
    TEXT,
    UPDATES,
    schema,
)

# The expected primary keys of the incoming tables.
INCOMING_KEYS = {
    "pl_reported_crime": ["reported_crime_id"],
    "wales_crime_register": ["crime_id"],
    "pl_work_allocation": ["s_reported_crime_id", "lead_police_officer"],
    UPDATES: ["update_id"],
}

# Source foreign keys as {table: {column: referenced table}}. Each references the first column of that table.
SOURCE_FOREIGN_KEYS = {
    "pl_reported_crime": {
        "fk1_crime_type_id": "pl_crime_type",
        "fk2_station_id": "pl_station",
    },
    "pl_station": {"fk1_area_id": "pl_area"},
    "pl_work_allocation": {
        "s_reported_crime_id": "pl_reported_crime",
        "lead_police_officer": "pl_police_employee",
    },
    "wales_crime_register": {
        "location_id": "wales_location",
        "police_id": "wales_officer",
    },
    "wales_location": {"region_id": "wales_region"},
    "wales_offence": {"crime_id": "wales_crime_register"},
}

# The crime id and the columns used for dimension lookups.
LOOKUP_COLUMNS = (
    "crime_id",
    "report_date",
    "crime_type",
    "station_id",
    "region_id",
    "crime_status",
)

CRIME_TABLES = {PRCS: "pl_reported_crime", WALES: "wales_crime_register"}

_RECONCILIATION_COUNTS = (
    "source_rows",
    "repeated_rows",
    "dropped",
    "staged",
    *quality.ROUTES,
    "consolidated",
    "fact_crimes",
)

# Each count on the left must equal the sum of the counts on its right.
_BALANCE_CHECKS = (
    ("source_rows", ("repeated_rows", "dropped", "staged")),
    ("staged", quality.ROUTES),
    ("consolidated", (quality.GOOD, quality.BAD)),
    ("fact_crimes", ("consolidated",)),
)


def profile_columns(
    tables: Tables, table_names: Sequence[str] = tuple(EXPORT_TABLES)
) -> DataFrame:
    """Return each column's type, row count, missing count and maximum string length, in one pass per table."""

    def build_profile_expr(field: StructField) -> str:
        is_text = field.dataType == TEXT
        value = f"nullif({field.name}, '')" if is_text else field.name
        return f"""struct(
            '{field.name}' AS column_name,
            '{field.dataType.simpleString()}' AS data_type,
            count(*) AS row_count,
            count(*) - count({value}) AS missing_count,
            {f"max(length({value}))" if is_text else "int(NULL)"} AS max_length)"""

    return union_all(
        [
            tables[name]
            .selectExpr(
                f"array({', '.join(map(build_profile_expr, SCHEMAS[name]))}) AS profiles"
            )
            .selectExpr(f"'{name}' AS table_name", "inline(profiles)")
            for name in table_names
        ]
    )


def find_incoming_key_violations(
    tables: Tables, primary_keys: Mapping[str, Sequence[str]] = INCOMING_KEYS
) -> DataFrame:
    """Return duplicate and null keys in incoming tables, with the key columns named ``key_1``, ``key_2`` and so on."""
    key_aliases = [f"key_{i + 1}" for i in range(max(map(len, primary_keys.values())))]
    violations = [
        find_primary_key_violations(tables[name], key_cols)
        .withColumnsRenamed(dict(zip(key_cols, key_aliases)))
        .withColumn("table_name", lit(name))
        for name, key_cols in primary_keys.items()
    ]
    return union_all(violations).select(
        "table_name", *key_aliases, "row_count", "problem"
    )


def count_foreign_key_violations(tables: Tables) -> DataFrame:
    """Count the null and orphaned rows for each foreign key between source tables.

    Rows are aggregated by value before the lookup, so a skewed value is looked up only once.
    """

    def count_violations(table: str, column: str, parent_table: str) -> DataFrame:
        child_keys = tables[table].selectExpr(
            f"{column} AS value", "1 AS uses", "false AS known"
        )
        parent_keys = tables[parent_table].selectExpr(
            SCHEMAS[parent_table].names[0], "0", "true"
        )
        key_counts = (
            child_keys.union(parent_keys)
            .groupBy("value")
            .agg(
                expr("sum(uses) AS uses"),
                expr("value IS NOT NULL AND NOT bool_or(known) AS orphan"),
            )
        )
        return key_counts.selectExpr(
            f"'{table}' AS table_name",
            f"'{column}' AS column_name",
            "sum(uses) AS row_count",
            "sum(uses) FILTER (WHERE value IS NULL) AS null_rows",
            "sum(uses) FILTER (WHERE orphan) AS orphan_rows",
            "count_if(orphan) AS orphan_keys",
        )

    violation_counts = [
        count_violations(table, *fk)
        for table, foreign_keys in SOURCE_FOREIGN_KEYS.items()
        for fk in foreign_keys.items()
    ]
    return union_all(violation_counts).fillna(0)


def audit_closed_cases(staged_df: DataFrame, good_df: DataFrame) -> DataFrame:
    """Return staged cases with the exact status ``Closed`` and a close date, and good closed cases without one.

    The second check returns no rows unless the data quality split is faulty.
    """
    checks = {
        "staged_closed_dated": staged_df.filter(
            "crime_status = 'Closed' AND close_date IS NOT NULL"
        ),
        "good_closed_undated": good_df.filter(is_closed() & isnull("close_date")),
    }
    output_cols = (*CRIME_KEY, "crime_status", "report_date", "close_date")
    return union_all(
        [
            df.selectExpr(f"'{name}' AS audit", *output_cols)
            for name, df in checks.items()
        ]
    )


def station_scorecard(staged_df: DataFrame) -> DataFrame:
    """Return the crime count, violations of each quality rule and percentage of good rows per station and year."""
    route = col("route")
    by_station_year = quality.with_quality_flags(staged_df).groupBy(
        "source_system", "station_id", year("report_date").alias("year")
    )
    return by_station_year.agg(
        count("*").alias("staged"),
        *[
            count_if(route == name).alias(name)
            for name in (quality.BAD, quality.UNCLASSIFIED)
        ],
        *[count_if(rule).alias(rule) for rule in quality.RULES],
        percentage(count_if(route == quality.GOOD), count("*")).alias("good_pct"),
    )


def reconcile(tables: Tables, mart: Mart) -> DataFrame:
    """Reconcile each source system's crime row counts from the export through to the fact table.

    Each layer is counted independently. Raises :class:`ReconciliationError` if the counts do not add up.
    """
    counts_by_system = {
        system: dict.fromkeys(_RECONCILIATION_COUNTS, 0) for system in CRIME_TABLES
    }
    for row in _count_rows_by_layer(tables, mart).collect():
        counts = counts_by_system.setdefault(
            row.source_system, dict.fromkeys(_RECONCILIATION_COUNTS, 0)
        )
        counts |= {
            name: row[name] for name in _RECONCILIATION_COUNTS if row[name] is not None
        }

    for system, counts in counts_by_system.items():
        for total, parts in _BALANCE_CHECKS:
            if counts[total] != sum(counts[part] for part in parts):
                raise ReconciliationError(
                    f"For {system}, {total} is not {' + '.join(parts)} in {counts}"
                )
    rows = [
        {"source_system": system, **counts}
        for system, counts in counts_by_system.items()
    ]
    return create_local_df(
        mart.warehouse.spark,
        rows,
        schema(source_system=TEXT, **dict.fromkeys(_RECONCILIATION_COUNTS, BIGINT)),
    )


def _count_rows_by_layer(tables: Tables, mart: Mart) -> DataFrame:
    """Return one row of counts per source system and layer, with nulls in the other layers' columns."""
    staged_df = mart.read(STAGING.name)

    def count_source_rows(system: str, table: str) -> DataFrame:
        staged_ids = staged_df.filter(col("source_system") == system).select(
            "crime_id", "staging_crime_id"
        )
        counts_by_id = (
            read_conformed(tables, table)
            .groupBy("crime_id")
            .count()
            .join(staged_ids, "crime_id", "left")
        )
        return counts_by_id.selectExpr(
            f"'{system}' AS source_system",
            "sum(count) AS source_rows",
            "sum(count - 1) AS repeated_rows",
            "count_if(staging_crime_id IS NULL) AS dropped",
        )

    layers = {
        "staged": staged_df,
        **{name: mart.read(name) for name in (*quality.ROUTES, CONSOLIDATED.name)},
    }
    layer_counts = [
        *[count_source_rows(system, table) for system, table in CRIME_TABLES.items()],
        *[
            df.groupBy("source_system").agg(count("*").alias(name))
            for name, df in layers.items()
        ],
        mart.star()
        .totals("data_source")
        .selectExpr("data_source AS source_system", "total_crime AS fact_crimes"),
    ]
    return union_all(layer_counts)
