"""Audit reports of the crimes that the load dropped, quarantined or repaired, for correction in the source systems."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, struct

from beatbook.functions.measures import true_condition_names
from beatbook.operators.joins import join_lookup
from beatbook.plans import quality
from beatbook.plans.layouts import CRIME_KEY
from beatbook.plans.staging import read_conformed
from beatbook.sources.exports import Tables

# The lookup tables that a PRCS crime must match in order to be staged, by join key.
_REQUIRED_LOOKUPS = {
    "crime_type_id": "pl_crime_type",
    "station_id": "pl_station",
    "region_id": "pl_area",
}

_REPAIRABLE_COLUMNS = ("report_date", "close_date", "crime_type", "region_name")


def find_dropped_crimes(tables: Tables) -> DataFrame:
    """Return PRCS crimes dropped before staging, one row per ``missing_from`` table, with the unmatched foreign key."""
    crimes = read_conformed(tables, "pl_reported_crime")
    for key, table_name in _REQUIRED_LOOKUPS.items():
        crimes = join_lookup(
            crimes,
            read_conformed(tables, table_name).withColumn(table_name, lit(True)),
            [key],
            "left",
        )
    stack_args = ", ".join(
        f"'{table_name}', {key}, {table_name}"
        for key, table_name in _REQUIRED_LOOKUPS.items()
    )
    return (
        crimes.selectExpr(
            "crime_id",
            "pl_station",
            f"stack(3, {stack_args}) AS (missing_from, missing_id, found)",
        )
        .filter("found IS NULL AND (missing_from != 'pl_area' OR pl_station)")
        .select("crime_id", "missing_from", "missing_id")
        .distinct()
    )


def quarantine_reasons(staged_df: DataFrame) -> DataFrame:
    """Return quarantined crimes with their station id, one row per quarantine ``reason``."""
    reasons = explode(true_condition_names(quality.missing_value_conditions())).alias(
        "reason"
    )
    return quality.filter_by_route(staged_df, quality.UNCLASSIFIED).select(
        *CRIME_KEY, "station_id", reasons
    )


def build_repair_log(
    staged_df: DataFrame, seed: int = quality.DEFAULT_SEED
) -> DataFrame:
    """Return each repaired value before and after, as strings. Values that replace nulls are synthetic."""
    repaired_df = quality.repair(
        quality.filter_by_route(staged_df, quality.BAD).withColumn(
            "staged", struct(*_REPAIRABLE_COLUMNS)
        ),
        seed,
    )
    stack_args = ", ".join(
        f"'{name}', string(staged.{name}), string({name})"
        for name in _REPAIRABLE_COLUMNS
    )
    unpivot_expr = f"stack({len(_REPAIRABLE_COLUMNS)}, {stack_args}) AS (column_name, staged_value, repaired_value)"
    return repaired_df.selectExpr(*CRIME_KEY, unpivot_expr).filter(
        "NOT staged_value <=> repaired_value"
    )
