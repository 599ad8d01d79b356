"""Fact table definitions and loads. Each fact counts every consolidated crime once, grouped by dimension keys."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from beatbook.functions.measures import any_flag, null_safe_isin, threshold_flag
from beatbook.operators.constraints import dangling_keys, raise_on_violations
from beatbook.operators.merge import SIGN, TO_REMOVE, prefilter_by_keys
from beatbook.plans.dimensions import (
    DimensionTables,
    find_unmatched_crimes,
    get_digest_columns,
    load_dimensions,
    read_dimensions,
    resolve_dimension_keys,
)
from beatbook.plans.layouts import (
    CLOSURE_FACT,
    DIMENSIONS,
    FACT,
    MEASURES,
    STATUS_FACT,
    VOLUME_FACT,
)
from beatbook.plans.transforms import CLOSED, DATE_ROLES, REPORTED
from beatbook.plans.vocabulary import HIGHEST_SCORE, is_closed, severity_score
from beatbook.runtime.scratch import ScratchSpace
from beatbook.storage.keyed import KeyedTable, TableLayout
from beatbook.storage.tables import CommitMetadata, Warehouse

DEFAULT_VOLUME_THRESHOLD = 100

Years = Collection[int | None]
"""Calendar years. ``None`` selects crimes with a null date."""


def closure_measures() -> dict[str, Column]:
    """Return measures that count closed crimes as resolved and flag groups with an open high-severity crime."""
    return {
        "resolved_crime": count_if(is_closed()),
        "unresolved_crime": count_if(~is_closed()),
        "escalated_flag": any_flag(
            (severity_score("severity_level") == HIGHEST_SCORE) & ~is_closed()
        ),
    }


def status_measures() -> dict[str, Column]:
    """Return measures that count crimes by exact match on ``crime_status``."""
    statuses = {
        "resolved_crime": "Resolved",
        "unresolved_crime": "Unresolved",
        "escalated_flag": "Escalated",
    }
    return {
        measure: count_if(col("crime_status") == status)
        for measure, status in statuses.items()
    }


def volume_measures(threshold: int) -> dict[str, Column]:
    """Return :func:`status_measures`, but flag a group as escalated when it has more than ``threshold`` crimes."""
    return {**status_measures(), "escalated_flag": threshold_flag(threshold)}


@dataclass(frozen=True)
class Fact:
    """A fact table definition: its layout, its measures, and the date role used to join the time dimension."""

    layout: TableLayout
    measures: Callable[[], Mapping[str, Column]]
    date_role: str = REPORTED
    counts: tuple[str, ...] = ("total_crime", "resolved_crime", "unresolved_crime")
    """The additive measures. Empty if any non-additive measure depends on more than the grouping keys."""

    def rows(
        self, crimes: DataFrame, dimensions: DimensionTables, *extra_group_cols: str
    ) -> DataFrame:
        """Aggregate consolidated crimes into measures, grouped by foreign keys, ``year`` and ``extra_group_cols``."""
        measures = {
            "total_crime": count("*"),
            **self.measures(),
            "crime_severity": F.max(severity_score("severity_level")),
        }
        resolved_df = resolve_dimension_keys(crimes, dimensions, self.date_role)
        # Grouping by the last digest leaves the groups unchanged and lets Spark reuse that join's partitioning.
        partition_cols = get_digest_columns(resolved_df)[-1:]
        grouped = resolved_df.groupBy(
            *self.layout.natural_key, "year", *extra_group_cols, *partition_cols
        )
        return grouped.agg(*[expr.alias(name) for name, expr in measures.items()]).drop(
            *partition_cols
        )

    def of_years(self, crimes: DataFrame, years: Years) -> DataFrame:
        """Filter to crimes whose date, as selected by ``date_role``, falls in ``years``."""
        return crimes.filter(null_safe_isin(F.year(DATE_ROLES[self.date_role]), years))

    def load(
        self,
        warehouse: Warehouse,
        crimes: DataFrame,
        *,
        years: Years | None = None,
        notes: CommitMetadata | None = None,
    ) -> KeyedTable:
        """Rebuild the fact table from ``crimes``, either in full or only the partitions for ``years``.

        The dimensions must be loaded first. If a dimension member is missing, the stored table is left unchanged.
        """
        dimensions = read_dimensions(warehouse, self.layout.natural_key)
        fact_df = self.rows(
            crimes if years is None else self.of_years(crimes, years), dimensions
        )
        table = self._table(warehouse, dimensions)
        table.reload(fact_df, partitions=years, notes=notes)
        return table

    def reload_years(
        self, warehouse: Warehouse, crimes: DataFrame, years: Years
    ) -> KeyedTable:
        """Backfill ``years`` after corrections, adding missing dimension members. Other partitions are untouched."""
        load_dimensions(warehouse, self.of_years(crimes, years))
        return self.load(warehouse, crimes, years=years)

    def load_if_sound(self, warehouse: Warehouse, crimes: DataFrame) -> DataFrame:
        """Store and return the crimes that fail a dimension lookup. Load the fact table only if there are none."""
        dimensions = read_dimensions(warehouse, self.layout.natural_key)
        unmatched_df = find_unmatched_crimes(crimes, dimensions, self.date_role)
        violations_df = warehouse.store(f"{self.layout.name}_violations", unmatched_df)
        if violations_df.isEmpty():
            self.load(warehouse, crimes)
        return violations_df

    def merge(self, warehouse: Warehouse, crimes: DataFrame) -> KeyedTable:
        """Upsert the aggregated ``crimes`` and delete unmatched rows, preserving the surrogate keys of matched rows."""
        dimensions = read_dimensions(warehouse, self.layout.natural_key)
        table = self._table(warehouse, dimensions)
        table.upsert(self.rows(crimes, dimensions), drop_unmatched=True)
        return table

    def adjust(
        self,
        warehouse: Warehouse,
        changes: DataFrame,
        *,
        notes: CommitMetadata | None = None,
    ) -> KeyedTable:
        """Incrementally apply signed changes from the consolidated table, without reading unchanged crimes.

        Only groups that gained or lost a crime are updated, and only their year partitions are rewritten. A group
        keeps its surrogate key until its crime count drops to zero and it is deleted.
        """
        if not self.counts:
            raise ValueError(
                f"The measures of {self.layout.name} do not add up, so it can only be loaded or merged"
            )
        dimensions = read_dimensions(warehouse, self.layout.natural_key)
        table = self._table(warehouse, dimensions)
        key_cols = list(self.layout.natural_key)

        def aggregate_measures(df: DataFrame, weight: Column) -> DataFrame:
            measures = [
                F.sum(weight * col(name)) if name in self.counts else F.max(name)
                for name in MEASURES
            ]
            return (
                df.groupBy(*key_cols, "year")
                .agg(*measures)
                .toDF(*key_cols, "year", *MEASURES)
            )

        with ScratchSpace(warehouse.spark) as scratch:
            deltas_df = aggregate_measures(
                self.rows(changes, dimensions, SIGN), col(SIGN)
            )
            deltas_df = scratch.materialise(
                deltas_df.filter(" OR ".join(f"{name} != 0" for name in self.counts))
            )
            years = {year for (year,) in deltas_df.select("year").distinct().collect()}
            candidates_df = prefilter_by_keys(
                table.read(years), deltas_df.select(*key_cols)
            )
            existing_df = candidates_df.join(deltas_df, key_cols, "left_semi").select(
                *deltas_df.columns
            )
            updates_df = aggregate_measures(
                existing_df.union(deltas_df), lit(1)
            ).withColumn(TO_REMOVE, col("total_crime") == 0)
            table.upsert(updates_df, within=years, notes=notes)
        return table

    def _table(self, warehouse: Warehouse, dimensions: DimensionTables) -> KeyedTable:
        parent_keys = {
            key: df.select(DIMENSIONS[key].surrogate_key)
            for key, df in dimensions.items()
        }

        def validate_foreign_keys(df: DataFrame) -> None:
            raise_on_violations(
                self.layout.name,
                "a key leads to no dimension member",
                dangling_keys(df, parent_keys),
            )

        return KeyedTable(warehouse, self.layout, [validate_foreign_keys])


CRIME_FACT = Fact(FACT, closure_measures)
CRIMES_BY_CLOSE_DATE = Fact(CLOSURE_FACT, closure_measures, date_role=CLOSED)
CRIMES_BY_STATUS_WORD = Fact(
    STATUS_FACT, status_measures, counts=(*Fact.counts, "escalated_flag")
)


def build_volume_fact(threshold: int = DEFAULT_VOLUME_THRESHOLD) -> Fact:
    """Build a fact that flags high-volume combinations of day, station, type and status, omitting location."""
    return Fact(VOLUME_FACT, partial(volume_measures, threshold), counts=())


def partition_totals(fact: DataFrame) -> DataFrame:
    """Return the row count and summed crime counts for each year partition."""
    totals = [
        F.sum(name).alias(name)
        for name in ("total_crime", "resolved_crime", "unresolved_crime")
    ]
    return fact.groupBy("year").agg(count("*").alias("fact_rows"), *totals)
