"""Filter, label and aggregate the star schema, joining only the dimensions that a query needs."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from beatbook.functions.measures import null_safe_isin, percentage
from beatbook.operators.joins import fits_broadcast, join_lookup
from beatbook.plans.dimensions import (
    DimensionTables,
    exceeds_broadcast_threshold,
    read_dimensions,
)
from beatbook.plans.layouts import DIMENSIONS, FACT
from beatbook.plans.vocabulary import HIGHEST_SCORE
from beatbook.runtime.scratch import materialise
from beatbook.sources.schemas import BIGINT, INT, TEXT, schema
from beatbook.storage.keyed import KeyedTable, TableLayout
from beatbook.storage.tables import Warehouse

REPORTING_VIEW = "reporting_view"

REPORTING_VIEW_SCHEMA = schema(
    region_name=TEXT,
    area=TEXT,
    city=TEXT,
    station_name=TEXT,
    year=INT,
    month=INT,
    crime_type_name=TEXT,
    crime_status=TEXT,
    total_crime=BIGINT,
    resolved_crime=BIGINT,
    unresolved_crime=BIGINT,
    escalated_flag=INT,
    crime_severity=INT,
)

# Measures that can be re-aggregated from partial sums. Spark prunes those that a report does not use.
ADDITIVE_MEASURES = (
    "fact_rows",
    "total_crime",
    "resolved_crime",
    "unresolved_crime",
    "severe_crime",
    "resolution_rate_sum",
)


@dataclass(frozen=True)
class Star:
    """A snapshot of a fact table and its dimensions.

    Label columns already in the fact table need no dimension join, so ``Star(extract)`` supports the same
    queries on a denormalised extract of the reporting view.
    """

    fact: DataFrame
    dimensions: DimensionTables = field(default_factory=dict)
    filtered: frozenset[str] = frozenset()
    """Foreign keys of the filtered dimensions, which must always be joined."""

    @classmethod
    def read(cls, warehouse: Warehouse, fact_layout: TableLayout = FACT) -> Star:
        """Read the stored star, fact first. Dimensions only grow, so reading them later covers every foreign key."""
        return cls(
            KeyedTable(warehouse, fact_layout).read(),
            read_dimensions(warehouse, fact_layout.natural_key),
        )

    def between(self, first_year: int, last_year: int) -> Star:
        """Filter to an inclusive range of years. Files for other years are pruned from the scan."""
        return replace(
            self, fact=self.fact.filter(col("year").between(first_year, last_year))
        )

    def selecting(self, **filters: Collection | None) -> Star:
        """Filter each label column to the given values. A filter of ``None`` keeps all rows, including nulls."""
        star = self
        for label, values in filters.items():
            if values is not None:
                star = star._selecting(label, values)
        return star

    def labelled(self, *columns: str) -> DataFrame:
        """Return the given fact and dimension columns, with one row per fact row.

        Dimensions that need a shuffle join go first, so that the labels of broadcast dimensions are never shuffled.
        """
        df = self.fact
        for key, lookup in sorted(
            self._lookups(columns).items(),
            key=lambda item: not exceeds_broadcast_threshold(item[1]),
        ):
            df = join_lookup(
                df,
                lookup,
                [key],
                keys_from=self.fact,
                is_large=exceeds_broadcast_threshold(lookup),
            )
        return df.select(*columns)

    def totals(self, *labels: str) -> DataFrame:
        """Sum the additive measures, grouped by the given labels.

        Small dimensions are broadcast to the fact scan. The fact is then pre-aggregated by the keys of the large
        dimensions, so only the partial sums are shuffled for those joins.
        """
        df, large_dims = self._with_small_dimensions(labels)
        if not large_dims:
            return _aggregate_measures(df, labels)
        group_cols = [*large_dims, *(label for label in labels if label in df.columns)]
        df = _aggregate_measures(df, group_cols)
        if len(group_cols) == 1:
            # There is one row per join key, so the join cannot be skewed.
            return _aggregate_measures(
                df.join(large_dims[group_cols[0]], group_cols), labels
            )
        df = partial_sums = materialise(df)
        for key, lookup in large_dims.items():
            df = join_lookup(df, lookup, [key], keys_from=partial_sums)
        return _aggregate_measures(df, labels)

    def summarised(self, *labels: str) -> Star:
        """Pre-aggregate in one pass to a much smaller star that gives the same totals for any of these labels."""
        return Star(materialise(self.totals(*labels)))

    def summaries(self, *label_sets: Sequence[str]) -> list[Star]:
        """Return a pre-aggregated star with the same totals for each label set, using one grouping-sets pass."""
        df, large_dims = self._with_small_dimensions(
            [label for labels in label_sets for label in labels]
        )
        required_col_sets = [
            {*labels, *large_dims.keys() & self._lookups(labels).keys()}
            for labels in label_sets
        ]
        columns = [
            name
            for name in df.columns
            if any(name in names for names in required_col_sets)
        ]
        grouping_sets = [
            tuple(name for name in columns if name in names)
            for names in required_col_sets
        ]
        aggregated_df = materialise(
            df.groupingSets(list(dict.fromkeys(grouping_sets)), *columns).agg(
                *_measure_sum_columns(), F.grouping_id().alias("_set")
            )
        )

        def build_summary(group_cols: Sequence[str]) -> Star:
            grouping_id = sum(
                1 << bit
                for bit, name in enumerate(reversed(columns))
                if name not in group_cols
            )
            dimensions = {
                key: self.dimensions[key] for key in large_dims if key in group_cols
            }
            fact = aggregated_df.filter(col("_set") == grouping_id).select(
                *group_cols, *ADDITIVE_MEASURES
            )
            return Star(fact, dimensions, self.filtered & dimensions.keys())

        return [build_summary(group_cols) for group_cols in grouping_sets]

    def reporting_view(self) -> DataFrame:
        """Return the denormalised view for reporting tools: the five measures and their labels."""
        return self.labelled(*REPORTING_VIEW_SCHEMA.names)

    def register_views(self) -> None:
        """Register ``fact``, the dimensions and ``reporting_view`` as temporary views in this session."""
        self.fact.createOrReplaceTempView(FACT.name)
        for key, dim_df in self.dimensions.items():
            dim_df.createOrReplaceTempView(DIMENSIONS[key].name)
        self.reporting_view().createOrReplaceTempView(REPORTING_VIEW)

    def _selecting(self, label: str, values: Collection) -> Star:
        condition = null_safe_isin(col(label), values)
        if label in self.fact.columns:
            return replace(self, fact=self.fact.filter(condition))
        key = self._owner(label)
        filtered_dims = {**self.dimensions, key: self.dimensions[key].filter(condition)}
        return replace(self, dimensions=filtered_dims, filtered=self.filtered | {key})

    def _with_small_dimensions(
        self, labels: Sequence[str]
    ) -> tuple[DataFrame, dict[str, DataFrame]]:
        """Return the fact joined to the required broadcastable dimensions, and the large dimensions still to join."""
        df, large_dims = self._measured(), {}
        for key, lookup in self._lookups(labels).items():
            if fits_broadcast(lookup):
                df = df.join(lookup, key)
            else:
                large_dims[key] = lookup
        return df, large_dims

    def _lookups(self, columns: Sequence[str]) -> dict[str, DataFrame]:
        """Return the dimensions to join, each projected to its join key and the requested label columns."""
        key_by_column = {
            name: self._owner(name) for name in columns if name not in self.fact.columns
        }
        return {
            key: dim_df.selectExpr(
                f"{DIMENSIONS[key].surrogate_key} AS {key}",
                *[name for name, dim_key in key_by_column.items() if dim_key == key],
            )
            for key, dim_df in self.dimensions.items()
            if key in self.filtered or key in key_by_column.values()
        }

    def _owner(self, label: str) -> str:
        for key in self.dimensions:
            if label in DIMENSIONS[key].schema.names:
                return key
        raise ValueError(f"Neither the fact nor a dimension has a column {label!r}")

    def _measured(self) -> DataFrame:
        if set(ADDITIVE_MEASURES) <= set(self.fact.columns):
            return self.fact
        return self.fact.withColumns(
            {
                "fact_rows": lit(1),
                "severe_crime": when(
                    col("crime_severity") == HIGHEST_SCORE, col("total_crime")
                ).otherwise(0),
                "resolution_rate_sum": percentage("resolved_crime", "total_crime"),
            }
        )


def _aggregate_measures(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return df.groupBy(*group_cols).agg(*_measure_sum_columns())


def _measure_sum_columns() -> list[Column]:
    return [expr(f"sum({name}) AS {name}") for name in ADDITIVE_MEASURES]
