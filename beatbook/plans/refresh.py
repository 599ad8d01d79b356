"""Incremental refresh of the tables downstream of staging.

Each table's commit metadata records the input version it was built from. If none is recorded, the table is fully
rebuilt. If the recorded version is outdated, the change logs of later merges are applied incrementally, falling back
to a full rebuild if any are missing:

- Tables with one row per crime share staging's id range partitioning, and rewrite only the changed partitions.
- Dimensions process only the changed crimes.
- The fact table and the distinct location and station tables hold crime counts. They subtract each changed crime's
  previous contribution and add its current one.
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Collection
from dataclasses import dataclass, field
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from beatbook.operators.merge import SIGN, TO_REMOVE, get_latest_per_key
from beatbook.plans import quality, transforms
from beatbook.plans.archive import (
    ARCHIVE_TABLE,
    HOT_COLUMNS,
    HOT_TABLE,
    build_hot_archive_layouts,
)
from beatbook.plans.dimensions import load_dimension, get_transform_table_name
from beatbook.plans.facts import CRIME_FACT
from beatbook.plans.layouts import (
    CONSOLIDATED,
    CRIME_KEY,
    DIMENSIONS,
    FACT,
    STAGED_COLUMNS,
    STAGING,
)
from beatbook.plans.stations import OBSERVATIONS_TABLE, STATION_HISTORY, StationHistory
from beatbook.plans.widths import find_overlong_text, summarise_widths
from beatbook.runtime.scratch import ScratchSpace
from beatbook.runtime.session import map_concurrently
from beatbook.storage.keyed import KeyedTable, TableLayout
from beatbook.storage.ranges import ID_RANGE, IdRangePartitioner
from beatbook.storage.tables import (
    CommitMetadata,
    Partitions,
    Version,
    Warehouse,
    count_rows,
)

log = logging.getLogger(__name__)

LAYERS = ("staging", "consolidated", "transforms", "dimensions", "fact")

WIDTH_REPORT = "width_report"
_DERIVED_TABLES = (
    quality.GOOD,
    quality.BAD,
    *transforms.TRANSFORMS,
    WIDTH_REPORT,
    HOT_TABLE,
    ARCHIVE_TABLE,
)


@dataclass(frozen=True)
class MartSettings:
    """Mart configuration, set on the first load and persisted for later runs."""

    seed: int = quality.DEFAULT_SEED
    """Random seed for imputing missing close dates and crime types."""
    core_only: bool = False
    """Do not materialise derived tables that only copy or aggregate others. They are computed on read instead."""
    hot_columns: list[str] = field(default_factory=lambda: list(HOT_COLUMNS))
    """Crime columns stored in the hot table. The remaining columns go to the archive table."""

    def stores(self, table: str) -> bool:
        return not (self.core_only and table in _DERIVED_TABLES)


@dataclass(frozen=True)
class _RefreshStep:
    table: str
    reads: str
    """The upstream table whose version determines whether ``table`` is up to date."""
    build: Callable[[int, CommitMetadata], object]
    """Commits ``table`` with the given metadata, from the changes after an input version; 0 means a full rebuild."""


class MartRefresh:
    """A single refresh of a mart's layers, covering all tables or just ``selected_tables``."""

    def __init__(
        self,
        warehouse: Warehouse,
        settings: MartSettings,
        scratch: ScratchSpace,
        selected_tables: Collection[str] | None = None,
    ):
        self._warehouse = warehouse
        self._settings = settings
        self._scratch = scratch
        self._only = selected_tables
        self._staging = KeyedTable(warehouse, STAGING)
        self._crimes = KeyedTable(warehouse, CONSOLIDATED)
        self._known_changes: dict[int, DataFrame] = {}
        self._known_ranges: dict[tuple[str, int], Partitions] = {}
        self._lock = threading.Lock()

    def run(self, layer: str) -> list[str]:
        """Build a layer's outdated tables concurrently, and return their names."""
        steps = [step for step in self._steps()[layer] if self._covers(step.table)]
        built_flags = map_concurrently(self._warehouse.spark, self._build_if_due, steps)
        return [step.table for step, was_built in zip(steps, built_flags) if was_built]

    def _covers(self, table: str) -> bool:
        return self._settings.stores(table) and (
            self._only is None or table in self._only
        )

    def _steps(self) -> dict[str, list[_RefreshStep]]:
        staging = STAGING.name
        consolidated = CONSOLIDATED.name
        return {
            "consolidated": [
                *[
                    _RefreshStep(route, staging, partial(self._route, route))
                    for route in quality.ROUTES
                ],
                _RefreshStep(consolidated, staging, self._consolidate),
            ],
            "transforms": [
                *[
                    _RefreshStep(name, consolidated, partial(self._transform, name))
                    for name in transforms.CRIME_ID_COLUMNS
                ],
                *[
                    _RefreshStep(name, consolidated, partial(self._count_members, name))
                    for name in transforms.MEMBER_COLUMNS
                ],
                *[
                    _RefreshStep(
                        layout.name, consolidated, partial(self._split, layout)
                    )
                    for layout in build_hot_archive_layouts(self._settings.hot_columns)
                ],
                _RefreshStep(WIDTH_REPORT, staging, self._report_widths),
            ],
            "dimensions": [
                *[
                    _RefreshStep(
                        dimension.name, consolidated, partial(self._extend, dimension)
                    )
                    for dimension in DIMENSIONS.values()
                ],
                _RefreshStep(
                    STATION_HISTORY.name,
                    OBSERVATIONS_TABLE,
                    StationHistory(self._warehouse).revise,
                ),
            ],
            "fact": [_RefreshStep(FACT.name, consolidated, self._load_fact)],
        }

    def _build_if_due(self, step: _RefreshStep) -> bool:
        input_version = self._warehouse.table(step.reads).require().number
        build_config = [
            self._settings.seed,
            *(
                self._settings.hot_columns
                if step.table in (HOT_TABLE, ARCHIVE_TABLE)
                else ()
            ),
        ]
        last_inputs = self._warehouse.table(step.table).note("inputs", {})
        since_version = (
            last_inputs["version"] if last_inputs.get("rules") == build_config else 0
        )
        if since_version != input_version:
            log.info("Building %s", step.table)
            keyed_input = {
                STAGING.name: self._staging,
                CONSOLIDATED.name: self._crimes,
            }.get(step.reads)
            is_incremental = since_version and (
                keyed_input is None or keyed_input.has_changes_since(since_version)
            )
            step.build(
                since_version if is_incremental else 0,
                {"inputs": {"version": input_version, "rules": build_config}},
            )
        return since_version != input_version

    def _route(self, route: str, since_version: int, metadata: CommitMetadata) -> None:
        ranges = self._changed_ranges(self._staging, since_version)
        routed_df = quality.filter_by_route(
            self._staging.read(ranges).select(*STAGED_COLUMNS), route
        )
        self._replace_ranges(
            route,
            routed_df.withColumn(ID_RANGE, self._ranges.of(CRIME_KEY)),
            ranges,
            metadata,
        )

    def _consolidate(self, since_version: int, metadata: CommitMetadata) -> None:
        ranges = self._changed_ranges(self._staging, since_version)
        source_df = quality.build_consolidation_source(
            self._staging.merged_since(since_version, ranges), self._settings.seed
        )
        self._ranged(CONSOLIDATED).upsert(
            source_df, within=ranges, is_scan=True, notes=metadata
        )

    def _transform(
        self, table: str, since_version: int, metadata: CommitMetadata
    ) -> None:
        ranges = self._changed_ranges(self._crimes, since_version)
        transformed_df = transforms.TRANSFORMS[table](self._crimes.read(ranges))
        id_range = self._ranges.of(
            ["source_system", transforms.CRIME_ID_COLUMNS[table]]
        )
        self._replace_ranges(
            table, transformed_df.withColumn(ID_RANGE, id_range), ranges, metadata
        )

    def _count_members(
        self, table: str, since_version: int, metadata: CommitMetadata
    ) -> None:
        target_table = self._warehouse.table(table)
        changes_df = (
            self._changes(since_version)
            if since_version
            else self._crimes.read().withColumn(SIGN, lit(1))
        )
        counts_df = transforms.update_member_counts(
            table, changes_df, target_table.read() if since_version else None
        )
        target_table.replace(counts_df, audit=count_rows, notes=metadata)

    def _split(
        self, layout: TableLayout, since_version: int, metadata: CommitMetadata
    ) -> None:
        table = self._ranged(layout)
        if since_version:
            latest_df = get_latest_per_key(
                self._changes(since_version).select(*layout.schema.names, SIGN),
                CRIME_KEY,
                [SIGN],
            )
            source_df = latest_df.withColumn(TO_REMOVE, col(SIGN) < 0).drop(SIGN)
        else:
            source_df = self._crimes.read().select(*layout.schema.names)
            if not table.is_empty():
                table.table.create(layout.schema)
        table.upsert(
            source_df,
            within=self._changed_ranges(self._crimes, since_version),
            notes=metadata,
        )

    def _report_widths(self, since_version: int, metadata: CommitMetadata) -> None:
        ranges = self._changed_ranges(self._staging, since_version)
        overlong_df = find_overlong_text(
            self._staging.read(ranges), self._crimes.read(ranges)
        )
        summary_df = summarise_widths(
            overlong_df.withColumn(ID_RANGE, self._ranges.of(CRIME_KEY)), ID_RANGE
        )
        if self._replace_ranges(WIDTH_REPORT, summary_df, ranges, metadata).metrics[
            "rows_written"
        ]:
            log.warning(
                "Some text is wider than its column allows. It was loaded whole; see %s",
                WIDTH_REPORT,
            )

    def _extend(
        self, dimension: TableLayout, since_version: int, metadata: CommitMetadata
    ) -> None:
        transform_name = get_transform_table_name(dimension)
        if since_version:
            candidates_df = transforms.TRANSFORMS[transform_name](
                self._changes(since_version).filter(col(SIGN) > 0)
            )
        elif self._covers(transform_name):
            candidates_df = self._warehouse.read(transform_name)
        else:
            candidates_df = transforms.TRANSFORMS[transform_name](self._crimes.read())
        load_dimension(self._warehouse, dimension, candidates_df, notes=metadata)

    def _load_fact(self, since_version: int, metadata: CommitMetadata) -> None:
        if since_version:
            CRIME_FACT.adjust(
                self._warehouse, self._changes(since_version), notes=metadata
            )
        else:
            CRIME_FACT.load(self._warehouse, self._crimes.read(), notes=metadata)

    @cached_property
    def _ranges(self) -> IdRangePartitioner:
        return self._staging.ranges()

    def _ranged(self, layout: TableLayout) -> KeyedTable:
        return KeyedTable(self._warehouse, layout, ranges=self._ranges)

    def _replace_ranges(
        self,
        name: str,
        df: DataFrame,
        ranges: Partitions | None,
        metadata: CommitMetadata,
    ) -> Version:
        table = self._warehouse.table(name, partition_by=ID_RANGE)
        return table.replace_partitions(df, ranges, audit=count_rows, notes=metadata)

    def _changes(self, since_version: int) -> DataFrame:
        """Return the net changes to the consolidated table, materialised once and shared across steps."""
        with self._lock:
            if since_version not in self._known_changes:
                self._known_changes[since_version] = self._scratch.materialise(
                    self._crimes.changes_since(since_version)
                )
            return self._known_changes[since_version]

    def _changed_ranges(
        self, table: KeyedTable, since_version: int
    ) -> Partitions | None:
        """Return the id range partitions with changed rows, cached across steps. ``None`` means the whole table."""
        if not since_version:
            return None
        with self._lock:
            if (table.layout.name, since_version) not in self._known_ranges:
                self._known_ranges[table.layout.name, since_version] = (
                    table.partitions_changed_since(since_version)
                )
            return self._known_ranges[table.layout.name, since_version]
