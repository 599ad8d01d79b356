"""End-to-end pipeline from source system exports to a stored star schema.

Exports and updates are merged into staging, then downstream tables are refreshed (see :mod:`beatbook.plans.refresh`).
Initial loads, restarts after a failure, reruns and incremental loads all use the same code path.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import TimestampType

from beatbook.operators.joins import union_all
from beatbook.plans import quality
from beatbook.plans.archive import (
    ARCHIVE_TABLE,
    HOT_TABLE,
    HotArchiveTables,
    build_hot_archive_layouts,
)
from beatbook.plans.layouts import (
    CONSOLIDATED,
    DIMENSIONS,
    FACT,
    STAGED_COLUMNS,
    STAGING,
)
from beatbook.plans.refresh import LAYERS, WIDTH_REPORT, MartRefresh, MartSettings
from beatbook.plans.staging import extract_crimes, merge_export, merge_updates
from beatbook.plans.star import Star
from beatbook.plans.stations import (
    OBSERVATIONS_TABLE,
    STATION_HISTORY,
    StationHistory,
    versions_with_crime_counts,
)
from beatbook.plans.transforms import MEMBER_CRIME_COUNT, TRANSFORMS
from beatbook.plans.widths import (
    merge_width_summaries,
    find_overlong_text,
    summarise_widths,
)
from beatbook.runtime.scratch import ScratchSpace
from beatbook.runtime.session import (
    map_concurrently,
    create_local_df,
    tasks_sized_for,
    run_concurrently,
)
from beatbook.sources.catalog import read_catalog_tables
from beatbook.sources.exports import Exports, Tables
from beatbook.sources.schemas import (
    BIGINT,
    EXPORT_TABLES,
    FEED_TABLES,
    INT,
    TEXT,
    UPDATES,
    schema,
)
from beatbook.storage.keyed import KeyedTable
from beatbook.storage.ranges import ID_RANGE
from beatbook.storage.tables import CommitMetadata, Warehouse

DIMENSION_TABLES = tuple(dimension.name for dimension in DIMENSIONS.values())

# The main pipeline tables, from staging to the fact table, and the auxiliary tables maintained alongside them.
TABLES = (
    STAGING.name,
    *quality.ROUTES,
    CONSOLIDATED.name,
    *TRANSFORMS,
    *DIMENSION_TABLES,
    FACT.name,
)
AUXILIARY_TABLES = (WIDTH_REPORT, HOT_TABLE, ARCHIVE_TABLE, STATION_HISTORY.name)

# The tables downstream of staging that are required to build the star schema.
STAR_TABLES = (CONSOLIDATED.name, *DIMENSION_TABLES, FACT.name)

AUDIT_TABLE = "load_steps"
_AUDIT_SCHEMA = schema(
    table_name=TEXT,
    version=INT,
    published_at=TimestampType(),
    **dict.fromkeys(
        ("rows_written", "inserted", "updated", "stale", "removed"), BIGINT
    ),
)

_SETTINGS_KEY = "settings"


def load_mart(
    spark: SparkSession,
    source_dir: str,
    mart_dir: str,
    *,
    as_of: datetime | None = None,
    prefix: str = "",
    through: str = "fact",
    **settings: Any,
) -> list[str]:
    """Load the exports in ``source_dir`` into the mart in ``mart_dir``, and return the tables that were written.

    See :meth:`Mart.load` for ``as_of``, :class:`Exports` for ``prefix``, and :class:`MartSettings` for ``settings``.
    The load is idempotent: a rerun skips completed tables and never duplicates rows or changes keys.
    """
    return Mart.open(spark, mart_dir, **settings).load(
        Exports(spark, source_dir, prefix), as_of=as_of, through=through
    )


def load_mart_from_catalog(
    spark: SparkSession,
    names: Mapping[str, str],
    mart_dir: str,
    *,
    as_of: datetime | None = None,
    through: str = "fact",
    **settings: Any,
) -> list[str]:
    """Like :func:`load_mart`, but read catalog tables or views. Sources not in ``names`` use their default name."""
    sources = read_catalog_tables(
        spark, {table: names.get(table, table) for table in EXPORT_TABLES}
    )
    return Mart.open(spark, mart_dir, **settings).load(
        sources, as_of=as_of, through=through
    )


def update_mart(spark: SparkSession, source_dir: str, mart_dir: str) -> list[str]:
    """Apply the update feed in ``source_dir`` to a loaded mart, and return the tables that were written."""
    return Mart.open(spark, mart_dir).update(Exports(spark, source_dir))


@dataclass(frozen=True)
class Mart:
    """Entry point for loading, refreshing and reading the crime data mart in a warehouse."""

    warehouse: Warehouse
    settings: MartSettings = field(default_factory=MartSettings)

    @classmethod
    def open(cls, spark: SparkSession, mart_dir: str, **settings: Any) -> Mart:
        """Open the mart in ``mart_dir``, which may be empty. Omitted settings keep their values from the last load."""
        overrides = {
            name: value for name, value in settings.items() if value is not None
        }
        warehouse = Warehouse(spark, mart_dir)
        return cls(
            warehouse,
            MartSettings(
                **{
                    **warehouse.table(_SETTINGS_KEY).note(_SETTINGS_KEY, {}),
                    **overrides,
                }
            ),
        )

    def load(
        self,
        sources: Tables,
        *,
        as_of: datetime | None = None,
        through: str = "fact",
        star_only: bool = False,
    ) -> list[str]:
        """Stage both source systems' exports, unless unchanged since they were last staged, and refresh the mart.

        An export supersedes a crime's state up to the ``as_of`` timestamp. Without ``as_of``, it is treated as older
        than any update or timestamped export. Crimes missing from the export are not deleted.
        """
        stage_fn = partial(self._stage_exports, as_of=as_of)
        staged_tables = self._take(
            sources, "exports", list(EXPORT_TABLES), stage_fn, str(as_of)
        )
        return staged_tables + self.refresh(through=through, star_only=star_only)

    def update(
        self, sources: Tables, *, through: str = "fact", star_only: bool = False
    ) -> list[str]:
        """Stage an update feed, unless its files are unchanged since they were last staged, and refresh the mart.

        Apart from surrogate keys, the result is the same however the updates are ordered, duplicated or batched.
        """
        self.staging.table.require()
        staged_tables = self._take(
            sources, "updates", list(FEED_TABLES), self._stage_updates
        )
        return staged_tables + self.refresh(through=through, star_only=star_only)

    def refresh(self, *, through: str = "fact", star_only: bool = False) -> list[str]:
        """Refresh the layers downstream of staging, up to and including ``through``, and return the tables written.

        With ``star_only``, only the consolidated, dimension and fact tables are built; a later refresh builds the rest.
        """
        self._remember_settings()
        spark = self.warehouse.spark
        try:
            with tasks_sized_for(spark, self.staging.last_key()), ScratchSpace(
                spark
            ) as scratch:
                refresh = MartRefresh(
                    self.warehouse,
                    self.settings,
                    scratch,
                    STAR_TABLES if star_only else None,
                )
                return [
                    table
                    for layer in LAYERS[1 : LAYERS.index(through) + 1]
                    for table in refresh.run(layer)
                ]
        finally:
            self._record_steps()

    @property
    def staging(self) -> KeyedTable:
        return KeyedTable(self.warehouse, STAGING)

    @property
    def consolidated(self) -> KeyedTable:
        return KeyedTable(self.warehouse, CONSOLIDATED)

    @property
    def split(self) -> HotArchiveTables:
        """The hot and archive tables."""
        return HotArchiveTables(self.warehouse, self.settings.hot_columns)

    def read(self, table: str) -> DataFrame:
        """Read a mart table, excluding the internal columns used only for loading."""
        layouts = {
            layout.name: layout
            for layout in (
                CONSOLIDATED,
                FACT,
                *build_hot_archive_layouts(self.settings.hot_columns),
            )
        }
        is_stored = self.settings.stores(table)
        if table == STAGING.name:
            return self.staging.read().select(*STAGED_COLUMNS)
        if table in layouts:
            return self.warehouse.read(
                table if is_stored else CONSOLIDATED.name
            ).selectExpr(*layouts[table].schema.names)
        if not is_stored:
            return self._derive(table)
        df = self.warehouse.read(table).drop(ID_RANGE, MEMBER_CRIME_COUNT)
        return merge_width_summaries(df) if table == WIDTH_REPORT else df

    def star(self) -> Star:
        """Read the current versions of the fact table and its dimensions."""
        return Star.read(self.warehouse)

    def station_versions(self) -> DataFrame:
        """Return every version of each station, with the number of crimes reported during its validity period."""
        return versions_with_crime_counts(
            self.consolidated.read(), self.read(STATION_HISTORY.name)
        )

    def copy(self, path: str, tables: Collection[str] | None = None) -> Mart:
        """Clone the mart, or only ``tables``, to ``path``, for loads that must not modify the original."""
        return replace(self, warehouse=self.warehouse.copy(path, tables))

    def compact(self) -> list[str]:
        """Compact the dimensions, which gain a small file per load, and return the folders that no table references.

        Any interrupted load is completed first, because it still needs the change logs from its merges.
        """
        self.refresh()
        dimensions = [
            KeyedTable(self.warehouse, dimension) for dimension in DIMENSIONS.values()
        ]
        map_concurrently(self.warehouse.spark, KeyedTable.rewrite, dimensions)
        tables = (*TABLES, *AUXILIARY_TABLES, OBSERVATIONS_TABLE, AUDIT_TABLE)
        unused_folders = [
            folder
            for table in tables
            for folder in self.warehouse.table(table).unused_folders()
        ]
        return [
            *unused_folders,
            *self.staging.change_folders(),
            *self.consolidated.change_folders(),
        ]

    def inventory(self) -> DataFrame:
        """Compute each table's ``row_count``, and the fact table's ``total_crime``, from the stored rows."""
        columns = ("table_name", "row_count", "total_crime")

        def summarise_table(table: str) -> DataFrame:
            total_crime_expr = (
                "coalesce(sum(total_crime), 0)"
                if table == FACT.name
                else "bigint(NULL)"
            )
            return (
                self.read(table)
                .selectExpr(f"'{table}'", "count(*)", total_crime_expr)
                .toDF(*columns)
            )

        return union_all(
            map_concurrently(self.warehouse.spark, summarise_table, TABLES)
        )

    def _take(
        self,
        sources: Tables,
        metadata_key: str,
        tables: list[str],
        stage_fn: Callable,
        *extra_parts: str,
    ) -> list[str]:
        """Stage ``sources`` unless their fingerprint is unchanged. Non-file sources have none and are always staged."""
        fingerprint = (
            [sources.fingerprint(tables), *extra_parts]
            if isinstance(sources, Exports)
            else None
        )
        if fingerprint:
            if all(
                self.warehouse.table(name).note(metadata_key) == fingerprint
                for name in (STAGING.name, OBSERVATIONS_TABLE)
            ):
                return []
            sources.verify(tables)
        stage_fn(sources, {metadata_key: fingerprint})
        return [STAGING.name]

    def _stage_exports(
        self, tables: Tables, metadata: CommitMetadata, as_of: datetime | None
    ) -> None:
        export_row_count = (
            tables["pl_reported_crime"]
            .select()
            .union(tables["wales_crime_register"].select())
            .count()
        )
        with tasks_sized_for(
            self.warehouse.spark, max(export_row_count, self.staging.last_key())
        ):
            run_concurrently(
                self.warehouse.spark,
                lambda: merge_export(
                    self.warehouse, extract_crimes(tables), as_of, metadata
                ),
                lambda: StationHistory(self.warehouse).enlist(tables, metadata),
            )

    def _stage_updates(self, tables: Tables, metadata: CommitMetadata) -> None:
        with tasks_sized_for(self.warehouse.spark, self.staging.last_key()):
            run_concurrently(
                self.warehouse.spark,
                lambda: merge_updates(self.warehouse, tables, metadata),
                lambda: StationHistory(self.warehouse).observe(
                    tables[UPDATES], metadata
                ),
            )

    def _derive(self, table: str) -> DataFrame:
        if table in quality.ROUTES:
            return quality.filter_by_route(self.read(STAGING.name), table)
        if table in TRANSFORMS:
            return TRANSFORMS[table](self.consolidated.read())
        return summarise_widths(
            find_overlong_text(self.staging.read(), self.consolidated.read())
        )

    def _remember_settings(self) -> None:
        table = self.warehouse.table(_SETTINGS_KEY)
        if table.note(_SETTINGS_KEY) != asdict(self.settings):
            table.create(schema(), {_SETTINGS_KEY: asdict(self.settings)})

    def _record_steps(self) -> None:
        """Append all unrecorded commits to the audit table, including those from a run that was killed."""
        audit_table = self.warehouse.table(AUDIT_TABLE)
        recorded_versions = audit_table.note("recorded", {})
        entries = [
            {
                **version.metrics,
                "table_name": table,
                "version": version.number,
                "published_at": datetime.fromisoformat(version.published_at),
            }
            for table in TABLES
            for version in self.warehouse.table(table).history(
                after=recorded_versions.get(table, 0)
            )
        ]
        if entries:
            recorded_versions |= {
                entry["table_name"]: entry["version"] for entry in entries
            }
            entries_df = create_local_df(self.warehouse.spark, entries, _AUDIT_SCHEMA)
            audit_table.append(
                entries_df.coalesce(1),
                audit=None,
                notes={"recorded": recorded_versions},
            )
