"""Vertical partitioning of consolidated crimes into a narrow hot table and an archive of the remaining columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from beatbook.errors import SchemaMismatchError
from beatbook.operators.merge import ACTION, KEPT, UNCHANGED
from beatbook.operators.reshape import split_vertically
from beatbook.plans.layouts import CONSOLIDATED, CRIME_KEY
from beatbook.runtime.session import map_concurrently
from beatbook.storage.keyed import KeyedTable, TableLayout
from beatbook.storage.ranges import ID_RANGE
from beatbook.storage.tables import Warehouse

HOT_TABLE = "crimes_hot"
ARCHIVE_TABLE = "crimes_archive"

# The most frequently queried crime columns.
HOT_COLUMNS = (
    "report_date",
    "crime_type",
    "station_id",
    "region_id",
    "crime_location",
    "crime_status",
    "crime_severity",
)


def build_hot_archive_layouts(
    hot_columns: Sequence[str],
) -> tuple[TableLayout, TableLayout]:
    """Return the hot and archive table layouts. Each has one row per crime, and they share only the key columns."""
    if unknown_cols := sorted(set(hot_columns) - set(CONSOLIDATED.schema.names)):
        raise SchemaMismatchError(f"A crime has no column {', '.join(unknown_cols)}")

    def build_layout(name: str, is_hot: bool) -> TableLayout:
        fields = [
            f
            for f in CONSOLIDATED.schema
            if f.name in CRIME_KEY or (f.name in hot_columns) == is_hot
        ]
        return TableLayout(
            name,
            StructType(fields),
            CRIME_KEY,
            mandatory=CRIME_KEY,
            partition_by=ID_RANGE,
        )

    return build_layout(HOT_TABLE, True), build_layout(ARCHIVE_TABLE, False)


class HotArchiveTables:
    """The hot and archive crime tables in a warehouse."""

    def __init__(self, warehouse: Warehouse, hot_columns: Sequence[str] = HOT_COLUMNS):
        self._hot_columns = hot_columns
        self.hot, self.archive = (
            KeyedTable(warehouse, layout)
            for layout in build_hot_archive_layouts(hot_columns)
        )

    def store(self, crimes: DataFrame) -> None:
        """Upsert consolidated crimes into both tables."""
        dfs_by_table = dict(
            zip(
                (self.hot, self.archive),
                split_vertically(crimes, CRIME_KEY, self._hot_columns),
            )
        )
        map_concurrently(
            crimes.sparkSession,
            lambda table: table.upsert(dfs_by_table[table]),
            dfs_by_table,
        )

    def restore(self) -> DataFrame:
        """Join the two tables back into full crime records."""
        return self.restore_with_actions().select(*CONSOLIDATED.schema.names)

    def restore_with_actions(self) -> DataFrame:
        """Return full crime records with their last merge actions as ``hot_action`` and ``archive_action``."""
        tables_by_action_col = {"hot_action": self.hot, "archive_action": self.archive}
        hot_df, archive_df = (
            table.read_with_actions({KEPT: UNCHANGED}).withColumnRenamed(
                ACTION, action_col
            )
            for action_col, table in tables_by_action_col.items()
        )
        return hot_df.join(archive_df, list(CRIME_KEY)).select(
            *CONSOLIDATED.schema.names, *tables_by_action_col
        )
