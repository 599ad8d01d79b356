"""Merge into keyed tables, validating key constraints before publishing.

A merge rewrites only the partitions that contain a changed key. For a large table, it shuffles only the rows whose
key may be in the source; the rest are copied to the new files without a shuffle. For tables with downstream
consumers, it also writes a change log of removed and added rows as a plain Parquet table.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, xxhash64
from pyspark.sql.types import StructField, StructType

from beatbook.errors import BeatbookError
from beatbook.operators.constraints import validate_keys_and_not_null, require_unique
from beatbook.operators.joins import (
    estimate_size_bytes,
    fits_broadcast,
    join_on,
    union_all,
)
from beatbook.operators.keys import scan_with_dense_keys, with_dense_keys
from beatbook.operators.merge import (
    ACTION,
    CHANGED,
    IDENTICAL,
    INSERTED,
    KEPT,
    SIGN,
    STALE,
    TO_REMOVE,
    UNCHANGED,
    find_new_rows,
    compute_merge_outcomes,
    net_changes,
    prefilter_by_keys,
    count_merge_actions,
)
from beatbook.operators.sketches import split_by_bloom_filter
from beatbook.runtime.files import FileSystem
from beatbook.runtime.scratch import COMPACT_PARQUET_OPTIONS, ScratchSpace
from beatbook.runtime.session import create_local_df, run_concurrently
from beatbook.sources.schemas import INT, TEXT
from beatbook.storage.ranges import ID_RANGE, IdRangePartitioner
from beatbook.storage.tables import (
    MAX_OPEN_FILES,
    Audit,
    CommitMetadata,
    Partitions,
    Version,
    Warehouse,
    align_to_schema,
)

log = logging.getLogger(__name__)

_MERGED_IN_VERSION = "merged_in_version"
_MERGE_METADATA_FIELDS = [
    StructField(ACTION, TEXT),
    StructField(_MERGED_IN_VERSION, INT),
]

# Change logs are stored in changes/<version>-<attempt>. Commit metadata under this key names the published attempt.
_CHANGES = "changes"

# Each merge adds files to its partitions. Once there are too many small files, the next merge compacts them.
_MAX_EXTRA_FILES_PER_PARTITION = 32
_SMALL_FILE_BYTES = 256 << 10

Check = Callable[[DataFrame], Mapping[str, int] | None]
"""An audit check on newly written rows. It raises to reject the write, and may return metrics."""


@dataclass(frozen=True)
class TableLayout:
    """The schema, keys and partitioning of a keyed table."""

    name: str
    schema: StructType
    natural_key: Sequence[str]
    """The columns that uniquely identify a row. Those not in ``mandatory`` are compared with null-safe equality."""
    surrogate_key: str | None = None
    """A column of sequential IDs, starting at 1 and assigned on insert."""
    mandatory: Sequence[str] = ()
    partition_by: str | None = None
    """A column determined by the natural key, or ``ID_RANGE`` to range-partition on the key's last column."""
    logs_changes: bool = False
    """Whether each merge also writes a change log for downstream tables."""

    @property
    def nullable_key(self) -> list[str]:
        return [name for name in self.natural_key if name not in self.mandatory]


class KeyedTable:
    """A table whose key constraints are validated before each version is published.

    Write methods return the published version. Its metrics include the ``inserted`` row count and, after an upsert
    into a non-empty table, the ``updated``, ``stale`` and ``removed`` counts.

    A table partitioned by ID range uses the given ``ranges``, or derives them from its initial load.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        layout: TableLayout,
        checks: Sequence[Check] = (),
        ranges: IdRangePartitioner | None = None,
    ):
        self.layout = layout
        self.table = warehouse.table(layout.name, partition_by=layout.partition_by)
        self._checks = checks
        self._ranges = ranges

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the declared columns, optionally from the given partitions only."""
        return self._declared(self.table.read(partitions=partitions))

    def read_with_actions(self, action_labels: Mapping[str, str]) -> DataFrame:
        """Read the table with each row's ``action`` from the last upsert, mapped through ``action_labels``.

        Rows that the upsert did not modify have the action ``KEPT``.
        """
        version = self.table.require()
        action_expr = f"if({_MERGED_IN_VERSION} = {version.number}, {ACTION}, '{KEPT}') AS {ACTION}"
        df = self.table.read(version).selectExpr(*self.layout.schema.names, action_expr)
        return df.replace(dict(action_labels), subset=[ACTION])

    def merged_since(self, version: int, within: Partitions | None = None) -> DataFrame:
        """Return the rows upserted after ``version``, optionally limited to the partitions in ``within``."""
        return self._declared(
            self.table.read(partitions=within).filter(col(_MERGED_IN_VERSION) > version)
        )

    def has_changes_since(self, version: int) -> bool:
        """Return whether every write after ``version`` was a merge whose change log is still available."""
        return None not in self._logs_since(version)

    def changes_since(self, version: int) -> DataFrame:
        """Return the :func:`net_changes` of all merges after ``version``."""
        return net_changes(self._logged_since(version))

    def partitions_changed_since(self, version: int) -> set[int | None]:
        """Return the partitions modified by merges after ``version``."""
        partitions_df = self._placed(self._logged_since(version)).select(
            self.layout.partition_by
        )
        return {value for (value,) in partitions_df.distinct().collect()}

    def change_folders(self) -> list[str]:
        """List the change log folders. They can be expired once all downstream tables are up to date."""
        return FileSystem(self.table.spark, self.table.path).matches(
            f"{self.table.path}/{_CHANGES}/*"
        )

    def is_empty(self) -> bool:
        return not (self.table.current() or Version()).folders

    def last_key(self) -> int:
        """Return the highest surrogate key assigned so far."""
        return (self.table.current() or Version()).metrics.get("last_key", 0)

    def ranges(self) -> IdRangePartitioner:
        """Return the table's partitioner. The table must be partitioned by ID range and already written."""
        return IdRangePartitioner(*self.table.note(ID_RANGE))

    def upsert(
        self,
        source_df: DataFrame,
        *,
        newer_by: Sequence[str] = (),
        drop_unmatched: bool = False,
        within: Partitions | None = None,
        in_id_order: bool = False,
        is_scan: bool = False,
        notes: CommitMetadata | None = None,
    ) -> Version:
        """Upsert ``source_df`` on the natural key; see :func:`compute_merge_outcomes`.

        Existing rows keep their surrogate keys, and inserted rows get higher ones. Rows missing from the source are
        retained unless ``drop_unmatched`` is set. A source with duplicate keys is rejected.

        Pass the source's partitions as ``within`` to avoid an extra pass to find them. Set ``in_id_order`` if the
        source is ordered by ID, to load an empty table without a shuffle. Set ``is_scan`` if the source is a file
        scan with no shuffle, to assign surrogate keys without materialising it first.
        """
        with ScratchSpace(self.table.spark) as scratch:
            if self.is_empty():
                version = self._fill(source_df, scratch, notes, in_id_order, is_scan)
            else:
                outcomes_df = self.outcomes(
                    source_df,
                    scratch,
                    newer_by=newer_by,
                    within=within,
                    is_whole=drop_unmatched,
                )
                version = self.apply(
                    scratch.store(outcomes_df),
                    drop_unmatched=drop_unmatched,
                    notes=notes,
                )
        log.info("Merged %d rows into %s", count_merged_rows(version), self.layout.name)
        return version

    def outcomes(
        self,
        source_df: DataFrame,
        scratch: ScratchSpace,
        *,
        newer_by: Sequence[str] = (),
        within: Partitions | None = None,
        retaining: Mapping[str, Column] | None = None,
        is_whole: bool = False,
    ) -> DataFrame:
        """Compute the merge action for each source row. This is the first phase of :meth:`upsert`.

        ``retaining`` maps columns missing from the source to expressions over the existing row, whose values carry
        over to the updated row. Set ``is_whole`` if the source covers nearly all existing keys, to skip
        prefiltering the target before the join.
        """
        layout = self.layout
        target_df = self.read(within)
        has_rows = not self.is_empty()
        should_prune_partitions = (
            has_rows and within is None and layout.partition_by == ID_RANGE
        )
        should_prefilter = has_rows and not is_whole and not fits_broadcast(target_df)
        if should_prune_partitions or should_prefilter:
            source_df = scratch.store(source_df)
        if should_prune_partitions:
            target_df = self.read(
                {
                    value
                    for (value,) in self._placed(source_df)
                    .select(ID_RANGE)
                    .distinct()
                    .collect()
                }
            )
        if should_prefilter:
            target_df = prefilter_by_keys(
                target_df, source_df.select(*layout.natural_key)
            )
        target_df = target_df.withColumns(dict(retaining or {}))
        return compute_merge_outcomes(
            target_df,
            source_df,
            layout.natural_key,
            nullable=layout.nullable_key,
            newer_by=newer_by,
        )

    def apply(
        self,
        outcomes_df: DataFrame,
        *,
        drop_unmatched: bool = False,
        notes: CommitMetadata | None = None,
    ) -> Version:
        """Apply merge outcomes to the table. This is the second phase of :meth:`upsert`.

        ``outcomes_df`` is read several times, so it should be materialised.
        """
        layout = self.layout
        current_version = self.table.require()
        action = col(ACTION)
        should_write = (
            lit(True) if drop_unmatched else ~col(IDENTICAL) & (action != STALE)
        )
        changes_df = outcomes_df.filter(should_write).drop(IDENTICAL)
        with ScratchSpace(self.table.spark) as scratch:
            if not current_version.folders:
                return self._fill(changes_df.filter(action == INSERTED), scratch, notes)
            (counts, affected_partitions), inserted_df, _ = run_concurrently(
                self.table.spark,
                lambda: self._summary(outcomes_df, should_write),
                lambda: self._with_keys(changes_df.filter(action == INSERTED), scratch),
                lambda: self._require_natural_key(outcomes_df),
            )
            output_df = self._stamped(
                changes_df.filter(action.isin(CHANGED, UNCHANGED)).union(inserted_df),
                current_version,
            )
            if drop_unmatched or not layout.partition_by:
                affected_partitions = None
            existing_df, checks = self.table.read(
                current_version, affected_partitions
            ).drop(ID_RANGE), [lambda _: counts]
            passthrough_dfs = []
            if (
                not drop_unmatched
                and not fits_broadcast(existing_df)
                and not self._is_fragmented(existing_df, affected_partitions)
            ):
                existing_df, *passthrough_dfs = split_by_bloom_filter(
                    existing_df,
                    changes_df.select(*layout.natural_key),
                    sum(counts.values()),
                )
            if layout.logs_changes:
                key = layout.natural_key
                log_name = f"{current_version.number + 1}-{uuid.uuid4().hex[:12]}"
                matched_df = join_on(
                    existing_df,
                    changes_df.select(*key),
                    key,
                    "left_semi",
                    nullable=layout.nullable_key,
                )
                write_log = partial(
                    self._write_log,
                    log_name,
                    existing_df if drop_unmatched else matched_df,
                    output_df,
                )
                checks, notes = [*checks, lambda _: write_log()], {
                    **(notes or {}),
                    _CHANGES: log_name,
                }
            if not drop_unmatched:
                output_df = union_all(
                    [
                        output_df,
                        find_new_rows(
                            changes_df,
                            existing_df,
                            layout.natural_key,
                            nullable=layout.nullable_key,
                        ),
                    ]
                )
            output_df = union_all(
                [
                    self._clustered(self._placed(output_df)),
                    *map(self._placed, passthrough_dfs),
                ]
            )
            return self.table.replace_partitions(
                output_df, affected_partitions, audit=self._audit(*checks), notes=notes
            )

    def insert_absent(
        self, candidates_df: DataFrame, *, notes: CommitMetadata | None = None
    ) -> Version:
        """Insert the distinct candidates whose natural key is not in the table. Existing rows are not rewritten."""
        new_df = candidates_df.distinct()
        current_version = self.table.current() or Version()
        if current_version.folders:
            new_df = find_new_rows(
                self.table.read(current_version),
                new_df,
                self.layout.natural_key,
                nullable=self.layout.nullable_key,
            )
        return self._append(new_df, self._require_different_members, notes)

    def insert(self, df: DataFrame, *, notes: CommitMetadata | None = None) -> Version:
        """Append rows, filling missing declared columns with null. The write is rejected if a key already exists."""
        existing_df = self.table.read(self.table.create_if_absent(self.layout.schema))
        return self._append(
            df,
            lambda written_df: self._require_natural_key(written_df.union(existing_df)),
            notes,
        )

    def reload(
        self,
        df: DataFrame,
        *,
        partitions: Partitions | None = None,
        notes: CommitMetadata | None = None,
    ) -> Version:
        """Overwrite the table, or only the given partitions, with rows already grouped by the natural key.

        Large inputs with few partitions are not shuffled, as each task has enough rows to fill a file per partition.
        """
        with ScratchSpace(self.table.spark) as scratch:
            keyed_df = align_to_schema(self._with_keys(df, scratch), self.layout.schema)
            keyed_df = (
                keyed_df if self._fills_files(keyed_df) else self._clustered(keyed_df)
            )
            return self.table.replace_partitions(
                keyed_df, partitions, audit=self._audit(), notes=notes
            )

    def rewrite(self) -> Version:
        """Compact the table into well-sized files after many small inserts."""
        return self.table.replace(
            self.table.read().hint("rebalance"),
            audit=self._audit(lambda _: {"inserted": 0}),
        )

    def _fill(
        self,
        source_df: DataFrame,
        scratch: ScratchSpace,
        notes: CommitMetadata | None,
        in_id_order: bool = False,
        is_scan: bool = False,
    ) -> Version:
        """Perform the initial load of an empty table."""
        if TO_REMOVE in source_df.columns:
            source_df = source_df.filter(~col(TO_REMOVE)).drop(TO_REMOVE)
        if is_scan and self.layout.surrogate_key:
            key_context = scan_with_dense_keys(
                source_df, self.layout.surrogate_key, self.last_key()
            )
        else:
            key_context = nullcontext(self._with_keys(source_df, scratch))
        with key_context as keyed_df:
            return self._store_first(keyed_df, notes, in_id_order)

    def _store_first(
        self, keyed_df: DataFrame, notes: CommitMetadata | None, in_id_order: bool
    ) -> Version:
        layout = self.layout
        current_version = self.table.current() or Version()
        df = self._stamped(keyed_df.withColumn(ACTION, lit(INSERTED)), current_version)
        if layout.partition_by == ID_RANGE:
            partitioner = self._ranges or IdRangePartitioner.suiting(
                df, layout.natural_key[-1]
            )
            df = df.withColumn(ID_RANGE, partitioner.of(layout.natural_key))
            notes = {**(notes or {}), ID_RANGE: partitioner}
        # Explicit ranges mean the source is a table with the same partitioning, so no shuffle is needed.
        df = df if self._ranges or in_id_order else self._clustered(df)
        return self.table.replace(
            df, audit=self._audit(self._require_natural_key), notes=notes
        )

    def _write_log(self, log_name: str, old_df: DataFrame, new_df: DataFrame) -> None:
        change_log_df = union_all(
            [
                self._declared(df).withColumn(SIGN, lit(sign))
                for df, sign in ((old_df, -1), (new_df, 1))
            ]
        )
        change_log_df.write.options(**COMPACT_PARQUET_OPTIONS).parquet(
            f"{self.table.path}/{_CHANGES}/{log_name}"
        )

    def _logs_since(self, version: int) -> list[str | None]:
        """Return the change log folder for each write after ``version``, or ``None`` where there is none."""
        folders_by_name = {
            folder.rsplit("/", 1)[1]: folder for folder in self.change_folders()
        }
        log_names = {
            commit.number: commit.notes.get(_CHANGES, "")
            for commit in self.table.history(after=version)
        }
        return [
            folders_by_name.get(name) if name.startswith(f"{number}-") else None
            for number, name in log_names.items()
        ]

    def _logged_since(self, version: int) -> DataFrame:
        folders = self._logs_since(version)
        spark = self.table.spark
        if None in folders:
            raise BeatbookError(
                f"Not all changes of {self.layout.name} after version {version} are stored"
            )
        log_schema = StructType([*self.layout.schema, StructField(SIGN, INT)])
        return (
            spark.read.schema(log_schema).parquet(*folders)
            if folders
            else create_local_df(spark, [], log_schema)
        )

    def _summary(
        self, outcomes_df: DataFrame, should_write: Column
    ) -> tuple[dict[str, int], set[int | None]]:
        """Return the totals from :func:`count_merge_actions` and the affected partitions."""
        partition_col = (
            col(self.layout.partition_by) if self.layout.partition_by else lit(0)
        )
        tagged_df = self._placed(outcomes_df).withColumns(
            {"_partition": partition_col, "_is_news": should_write}
        )
        partition_counts = count_merge_actions(
            tagged_df, "_partition", "_is_news"
        ).collect()
        counts = {
            name: sum(row[name] for row in partition_counts)
            for name in ("inserted", "updated", "stale", "removed")
        }
        return counts, {
            row["_partition"] for row in partition_counts if row["_is_news"]
        }

    def _append(
        self, df: DataFrame, check: Check, notes: CommitMetadata | None
    ) -> Version:
        with ScratchSpace(self.table.spark) as scratch:
            keyed_df = align_to_schema(self._with_keys(df, scratch), self.layout.schema)
            return self.table.append(keyed_df, audit=self._audit(check), notes=notes)

    def _declared(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*self.layout.schema.names)

    def _with_keys(self, df: DataFrame, scratch: ScratchSpace) -> DataFrame:
        key = self.layout.surrogate_key
        return with_dense_keys(df, key, scratch, self.last_key()) if key else df

    def _stamped(self, df: DataFrame, current_version: Version) -> DataFrame:
        versioned_df = df.withColumn(
            _MERGED_IN_VERSION, lit(current_version.number + 1)
        )
        return align_to_schema(
            versioned_df, StructType([*self.layout.schema, *_MERGE_METADATA_FIELDS])
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        if self.layout.partition_by != ID_RANGE:
            return df
        return df.withColumn(ID_RANGE, self.ranges().of(self.layout.natural_key))

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column to produce well-sized files and split skewed partitions across tasks."""
        return (
            df.hint("rebalance", self.layout.partition_by)
            if self.layout.partition_by
            else df
        )

    def _fills_files(self, df: DataFrame) -> bool:
        """Return whether ``df`` is large and has few enough partitions for a task to keep a file open for each."""
        if not self.layout.partition_by or fits_broadcast(df):
            return False
        return df.select(self.layout.partition_by).distinct().count() < MAX_OPEN_FILES

    def _is_fragmented(
        self, existing_df: DataFrame, partitions: Partitions | None
    ) -> bool:
        max_extra_files = _MAX_EXTRA_FILES_PER_PARTITION * len(partitions or [None])
        return (
            len(existing_df.inputFiles())
            > max_extra_files + estimate_size_bytes(existing_df) // _SMALL_FILE_BYTES
        )

    def _require_natural_key(self, df: DataFrame) -> None:
        require_unique(self.layout.name, df, self.layout.natural_key)

    def _require_different_members(self, df: DataFrame) -> None:
        """Check natural key uniqueness by hash, shuffling the full keys only if a duplicate hash is found."""
        key_hash = xxhash64(
            *[
                expr
                for name in self.layout.natural_key
                for expr in (col(name), isnull(name))
            ]
        )
        if df.groupBy(key_hash).count().filter("count > 1").count():
            self._require_natural_key(df)

    def _audit(self, *checks: Check) -> Audit:
        """Build an audit that runs the key constraint check, the table's checks and ``checks`` concurrently."""
        layout, last_key = self.layout, self.last_key()

        def check_key_constraints(written_df: DataFrame) -> dict[str, int]:
            row_count, max_key = validate_keys_and_not_null(
                layout.name, written_df, layout.surrogate_key, layout.mandatory
            )
            return {
                "rows_written": row_count,
                "inserted": row_count,
                "last_key": max(max_key, last_key),
            }

        def run_audit(written_df: DataFrame) -> dict[str, int]:
            jobs = [
                partial(check, written_df)
                for check in (check_key_constraints, *self._checks, *checks)
            ]
            results = filter(None, run_concurrently(self.table.spark, *jobs))
            return {
                name: value for metrics in results for name, value in metrics.items()
            }

        return run_audit


def count_merged_rows(version: Version) -> int:
    """Return the number of rows that a write inserted or updated."""
    return version.metrics.get("inserted", 0) + version.metrics.get("updated", 0)
