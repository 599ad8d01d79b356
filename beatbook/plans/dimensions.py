"""Dimension loads and surrogate key lookups for crimes.

Dimensions are insert-only. A member's surrogate key never changes, so previously loaded fact rows stay valid.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, isnull, xxhash64

from beatbook.functions.dates import date_parts
from beatbook.functions.measures import true_condition_names
from beatbook.operators.constraints import find_incomplete_rows
from beatbook.operators.joins import estimate_size_bytes, fits_broadcast, join_lookup
from beatbook.plans.layouts import CRIME_KEY, DIMENSIONS
from beatbook.plans.transforms import DATE_ROLES, REPORTED, TRANSFORMS
from beatbook.runtime.session import map_concurrently
from beatbook.storage.keyed import KeyedTable, TableLayout
from beatbook.storage.tables import CommitMetadata, Warehouse

DimensionTables = Mapping[str, DataFrame]
"""Dimension DataFrames, keyed by the foreign key column that references each."""

# Maps each dimension attribute to its source column in the consolidated crimes, where the names differ.
_CRIME_COLUMN_OF = {
    "data_source": "source_system",
    "area": "crime_location",
    "city": "station_name",
    "crime_type_name": "crime_type",
    "severity_level": "crime_severity",
}

# A dimension row takes a few bytes on disk, but a few hundred in a broadcast hash table.
_MOST_BROADCAST_BYTES = 1 << 20

_DIGEST = "_digest_of_"


def exceeds_broadcast_threshold(dim_df: DataFrame) -> bool:
    """Return whether a dimension is too large to broadcast."""
    return (
        not fits_broadcast(dim_df)
        or estimate_size_bytes(dim_df) > _MOST_BROADCAST_BYTES
    )


def get_dimension_subject(dimension: TableLayout) -> str:
    """Return the dimension's name without the ``dim_`` prefix, such as ``location``."""
    return dimension.name.removeprefix("dim_")


def get_transform_table_name(dimension: TableLayout) -> str:
    """Return the name of the transform table that feeds a dimension."""
    return f"transform_{get_dimension_subject(dimension)}"


def load_dimension(
    warehouse: Warehouse,
    dimension: TableLayout,
    transformed_df: DataFrame,
    *,
    notes: CommitMetadata | None = None,
) -> KeyedTable:
    """Insert the members from the dimension's transform table that are not yet in the stored dimension."""
    attributes = [
        name for name in dimension.schema.names if name != dimension.surrogate_key
    ]
    renamed_df = transformed_df.withColumnsRenamed(
        {"source_system": "data_source", "crime_type": "crime_type_name"}
    )
    table = KeyedTable(warehouse, dimension)
    table.insert_absent(renamed_df.select(*attributes), notes=notes)
    return table


def load_dimensions(warehouse: Warehouse, crimes: DataFrame) -> None:
    """Insert new members from the consolidated crimes into all five dimensions."""

    def load(dimension: TableLayout) -> None:
        load_dimension(
            warehouse,
            dimension,
            TRANSFORMS[get_transform_table_name(dimension)](crimes),
        )

    map_concurrently(warehouse.spark, load, DIMENSIONS.values())


def read_dimensions(
    warehouse: Warehouse, foreign_keys: Iterable[str] = DIMENSIONS
) -> DimensionTables:
    """Read the current snapshot of each dimension referenced by ``foreign_keys``."""
    requested_keys = set(foreign_keys)
    return {
        key: warehouse.read(dimension.name)
        for key, dimension in DIMENSIONS.items()
        if key in requested_keys
    }


def resolve_dimension_keys(
    crimes: DataFrame, dim_tables: DimensionTables, date_role: str = REPORTED
) -> DataFrame:
    """Add each crime's foreign keys and the dimension attributes used to look them up.

    No crime is dropped or duplicated. A key is null where the dimension has no matching member.

    A large dimension is joined on a 64-bit digest of its natural key to avoid shuffling strings, unless two of
    its members have a hash collision. The digests remain in the columns listed by :func:`get_digest_columns`.
    """
    attributes = {name: col(column) for name, column in _CRIME_COLUMN_OF.items()}
    large_dim_keys = [
        key for key, dim_df in dim_tables.items() if exceeds_broadcast_threshold(dim_df)
    ]
    digests = {key: _digest(DIMENSIONS[key]) for key in large_dim_keys}
    digests = {
        key: digest
        for key, digest in digests.items()
        if _is_digest_unique(dim_tables[key], digest)
    }
    enriched_df = crimes.withColumns(
        {**attributes, **date_parts(DATE_ROLES[date_role])}
    )
    resolved_df = enriched_df = enriched_df.withColumns(
        {_DIGEST + key: digest for key, digest in digests.items()}
    )
    for key, dim_df in dim_tables.items():
        dimension = DIMENSIONS[key]
        join_keys = dimension.natural_key
        nullable_keys = dimension.nullable_key
        if key in digests:
            dim_df, join_keys, nullable_keys = (
                dim_df.withColumn(_DIGEST + key, digests[key]),
                [_DIGEST + key],
                [],
            )
        lookup_df = dim_df.select(col(dimension.surrogate_key).alias(key), *join_keys)
        resolved_df = join_lookup(
            resolved_df,
            lookup_df,
            join_keys,
            "left",
            nullable=nullable_keys,
            keys_from=enriched_df,
            is_large=key in large_dim_keys,
        )
    return resolved_df


def get_digest_columns(resolved_df: DataFrame) -> list[str]:
    """Return the digest columns added by :func:`resolve_dimension_keys`, in join order."""
    return [_DIGEST + key for key in DIMENSIONS if _DIGEST + key in resolved_df.columns]


def find_unmatched_crimes(
    crimes: DataFrame, dim_tables: DimensionTables, date_role: str = REPORTED
) -> DataFrame:
    """Return one row per crime and ``dimension`` in which it has no matching member."""
    unmatched_dims = true_condition_names(
        {get_dimension_subject(DIMENSIONS[key]): isnull(key) for key in dim_tables}
    )
    unmatched_df = find_incomplete_rows(
        resolve_dimension_keys(crimes, dim_tables, date_role), list(dim_tables)
    )
    return unmatched_df.select(*CRIME_KEY, explode(unmatched_dims).alias("dimension"))


def _digest(dimension: TableLayout) -> Column:
    # xxhash64 skips nulls, so each value is paired with an is-null flag.
    values = [
        col(name).cast(dimension.schema[name].dataType)
        for name in dimension.natural_key
    ]
    return xxhash64(*[part for value in values for part in (value, value.isNull())])


def _is_digest_unique(dim_df: DataFrame, digest: Column) -> bool:
    return dim_df.groupBy(digest).count().filter("count > 1").count() == 0
