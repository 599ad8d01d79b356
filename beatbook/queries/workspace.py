"""Table storage for queries, under the application's subdirectory of the shared directory. Deleted on exit.

A mart is loaded once and queried many times, so all queries in an application share one cached mart per set of
exports. Tables are loaded lazily by the first query that needs them. A query that is itself a load step only
reads its inputs from the shared mart and always writes to its own directory. Where a query accepts ``into``,
that sets the output directory, so its tables persist after the application exits and a later run resumes from them.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from beatbook.plans.layouts import CONSOLIDATED, FACT, STAGING
from beatbook.plans.mart import STAR_TABLES, Mart
from beatbook.plans.refresh import LAYERS
from beatbook.plans.star import Star
from beatbook.plans.stations import OBSERVATIONS_TABLE
from beatbook.runtime.scratch import get_application_folder, new_temp_path
from beatbook.sources.exports import Exports
from beatbook.sources.schemas import EXPORT_TABLES, SCHEMAS
from beatbook.storage.tables import Warehouse

_load_lock = threading.RLock()
_finished_layers: dict[str, set[tuple[str, bool]]] = {}


def get_warehouse(spark: SparkSession, into: str | None) -> Warehouse:
    """Return the warehouse at ``into``, or an empty one at a unique temporary path if none is given."""
    return Warehouse(spark, into or new_temp_path(spark, "warehouse"))


def loaded_mart(
    spark: SparkSession,
    source_dir: str,
    through: str = "fact",
    *,
    star_only: bool = False,
) -> Mart:
    """Return the shared mart for the current exports, loaded at least up to layer ``through``. Treat it as read-only.

    Set ``star_only`` if the caller only reads staging, the consolidated crimes and the star schema.
    """
    exports = Exports(spark, source_dir)

    def load(mart: Mart) -> None:
        mart.load(exports, through=through, star_only=star_only)

    return _shared(spark, exports.fingerprint(EXPORT_TABLES), through, star_only, load)


def updated_mart(
    spark: SparkSession,
    source_dir: str,
    through: str = "fact",
    *,
    star_only: bool = False,
    alone: bool = False,
) -> Mart:
    """Return a copy of :func:`loaded_mart` with the full update feed applied. Treat it as read-only.

    Set ``alone`` if the caller reads only this mart. It is then loaded directly instead of copied, unless the base
    mart is already at least partly loaded.
    """
    exports = Exports(spark, source_dir)

    def apply_updates(mart: Mart) -> None:
        if (
            alone
            and _shared_mart_path(spark, exports.fingerprint(EXPORT_TABLES))
            not in _finished_layers
        ):
            mart.load(exports, through=through, star_only=star_only)
        elif not mart.staging.table.current():
            downstream_tables = (
                (CONSOLIDATED.name,) if through == "consolidated" else STAR_TABLES
            )
            tables = (
                (STAGING.name, OBSERVATIONS_TABLE, *downstream_tables)
                if star_only
                else None
            )
            loaded_mart(spark, source_dir, through, star_only=star_only).copy(
                mart.warehouse.path, tables
            )
        mart.update(exports, through=through, star_only=star_only)

    return _shared(
        spark,
        f"{exports.fingerprint(SCHEMAS)}-updated",
        through,
        star_only,
        apply_updates,
    )


def writable_mart(spark: SparkSession, source_dir: str, through: str = "fact") -> Mart:
    """Return a writable equivalent of :func:`loaded_mart`.

    Copies the shared mart if it is at least partly loaded. Otherwise loads directly, to avoid writing tables twice.
    """
    exports = Exports(spark, source_dir)
    path = new_temp_path(spark, "mart")
    with _load_lock:
        if (
            _shared_mart_path(spark, exports.fingerprint(EXPORT_TABLES))
            in _finished_layers
        ):
            return loaded_mart(spark, source_dir, through).copy(path)
    mart = Mart(Warehouse(spark, path))
    mart.load(exports, through=through)
    return mart


def copy_star_tables(spark: SparkSession, source_dir: str, *tables: str) -> Warehouse:
    """Copy the given dimension or fact tables from :func:`loaded_mart` into a new writable warehouse."""
    with _load_lock:
        mart = loaded_mart(
            spark,
            source_dir,
            "fact" if FACT.name in tables else "dimensions",
            star_only=True,
        )
        return mart.warehouse.copy(new_temp_path(spark, "star"), tables)


def staged_crimes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the staged crimes from both source systems, before cleaning."""
    return loaded_mart(spark, source_dir, "staging").read(STAGING.name)


def consolidated_crimes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the cleaned crimes from both source systems."""
    return loaded_mart(spark, source_dir, "consolidated", star_only=True).read(
        CONSOLIDATED.name
    )


def crimes_after_updates(
    spark: SparkSession, source_dir: str, *, alone: bool = False
) -> DataFrame:
    """Return the cleaned crimes after merging the full update feed."""
    return updated_mart(
        spark, source_dir, "consolidated", star_only=True, alone=alone
    ).read(CONSOLIDATED.name)


def loaded_star(spark: SparkSession, source_dir: str) -> Star:
    """Return the shared mart's fact table and dimensions."""
    return loaded_mart(spark, source_dir, star_only=True).star()


def _shared_mart_path(spark: SparkSession, cache_key: str) -> str:
    return f"{get_application_folder(spark)}/mart-{cache_key}"


def _shared(
    spark: SparkSession,
    cache_key: str,
    through: str,
    star_only: bool,
    load: Callable[[Mart], None],
) -> Mart:
    mart = Mart(Warehouse(spark, _shared_mart_path(spark, cache_key)))
    with _load_lock:
        if (through, star_only) not in _finished_layers.get(mart.warehouse.path, ()):
            load(mart)
            loaded_layers = product(
                LAYERS[: LAYERS.index(through) + 1], {True, star_only}
            )
            _finished_layers.setdefault(mart.warehouse.path, set()).update(
                loaded_layers
            )
    return mart
