"""Type 2 slowly changing dimension (SCD2) history and point-in-time lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from beatbook.functions.dates import month_start
from beatbook.operators.merge import get_latest_per_key
from beatbook.operators.running import SlicedWindow
from beatbook.runtime.scratch import ScratchSpace


def build_scd2_versions(
    observations_df: DataFrame,
    key_cols: Sequence[str],
    tracked_cols: Sequence[str],
    time_col: str,
    sequence_col: str,
    scratch: ScratchSpace,
) -> DataFrame:
    """Build SCD2 versions from observations of ``tracked_cols``, regardless of arrival order.

    An observation opens a version if it differs from the previous one. For equal timestamps, the highest
    ``sequence_col`` wins. A null timestamp marks a member's initial state. Adds a 1-based ``version``,
    ``valid_from``, an exclusive ``valid_to``, and ``is_current``.
    """
    window = SlicedWindow(key_cols, [time_col], month_start(time_col))
    deduplicated_df = get_latest_per_key(
        observations_df.select(*key_cols, time_col, sequence_col, *tracked_cols),
        [*key_cols, time_col],
        [sequence_col],
    )
    changes_df = scratch.materialise(
        window.changes(deduplicated_df.drop(sequence_col), tracked_cols)
    )
    numbered_df = window.running_sum(changes_df, lit(1), "number").withColumnRenamed(
        time_col, "moment"
    )

    # Each change opens its own version and closes the previous one. Emitting both rows and grouping avoids a window.
    boundaries_df = numbered_df.select(
        "*", explode(array(lit(True), lit(False))).alias("opens")
    )
    grouped_df = boundaries_df.groupBy(
        *key_cols, expr("int(if(opens, number, number - 1)) AS version")
    ).agg(
        F.max(
            when(col("opens"), struct(*tracked_cols, col("moment").alias("valid_from")))
        ).alias("opening"),
        expr("max(if(opens, NULL, moment)) AS valid_to"),
    )
    versions_df = grouped_df.filter("version > 0").select(
        *key_cols, "version", "opening.*", "valid_to"
    )
    return versions_df.withColumn("is_current", isnull("valid_to"))


def with_version_as_of(
    events_df: DataFrame,
    versions_df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    attribute_cols: Sequence[str],
) -> DataFrame:
    """Add the ``version`` and ``attribute_cols`` valid at each event's time, or nulls if no version was valid.

    This as-of join unions events with version starts and forward-fills the latest version. Its cost grows with
    events plus versions, whereas a range join on the validity interval would grow with their product.
    """
    version_starts_df = versions_df.select(
        *key_cols,
        col("valid_from").alias(time_col),
        lit(False).alias("_is_event"),
        struct("version", *attribute_cols).alias("_state"),
    )
    timeline_df = events_df.withColumn("_is_event", lit(True)).unionByName(
        version_starts_df, allowMissingColumns=True
    )
    filled_df = SlicedWindow(
        key_cols, [time_col, "_is_event"], month_start(time_col)
    ).running_max(timeline_df, col("_state"), "_state")
    enriched_df = filled_df.filter("_is_event").withColumn(
        "_state", when(isnotnull(time_col), col("_state"))
    )
    return enriched_df.select(*events_df.columns, "_state.*")
