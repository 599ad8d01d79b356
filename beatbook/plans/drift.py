"""Drift detection: comparing a later export with the state expected from an earlier export and the update feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, isnotnull, max_by, struct, when

from beatbook.functions.dates import timestamp_literal
from beatbook.functions.measures import true_condition_names
from beatbook.operators.joins import union_all
from beatbook.plans.layouts import CRIME_KEY, UPDATE_ORDER
from beatbook.plans.staging import conform
from beatbook.sources.schemas import UPDATES

COMPARED_COLUMNS = (
    "report_date",
    "crime_type",
    "station_id",
    "crime_location",
    "close_date",
    "crime_status",
)


def find_export_drift(
    earlier_df: DataFrame, updates: DataFrame, later_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the crimes whose differences between two staged exports are not explained by updates up to ``as_of``.

    ``finding`` is ``unannounced`` for a crime found only in the later export, ``absent`` for one missing from it,
    and otherwise ``differs``, with ``changed_columns`` set. All three inputs are compared in a single aggregation.
    """
    state = struct(*COMPARED_COLUMNS)
    updates_as_of = conform(UPDATES, updates).filter(
        col("changed_at") <= timestamp_literal(as_of)
    )
    versions = union_all(
        [
            earlier_df.select(*CRIME_KEY, state.alias("expected")),
            updates_as_of.select(*CRIME_KEY, state.alias("expected"), *UPDATE_ORDER),
            later_df.select(*CRIME_KEY, state.alias("exported")),
        ]
    )
    crimes = versions.groupBy(*CRIME_KEY).agg(
        max_by("expected", struct(isnotnull("expected"), *UPDATE_ORDER)).alias(
            "expected"
        ),
        F.max("exported").alias("exported"),
    )
    expected = col("expected")
    exported = col("exported")
    finding = (
        when(expected.isNull(), "unannounced")
        .when(exported.isNull(), "absent")
        .otherwise("differs")
    )
    changed_cols = array_join(
        true_condition_names(
            {
                name: ~expected[name].eqNullSafe(exported[name])
                for name in COMPARED_COLUMNS
            }
        ),
        ",",
    )
    return crimes.filter(~expected.eqNullSafe(exported)).select(
        *CRIME_KEY,
        finding.alias("finding"),
        when(finding == "differs", changed_cols).alias("changed_columns"),
    )
