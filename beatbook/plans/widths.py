"""Column length checks for downstream databases that load the mart into length-limited columns.

Parquet has no length limits, so the mart reports overlong values without truncating them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.operators.constraints import find_length_violations
from beatbook.plans.layouts import CRIME_KEY

# Maximum length in characters, by layer and column. Limits get stricter from staging to the dimensions.
STAGED_WIDTHS = {
    "staging": {
        "crime_type": 50,
        "station_name": 100,
        "region_name": 100,
        "crime_location": 100,
        "officer_name": 100,
        "crime_status": 50,
    },
}
CLEANED_WIDTHS = {
    "transform": {
        "crime_type": 50,
        "station_name": 50,
        "region_name": 50,
        "crime_location": 50,
        "crime_status": 50,
    },
    "dimension": {
        "crime_type": 20,
        "station_name": 20,
        "region_name": 25,
        "crime_location": 20,
        "crime_status": 10,
    },
}


def find_overlong_text(staged_df: DataFrame, consolidated_df: DataFrame) -> DataFrame:
    """Return one row per layer, crime and column whose value exceeds that layer's length limit."""
    staging_violations_df = find_length_violations(staged_df, CRIME_KEY, STAGED_WIDTHS)
    return staging_violations_df.unionByName(
        find_length_violations(consolidated_df, CRIME_KEY, CLEANED_WIDTHS)
    )


def summarise_widths(violations_df: DataFrame, *group_cols: str) -> DataFrame:
    """Return the number of length violations and the longest value length for each layer and column."""
    return merge_width_summaries(
        violations_df.selectExpr("*", "1 AS crimes", "value_length AS longest"),
        *group_cols,
    )


def merge_width_summaries(summaries_df: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate partial length violation summaries into a single summary."""
    grouped = summaries_df.groupBy("layer", "column_name", "max_width", *group_cols)
    return grouped.agg(
        F.sum("crimes").alias("crimes"), F.max("longest").alias("longest")
    )
