"""Reshaping operators: pivot, unpivot, gap detection in series, and vertical partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_set,
    explode,
    inline,
    lit,
    struct,
    when,
)

from beatbook.errors import BeatbookError
from beatbook.functions.literals import array_literal
from beatbook.operators.ranking import top_k

# Enough for every month of the years 1 to 9999, plus one label for rows with no date.
MAX_AXIS_LABELS = 120_000

_HEADING = "heading"
_NULL_HEADING = "(blank)"


def collect_axis_labels(
    df: DataFrame, column: str, limit: int = MAX_AXIS_LABELS
) -> list:
    """Collect the sorted distinct values of ``column`` as axis labels. Raise if there are more than ``limit``."""
    labels = [
        row[0]
        for row in top_k(df.select(column).distinct(), [column], limit + 1).collect()
    ]
    if len(labels) > limit:
        raise BeatbookError(
            f"{column} has more than {limit} values, too many to lay out as an axis"
        )
    return labels


def cross_tabulate(
    df: DataFrame, index_col: str, pivot_col: str, value_col: str
) -> DataFrame:
    """Pivot and sum ``value_col``, with one row per ``index_col`` value and one column per string in ``pivot_col``.

    Columns are named after their headings, with a numeric suffix if names collide. The original heading is stored
    in the column metadata, so it can be any string or null. Spark's ``pivotMaxValues`` limits the column count.
    """
    headings = collect_axis_labels(
        df, pivot_col, int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    )
    if not headings:
        return df.select(index_col).distinct()
    names = _make_names_unique(
        [index_col, *[heading or _NULL_HEADING for heading in headings]]
    )[1:]
    sums = [
        F.sum(when(col(pivot_col).eqNullSafe(heading), col(value_col))).alias(
            name, metadata={_HEADING: heading}
        )
        for name, heading in zip(names, headings)
    ]
    return df.groupBy(index_col).agg(*sums)


def unpivot_crosstab(
    df: DataFrame, index_col: str, pivot_col: str, value_col: str
) -> DataFrame:
    """Unpivot a table of counts from :func:`cross_tabulate` into one row per cell, including empty cells."""
    cells = [
        struct(
            lit(field.metadata[_HEADING]).cast("string"),
            col(_quote_identifier(field.name)).alias(value_col),
        )
        for field in df.schema
        if _HEADING in field.metadata
    ]
    return df.select(
        index_col,
        inline(
            array(*cells).cast(
                f"array<struct<{pivot_col}: string, {value_col}: bigint>>"
            )
        ),
    )


def find_missing_points(
    df: DataFrame, series_cols: Sequence[str], axis_col: str, labels: Sequence
) -> DataFrame:
    """Return the (series, label) combinations that are missing from ``df``.

    Each series is compared with ``labels`` independently, which avoids a cross join of series and labels.
    """
    all_labels = array_literal(labels, df.schema[axis_col].dataType.simpleString())
    # Wrap labels in structs, because collect_set would otherwise skip a null label.
    present_labels = collect_set(struct(axis_col))[axis_col]
    gaps = df.groupBy(*series_cols).agg(
        array_except(all_labels, present_labels).alias("gaps")
    )
    return gaps.select(*series_cols, explode("gaps").alias(axis_col))


def split_vertically(
    df: DataFrame, key_cols: Sequence[str], hot_columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split a table into its frequently used columns and an archive of the rest. Only the key is in both."""
    non_key_hot_cols = [name for name in hot_columns if name not in key_cols]
    return df.select(*key_cols, *non_key_hot_cols), df.drop(*non_key_hot_cols)


def _make_names_unique(names: Sequence[str]) -> list[str]:
    """Add a numeric suffix to duplicate names, ignoring case as Spark does."""
    unique_names: dict[str, str] = {}
    for name in names:
        candidate, suffix = name, 1
        while candidate.casefold() in unique_names:
            suffix += 1
            candidate = f"{name} ({suffix})"
        unique_names[candidate.casefold()] = candidate
    return list(unique_names.values())


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
