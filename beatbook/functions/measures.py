"""Column expressions for classifying, filtering and aggregating rows."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from decimal import Decimal
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    count,
    lit,
    pmod,
    try_divide,
    try_multiply,
    when,
)


def classify(
    value: Column, classes: Mapping[Any, Collection], default: Any = None
) -> Column:
    """Return the first key of ``classes`` that contains the value, or ``default`` for null and unmatched values."""
    matches = [when(value.isin(*members), label) for label, members in classes.items()]
    return coalesce(*matches, lit(default))


def null_to_false(condition: Column) -> Column:
    """Return the condition with nulls replaced by false."""
    return coalesce(condition, lit(False))


def null_safe_isin(value: Column, members: Collection) -> Column:
    """Check whether the value is in ``members``. Unlike ``isin``, a ``None`` member matches nulls."""
    matches_non_null = value.isin([member for member in members if member is not None])
    return matches_non_null | value.isNull() if None in members else matches_non_null


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true."""
    return array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator``, or null if ``denominator`` is 0."""
    return try_divide(try_multiply(numerator, lit(100.0)), denominator)


def bin_index(value: Column, width: Decimal, origin: Decimal = Decimal(0)) -> Column:
    """Return the index of the fixed-width bin that contains an integer value.

    Uses exact decimal arithmetic, so a value on a boundary always falls in the bin that starts there.
    """
    offset = value.cast("decimal(20, 0)") - lit(origin)
    return ((offset - pmod(offset, lit(width))) / lit(width)).cast("bigint")


def any_flag(condition: Column) -> Column:
    """Aggregate to 1 if the condition is true for any row in the group, else 0."""
    return F.max(null_to_false(condition).cast("int"))


def threshold_flag(threshold: int) -> Column:
    """Aggregate to 1 if the group has more than ``threshold`` rows, else 0."""
    return (count("*") > threshold).cast("int")
