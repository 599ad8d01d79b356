"""Validation, repair and formatting of staged crimes. All steps are row-level and require no shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    isnull,
    make_dt_interval,
    struct,
    when,
)

from beatbook.functions.draws import seeded_hash, weighted_choice, uniform_int
from beatbook.functions.measures import null_to_false
from beatbook.functions.text import plain, title_case, remove_character
from beatbook.operators.merge import TO_REMOVE, update_where
from beatbook.plans.layouts import CRIME_COLUMNS, CRIME_KEY
from beatbook.plans.vocabulary import is_closed

GOOD = "good"
BAD = "bad"
UNCLASSIFIED = "unclassified"
ROUTES = (GOOD, BAD, UNCLASSIFIED)

DEFAULT_SEED = 42

# Minimum and maximum days added to the report date to impute a closed crime's missing close date.
IMPUTED_DAYS_TO_CLOSE = (1, 29)

# Sampling weights, out of 10,000, for imputing a missing crime type.
IMPUTED_TYPE_WEIGHTS = {
    "DRUNK AND DRIVE": 2000,
    "Armed robbery": 3200,
    "Blackmail": 2880,
    "Forgery": 1536,
    "Kidnapping": 384,
}

NAME_COLUMNS = ("crime_type", "station_name", "region_name", "officer_name")


def missing_type() -> Column:
    return isnull("crime_type")


def closed_undated() -> Column:
    return null_to_false(isnull("close_date") & is_closed())


def closed_before_report() -> Column:
    return null_to_false(col("close_date") < col("report_date"))


def comma_in_region() -> Column:
    return null_to_false(col("region_name").contains(","))


# Data quality rules by name. Each evaluates to true for a crime that violates it, and is never null.
RULES = {
    rule.__name__: rule
    for rule in (missing_type, closed_undated, closed_before_report, comma_in_region)
}


def missing_value_conditions() -> dict[str, Column]:
    """Return named conditions for missing values that prevent a rule from being evaluated. They are never null."""
    return {
        "no_status": plain("crime_status").isNull(),
        "no_region": isnull("region_name"),
        "closed_but_never_reported": isnotnull("close_date") & isnull("report_date"),
    }


def quality_route() -> Column:
    """Return an expression that classifies each crime as ``good``, ``bad`` or ``unclassified``.

    A crime is ``bad`` if it violates a rule. It is ``unclassified``, and quarantined, if it violates none but matches
    any of the :func:`missing_value_conditions`. All others are ``good``.
    """
    has_missing_values = greatest(*missing_value_conditions().values())
    has_violation = greatest(*[rule() for rule in RULES.values()])
    return (
        when(has_violation, BAD).when(has_missing_values, UNCLASSIFIED).otherwise(GOOD)
    )


def with_quality_flags(crimes: DataFrame) -> DataFrame:
    """Add the ``route`` column and one violation flag per rule."""
    return crimes.withColumns(
        {"route": quality_route(), **{name: rule() for name, rule in RULES.items()}}
    )


def filter_by_route(crimes: DataFrame, *routes: str) -> DataFrame:
    """Return the crimes whose quality route is in ``routes``, unmodified."""
    return crimes.filter(quality_route().isin(*routes))


def swap_reversed_dates(crimes: DataFrame) -> DataFrame:
    """Swap the report and close dates where the close date is the earlier of the two."""
    swapped_dates = {"report_date": col("close_date"), "close_date": col("report_date")}
    return update_where(crimes, closed_before_report(), swapped_dates)


def impute_close_date(crimes: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Impute a seeded random close date for closed crimes that lack one. It stays null if the report date is null."""
    days_to_close = uniform_int(
        seeded_hash(seed, "close", CRIME_KEY), *IMPUTED_DAYS_TO_CLOSE
    )
    return update_where(
        crimes,
        closed_undated(),
        {"close_date": col("report_date") + make_dt_interval(days_to_close)},
    )


def impute_crime_type(crimes: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Impute missing crime types by seeded weighted sampling. The staged severity is left unchanged."""
    imputed_type = weighted_choice(
        seeded_hash(seed, "type", CRIME_KEY), IMPUTED_TYPE_WEIGHTS
    )
    return update_where(crimes, missing_type(), {"crime_type": imputed_type})


def strip_region_commas(crimes: DataFrame) -> DataFrame:
    """Remove commas from region names."""
    return update_where(
        crimes, comma_in_region(), {"region_name": remove_character("region_name", ",")}
    )


def repair(crimes: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Apply the fix for each quality rule. Crimes with no violations pass through unchanged."""
    return (
        crimes.transform(swap_reversed_dates)
        .transform(impute_close_date, seed)
        .transform(impute_crime_type, seed)
        .transform(strip_region_commas)
    )


def title_case_names(crimes: DataFrame) -> DataFrame:
    """Normalise type, station, region and officer names to title case, so that case variants of a name match."""
    return crimes.withColumns({name: title_case(col(name)) for name in NAME_COLUMNS})


def clean(staged_df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return the good and repaired bad crimes, formatted for the consolidated table."""
    return title_case_names(repair(filter_by_route(staged_df, GOOD, BAD), seed)).select(
        *CRIME_COLUMNS
    )


def state_or_fallback() -> Column:
    """Return a staging row as a struct, or its ``fallback`` (which may be null) if the row is unclassified."""
    return when(quality_route() != UNCLASSIFIED, struct(*CRIME_COLUMNS)).otherwise(
        col("fallback")
    )


def build_consolidation_source(
    staging_df: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the cleaned :func:`state_or_fallback` of each staged row, flagged ``to_remove`` where it is null."""
    states_df = staging_df.select(*CRIME_KEY, state_or_fallback().alias("state"))
    attributes = [f"state.{name}" for name in CRIME_COLUMNS if name not in CRIME_KEY]
    return title_case_names(
        repair(
            states_df.selectExpr(
                *CRIME_KEY, *attributes, f"state IS NULL AS {TO_REMOVE}"
            ),
            seed,
        )
    )
