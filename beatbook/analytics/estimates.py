"""Sketch-based approximations of aggregates that need a large shuffle to compute exactly."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    translate,
    when,
    year,
)

from beatbook.functions.dates import days_between
from beatbook.functions.text import remove_character
from beatbook.operators.joins import join_lookup
from beatbook.operators.sketches import approx_frequent_values
from beatbook.plans import quality
from beatbook.plans.staging import read_conformed
from beatbook.sources.exports import Tables

# A sketch of 2**14 registers takes at most 16 kB, and has a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000
_PERCENTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}


def build_area_sketches(crimes_df: DataFrame) -> DataFrame:
    """Count crimes with a postcode and build a HyperLogLog sketch of those postcodes, per region and year."""
    grouped = crimes_df.filter("crime_location IS NOT NULL").groupBy(
        "region_name", year("report_date").alias("year")
    )
    return grouped.agg(
        count("*").alias("crimes"),
        hll_sketch_agg("crime_location", _HLL_LG_CONFIG_K).alias("sketch"),
    )


def estimate_distinct_areas(sketches_df: DataFrame) -> DataFrame:
    """Estimate the number of distinct postcodes with crime per region and year, per region, and overall.

    Rollup levels union the sketches from :func:`build_area_sketches`, so each postcode is counted once without
    rescanning the crimes.
    """
    level = when(grouping("region_name") == 1, "all").when(
        grouping("year") == 1, "region"
    )
    estimates_df = sketches_df.rollup("region_name", "year").agg(
        level.otherwise("region_year").alias("level"),
        F.sum("crimes").alias("crimes"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_areas"),
    )
    return estimates_df.select(
        "level", "region_name", "year", "crimes", "distinct_areas"
    )


def estimate_days_to_close(
    staged_df: DataFrame, seed: int = quality.DEFAULT_SEED
) -> DataFrame:
    """Compute approximate percentiles of the days from report to closure, per region and crime type.

    Applies the mart's cleaning rules, but excludes crimes whose close date would be imputed.
    """
    crimes_df = quality.clean(
        staged_df.dropna(subset=["report_date", "close_date"]), seed
    )
    days_to_close = days_between(col("report_date"), col("close_date"))
    percentiles_df = crimes_df.groupBy("region_name", "crime_type").agg(
        count("*").alias("crimes"),
        percentile_approx(
            days_to_close, list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
        ).alias("days"),
    )
    return percentiles_df.withColumns(
        {name: col("days")[index] for index, name in enumerate(_PERCENTILES)}
    ).drop("days")


def find_frequent_areas(tables: Tables, min_share: float = 0.0015) -> DataFrame:
    """Find postcodes with an estimated ``min_share`` or more of all located crime, reading the exports directly."""
    prcs_df = (
        read_conformed(tables, "pl_reported_crime")
        .select("crime_id", "crime_location")
        .distinct()
    )
    register_df = read_conformed(tables, "wales_crime_register").select(
        "crime_id", "location_id"
    )
    locations_df = read_conformed(tables, "wales_location").select(
        "location_id", "crime_location"
    )
    wales_df = join_lookup(
        register_df.distinct(), locations_df, ["location_id"], keys_from=register_df
    )

    postcodes_df = prcs_df.select("crime_location").union(
        wales_df.select("crime_location")
    )
    normalised_postcode = translate(
        remove_character("crime_location", " "), ascii_lowercase, ascii_uppercase
    )
    return approx_frequent_values(postcodes_df, normalised_postcode, min_share).toDF(
        "area", "estimated_crimes"
    )
