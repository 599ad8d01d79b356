"""Queries that train a model. Predictions are stored alongside a table of model and baseline metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatbook.models.closure import predict_closure
from beatbook.models.crime_type import predict_types
from beatbook.models.forecast import forecast_regions
from beatbook.models.peers import peer_groups
from beatbook.plans import quality
from beatbook.plans.staging import prcs_crimes
from beatbook.queries.workspace import consolidated_crimes, staged_crimes, get_warehouse
from beatbook.sources.exports import Exports

TEST_YEAR = 2024


def station_profile_clusters(
    spark: SparkSession, source_dir: str, *, clusters: int = 5
) -> DataFrame:
    """Cluster stations by their distribution of crime types."""
    return peer_groups(consolidated_crimes(spark, source_dir), clusters)


def learned_type_imputation(
    spark: SparkSession,
    source_dir: str,
    *,
    test_year: int = TEST_YEAR,
    into: str | None = None,
) -> DataFrame:
    """Impute missing PRCS crime types, using crimes from ``test_year`` onwards as the test set."""
    predictions = predict_types(prcs_crimes(Exports(spark, source_dir)), test_year)
    return predictions.publish(get_warehouse(spark, into), "predicted_types")


def closure_prediction(
    spark: SparkSession,
    source_dir: str,
    *,
    test_year: int = TEST_YEAR,
    into: str | None = None,
) -> DataFrame:
    """Predict the probability of closure within 30 days. Excludes repaired records, whose dates may be imputed."""
    valid_df = quality.title_case_names(
        quality.filter_by_route(staged_crimes(spark, source_dir), quality.GOOD)
    )
    return predict_closure(valid_df, test_year).publish(
        get_warehouse(spark, into), "closure_chances"
    )


def region_month_forecast(
    spark: SparkSession,
    source_dir: str,
    *,
    year: int = TEST_YEAR,
    into: str | None = None,
) -> DataFrame:
    """Forecast monthly crime counts per region for ``year``, alongside the actual and prior-year counts."""
    predictions = forecast_regions(consolidated_crimes(spark, source_dir), year)
    return predictions.publish(get_warehouse(spark, into), "region_forecasts")
