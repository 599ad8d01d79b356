"""Predict a crime's type from its location and report time, as a better imputation than random sampling.

The model is naive Bayes over count tables, so training is one aggregation and inference is a few lookup joins.
Sparse locations are smoothed towards their parent: a postcode towards its station, a station towards its region.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    element_at,
    expr,
    hour,
    lit,
    map_from_entries,
    struct,
    transform,
    try_element_at,
    when,
    year,
    zip_with,
)

from beatbook.functions.literals import array_literal
from beatbook.models.evaluation import Predictions
from beatbook.operators.joins import join_lookup
from beatbook.operators.reshape import collect_axis_labels
from beatbook.runtime.scratch import materialise

# Ordered from coarsest to finest.
_LOCATION_COLUMNS = ("region_id", "station_id", "crime_location")
_HOUR_COLUMN = "report_hour"
_FEATURES = (*_LOCATION_COLUMNS, _HOUR_COLUMN)

# Smoothing pseudo-count: at this many crimes, a value's observed distribution and the prior have equal weight.
_PRIOR_STRENGTH = 30


def predict_types(staged_df: DataFrame, first_test_year: int) -> Predictions:
    """Predict the type of unlabelled crimes, and of labelled crimes from ``first_test_year`` onwards.

    The model trains only on labelled crimes from earlier years. The baseline always predicts their majority class.
    """
    crimes = staged_df.select(
        "crime_id",
        "crime_type",
        (year("report_date") >= first_test_year).alias("is_recent"),
        *[col(location_col).cast("string") for location_col in _LOCATION_COLUMNS],
        _report_hour().alias(_HOUR_COLUMN),
    )
    train_df = crimes.filter("crime_type IS NOT NULL AND NOT is_recent")
    inference_df = crimes.filter("crime_type IS NULL OR is_recent")

    counts_df = train_df.unpivot("crime_type", list(_FEATURES), "feature", "value")
    counts_df = materialise(counts_df.groupBy("feature", "value", "crime_type").count())
    crime_types = collect_axis_labels(counts_df, "crime_type")
    type_totals = dict(
        counts_df.filter(col("feature") == _HOUR_COLUMN)
        .groupBy("crime_type")
        .sum("count")
        .collect()
    )

    if crime_types:
        scored_df = _add_predicted_type(
            inference_df, counts_df, {name: type_totals[name] for name in crime_types}
        )
    else:
        scored_df = inference_df.withColumn("predicted_type", lit(None).cast("string"))
    predictions_df = scored_df.selectExpr(
        "crime_id",
        "if(crime_type IS NULL, 'missing', 'test') AS role",
        "crime_type AS actual_type",
        "predicted_type",
    )
    model_and_baseline = (
        col("predicted_type"),
        max(crime_types, key=type_totals.get, default=None),
    )
    return Predictions(
        predictions_df,
        "accuracy",
        *[(col("actual_type") == pred).cast("int") for pred in model_and_baseline],
    )


def _report_hour() -> Column:
    """Return the report hour, or null for exactly midnight, which means that no time was recorded."""
    report_date = col("report_date")
    return when(
        report_date != report_date.cast("date").cast("timestamp_ntz"),
        hour(report_date).cast("string"),
    )


def _add_predicted_type(
    crimes: DataFrame, counts_df: DataFrame, type_totals: dict[str, int]
) -> DataFrame:
    """Add ``predicted_type``. Distributions are arrays of one probability per type, in ``type_totals`` order."""
    crime_types = array_literal(type_totals, "string")
    count_by_type = map_from_entries(collect_list(struct("crime_type", "count")))
    grouped_df = counts_df.groupBy("feature", "value").agg(
        count_by_type.alias("by_type"), F.sum("count").alias("total")
    )
    count_array = transform(
        crime_types, lambda name: coalesce(try_element_at("by_type", name), lit(0))
    )
    stats_df = materialise(
        grouped_df.select(
            "feature",
            "value",
            struct(count_array.alias("counts"), "total").alias("seen"),
        )
    )

    enriched_df = crimes
    for feature in _FEATURES:
        lookup_df = (
            stats_df.filter(col("feature") == feature)
            .select("value", "seen")
            .toDF(feature, f"seen_{feature}")
        )
        enriched_df = join_lookup(
            enriched_df, lookup_df, [feature], "left", keys_from=crimes
        )

    def compute_posterior(prior: Column, feature: str) -> Column:
        observed_counts = coalesce(
            f"seen_{feature}.counts", array_repeat(lit(0), len(type_totals))
        )
        denominator = coalesce(f"seen_{feature}.total", lit(0)) + _PRIOR_STRENGTH
        return zip_with(
            observed_counts,
            prior,
            lambda count, prob: (count + _PRIOR_STRENGTH * prob) / denominator,
        )

    num_train = sum(type_totals.values())
    class_prior = location_probs = array_literal(
        [total / num_train for total in type_totals.values()], "double"
    )
    for location_col in _LOCATION_COLUMNS:
        location_probs = compute_posterior(location_probs, location_col)
    hour_lift = zip_with(
        compute_posterior(class_prior, _HOUR_COLUMN),
        class_prior,
        lambda posterior, prior: posterior / prior,
    )
    scored_df = enriched_df.withColumn(
        "scores", zip_with(location_probs, hour_lift, lambda prob, lift: prob * lift)
    )
    argmax = expr("int(array_position(scores, array_max(scores)))")
    return scored_df.withColumn("predicted_type", element_at(crime_types, argmax))
