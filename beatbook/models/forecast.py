"""Forecast monthly crime counts per region for one year ahead.

A single region is too noisy to estimate trend or seasonality, so both are fitted to the total over all regions.
Each region then only needs its share of that pooled curve. The full history is used, with exponentially decaying
weights. Both fits are robust to outliers, so past spikes are not extrapolated.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    greatest,
    lit,
    map_from_entries,
    posexplode,
    sqrt,
    struct,
)

from beatbook.functions.dates import month_number
from beatbook.functions.literals import array_literal
from beatbook.models.evaluation import Predictions
from beatbook.runtime.scratch import materialise
from beatbook.runtime.session import create_local_df
from beatbook.sources.schemas import DOUBLE, INT, schema

# Half-life of the exponential decay applied to monthly weights.
_HALF_LIFE_MONTHS = 24

# The trend is linear near the present and saturates this far back, so the curve is finite at any placeholder date.
_TREND_YEARS = 20

# A month this many Poisson standard deviations above the initial fit gets half weight in a region's share.
_SURGE_DEVIATIONS = 3

# L2 regularisation of the trend and seasonal coefficients. A short history therefore gives a flatter curve.
_L2_PENALTY = 2.0

# The loss is quadratic for relative errors well below this value, and linear for larger ones.
_RESIDUAL_SMOOTHING = 0.05
_TOLERANCE = 1e-7


def forecast_regions(crimes: DataFrame, year: int) -> Predictions:
    """Forecast each month of ``year`` for every region with prior crime, training only on earlier years.

    The baseline is the seasonal naive forecast: the same month of the previous year.
    """
    valid_df = crimes.dropna(subset=["region_name", "report_date"]).filter(
        F.year("report_date") <= year
    )
    # The step is the month offset from January of the forecast year, so only negative steps are used for training.
    step = col("step")
    monthly_df = materialise(
        valid_df.groupBy(
            "region_name", (month_number("report_date") - year * 12).alias("step")
        ).count()
    )
    totals = dict(monthly_df.filter(step < 0).groupBy("step").sum("count").collect())

    train_steps = np.arange(min(totals, default=-1), 0)
    weights = 2.0 ** (train_steps / _HALF_LIFE_MONTHS)
    fitted_curve, forecast_curve = np.split(
        _fit_seasonal_trend(
            np.array([totals.get(month, 0) for month in train_steps]), weights
        ),
        [-12],
    )
    curve_rows = [
        {"step": month, "weight": weights[month], "curve": fitted_curve[month]}
        for month in totals
    ]
    curve_df = create_local_df(
        crimes.sparkSession, curve_rows, schema(step=INT, weight=DOUBLE, curve=DOUBLE)
    )
    shares_df = _fit_region_shares(
        monthly_df.join(broadcast(curve_df), "step"), float(weights @ fitted_curve)
    )

    count_by_step = map_from_entries(collect_list(struct("step", "count"))).alias(
        "counts"
    )
    recent_df = monthly_df.filter(step >= -12).groupBy("region_name").agg(count_by_step)
    forecast_steps = posexplode(array_literal(forecast_curve.tolist(), "double")).alias(
        "step", "curve"
    )
    forecasts_df = (
        shares_df.join(recent_df, "region_name", "left")
        .select("*", forecast_steps)
        .selectExpr(
            "region_name",
            "step + 1 AS month",
            "coalesce(counts[step], 0) AS actual_crime",
            "coalesce(counts[step - 12], 0) AS previous_crime",
            "share * curve AS forecast_crime",
        )
    )
    errors = [
        F.abs(col(prediction_col) - col("actual_crime"))
        for prediction_col in ("forecast_crime", "previous_crime")
    ]
    return Predictions(forecasts_df, "mean absolute error", *errors)


def _fit_region_shares(monthly_df: DataFrame, curve_total: float) -> DataFrame:
    """Estimate each region's ``share`` of the curve, down-weighting months far above an initial fit.

    Months without crime have no rows. They account for the remainder of ``curve_total``, the curve's weighted sum.
    """
    weight = col("weight")
    count = col("count")
    curve = col("curve")
    initial_fit = (
        F.sum(weight * count).over(Window.partitionBy("region_name"))
        / curve_total
        * curve
    )
    outlier_score = (
        greatest(count - initial_fit, lit(0.0))
        / sqrt(initial_fit + 1)
        / _SURGE_DEVIATIONS
    )
    robust_weight = col("trust")
    empty_months_total = greatest(curve_total - F.sum(weight * curve), lit(0.0))
    share = F.sum(robust_weight * count) / (
        F.sum(robust_weight * curve) + empty_months_total
    )
    # Sum in month order so that floating-point rounding is deterministic.
    sorted_df = monthly_df.repartition("region_name").sortWithinPartitions(
        "region_name", "step"
    )
    return (
        sorted_df.withColumn("trust", weight / (1 + outlier_score**4))
        .groupBy("region_name")
        .agg(share.alias("share"))
    )


def _fit_seasonal_trend(history: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Fit a multiplicative trend and seasonality to consecutive monthly totals, and extend the curve by 12 months.

    Uses smoothed median regression on the log scale, solved by iteratively reweighted least squares (IRLS).
    """
    months = np.arange(-len(history), 12)
    trend = _TREND_YEARS * np.tanh(months / 12 / _TREND_YEARS)
    design_matrix = np.column_stack(
        [np.ones(len(months)), trend, np.eye(12)[months % 12]]
    )
    x_train = design_matrix[:-12]
    penalty = np.diag([0.0] + [_L2_PENALTY] * 13)
    y_train = np.log((history + 0.5) / (history[-1] + 0.5))

    coef = np.zeros(design_matrix.shape[1])
    max_delta = np.inf
    while max_delta > _TOLERANCE:
        weighted_xt = x_train.T * (
            weights / np.hypot(y_train - x_train @ coef, _RESIDUAL_SMOOTHING)
        )
        new_coef = np.linalg.solve(
            weighted_xt @ x_train + penalty, weighted_xt @ y_train
        )
        coef, max_delta = new_coef, np.abs(new_coef - coef).max()
    return np.exp(design_matrix[:, 1:] @ coef[1:])
