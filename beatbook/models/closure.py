"""Predict the probability, at report time, that a crime is closed within 30 days."""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, year

from beatbook.functions.measures import null_to_false
from beatbook.models import UNLIMITED_ITERATIONS
from beatbook.models.evaluation import Predictions
from beatbook.plans.layouts import CRIME_KEY
from beatbook.runtime.scratch import materialise

LABEL_COLUMN = "closed_in_30_days"
_DEADLINE = timedelta(days=30)

# All features are available at report time. A Wales station's name is its town, which many locations share.
_FEATURES = {
    "source": "source_system",
    "type": "crime_type",
    "severity": "crime_severity",
    "region": "source_system || ' ' || region_id",
    "town": "source_system || ' ' || station_name",
    "station": "source_system || ' ' || station_id",
}

# Feature hashing fixes the model size regardless of station count, and gives unseen values a weight of zero.
_NUM_FEATURES = 1 << 16

# L2 regularisation strength, in units of training examples. Prevents overfitting on rare stations.
_L2_PENALTY = 5.0

# Convergence tolerance on the relative improvement in loss.
_TOLERANCE = 1e-4


def predict_closure(crimes: DataFrame, test_year: int) -> Predictions:
    """Predict a ``probability`` for each crime in ``test_year``, using logistic regression trained on earlier years.

    The baseline always predicts the 30-day closure rate of the training set.
    """
    labelled_df = crimes.select(
        *CRIME_KEY,
        year("report_date").alias("year"),
        null_to_false(col("close_date") - col("report_date") <= lit(_DEADLINE)).alias(
            LABEL_COLUMN
        ),
        *[F.expr(expr).alias(name) for name, expr in _FEATURES.items()],
    )
    # Aggregate identical examples into one weighted row, so that training iterations never rescan the crimes.
    train_df = labelled_df.filter(col("year") < test_year)
    weighted_df = materialise(
        train_df.groupBy(
            *_FEATURES, col(LABEL_COLUMN).cast("int").alias("label")
        ).count()
    )
    num_train, num_closed = weighted_df.selectExpr(
        "sum(count)", "sum(count * label)"
    ).first()
    base_rate = num_closed / num_train if num_train else 0.5

    test_df = labelled_df.filter(col("year") == test_year)
    if num_train and 0 < num_closed < num_train:
        hasher = FeatureHasher(
            inputCols=list(_FEATURES), outputCol="features", numFeatures=_NUM_FEATURES
        )
        regression = LogisticRegression(
            weightCol="count",
            regParam=_L2_PENALTY / num_train,
            standardization=False,
            maxIter=UNLIMITED_ITERATIONS,
            tol=_TOLERANCE,
        )
        scored_df = regression.fit(hasher.transform(weighted_df)).transform(
            hasher.transform(test_df)
        )
        test_df = scored_df.withColumn(
            "probability", vector_to_array(col("probability"))[1]
        )
    else:
        test_df = test_df.withColumn("probability", lit(base_rate))

    label = col(LABEL_COLUMN).cast("int")
    predictions_df = test_df.select(*CRIME_KEY, LABEL_COLUMN, "probability")
    return Predictions(
        predictions_df,
        "mean squared error",
        (col("probability") - label) ** 2,
        (base_rate - label) ** 2,
    )
