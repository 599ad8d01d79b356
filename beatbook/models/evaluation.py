"""Evaluate model predictions on held-out rows against a naive baseline."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count, lit

from beatbook.storage.tables import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True, eq=False)
class Predictions:
    """Predicted rows and their per-row scoring expressions. Rows with a null score are not in the test set."""

    rows: DataFrame
    metric: str
    model_score: Column
    baseline_score: Column

    def scores(self) -> DataFrame:
        """Return one row with the ``metric``, the ``test_rows`` count, and the mean ``model`` and ``baseline`` scores."""
        return self.rows.agg(
            lit(self.metric).alias("metric"),
            count(self.model_score).alias("test_rows"),
            avg(self.model_score).alias("model"),
            avg(self.baseline_score).alias("baseline"),
        )

    def publish(self, warehouse: Warehouse, name: str) -> DataFrame:
        """Store the rows as ``name`` and their scores as ``<name>_scores``, log the scores, and return the rows."""
        stored = replace(self, rows=warehouse.store(name, self.rows))
        scores = warehouse.store(f"{name}_scores", stored.scores()).first()
        log.info(
            "%s: %s on %d test rows is %s, against %s for the baseline", name, *scores
        )
        return stored.rows
