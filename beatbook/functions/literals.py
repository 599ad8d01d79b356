"""Helpers for building literal columns."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def array_literal(values: Iterable, element_type: str) -> Column:
    """Return an array literal with the given element type, even if ``values`` is empty.

    The values are sent to the JVM as a single JSON string and parsed once during query planning. ``lit`` would
    make several JVM calls per element.
    """
    return from_json(
        lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )
