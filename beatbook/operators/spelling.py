"""Fuzzy matching of strings at edit distance 1, without pairwise comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def build_edit_distance_edges(
    df: DataFrame, group_cols: Sequence[str], text_col: str, id_col: str
) -> DataFrame:
    """Return edges (id pairs) that transitively connect all distinct strings of a group at edit distance 1.

    Each string is expanded into the patterns in which a wildcard replaces one character or is inserted between two.
    Two strings share a pattern if and only if one insertion, deletion or substitution turns one into the other.
    Each string is linked only to the smallest id sharing a pattern, and a pattern has at most one string per
    character of the alphabet.
    """
    patterns = df.selectExpr(
        *group_cols,
        text_col,
        id_col,
        f"explode(sequence(0, 2 * length({text_col}))) AS step",
    ).selectExpr(
        *group_cols,
        id_col,
        "step DIV 2 AS position",
        # Shuffle only a hash of the text around the wildcard, so that space stays linear in the string length.
        f"unhex(sha2(overlay({text_col} PLACING '' FROM int(step DIV 2) + 1 FOR step % 2), 256)) AS around",
    )
    min_id = F.min(id_col).over(Window.partitionBy(*group_cols, "position", "around"))
    return patterns.select(min_id.alias("first"), id_col).filter(f"first != {id_col}")
