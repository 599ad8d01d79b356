"""Shared helpers for document operators: building document keys and joining findings back to the input rows.

A document table has a bigint ``doc_id``, a string ``text`` and any number of other columns. All operators handle
edge cases the same way:

- A document is keyed by its id and text. Rows that match on both are one document and get the same result.
- "Earlier" means a smaller id. Null ids sort last. Different texts with the same id are ordered by their hash.
- A null text has no words.
- Other columns pass through unchanged, except that an operator's output overwrites a column of the same name.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    min_by,
    nullif,
    struct,
    to_json,
    xxhash64,
)

from beatbook.runtime.scratch import ScratchSpace

DOC_KEY_COLUMNS = ("doc", "variant")

WHITE_SPACE = r"\x20\x09-\x0D"

_MAX_DOC_ID = 2**63 - 1

_STEP_SPARK_CONF = {
    # A step's shuffle files are never read again once its result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def doc_key_columns() -> list[Column]:
    """Return the two non-null key columns that identify and order documents."""
    return [
        coalesce(col("doc_id").cast("bigint"), lit(_MAX_DOC_ID)).alias("doc"),
        xxhash64("text").alias("variant"),
    ]


def to_doc_id(doc: Column) -> Column:
    """Convert the ``doc`` key from :func:`doc_key_columns` back to a nullable ``doc_id``."""
    return nullif(doc, lit(_MAX_DOC_ID))


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def texts(docs: DataFrame) -> DataFrame:
    """Project the documents to non-null ``doc, variant, text`` columns."""
    return docs.select(*doc_key_columns(), text_or_empty().alias("text"))


def add_finding_columns(
    docs: DataFrame,
    findings: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add columns derived from ``findings``, which must have at most one row per document, to every row of ``docs``.

    ``build_columns`` receives the document's finding as a struct, which is null if the document has none.
    """
    finding_column = temp_column_name("finding")
    return (
        _join_findings(docs, findings, finding_column, "left")
        .withColumns(dict(build_columns(col(finding_column))))
        .drop(finding_column)
    )


def drop_docs_with_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that have no match in ``findings``."""
    return _join_findings(
        docs,
        findings.select(*DOC_KEY_COLUMNS),
        temp_column_name("finding"),
        "left_anti",
    )


def select_one_row_per_doc(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return one deterministically chosen row for each document that has a match in ``findings``."""
    matched_docs = _join_findings(
        docs,
        findings.select(*DOC_KEY_COLUMNS),
        temp_column_name("finding"),
        "left_semi",
    )
    keyed_rows = matched_docs.select(*doc_key_columns(), struct("*").alias("row"))
    return (
        keyed_rows.groupBy(*DOC_KEY_COLUMNS)
        .agg(min_by("row", xxhash64(to_json("row"))).alias("row"))
        .select("row.*")
    )


def temp_column_name(prefix: str) -> str:
    """Return a temporary column name that will not collide with the caller's columns."""
    return f"{prefix}_{uuid.uuid5(uuid.NAMESPACE_OID, prefix).hex}"


@contextmanager
def working_steps(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Provide scratch space for an operator's intermediate results, with shuffle file cleanup enabled.

    Peak disk usage is that of the largest step rather than the sum of all steps.
    """
    original_conf = {name: spark.conf.get(name) for name in _STEP_SPARK_CONF}
    for name, value in _STEP_SPARK_CONF.items():
        spark.conf.set(name, value)
    try:
        with ScratchSpace(spark) as scratch:
            yield scratch
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def _join_findings(
    docs: DataFrame, findings: DataFrame, finding_column: str, how: str
) -> DataFrame:
    # Project the join keys as separate columns so the text is not shuffled unless it is needed downstream.
    join_keys = [temp_column_name(key) for key in DOC_KEY_COLUMNS]
    keyed_findings = findings.select(*DOC_KEY_COLUMNS, struct("*")).toDF(
        *join_keys, finding_column
    )
    return (
        docs.withColumns(dict(zip(join_keys, doc_key_columns())))
        .join(keyed_findings, join_keys, how)
        .drop(*join_keys)
    )
