"""Incremental merge of the update feed into staging, one delivery (batch) at a time, with an audit of each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from beatbook.operators.merge import count_merge_actions
from beatbook.plans.layouts import STAGING
from beatbook.plans.staging import compute_update_outcomes
from beatbook.plans.stations import StationHistory
from beatbook.runtime.scratch import ScratchSpace
from beatbook.runtime.session import create_local_df, tasks_sized_for
from beatbook.sources.exports import Exports, Tables
from beatbook.sources.schemas import BIGINT, FEED_TABLES, INT, TEXT, UPDATES, schema
from beatbook.storage.keyed import KeyedTable
from beatbook.storage.tables import Warehouse

DELIVERY_AUDIT = "delivery_audit"
_AUDIT_SCHEMA = schema(
    batch_no=INT,
    source_system=TEXT,
    rows_received=BIGINT,
    inserted=BIGINT,
    updated=BIGINT,
    stale=BIGINT,
    rows_merged=BIGINT,
)


def merge_deliveries(warehouse: Warehouse, tables: Tables) -> DataFrame:
    """Merge deliveries not yet in the audit table into staging, in ascending order, and return the audit table.

    Each delivery is applied and counted exactly once, even if a run stops between the merge and the audit write.
    """
    if isinstance(tables, Exports):
        tables.verify(FEED_TABLES)
    spark = warehouse.spark
    updates = tables[UPDATES]
    offences = tables["wales_offence"]
    staging = KeyedTable(warehouse, STAGING)
    audit_table = warehouse.table(DELIVERY_AUDIT)
    audit_table.create_if_absent(_AUDIT_SCHEMA)

    def record_last_delivery() -> None:
        # A merge is committed together with its counts, so they can be copied to the audit table at any time.
        counts = staging.table.note("last_delivery")
        if counts != audit_table.note("last_delivery"):
            audit_df = create_local_df(spark, counts, _AUDIT_SCHEMA).coalesce(1)
            audit_table.append(audit_df, audit=None, notes={"last_delivery": counts})

    record_last_delivery()
    pending_df = (
        updates.groupBy("batch_no", "source_system")
        .count()
        .join(audit_table.read(), "batch_no", "left_anti")
    )
    received_counts = {
        (batch_no, system): row_count
        for batch_no, system, row_count in pending_df.collect()
    }
    pending_batches = sorted({batch_no for batch_no, _ in received_counts})
    if pending_batches:
        StationHistory(warehouse).observe(
            updates.filter(col("batch_no").isin(pending_batches))
        )

    for batch_no in pending_batches:
        with tasks_sized_for(spark, staging.last_key()), ScratchSpace(spark) as scratch:
            outcomes = compute_update_outcomes(
                staging, updates.filter(col("batch_no") == batch_no), offences, scratch
            )
            counts = [
                {
                    **row.asDict(),
                    "batch_no": batch_no,
                    "rows_received": received_counts[batch_no, row.source_system],
                    "rows_merged": row.inserted + row.updated,
                }
                for row in count_merge_actions(outcomes, "source_system").collect()
            ]
            staging.apply(outcomes, notes={"last_delivery": counts})
        record_last_delivery()
    return audit_table.read()
