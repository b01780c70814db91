"""Streaming upsert of quarterly enrollment extracts.

Each micro-batch of arriving extract rows is merged into the keyed
current-records table. The merge version is the batch number, so a batch
replayed after a restart rewrites the same version instead of applying its
rows twice, and the winner per record is decided by extract date, so an old
extract arriving late never overwrites newer values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens.plans.history import CURRENT_RECORD_SCHEMA, enrollment_records, upsert_current_records
from carelens.sources import snapshots
from carelens.sources.extracts import ENROLLMENT_TABLE
from carelens.streaming.services import table_stream
from carelens.workspace import state_dir


def apply_extracts(spark: SparkSession, extracts: DataFrame, target: str, checkpoint: str) -> None:
    """Upsert every arriving extract row into the current-records table."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_current_records(spark, target, enrollment_records(batch), version=batch_id + 1)

    query = (
        extracts.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_enrollment_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the enrollment table into its current-records table; return it."""
    target = state_dir(spark, "stream_enrollment_current", tables_dir, "target")
    checkpoint = state_dir(spark, "stream_enrollment_current", tables_dir, "checkpoint")
    apply_extracts(spark, table_stream(spark, tables_dir, ENROLLMENT_TABLE), target, checkpoint)
    return snapshots.read_current(spark, target, CURRENT_RECORD_SCHEMA)
