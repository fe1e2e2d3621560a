"""Stage payloads continuously as they land.

The payload folder is read as a file stream; each micro-batch is extracted and
staged by the batch code. Stage ids are derived from payload ids and every
append skips ids already present, so a replayed micro-batch or a payload
delivered twice is staged once. Progress lives in the checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fxvault.operators.extract import payload_readings
from fxvault.plans import staging
from fxvault.plans.warehouse import Warehouse
from fxvault.schemas import PAYLOADS
from fxvault.sources.tables import stream_rows


def stage_stream(spark: SparkSession, payload_dir: str, rate_sources: DataFrame,
                 currency_refs: DataFrame, wh: Warehouse, checkpoint: str,
                 available_now: bool = True, processing_time: str | None = None,
                 max_files_per_trigger: int | None = None):
    """Start the staging stream; returns the running query."""
    wh.ensure()
    payloads = stream_rows(spark, payload_dir, PAYLOADS, max_files_per_trigger)

    def stage_batch(batch: DataFrame, epoch_id: int) -> None:
        readings = payload_readings(batch, rate_sources, currency_refs)
        work_dir = os.path.join(wh.root, "_streams", "stage", f"epoch-{epoch_id}")
        staging.stage_payloads(wh, readings, work_dir, ids=staging.DERIVED_IDS)

    writer = payloads.writeStream.foreachBatch(stage_batch).option(
        "checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
