"""Keep the vault loaded as the stage grows.

Both stage folders are read as file streams and unioned; each micro-batch is
loaded with no watermark, since checkpointed offsets already say which stage
files are new, and the load's anti joins absorb any replay. ``load_date`` is
the start time of the micro-batch. A poll staged with different rates goes to
the poll quarantine, which names it; the stream goes on with all others.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxvault.operators.observations import ALL_ROWS
from fxvault.plans import loads
from fxvault.plans.warehouse import Warehouse
from fxvault.schemas import FIXINGS, QUOTES, STAGE_FIXINGS, STAGE_QUOTES, STAGE_RATE
from fxvault.sources.tables import stream_rows

_UNION_COLUMNS = ["stage_table", "rid", "timestamp", "exchange_name", "currency_code",
                  "purchase_rate", "sale_rate", "rate_date", "rate"]


def _as_union(df: DataFrame, table: str) -> DataFrame:
    present = set(df.columns)
    cols = []
    for name in _UNION_COLUMNS:
        if name == "stage_table":
            cols.append(F.lit(table).alias(name))
        elif name in present:
            cols.append(F.col(name))
        elif name == "rate_date":
            cols.append(F.lit(None).cast("date").alias(name))
        else:
            cols.append(F.lit(None).cast(STAGE_RATE).alias(name))
    return df.select(cols)


def _split(batch: DataFrame) -> dict[str, DataFrame]:
    quotes = batch.filter(F.col("stage_table") == QUOTES.stage_table).select(
        [f.name for f in STAGE_QUOTES.fields])
    fixings = batch.filter(F.col("stage_table") == FIXINGS.stage_table).select(
        [f.name for f in STAGE_FIXINGS.fields])
    return {QUOTES.stage_table: quotes, FIXINGS.stage_table: fixings}


def vault_stream(spark: SparkSession, wh: Warehouse, checkpoint: str,
                 available_now: bool = True, processing_time: str | None = None,
                 max_files_per_trigger: int | None = None, on_batch=None):
    """Start the vault-loading stream over the warehouse's stage folders."""
    wh.ensure()

    def read(table, schema):
        parts = [_as_union(stream_rows(spark, path, schema, max_files_per_trigger), table)
                 for path in wh.paths(table)]
        return reduce(DataFrame.unionByName, parts)

    stage = read(QUOTES.stage_table, STAGE_QUOTES).unionByName(
        read(FIXINGS.stage_table, STAGE_FIXINGS))

    def load_batch(batch: DataFrame, epoch_id: int) -> None:
        started = datetime.now(timezone.utc)
        frames = _split(batch)
        loads.load(wh, started, sources=None, lookback=ALL_ROWS, stage_frames=frames, set_conflicts_aside=True)
        if on_batch is not None:
            on_batch(epoch_id)

    writer = stage.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
