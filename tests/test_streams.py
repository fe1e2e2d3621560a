"""Streams give the batch result, also when stopped and restarted between batches."""

import os
from datetime import datetime

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import as_multiset, data_dir
from fxvault import session as fx_session
from fxvault.operators.extract import payload_readings
from fxvault.operators.observations import ALL_ROWS
from fxvault.plans import loads, staging
from fxvault.plans.warehouse import Warehouse
from fxvault.sources.tables import Tables, read_table
from fxvault.streaming.stage_stream import stage_stream
from fxvault.streaming.vault_stream import vault_stream

STAGED = ["kind", "payload_id", "timestamp", "exchange_name", "currency_code", "buy", "sell",
          "rate", "rate_date"]


def land(df, folder, parts, first, last):
    """Write slices [first, last) of ``parts`` row ranges as new files, in order."""
    rows = df.withColumn("_row", F.row_number().over(Window.orderBy("payload_id", "fetched_at")))
    n = rows.count()
    step = n // parts + 1
    for i in range(first, last):
        rows.filter((F.col("_row") > i * step) & (F.col("_row") <= (i + 1) * step)).drop(
            "_row").coalesce(1).write.mode("append").parquet(folder)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_stage_stream_restart_equals_batch(spark):
    fx_session.prepare(spark)
    t = Tables(spark, data_dir("sf0.001"))
    root = fx_session.new_run_dir(spark, "stage_stream_test")
    landing = os.path.join(root, "landing")
    wh = Warehouse(spark, os.path.join(root, "wh"))
    checkpoint = os.path.join(root, "checkpoint")
    payloads = read_table(spark, t.folder, "payloads")
    land(payloads, landing, 4, 0, 2)
    run(stage_stream(spark, landing, t.rate_sources, t.currency_refs, wh, checkpoint,
                     max_files_per_trigger=1))
    land(payloads, landing, 4, 2, 4)
    run(stage_stream(spark, landing, t.rate_sources, t.currency_refs, wh, checkpoint,
                     max_files_per_trigger=1))
    streamed = staging.staged_payloads(wh).select(STAGED).collect()

    batch_wh = Warehouse(spark, os.path.join(root, "batch_wh"))
    staging.stage_payloads(batch_wh, payload_readings(t.payloads, t.rate_sources, t.currency_refs),
                           os.path.join(root, "batch_work"))
    expected = staging.staged_payloads(batch_wh).select(STAGED).collect()
    assert as_multiset(streamed) == as_multiset(expected)
    assert len({r.payload_id for r in streamed}) == len(streamed)


def test_replayed_stage_batch_adds_nothing(spark):
    fx_session.prepare(spark)
    t = Tables(spark, data_dir("sf0.001"))
    root = fx_session.new_run_dir(spark, "replay_test")
    wh = Warehouse(spark, os.path.join(root, "wh"))
    readings = payload_readings(t.payloads, t.rate_sources, t.currency_refs)
    first = staging.stage_payloads(wh, readings, os.path.join(root, "a"), ids=staging.DERIVED_IDS)
    again = staging.stage_payloads(wh, readings, os.path.join(root, "b"), ids=staging.DERIVED_IDS)
    assert first.counts["stage_quotes"] > 0
    assert again.counts == {k: 0 for k in again.counts}


def test_vault_stream_restart_equals_one_load(spark):
    fx_session.prepare(spark)
    folder = data_dir("sf0.001")
    t = Tables(spark, folder)
    root = fx_session.new_run_dir(spark, "vault_stream_test")
    wh = Warehouse(spark, os.path.join(root, "wh")).ensure()
    for name in ("vault_pairs", "vault_rate_types", "vault_links", "vault_rate_values"):
        wh.append(name, t[name])
    quotes = t.stage_quotes.orderBy("timestamp")
    half = quotes.count() // 2
    wh.append("stage_quotes", quotes.limit(half))
    checkpoint = os.path.join(root, "checkpoint")
    run(vault_stream(spark, wh, checkpoint))
    wh.append("stage_quotes", quotes.subtract(quotes.limit(half)))
    wh.append("stage_fixings", t.stage_fixings)
    run(vault_stream(spark, wh, checkpoint))
    streamed = wh.read("vault_rate_values").drop("load_date")

    ref = Warehouse(spark, os.path.join(root, "ref")).ensure()
    for name in ("vault_pairs", "vault_rate_types", "vault_links", "vault_rate_values"):
        ref.append(name, t[name])
    ref.append("stage_quotes", t.stage_quotes)
    ref.append("stage_fixings", t.stage_fixings)
    loads.load(ref, datetime(2030, 1, 1), lookback=ALL_ROWS)
    expected = ref.read("vault_rate_values").drop("load_date")
    assert as_multiset(streamed.collect()) == as_multiset(expected.collect())
