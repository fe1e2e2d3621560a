"""Loads over a vault in long use: conflicting polls, the load log, and link keys that two links share."""

import os
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fxvault import session as fx_session
from fxvault.operators.status import source_watermark
from fxvault.plans import load_log, loads
from fxvault.plans.compact import compact_vault
from fxvault.plans.warehouse import VAULT_TABLES, Warehouse
from fxvault.schemas import STAGE_FIXINGS, STAGE_QUOTES
from fxvault.streaming.vault_stream import vault_stream
from test_keys_and_example import loaded_example, mart_of, new_warehouse, sources

UTC = timezone.utc
NOON = datetime(2025, 6, 3, 12, tzinfo=UTC)


def quotes(spark, *rows):
    """Stage rows (rid, hour, source, pair, buy, sell) of one day."""
    return spark.createDataFrame([(rid, NOON.replace(hour=hour), source, pair, Decimal(buy), Decimal(sell))
                                  for rid, hour, source, pair, buy, sell in rows], STAGE_QUOTES)


# Made-up polls: the one at 9 has two sell rates, the one at 10 a copy and rates equal to the sixth decimal.
CONFLICTING = [("a", 9, "x.example", "USDRUB", "78", "79"), ("b", 9, "x.example", "USDRUB", "78", "80"),
               ("c", 10, "x.example", "USDRUB", "78.0000001", "79"), ("d", 10, "x.example", "USDRUB", "78", "79"),
               ("e", 9, "x.example", "EURRUB", "90", "91"), ("f", 9, "y.example", "USDRUB", "70", "71")]


def test_only_the_conflicting_poll_is_set_aside(spark):
    wh = new_warehouse(spark, "aside")
    wh.append("stage_quotes", quotes(spark, *CONFLICTING, ("g", 9, "x.example", "CNYRUB", "1", "2"), ("h", 9, "x.example", "CNYRUB", "2", "2")))
    dated = [(rid, NOON, "bank.example", "USDRUB", NOON.date() + timedelta(days=day), Decimal(80)) for rid, day in (("i", 1), ("j", 2))]
    wh.append("stage_fixings", spark.createDataFrame(dated, STAGE_FIXINGS))
    rows = loads.load(wh, NOON + timedelta(days=1), set_conflicts_aside=True).rows.collect()
    assert sorted((r.record_source, r.rate_timestamp.hour, float(r.rate_value)) for r in rows) == [
        ("x.example", 9, 90), ("x.example", 9, 91), ("x.example", 10, 78), ("x.example", 10, 79),
        ("y.example", 9, 70), ("y.example", 9, 71)]
    aside = wh.read("poll_quarantine")
    assert sorted((r.source, r.pair, r.rate_type, float(r.rate_value), r.rate_date.day) for r in aside.collect()) == [
        ("bank.example", "USDRUB", "reference", 80, 4), ("bank.example", "USDRUB", "reference", 80, 5),
        ("x.example", "CNYRUB", "buy", 1, 3), ("x.example", "CNYRUB", "buy", 2, 3), ("x.example", "CNYRUB", "sell", 2, 3),
        ("x.example", "USDRUB", "buy", 78, 3), ("x.example", "USDRUB", "sell", 79, 3), ("x.example", "USDRUB", "sell", 80, 3)]
    # What only conflicting polls bring gets neither pair nor link.
    assert sorted(r.currency_pair_id for r in wh.read("vault_pairs").collect()) == ["EURRUB", "USDRUB"]
    assert wh.read("vault_links").count() == 6
    again = loads.load(wh, NOON + timedelta(days=2), lookback=None, set_conflicts_aside=True)
    assert again.rows.count() == 0 and again.metrics["poll_quarantine"] == 0


def test_the_vault_stream_goes_on_past_a_conflict(spark):
    wh = new_warehouse(spark, "stream_conflict")
    checkpoint = os.path.join(fx_session.new_run_dir(spark, "stream_conflict"), "checkpoint")
    wh.append("stage_quotes", quotes(spark, *CONFLICTING))
    for hour in (None, 11):
        if hour:
            wh.append("stage_quotes", quotes(spark, ("k", hour, "x.example", "USDRUB", "77", "78")))
        query = vault_stream(spark, wh, checkpoint)
        query.awaitTermination()
        assert query.exception() is None
    assert {(r.record_source, r["count"]) for r in wh.read("vault_rate_values").groupBy("record_source").count().collect()} == {
        ("x.example", 6), ("y.example", 2)}
    assert {(r.source, r.rate_timestamp.hour) for r in wh.read("poll_quarantine").collect()} == {("x.example", 9)}


def log_of(wh):
    return sorted(map(tuple, load_log.read(wh).collect()))


def test_the_log_agrees_with_the_satellite(spark):
    wh = loaded_example(spark, "log")
    assert log_of(wh) == sorted(map(tuple, load_log.entries(wh.read("vault_rate_values")).collect()))
    wh.append("stage_quotes", quotes(spark, ("new", 20, "ligovka.ru", "USDRUB", "77", "78")))
    for day in (1, 2):
        loads.load(wh, NOON + timedelta(days=day), sources(spark))
    assert log_of(wh) == sorted(map(tuple, load_log.entries(wh.read("vault_rate_values")).collect()))
    known = {r.source: r.watermark for r in source_watermark(sources(spark), wh.read("vault_rate_values")).collect()}
    assert {r.record_source: r.watermark for r in load_log.watermarks(wh).collect()} == known
    assert known["ligovka.ru"].day == 4


def test_a_stopped_load_is_logged_when_it_is_repeated(spark):
    wh = loaded_example(spark, "log_stopped")
    wh.append("stage_quotes", quotes(spark, ("new", 20, "ligovka.ru", "USDRUB", "77", "78")))
    before, later = log_of(wh), NOON + timedelta(days=1)
    with pytest.raises(loads.InterruptedLoad):
        loads.load(wh, later, sources(spark), stop_after="vault_rate_values")
    assert log_of(wh) == before
    loads.load(wh, later, sources(spark))
    assert log_of(wh) == sorted(map(tuple, load_log.entries(wh.read("vault_rate_values")).collect())) != before


def test_watermarks_come_from_the_log_alone(spark, monkeypatch):
    """Loads with a log, and micro-batches, select their rows without the satellite."""
    wh = loaded_example(spark, "log_only")
    read = wh.read
    monkeypatch.setattr(wh, "read", lambda name: pytest.fail("satellite read") if name == "vault_rate_values" else read(name))
    frames = {name: read(name) for name in ("stage_quotes", "stage_fixings")}
    assert loads.batch_observations(wh, None, lookback=None, stage_frames=frames)[0].count() > 0
    assert loads.batch_observations(wh, sources(spark))[0].count() == 0


def test_links_with_one_key_are_stored_once(spark):
    """Pair USDRU of Bank and USDRUB of ank join to one text, so their links share a key."""
    wh = new_warehouse(spark, "shared_key")
    wh.append("stage_quotes", quotes(spark, ("a", 9, "Bank", "USDRU", "1", "2"), ("b", 9, "ank", "USDRUB", "3", "4")))
    loads.load(wh, NOON)
    links = wh.read("vault_links")
    assert links.count() == links.select("link_hk").distinct().count() == 2
    assert {r.record_source for r in links.collect()} == {"Bank"}
    assert mart_of(wh).count() == 4


def test_merging_keeps_all_rows_in_few_files(spark):
    """After many loads a merge leaves a file per table, and a load adds to it what it would have added before."""
    wh = loaded_example(spark, "scattered")
    satellite = wh.read("vault_rate_values")
    copies = spark.createDataFrame(satellite.collect(), satellite.schema)
    wh.append("vault_rate_values", copies.limit(2).repartition(2))
    wh.append("vault_rate_values", copies.limit(1).withColumn("link_hk", F.lit("no link")).withColumn("rate_date", F.lit(None).cast("date")))
    before = {name: wh.read(name) for name in VAULT_TABLES}
    files = {name: sorted(frame.inputFiles()) for name, frame in before.items()}

    merged = compact_vault(wh, Warehouse(spark, fx_session.new_run_dir(spark, "merged")))
    for name, frame in before.items():
        assert sorted(map(str, merged.read(name).collect())) == sorted(map(str, frame.collect()))
        assert len(merged.read(name).inputFiles()) == 1
        assert sorted(wh.read(name).inputFiles()) == files[name]
    added = []
    for vault in (wh, merged):
        vault.append("stage_quotes", quotes(spark, ("new", 20, "ligovka.ru", "USDRUB", "77", "78")))
        added.append(sorted(map(tuple, loads.load(vault, NOON + timedelta(days=1), sources(spark)).rows.collect())))
    assert added[0] == added[1] and len(added[0]) == 2
