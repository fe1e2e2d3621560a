"""Repairing, reconciling and refreshing a vault, and the reports on it."""

from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from compare import data_dir
from fxvault import session as fx_session
from fxvault.operators import checks as C
from fxvault.operators.compare_rates import cash_vs_reference
from fxvault.operators.observations import to_observations
from fxvault.operators.reconcile import stage_against_vault
from fxvault.operators.status import stage_quarantine_report
from fxvault.plans import jobs, loads
from fxvault.plans.repair import repair_vault
from fxvault.plans.warehouse import VAULT_TABLES
from fxvault.schemas import FIXINGS, MART, QUOTES, STAGE_QUOTES
from fxvault.sources.tables import Tables
from test_keys_and_example import example_stage, loaded_example, new_warehouse, sources

UTC = timezone.utc
NOON = datetime(2025, 6, 3, 12, tzinfo=UTC)


def test_repair_leaves_unique_keys_and_whole_references(spark):
    damaged = loaded_example(spark, "damaged")
    satellite = damaged.read("vault_rate_values")
    rows = satellite.collect()
    copies = spark.createDataFrame(rows, satellite.schema).withColumn("load_date", F.lit(NOON))
    damaged.append("vault_rate_values", copies)
    damaged.append("vault_rate_values", copies.limit(1).withColumn("link_hk", F.lit("no link")))
    link = spark.createDataFrame(damaged.read("vault_links").take(1), damaged.read("vault_links").schema)
    damaged.append("vault_links", link.withColumn("link_hk", F.lit("no pair")).withColumn("currency_pair_hk", F.lit("x")))
    damaged.append("vault_rate_values", copies.limit(1).withColumn("link_hk", F.lit("no pair")))

    sound = new_warehouse(spark, "sound")
    assert sorted(map(tuple, repair_vault(damaged, sound).collect())) == sorted(map(tuple, rows))
    assert [r.link_hk for r in sound.read("vault_links_quarantine").collect()] == ["no pair"]
    assert sorted(r.link_hk for r in sound.read("vault_rate_values_quarantine").collect()) == ["no link", "no pair"]
    tables = [sound.read(name) for name in VAULT_TABLES]
    assert C.orphan_keys(*tables).count() == 0
    assert C.duplicate_keys(sound.read("stage_quotes"), sound.read("stage_fixings"), *tables).count() == 0


def test_reconciliation_counts_each_key_once(spark):
    wh = loaded_example(spark, "reconcile")
    quotes, fixings = example_stage(spark)
    observations = to_observations(quotes, QUOTES).unionByName(to_observations(fixings, FIXINGS))
    stored = wh.read("vault_rate_values")
    # One stored rate is changed, one lacks its staged row, and one staged rate was never stored.
    fixing_key = stored.filter("record_source = 'cbr.ru'")
    changed = stored.withColumn("rate_value", F.when(F.col("rate_value") == Decimal("78.5"), F.lit(None))
                                .otherwise(F.col("rate_value")))
    vault = (changed.filter("record_source != 'cbr.ru' and rate_value is distinct from 78.123457")
             .unionByName(fixing_key.withColumn("exchange_rate_hk", F.lit("other"))))
    rows = {r.source: tuple(r)[1:] for r in stage_against_vault(observations, vault).collect()}
    assert rows == {"cbr.ru": (1, 1, 1, 1, 0, 0), "ligovka.ru": (4, 3, 1, 0, 2, 1)}


def test_cash_rates_meet_the_bank_rate_in_force(spark):
    def row(source, kind, rate, day, hour=0):
        return (source, "USDRUB", kind, Decimal(rate), date(2025, 6, day), datetime(2025, 6, day, hour, tzinfo=UTC))

    mart = spark.createDataFrame([
        row("bank", "reference", "80", 2), row("bank", "reference", "82", 2, 5), row("bank", "reference", "0", 6),
        row("cash", "buy", "70", 1), row("cash", "buy", "81", 2), row("cash", "buy", "83", 2, 1),
        row("cash", "buy", "83", 2, 1), row("cash", "sell", "41", 5), row("cash", "sell", "90", 7),
        ("cash", "USDRUB", "sell", None, date(2025, 6, 5), NOON)], MART)
    got = {(r.rate_type, r.rate_date.day): (r.n_rates, r.cash_rate, float(r.reference_rate), r.reference_date.day, r.ratio)
           for r in cash_vs_reference(mart).collect()}
    assert got == {("buy", 2): (2, 82.0, 82.0, 2, 1.0), ("sell", 5): (1, 41.0, 82.0, 2, 0.5),
                   ("sell", 7): (1, 90.0, 0.0, 6, None)}


def test_quarantine_report_counts_rows_and_polls(spark):
    wh = new_warehouse(spark, "quarantine_report")
    wh.append("stage_quotes", spark.createDataFrame([
        ("a", NOON, "x", "USDRUB1", None, None), ("b", NOON, "x", "USDRUB1", None, None),
        ("c", NOON, "x", "USDRUB", Decimal(1), Decimal(10) ** 14), ("d", NOON, "x", "USDRUB", Decimal(1), Decimal(2))],
        STAGE_QUOTES))
    loads.load(wh, NOON)
    report = stage_quarantine_report(wh.read("stage_quarantine"), wh.read("stage_quotes"), wh.read("stage_fixings"))
    assert {(r.table_name, r.reason): (r.n_rows, r.n_polls) for r in report.collect()} == {
        ("stage_quotes", "not_null"): (2, 1), ("stage_quotes", "max_length"): (2, 1), ("stage_quotes", "precision"): (1, 1)}


def test_a_conflicting_source_is_left_out_alone(spark):
    fx_session.prepare(spark)
    wh = new_warehouse(spark, "skip_conflicting")
    quotes, fixings = example_stage(spark)
    wh.append("stage_quotes", quotes)
    wh.append("stage_quotes", quotes.limit(1).withColumn("rid", F.lit("z")).withColumn("sale_rate", F.lit(1)))
    wh.append("stage_fixings", fixings)
    result = loads.load(wh, NOON, sources(spark), skip_conflicting=True)
    assert [r.source for r in result.failed.collect()] == ["ligovka.ru"]
    assert [r.record_source for r in wh.read("vault_rate_values").collect()] == ["cbr.ru"]
    assert [r.rate_type_id for r in wh.read("vault_rate_types").collect()] == ["reference"]


def test_lineage_names_every_staged_payload_once(spark):
    folder = data_dir("sf0.001")
    rows = jobs.payload_lineage(spark, folder).collect()
    payloads = {r.payload_id: r for r in Tables(spark, folder).payloads.drop("body").collect()}
    rejected = {r.payload_id for r in jobs.payload_rejects(spark, folder).collect()}
    assert sorted(r.payload_id for r in rows) == sorted(set(payloads) - rejected)
    assert all((r.source, r.pair, r.url, r.fetched_at) == tuple(
        payloads[r.payload_id][c] for c in ("source", "pair", "url", "fetched_at")) for r in rows)
