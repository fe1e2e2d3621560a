"""Jobs that write: stage appends, stamped defaults, the published view and load metrics."""

import re
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from compare import as_multiset, data_dir
from fxvault import session as fx_session
from fxvault.operators import mart as M
from fxvault.operators.extract import payload_readings
from fxvault.plans import jobs, staging
from fxvault.plans.warehouse import Warehouse
from fxvault.sources.tables import Tables

UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


def test_stage_row_defaults_stamp_ids_and_one_time(spark):
    folder = data_dir("sf0.001")
    started = datetime.now(timezone.utc)
    rows = jobs.stage_row_defaults(spark, folder).collect()
    ended = datetime.now(timezone.utc)
    given = Tables(spark, folder).stage_quotes
    assert len(rows) == given.count()
    assert all(UUID4.match(r.rid) for r in rows)
    assert len({r.rid for r in rows}) == len(rows)
    assert not {r.rid for r in rows} & {r.rid for r in given.select("rid").collect()}
    stamps = {r.timestamp for r in rows}
    assert len(stamps) == 1
    stamp = stamps.pop()
    assert started <= stamp.replace(tzinfo=timezone.utc) <= ended
    copied = ["exchange_name", "currency_code", "purchase_rate", "sale_rate"]
    assert as_multiset([tuple(r[c] for c in copied) for r in rows]) == as_multiset(
        given.select(copied).collect())


def test_stage_quotes_append_keeps_every_existing_row(spark):
    folder = data_dir("sf0.001")
    after = jobs.stage_quotes_append(spark, folder)
    given = Tables(spark, folder).stage_quotes
    staged = jobs.stage_html_quotes(spark, folder)
    assert after.count() == given.count() + staged.count()
    kept = after.join(given.select("rid"), "rid", "left_semi").collect()
    assert as_multiset(kept) == as_multiset(given.collect())
    new = after.join(given.select("rid"), "rid", "left_anti").collect()
    assert all(UUID4.match(r.rid) for r in new)


def test_published_view_follows_the_vault(spark):
    folder = data_dir("sf0.001")
    first = jobs.publish_mart_view(spark, folder)
    again = jobs.publish_mart_view(spark, folder)
    assert first.count() == again.count() == Tables(spark, folder).vault_rate_values.count()
    fx_session.prepare(spark)
    wh = Warehouse(spark, fx_session.new_run_dir(spark, "view")).seed(
        Tables(spark, folder), ["vault_pairs", "vault_rate_types", "vault_links",
                                "vault_rate_values"])
    name = M.publish_view(spark, "fx_mart_test", "vw_rates", M.mart_view_sql(*(
        wh.paths(n) for n in jobs.MART_TABLES)))
    before = spark.table(name).count()
    wh.append("vault_rate_values", wh.read("vault_rate_values").limit(3).withColumn(
        "exchange_rate_hk", F.concat(F.lit("new-"), "exchange_rate_hk")))
    assert spark.table(name).count() == before + 3


def test_load_metrics_counts_what_was_written(spark):
    folder = data_dir("sf0.001")
    out = jobs.load_metrics(spark, folder)
    rows = out.collect()
    assert out.metrics["vault_rate_values"] == sum(r.n_rows for r in rows)
    assert all(r.last_rate_timestamp is not None for r in rows)
    loaded = jobs.load_all_sources(spark, folder)
    assert loaded.count() == out.metrics["vault_rate_values"]


def test_strict_staging_fails_before_any_write(spark):
    fx_session.prepare(spark)
    t = Tables(spark, data_dir("sf0.001"))
    wh = Warehouse(spark, fx_session.new_run_dir(spark, "strict")).ensure()
    readings = payload_readings(t.payloads, t.rate_sources, t.currency_refs)
    assert readings.filter("outcome != 'ok'").count() > 0
    with pytest.raises(staging.RejectedPayloads):
        staging.stage_payloads(wh, readings, fx_session.new_run_dir(spark, "strict_work"),
                               strict=True)
    for name in ("stage_quotes", "stage_fixings", "payload_quarantine", "payload_log"):
        assert wh.read(name).count() == 0
