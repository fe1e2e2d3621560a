"""Request URLs, injected fetching, JDBC settings and catalog tables."""

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from fxvault import session as fx_session
from fxvault.functions.cron import fires_on, minutes_of_day
from fxvault.plans.catalog import ensure_tables, scan_table
from fxvault.plans.warehouse import Warehouse
from fxvault.schemas import CURRENCY_REFS, RATE_SOURCES, RESPONSES
from fxvault.sources.fetch import fetch_payloads, fetch_unanswered
from fxvault.sources.jdbc import connection_from_env
from fxvault.sources.requests import rate_request_urls, scheduled_requests
from fxvault.sources.tables import Tables


def test_request_urls_ask_for_the_next_day(spark):
    fx_session.prepare(spark)
    sources = spark.createDataFrame([
        ("bank.example", "xml", ["reference"], "next_day",
         "https://bank.example/x?from={date}&to={date}&code={currency_id}", "0 16 * * *", True),
        ("off.example", "xml", ["reference"], "next_day", "u{date}", "c", False)], RATE_SOURCES)
    refs = spark.createDataFrame([
        ("bank.example", "USDRUB", "R01235", None, 1, date(2024, 12, 30)),
        ("bank.example", "EURRUB", "R01239", None, 1, date(2025, 1, 1)),
        ("bank.example", "CNYRUB", None, None, 1, date(2024, 1, 1)),
        ("off.example", "USDRUB", "R1", None, 1, date(2024, 1, 1))], CURRENCY_REFS)
    rows = rate_request_urls(sources, refs, date(2024, 12, 31), date(2025, 1, 1)).orderBy(
        "pair", "poll_date").collect()
    assert [(r.pair, str(r.poll_date), str(r.request_date)) for r in rows] == [
        ("EURRUB", "2025-01-01", "2025-01-02"),
        ("USDRUB", "2024-12-31", "2025-01-01"),
        ("USDRUB", "2025-01-01", "2025-01-02")]
    assert rows[1].url == "https://bank.example/x?from=01/01/2025&to=01/01/2025&code=R01235"


def test_a_dead_host_costs_only_its_own_request(spark):
    # Made-up responses standing in for a network; c.example has none.
    pages = {"https://a.example/": (200, "<a>1</a>"), "https://b.example/": (404, None)}
    requests = spark.createDataFrame(
        [(i, f"{c}.example", "USDRUB", f"https://{c}.example/") for i, c in enumerate("abc", 1)],
        "payload_id long, source string, pair string, url string")
    folder = fx_session.new_run_dir(spark, "responses")
    got = fetch_payloads(requests, lambda request: pages[request.url], 2, folder)
    assert {r.payload_id: (r.answered, r.status, r.body, r.error is None) for r in got.collect()} == {
        1: (True, 200, "<a>1</a>", True), 2: (True, 404, None, True), 3: (False, None, None, False)}
    # Using the result again sends nothing.
    assert got.collect() == got.collect()


def test_a_fetch_that_broke_off_is_finished(spark):
    # Made-up hosts: b is dead, and c takes the whole run down the first time.
    def answer(request, fatal):
        if request.source == "b":
            raise ConnectionError("no connection")
        if fatal and request.source == "c":
            raise SystemExit("the run is stopped")
        return 503, None if request.source == "a" else request.url

    requests = spark.createDataFrame([(i, source, "USDRUB", "u") for i, source in enumerate("abcd")],
                                     "payload_id long, source string, pair string, url string").coalesce(1)
    log = fx_session.new_run_dir(spark, "response_log")
    with pytest.raises(Exception, match="stopped|SystemExit|crashed|exited"):
        fetch_unanswered(requests.orderBy("payload_id"), lambda r: answer(r, True), 1, log, 1)
    before = {r.source for r in spark.read.schema(RESPONSES).parquet(log).collect()}
    assert "c" not in before
    for more in (0, 1):
        got = fetch_unanswered(requests, lambda r: answer(r, False), 2, log)
        assert {r.source: (r.answered, r.status, r.body, r.n_sent) for r in got.collect()} == {
            "a": (True, 503, None, 1), "b": (False, None, None, 1 + more + ("b" in before)),
            "c": (True, 503, "u", 1), "d": (True, 503, "u", 1)}


@pytest.mark.parametrize("cron, days, minutes", [
    ("0 */3 * * *", 30, [0, 180, 360, 540, 720, 900, 1080, 1260]),
    ("5,50 9-10 * * mon-fri", 21, [545, 590, 605, 650]),
    ("0 16 2 * 7", 6, [960]),     # the 2nd of June 2025, and five Sundays
    ("30 8 13 * 5", 4, [510]),    # the 13th is one of the four Fridays
    ("30/15 0 * jul *", 0, [30, 45]),
])
def test_cron_schedules(spark, cron, days, minutes):
    month = spark.createDataFrame([(cron, date(2025, 6, d)) for d in range(1, 31)], "cron string, day date")
    assert month.filter(fires_on(F.col("cron"), F.col("day"))).count() == days
    assert sorted(month.select(minutes_of_day(F.col("cron")).alias("m")).first().m) == minutes


def test_scheduled_requests_keep_their_ids(spark):
    fx_session.prepare(spark)
    sources = spark.createDataFrame([
        ("bank.example", "xml", ["reference"], "next_day", "u?d={date}&c={currency_id}", "0 16 * * *", True),
        ("cash.example", "html", ["buy", "sell"], "poll_date", "https://cash.example/", "0 */12 * * *", True),
        ("off.example", "html", ["buy", "sell"], "poll_date", "https://off.example/", "0 * * * *", False)],
        RATE_SOURCES)
    refs = spark.createDataFrame([
        ("bank.example", "USDRUB", "R1", None, 1, date(2024, 1, 1)),
        ("bank.example", "EURRUB", None, None, 1, date(2024, 1, 1)),
        ("cash.example", "USDRUB", None, "lot", 1, date(2025, 6, 2)),
        ("off.example", "USDRUB", None, "lot", 1, date(2024, 1, 1))], CURRENCY_REFS)
    rows = scheduled_requests(sources, refs, date(2025, 6, 1), date(2025, 6, 2)).orderBy("source", "poll_time").collect()
    assert [(r.source, r.pair, f"{r.poll_time:%d %H:%M}", r.url) for r in rows] == [
        ("bank.example", "USDRUB", "01 16:00", "u?d=02/06/2025&c=R1"),
        ("bank.example", "USDRUB", "02 16:00", "u?d=03/06/2025&c=R1"),
        ("cash.example", "USDRUB", "02 00:00", "https://cash.example/"),
        ("cash.example", "USDRUB", "02 12:00", "https://cash.example/")]
    later = scheduled_requests(sources, refs, date(2025, 6, 2), date(2025, 6, 9)).select("payload_id", "source", "poll_time")
    ids = {(r.source, r.poll_time): r.payload_id for r in later.collect()}
    assert all(ids[r.source, r.poll_time] == r.payload_id for r in rows[1:])
    assert len(set(ids.values())) == len(ids)


def test_jdbc_settings_come_from_the_environment():
    # Made-up settings for the test; no database is contacted.
    env = {"FXVAULT_DB_URL": "jdbc:postgresql://db.example/rates", "FXVAULT_DB_USER": "reader",
           "FXVAULT_DB_PASSWORD": "not-a-real-secret"}
    conn = connection_from_env(environ=env)
    assert conn.options()["url"] == env["FXVAULT_DB_URL"]
    assert "not-a-real-secret" not in repr(conn)


def test_catalog_tables_over_warehouse(spark):
    fx_session.prepare(spark)
    t = Tables(spark, data_dir("sf0.001"))
    wh = Warehouse(spark, os.path.join(fx_session.new_run_dir(spark, "catalog"), "wh"))
    wh.seed(t, ["vault_rate_values"])
    names = ensure_tables(spark, wh, prefix="fxtest")
    again = ensure_tables(spark, wh, prefix="fxtest")
    assert names == again
    got = scan_table(spark, names["vault_rate_values"], ["link_hk", "rate_value"])
    assert got.columns == ["link_hk", "rate_value"]
    assert got.count() == t.vault_rate_values.count()
