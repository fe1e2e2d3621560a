"""Hash-key recipes and the worked example: two sources loaded into an empty vault."""

from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from fxvault import session as fx_session
from fxvault.functions.keys import hash_key, timestamp_text
from fxvault.operators.mart import rate_mart
from fxvault.plans import loads
from fxvault.plans.warehouse import Warehouse
from fxvault.schemas import STAGE_FIXINGS, STAGE_QUOTES

UTC = timezone.utc

# Expected MD5 keys of the worked example: (hashed text, key).
VECTORS = [
    ("USDRUB", "cac25be120aaf580bde307c1941fc4c2"),
    ("reference", "b8af13ea9c8fe890c9979a1fa8dbde22"),
    ("buy", "0461ebd2b773878eac9f78a891912d65"),
    ("sell", "8325324b47e1e62a1c2998a640cbdc72"),
    ("USDRUBcbr.rureference", "5cac27644b59c74d02937c6d1eb471a0"),
    ("USDRUBligovka.rubuy", "c1f857a4bc14a7cd7a79cf07b8395e23"),
    ("USDRUBligovka.rusell", "1f933512ba72d948e7ed4eb031126791"),
    ("USDRUBreference2025-06-02 16:00:01.5+00", "003b38c6dbc684d71c8a7a0a1403ba82"),
    ("USDRUBbuy2025-06-02 21:00:00+00", "2a2361f9599bed1d52214ef2656f66a0"),
    ("USDRUBsell2025-06-02 21:00:00+00", "aa4487afe97cb315a078cb60eb2d2658"),
    ("USDRUBbuy2025-06-03 00:00:02.123456+00", "fd134a404c6b41db0b268b835f2608d4"),
    ("USDRUBsell2025-06-03 00:00:02.123456+00", "c3a00af6356c8c1df2e1d3b2144cdee6"),
]


def test_hash_vectors(spark):
    df = spark.createDataFrame(VECTORS, "text string, expected string")
    rows = df.select(hash_key(F.col("text")).alias("got"), "expected").collect()
    assert all(r.got == r.expected for r in rows)


def test_timestamp_text(spark):
    fx_session.prepare(spark)
    cases = [
        (datetime(2025, 6, 2, 16, 0, 1, 500000, tzinfo=UTC), "2025-06-02 16:00:01.5+00"),
        (datetime(2025, 6, 2, 21, 0, 0, tzinfo=UTC), "2025-06-02 21:00:00+00"),
        (datetime(2025, 6, 3, 0, 0, 2, 123456, tzinfo=UTC), "2025-06-03 00:00:02.123456+00"),
        (datetime(2025, 6, 3, 0, 0, 2, 120000, tzinfo=UTC), "2025-06-03 00:00:02.12+00"),
    ]
    df = spark.createDataFrame(cases, "ts timestamp, expected string")
    assert all(r.got == r.expected for r in
               df.select(timestamp_text(F.col("ts")).alias("got"), "expected").collect())


def example_stage(spark):
    quotes = spark.createDataFrame([
        ("q1", datetime(2025, 6, 2, 21, 0, 0, tzinfo=UTC), "ligovka.ru", "USDRUB",
         Decimal("78.50"), Decimal("79.10")),
        ("q2", datetime(2025, 6, 2, 21, 0, 0, tzinfo=UTC), "ligovka.ru", "USDRUB",
         Decimal("78.50"), Decimal("79.10")),
        ("q3", datetime(2025, 6, 3, 0, 0, 2, 123456, tzinfo=UTC), "ligovka.ru", "USDRUB",
         Decimal("78.1234565"), Decimal("79.10")),
    ], STAGE_QUOTES)
    fixings = spark.createDataFrame([
        ("f1", datetime(2025, 6, 2, 16, 0, 1, 500000, tzinfo=UTC), "cbr.ru", "USDRUB",
         date(2025, 6, 3), Decimal("79.1285")),
    ], STAGE_FIXINGS)
    return quotes, fixings


def sources(spark):
    return spark.createDataFrame([
        ("cbr.ru", "xml", ["reference"]), ("ligovka.ru", "html", ["buy", "sell"])],
        "source string, kind string, rate_types array<string>")


def new_warehouse(spark, label):
    wh = Warehouse(spark, fx_session.new_run_dir(spark, label)).ensure()
    return wh


def loaded_example(spark, label="example"):
    fx_session.prepare(spark)
    wh = new_warehouse(spark, label)
    quotes, fixings = example_stage(spark)
    wh.append("stage_quotes", quotes)
    wh.append("stage_fixings", fixings)
    load_ts = datetime(2025, 6, 3, 1, 0, 0, tzinfo=UTC)
    src = sources(spark)
    loads.load(wh, load_ts, src.filter("source = 'cbr.ru'"), only_source="cbr.ru")
    loads.load(wh, load_ts, src.filter("source = 'ligovka.ru'"), only_source="ligovka.ru")
    return wh


def mart_of(wh):
    return rate_mart(wh.read("vault_rate_values"), wh.read("vault_links"),
                     wh.read("vault_pairs"), wh.read("vault_rate_types"))


def test_worked_example_mart(spark):
    wh = loaded_example(spark)
    got = [(r.source, r.rate_type, r.rate, r.rate_date, r.rate_timestamp.replace(tzinfo=None))
           for r in mart_of(wh).collect()]
    assert got == [
        ("ligovka.ru", "buy", Decimal("78.123457"), date(2025, 6, 3), datetime(2025, 6, 3, 0, 0, 2, 123456)),
        ("ligovka.ru", "sell", Decimal("79.100000"), date(2025, 6, 3), datetime(2025, 6, 3, 0, 0, 2, 123456)),
        ("cbr.ru", "reference", Decimal("79.128500"), date(2025, 6, 3), datetime(2025, 6, 2, 16, 0, 1, 500000)),
        ("ligovka.ru", "buy", Decimal("78.500000"), date(2025, 6, 2), datetime(2025, 6, 2, 21, 0, 0)),
        ("ligovka.ru", "sell", Decimal("79.100000"), date(2025, 6, 2), datetime(2025, 6, 2, 21, 0, 0)),
    ]


def test_worked_example_vault(spark):
    wh = loaded_example(spark, "example_vault")
    pairs = wh.read("vault_pairs").collect()
    assert [(p.currency_pair_id, p.record_source) for p in pairs] == [("USDRUB", "cbr.ru")]
    assert wh.read("vault_rate_types").count() == 3
    links = {r.link_hk for r in wh.read("vault_links").collect()}
    assert links == {v for t, v in VECTORS if t.startswith("USDRUB") and ("cbr" in t or "ligovka" in t)}
    keys = {r.exchange_rate_hk for r in wh.read("vault_rate_values").collect()}
    assert keys == {v for t, v in VECTORS if t.endswith("+00")}
