"""Vault load behaviour: reruns, watermarks, several pairs and sources, conflicts, retries."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fxvault import session as fx_session
from fxvault.operators import checks as C
from fxvault.plans import loads
from fxvault.schemas import STAGE_QUOTES
from test_keys_and_example import (
    example_stage,
    loaded_example,
    mart_of,
    new_warehouse,
    sources,
)

UTC = timezone.utc
T1 = datetime(2025, 6, 3, 1, 0, tzinfo=UTC)
T2 = datetime(2025, 6, 4, 1, 0, tzinfo=UTC)


def snapshot(wh):
    return {name: sorted(tuple(r) for r in wh.read(name).collect())
            for name in ("vault_pairs", "vault_rate_types", "vault_links", "vault_rate_values")}


def quote(spark, rid, ts, name, code, buy, sell):
    return spark.createDataFrame([(rid, ts, name, code, Decimal(buy), Decimal(sell))], STAGE_QUOTES)


def test_rerun_adds_nothing(spark):
    wh = loaded_example(spark, "rerun")
    before = snapshot(wh)
    src = sources(spark)
    for name in ("cbr.ru", "ligovka.ru"):
        loads.load(wh, T1, src.filter(F.col("source") == name), only_source=name)
        loads.load(wh, T2, src.filter(F.col("source") == name), only_source=name)
    assert snapshot(wh) == before


def test_empty_stage_adds_rate_types_only(spark):
    fx_session.prepare(spark)
    wh = new_warehouse(spark, "empty")
    result = loads.load(wh, T1, sources(spark).filter("source = 'ligovka.ru'"),
                        only_source="ligovka.ru")
    assert result.metrics["vault_rate_types"] == 2
    assert sorted(r.rate_type_id for r in wh.read("vault_rate_types").collect()) == ["buy", "sell"]
    assert wh.read("vault_pairs").count() == 0
    assert wh.read("vault_rate_values").count() == 0


def test_watermark_skips_late_row_until_lookback_none(spark):
    wh = loaded_example(spark, "late")
    late = quote(spark, "late-1", datetime(2025, 6, 2, 23, 0, tzinfo=UTC), "ligovka.ru",
                 "USDRUB", "70.1", "71.1")
    wh.append("stage_quotes", late)
    src = sources(spark).filter("source = 'ligovka.ru'")
    plain = loads.load(wh, T2, src, only_source="ligovka.ru")
    assert plain.rows.count() == 0
    recovered = loads.load(wh, T2 + timedelta(hours=1), src, only_source="ligovka.ru",
                           lookback=None)
    assert recovered.rows.count() == 2
    assert recovered.rows.filter("rate_value = 70.1").count() == 1


def test_row_after_its_own_load_is_stored_once(spark):
    wh = loaded_example(spark, "after_load")
    wh.append("stage_quotes", quote(spark, "future", datetime(2025, 6, 3, 5, 0, tzinfo=UTC),
                                    "ligovka.ru", "USDRUB", "1", "2"))
    src = sources(spark).filter("source = 'ligovka.ru'")
    loads.load(wh, T1, src, only_source="ligovka.ru")
    loads.load(wh, T1, src, only_source="ligovka.ru")
    sat = wh.read("vault_rate_values")
    assert sat.count() == sat.select("link_hk", "exchange_rate_hk").distinct().count()
    assert sat.filter("rate_value = 1").count() == 1


def test_second_pair_gets_its_own_link(spark):
    wh = loaded_example(spark, "second_pair")
    wh.append("stage_quotes", quote(spark, "eur", datetime(2025, 6, 3, 3, 0, tzinfo=UTC),
                                    "ligovka.ru", "EURRUB", "90", "91"))
    loads.load(wh, T2, sources(spark).filter("source = 'ligovka.ru'"), only_source="ligovka.ru")
    m = mart_of(wh).filter("currency_pair = 'EURRUB'").collect()
    assert sorted((r.rate_type, r.rate) for r in m) == [("buy", Decimal("90.000000")),
                                                         ("sell", Decimal("91.000000"))]
    assert C.orphan_keys(wh.read("vault_pairs"), wh.read("vault_rate_types"),
                         wh.read("vault_links"), wh.read("vault_rate_values")).count() == 0


def test_texts_that_join_alike_share_a_link_but_no_rate(spark):
    """Pair and source are joined without a separator: USDRU+Bank and USDRUB+ank give one link key."""
    wh = new_warehouse(spark, "alike")
    noon = datetime(2025, 6, 3, 12, tzinfo=UTC)
    wh.append("stage_quotes", quote(spark, "a", noon, "Bank", "USDRU", "1", "2").union(
        quote(spark, "b", noon, "ank", "USDRUB", "3", "4")))
    src = spark.createDataFrame([(name, "html", ["buy", "sell"]) for name in ("Bank", "ank")],
                                "source string, kind string, rate_types array<string>")
    rows = loads.load(wh, T2, src).rows.collect()
    assert sorted((r.record_source, r.rate_value) for r in rows) == [
        ("Bank", 1), ("Bank", 2), ("ank", 3), ("ank", 4)]
    assert len({r.link_hk for r in rows}) == 2
    assert len({r.exchange_rate_hk for r in rows}) == 4


def test_conflicts_are_counted_by_rounded_rate(spark):
    from fxvault.operators.observations import to_observations
    from fxvault.operators.vault import key_conflicts
    from fxvault.schemas import QUOTES

    noon = datetime(2025, 6, 3, 12, tzinfo=UTC)
    rows = [("70.1", "71"), ("70.1", "71"), ("70.2", "71.0000001"), ("70.3", "71")]
    stage = spark.createDataFrame([(str(i), noon, "a.example", "USDRUB", Decimal(b), Decimal(s))
                                   for i, (b, s) in enumerate(rows)], STAGE_QUOTES)
    found = key_conflicts(to_observations(stage, QUOTES)).collect()
    assert [(r.source, r.pair, r.rate_type, r.n_rates) for r in found] == [("a.example", "USDRUB", "buy", 3)]


def test_second_source_same_timestamps(spark):
    wh = loaded_example(spark, "second_source")
    q, _ = example_stage(spark)
    wh.append("stage_quotes", q.withColumn("exchange_name", F.lit("other.example"))
              .withColumn("rid", F.concat(F.lit("o-"), "rid")))
    src = spark.createDataFrame([("other.example", "html", ["buy", "sell"])],
                                "source string, kind string, rate_types array<string>")
    pairs_before = wh.read("vault_pairs").count()
    loads.load(wh, T2, src, only_source="other.example")
    assert wh.read("vault_pairs").count() == pairs_before
    assert wh.read("vault_links").count() == 5
    sat = wh.read("vault_rate_values")
    assert sat.filter("record_source = 'other.example'").count() == 4
    collisions = C.satellite_key_collisions(sat).collect()
    assert len(collisions) == 4
    assert all(r.sources == ["ligovka.ru", "other.example"] for r in collisions)


def test_conflicting_rates_stop_the_load(spark):
    fx_session.prepare(spark)
    wh = new_warehouse(spark, "conflict")
    ts = datetime(2025, 6, 2, 21, 0, tzinfo=UTC)
    wh.append("stage_quotes", quote(spark, "a", ts, "ligovka.ru", "USDRUB", "78.5", "79.1"))
    wh.append("stage_quotes", quote(spark, "b", ts, "ligovka.ru", "USDRUB", "78.6", "79.1"))
    with pytest.raises(loads.BatchConflictError):
        loads.load(wh, T1, sources(spark).filter("source = 'ligovka.ru'"), only_source="ligovka.ru")
    assert all(wh.read(n).count() == 0 for n in
               ("vault_pairs", "vault_rate_types", "vault_links", "vault_rate_values"))


def test_ties_below_the_sixth_decimal_are_no_conflict(spark):
    fx_session.prepare(spark)
    wh = new_warehouse(spark, "tie")
    ts = datetime(2025, 6, 2, 21, 0, tzinfo=UTC)
    wh.append("stage_quotes", quote(spark, "a", ts, "ligovka.ru", "USDRUB", "1.0000001", "2"))
    wh.append("stage_quotes", quote(spark, "b", ts, "ligovka.ru", "USDRUB", "1.0000002", "2"))
    loads.load(wh, T1, sources(spark).filter("source = 'ligovka.ru'"), only_source="ligovka.ru")
    assert wh.read("vault_rate_values").filter("rate_value = 1").count() == 1


def test_unchanged_rate_later_is_a_new_row(spark):
    wh = loaded_example(spark, "unchanged")
    wh.append("stage_quotes", quote(spark, "again", datetime(2025, 6, 3, 3, 0, tzinfo=UTC),
                                    "ligovka.ru", "USDRUB", "78.50", "79.10"))
    loads.load(wh, T2, sources(spark).filter("source = 'ligovka.ru'"), only_source="ligovka.ru")
    assert wh.read("vault_rate_values").filter("record_source = 'ligovka.ru'").count() == 6


def test_quarantine_of_broken_rows(spark):
    fx_session.prepare(spark)
    wh = new_warehouse(spark, "quarantine")
    ts = datetime(2025, 6, 2, 21, 0, tzinfo=UTC)
    bad = spark.createDataFrame([
        ("n", ts, "ligovka.ru", "USDRUB", None, Decimal("1")),
        ("c", ts, "ligovka.ru", "USDRUB1", Decimal("1"), Decimal("1")),
        ("o", ts, "ligovka.ru", "USDRUB", Decimal("1"), Decimal("100000000000000")),
        ("g", datetime(2025, 6, 2, 22, 0, tzinfo=UTC), "ligovka.ru", "USDRUB", Decimal("1"),
         Decimal("2")),
    ], STAGE_QUOTES)
    wh.append("stage_quotes", bad)
    result = loads.load(wh, T1, sources(spark).filter("source = 'ligovka.ru'"),
                        only_source="ligovka.ru")
    assert result.metrics["stage_quarantine"] == 3
    assert result.rows.count() == 2
    reasons = {r.rid: r.reasons for r in wh.read("stage_quarantine").collect()}
    assert reasons == {"n": ["null_field"], "c": ["long_code"], "o": ["out_of_range"]}


@pytest.mark.parametrize("stop_after", loads.APPEND_STEPS[:-1])
def test_retry_after_interruption_matches_one_load(spark, stop_after):
    fx_session.prepare(spark)
    quotes, fixings = example_stage(spark)
    src = sources(spark)

    def fresh(label):
        wh = new_warehouse(spark, label)
        wh.append("stage_quotes", quotes)
        wh.append("stage_fixings", fixings)
        return wh

    once = fresh("once")
    loads.load(once, T1, src, stop_after=None)
    retried = fresh("retried")
    with pytest.raises(loads.InterruptedLoad):
        loads.load(retried, T1, src, stop_after=stop_after)
    loads.load(retried, T1, src)
    assert snapshot(retried) == snapshot(once)


def test_null_rate_date_sorts_first(spark):
    wh = loaded_example(spark, "null_date")
    sat = wh.read("vault_rate_values")
    odd = sat.limit(1).withColumn("rate_date", F.lit(None).cast("date")).withColumn(
        "exchange_rate_hk", F.lit("x" * 32))
    wh.append("vault_rate_values", odd)
    first = mart_of(wh).first()
    assert first.rate_date is None


def test_orphan_satellite_row_keeps_null_labels(spark):
    wh = loaded_example(spark, "orphan")
    sat = wh.read("vault_rate_values")
    wh.append("vault_rate_values", sat.limit(1).withColumn("link_hk", F.lit("0" * 32)))
    rows = mart_of(wh).filter("currency_pair IS NULL").collect()
    assert len(rows) == 1 and rows[0].rate_type is None
    orphans = C.orphan_keys(wh.read("vault_pairs"), wh.read("vault_rate_types"),
                            wh.read("vault_links"), wh.read("vault_rate_values")).collect()
    assert [(o.relation, o.key_value, o.n_rows) for o in orphans] == [
        ("satellite_link", "0" * 32, 1)]


def test_fixing_date_comes_from_the_stage(spark):
    wh = loaded_example(spark, "fixing_date")
    ref = wh.read("vault_rate_values").filter("record_source = 'cbr.ru'").first()
    assert ref.rate_date == date(2025, 6, 3)
    assert ref.rate_value == Decimal("79.128500")


def test_two_batches_equal_one(spark):
    fx_session.prepare(spark)
    quotes, fixings = example_stage(spark)
    cutoff = datetime(2025, 6, 2, 22, 0, tzinfo=UTC)

    def fresh(label):
        wh = new_warehouse(spark, label)
        wh.append("stage_quotes", quotes)
        wh.append("stage_fixings", fixings)
        return wh

    one = fresh("one_batch")
    loads.load(one, T2)
    two = fresh("two_batches")
    loads.load(two, cutoff, until=cutoff)
    loads.load(two, T2)

    def rows(wh):
        return sorted(tuple(r) for r in wh.read("vault_rate_values").drop("load_date").collect())

    assert rows(one) == rows(two)
    assert two.read("vault_rate_values").filter(F.col("load_date") == F.lit(cutoff)).count() == 3


def test_conflict_writes_nothing_at_all(spark):
    """A batch with a conflict and a broken row leaves the quarantine empty too."""
    fx_session.prepare(spark)
    wh = new_warehouse(spark, "conflict_and_bad")
    ts = datetime(2025, 6, 2, 21, 0, tzinfo=UTC)
    for rid, pair, buy in (("a", "USDRUB", "78.5"), ("b", "USDRUB", "78.6"), ("c", "USDRUB1", "1")):
        wh.append("stage_quotes", quote(spark, rid, ts, "ligovka.ru", pair, buy, "79.1"))
    with pytest.raises(loads.BatchConflictError):
        loads.load(wh, T1, sources(spark).filter("source = 'ligovka.ru'"), only_source="ligovka.ru")
    assert all(wh.read(n).count() == 0 for n in (*loads.APPEND_STEPS, "stage_quarantine"))


def test_second_load_at_the_same_time_returns_no_rows(spark):
    fx_session.prepare(spark)
    wh = new_warehouse(spark, "same_time")
    wh.append("stage_quotes", quote(spark, "a", datetime(2025, 6, 2, 21, 0, tzinfo=UTC), "ligovka.ru",
                                    "USDRUB", "78.5", "79.1"))
    chosen = sources(spark).filter("source = 'ligovka.ru'")
    assert loads.load(wh, T1, chosen, lookback=None, only_source="ligovka.ru").rows.count() == 2
    assert loads.load(wh, T1, chosen, lookback=None, only_source="ligovka.ru").rows.count() == 0
