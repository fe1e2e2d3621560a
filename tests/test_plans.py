"""Physical plans: broadcast joins in the mart, pushed filters, no Python outside parsing."""

from datetime import datetime, timezone

from compare import data_dir
from fxvault import session as fx_session
from fxvault.plans import jobs, loads
from fxvault.plans.warehouse import STAGE_TABLES, VAULT_TABLES, Warehouse
from fxvault.sources.tables import Tables, table_path


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_broadcasts_hubs_and_link(spark):
    plan = plan_of(jobs.rate_mart(spark, data_dir("sf0.001")))
    assert plan.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in plan


def test_single_source_batch_pushes_source_filter(spark):
    fx_session.prepare(spark)
    folder = data_dir("sf0.001")
    t = Tables(spark, folder)
    wh = Warehouse(spark, "", external={n: table_path(folder, n) for n in (*STAGE_TABLES, *VAULT_TABLES)})
    obs, _ = loads.batch_observations(wh, loads.configured(t.rate_sources, "kassa-001.example"),
                                      only_source="kassa-001.example")
    plan = plan_of(obs)
    assert "EqualTo(exchange_name,kassa-001.example)" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_loads_and_checks_run_no_python(spark):
    folder = data_dir("sf0.001")
    for df in (jobs.stage_to_mart(spark, folder), jobs.late_stage_rows(spark, folder),
               jobs.vault_integrity_report(spark, folder), jobs.latest_rates(spark, folder)):
        plan = plan_of(df)
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_a_batch_reads_new_rows_and_shuffles_once(spark, capsys):
    """The scan gets a lower time bound; the key aggregate hashes, and no join deals rows by source."""
    from fxvault.operators import vault as V

    fx_session.prepare(spark)
    folder = data_dir("sf0.001")
    wh = Warehouse(spark, "", external={n: table_path(folder, n) for n in (*STAGE_TABLES, *VAULT_TABLES)})
    obs, _ = loads.batch_observations(wh, loads.configured(Tables(spark, folder).rate_sources))
    candidates = V.satellite_candidates(obs)
    candidates.explain("formatted")
    pushed = [line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line]
    assert sum("GreaterThan(timestamp," in line for line in pushed) == 2
    plan = plan_of(candidates)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "SortAggregate" not in plan and "SortMergeJoin" not in plan


def test_default_load_time_is_after_the_data():
    assert jobs.DEFAULT_LOAD_TS > datetime(2025, 12, 31, 23, 59, tzinfo=timezone.utc)


def test_satellite_scan_is_limited_to_the_batch_times(spark):
    """The filter is two literals, however many links the batch has."""
    from fxvault.operators import vault as V

    fx_session.prepare(spark)
    sat = Tables(spark, data_dir("sf0.001")).vault_rate_values
    for batch in (sat.limit(10), sat):
        candidates = batch.select("link_hk", "exchange_rate_hk", "rate_value", "rate_date", "rate_timestamp",
                                  sat.record_source.alias("source"))
        delta = V.satellite_delta(candidates, sat, datetime(2026, 1, 1, tzinfo=timezone.utc))
        assert "GreaterThanOrEqual(rate_timestamp" in plan_of(delta)
        assert delta.count() == 0
