"""Named jobs over a dataset folder.

Every job takes the Spark session and the folder holding the input tables
(``<name>.parquet``), and returns a DataFrame. Jobs that write do so into a new
warehouse under the session's checkpoint folder, seeded from the input tables,
and return what they wrote, read back.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxvault import session
from fxvault.operators import checks as C
from fxvault.operators import extract as X
from fxvault.operators import mart as M
from fxvault.operators import observations as O
from fxvault.operators import status as S
from fxvault.operators import vault as V
from fxvault.operators.compare_rates import cash_vs_reference as compare_cash_rates
from fxvault.operators.reconcile import stage_against_vault
from fxvault.plans import load_log as LL
from fxvault.plans import loads as L
from fxvault.plans import staging as ST
from fxvault.plans.repair import repair_vault as write_sound_vault
from fxvault.plans.warehouse import STAGE_TABLES, VAULT_TABLES, Warehouse
from fxvault.schemas import FIXINGS, QUOTES, SPECS
from fxvault.sources.requests import rate_request_urls as build_request_urls
from fxvault.sources.requests import scheduled_requests as build_scheduled_requests
from fxvault.sources.tables import Tables, table_path

UTC = timezone.utc
# Load time used when a job is not given one: after every staged row of the data set.
DEFAULT_LOAD_TS = datetime(2026, 1, 1, tzinfo=UTC)
# Cut-off between the two batches of a two-batch load.
DEFAULT_CUTOFF = datetime(2025, 7, 1, tzinfo=UTC)
# Poll dates of the request-URL job.
DEFAULT_FIRST_POLL = date(2025, 1, 1)
DEFAULT_LAST_POLL = date(2025, 12, 31)
# Days of the request schedule.
DEFAULT_FIRST_REQUEST = date(2025, 6, 1)
DEFAULT_LAST_REQUEST = date(2025, 6, 30)
MART_NAMESPACE = "fx_mart"
MART_VIEW = "vw_exchange_rate_value"
MART_TABLES = ("vault_rate_values", "vault_links", "vault_pairs", "vault_rate_types")


def _tables(spark: SparkSession, folder: str) -> Tables:
    session.prepare(spark)
    return Tables(spark, folder)


def _warehouse(spark: SparkSession, folder: str, label: str,
               given: tuple[str, ...] = (*STAGE_TABLES, *VAULT_TABLES)) -> Warehouse:
    """A warehouse over the given tables of a folder; what a run appends goes to a folder of its own."""
    external = {name: table_path(folder, name) for name in given}
    return Warehouse(spark, session.new_run_dir(spark, label), external=external).ensure()


def _least_source(rate_sources: DataFrame, kind: str) -> str:
    row = rate_sources.filter(F.col("kind") == kind).agg(F.min("source").alias("s")).first()
    if row is None or row.s is None:
        raise ValueError(f"no source of kind {kind}")
    return row.s


def _readings(t: Tables, kind: str | None = None) -> DataFrame:
    sources = t.rate_sources if kind is None else t.rate_sources.filter(F.col("kind") == kind)
    return X.payload_readings(t.payloads, sources, t.currency_refs)


# ---- responses and extraction -------------------------------------------------------------

def ok_responses(spark: SparkSession, folder: str) -> DataFrame:
    return X.ok_responses(_tables(spark, folder).payloads)


def html_quote_extract(spark: SparkSession, folder: str) -> DataFrame:
    return X.html_quote_extract(_readings(_tables(spark, folder)))


def xml_fixing_extract(spark: SparkSession, folder: str) -> DataFrame:
    return X.xml_fixing_extract(_readings(_tables(spark, folder)))


def payload_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return X.payload_rejects(_readings(_tables(spark, folder)))


def payload_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    return X.payload_reject_summary(_readings(_tables(spark, folder)))


def anchor_texts(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return X.anchor_texts(t.payloads, t.rate_sources, t.currency_refs)


def comma_decimal_parse(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return X.comma_decimal_parse(X.anchor_texts(t.payloads, t.rate_sources, t.currency_refs))


def href_match(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return X.href_match(t.payloads, t.rate_sources, t.currency_refs)


def fixing_effective_date(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return X.fixing_effective_date(t.payloads, t.rate_sources)


def rate_request_urls(spark: SparkSession, folder: str, first_poll: date = DEFAULT_FIRST_POLL,
                      last_poll: date = DEFAULT_LAST_POLL) -> DataFrame:
    t = _tables(spark, folder)
    return build_request_urls(t.rate_sources, t.currency_refs, first_poll, last_poll)


def scheduled_requests(spark: SparkSession, folder: str, first: date = DEFAULT_FIRST_REQUEST,
                       last: date = DEFAULT_LAST_REQUEST) -> DataFrame:
    """Every request that the poll schedules call for, exchange pages and bank services alike."""
    t = _tables(spark, folder)
    return build_scheduled_requests(t.rate_sources, t.currency_refs, first, last)


# ---- staging --------------------------------------------------------------------------------

def _stage_run(spark: SparkSession, folder: str, label: str, kind: str, strict: bool = False):
    """Stage the payloads of one kind of source; the others are neither read nor judged."""
    t = _tables(spark, folder)
    wh = _warehouse(spark, folder, label)
    result = ST.stage_payloads(wh, _readings(t, kind), ST.new_work_dir(wh, label), strict=strict)
    return wh, result


def stage_html_quotes(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    _, result = _stage_run(spark, folder, "stage_html_quotes", QUOTES.kind, strict)
    return result.quotes.select("payload_id", "rid", "timestamp", "exchange_name",
                                "currency_code", "purchase_rate", "sale_rate")


def stage_xml_fixings(spark: SparkSession, folder: str) -> DataFrame:
    _, result = _stage_run(spark, folder, "stage_xml_fixings", FIXINGS.kind)
    return result.fixings.select("payload_id", "rid", "timestamp", "exchange_name",
                                 "currency_code", "rate_date", "rate")


def stage_quotes_append(spark: SparkSession, folder: str) -> DataFrame:
    wh, _ = _stage_run(spark, folder, "stage_quotes_append", QUOTES.kind)
    return wh.read("stage_quotes")


def stage_fixings_append(spark: SparkSession, folder: str) -> DataFrame:
    wh, _ = _stage_run(spark, folder, "stage_fixings_append", FIXINGS.kind)
    return wh.read("stage_fixings")


def stage_row_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Append stage rows that arrive without id or time; both are stamped on the way in."""
    t = _tables(spark, folder)
    wh = _warehouse(spark, folder, "stage_row_defaults")
    started = datetime.now(UTC)
    incoming = t.stage_quotes.drop("rid", "timestamp")
    stamped = incoming.select(ST.random_rid().alias("rid"),
                              F.lit(started).cast("timestamp").alias("timestamp"), "*")
    landing = ST.new_work_dir(wh, "defaults")
    stamped.write.mode("overwrite").parquet(landing)
    stamped = spark.read.schema(stamped.schema).parquet(landing)
    wh.append("stage_quotes", stamped)
    return stamped.select("rid", "timestamp", "exchange_name", "currency_code",
                          "purchase_rate", "sale_rate")


def payload_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """The payload behind every stage row that staging all payloads appends."""
    t = _tables(spark, folder)
    wh = _warehouse(spark, folder, "payload_lineage")
    ST.stage_payloads(wh, _readings(t), ST.new_work_dir(wh, "payload_lineage"))
    return ST.payload_lineage(wh.read("payload_log"), t.payloads)


# ---- observations and keys ------------------------------------------------------------------

def stage_observations(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return O.stage_observations(t.stage_quotes, t.stage_fixings, (QUOTES, FIXINGS))


def key_vectors(spark: SparkSession, folder: str) -> DataFrame:
    obs = stage_observations(spark, folder).select(
        "source", "pair", "rate_type", "rate_timestamp").distinct()
    return O.with_keys(obs).select("source", "pair", "rate_type", "rate_timestamp", "ts_text",
                                   "currency_pair_hk", "rate_type_hk", "link_hk",
                                   "exchange_rate_hk")


# ---- watermarks and status ------------------------------------------------------------------

def source_watermark(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return S.source_watermark(t.rate_sources, t.vault_rate_values)


def pending_stage_rows(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return S.pending_stage_rows(t.rate_sources, t.stage_quotes, t.stage_fixings,
                                t.vault_rate_values)


def late_stage_rows(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return S.late_stage_rows(t.stage_quotes, t.stage_fixings, t.vault_rate_values)


def source_load_status(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return S.source_load_status(t.rate_sources, t.stage_quotes, t.stage_fixings,
                                t.vault_rate_values)


def stage_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return S.stage_integrity_report(t.stage_quotes, t.stage_fixings, t.vault_rate_values)


def repeated_fixing_dates(spark: SparkSession, folder: str) -> DataFrame:
    return C.repeated_fixing_dates(_tables(spark, folder).stage_fixings)


# ---- deltas of the next load ----------------------------------------------------------------

def _next_batch(t: Tables) -> DataFrame:
    """Keyed observations of the next load of every configured source."""
    wh = Warehouse(t.spark, "", external={
        n: table_path(t.folder, n) for n in (*STAGE_TABLES, *VAULT_TABLES)})
    obs, _ = L.batch_observations(wh, L.configured(t.rate_sources))
    return O.with_keys(obs)


def hub_pair_delta(spark: SparkSession, folder: str,
                   load_ts: datetime = DEFAULT_LOAD_TS) -> DataFrame:
    t = _tables(spark, folder)
    return V.hub_pair_delta(_next_batch(t), t.vault_pairs, load_ts)


def hub_rate_type_delta(spark: SparkSession, folder: str,
                        load_ts: datetime = DEFAULT_LOAD_TS) -> DataFrame:
    t = _tables(spark, folder)
    return V.hub_rate_type_delta(V.declared_rate_types(t.rate_sources), t.vault_rate_types,
                                 load_ts)


def link_delta(spark: SparkSession, folder: str,
               load_ts: datetime = DEFAULT_LOAD_TS) -> DataFrame:
    t = _tables(spark, folder)
    return V.link_delta(_next_batch(t), t.vault_links, load_ts)


def batch_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return V.key_conflicts(_next_batch(t))


# ---- loads ----------------------------------------------------------------------------------

def load_quote_source(spark: SparkSession, folder: str, source: str | None = None,
                      load_ts: datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Load one quote source (by default the first by name) into the vault."""
    t = _tables(spark, folder)
    source = source or _least_source(t.rate_sources, QUOTES.kind)
    wh = _warehouse(spark, folder, "load_quote_source")
    return L.load(wh, load_ts, L.configured(t.rate_sources, source), only_source=source).rows


def load_fixing_source(spark: SparkSession, folder: str, source: str | None = None,
                       load_ts: datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Load one bank source (by default the first by name) into the vault."""
    t = _tables(spark, folder)
    source = source or _least_source(t.rate_sources, FIXINGS.kind)
    wh = _warehouse(spark, folder, "load_fixing_source")
    return L.load(wh, load_ts, L.configured(t.rate_sources, source), only_source=source).rows


def _load_all(spark: SparkSession, folder: str, label: str,
              load_ts: datetime) -> tuple[Warehouse, L.LoadResult]:
    t = _tables(spark, folder)
    wh = _warehouse(spark, folder, label)
    return wh, L.load(wh, load_ts, L.configured(t.rate_sources))


def load_all_sources(spark: SparkSession, folder: str,
                     load_ts: datetime = DEFAULT_LOAD_TS) -> DataFrame:
    return _load_all(spark, folder, "load_all_sources", load_ts)[1].rows


def load_log(spark: SparkSession, folder: str, load_ts: datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Load all sources by the watermarks of the load log, and give the log as that load left it."""
    wh, _ = _load_all(spark, folder, "load_log", load_ts)
    return LL.read(wh)


def load_past_conflicts(spark: SparkSession, folder: str, load_ts: datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Load all sources, and set aside only the polls that were staged with different rates."""
    t = _tables(spark, folder)
    wh = _warehouse(spark, folder, "load_past_conflicts")
    return L.load(wh, load_ts, L.configured(t.rate_sources), set_conflicts_aside=True).rows


def load_metrics(spark: SparkSession, folder: str,
                 load_ts: datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """What one all-sources load stored, per source, pair and rate type.

    Append counts per vault table are observed during the writes and attached
    to the result as ``metrics``.
    """
    wh, result = _load_all(spark, folder, "load_metrics", load_ts)
    labelled = M.resolve_labels(result.rows, wh.read("vault_links"), wh.read("vault_pairs"),
                                wh.read("vault_rate_types"))
    newest = F.max(F.struct("rate_timestamp", "rate", "rate_date"))
    metrics = labelled.groupBy(F.col("source"), F.col("currency_pair").alias("pair"),
                               "rate_type").agg(F.count(F.lit(1)).alias("n_rows"),
                                                newest.alias("newest"))
    out = metrics.select("source", "pair", "rate_type", F.col("n_rows").cast("bigint"),
                         F.col("newest.rate_timestamp").alias("last_rate_timestamp"),
                         F.col("newest.rate").alias("last_rate"),
                         F.col("newest.rate_date").alias("last_rate_date"))
    out.metrics = result.metrics
    return out


def reload_with_lookback(spark: SparkSession, folder: str, source: str | None = None,
                         load_ts: datetime = DEFAULT_LOAD_TS,
                         lookback: timedelta | None = O.ALL_ROWS) -> DataFrame:
    """Load one source with the watermark widened by ``lookback`` (None: every staged row)."""
    t = _tables(spark, folder)
    source = source or _least_source(t.rate_sources, QUOTES.kind)
    wh = _warehouse(spark, folder, "reload_with_lookback")
    return L.load(wh, load_ts, L.configured(t.rate_sources, source), lookback=lookback,
                  only_source=source).rows


def retry_interrupted_load(spark: SparkSession, folder: str, source: str | None = None,
                           load_ts: datetime = DEFAULT_LOAD_TS,
                           stop_after: str = "vault_links") -> DataFrame:
    """Stop a load after one of its appends, run it again, and return the source's new rows."""
    t = _tables(spark, folder)
    source = source or _least_source(t.rate_sources, QUOTES.kind)
    wh = _warehouse(spark, folder, "retry_interrupted_load")
    chosen = L.configured(t.rate_sources, source)
    try:
        L.load(wh, load_ts, chosen, only_source=source, stop_after=stop_after)
    except L.InterruptedLoad:
        pass
    L.load(wh, load_ts, chosen, only_source=source)
    return wh.read("vault_rate_values").filter(
        (F.col("record_source") == source) & (F.col("load_date") == F.lit(load_ts).cast("timestamp")))


def vault_full_rebuild(spark: SparkSession, folder: str,
                       load_ts: datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Build the whole vault from the complete stage into empty tables."""
    _tables(spark, folder)
    wh = _warehouse(spark, folder, "vault_full_rebuild", STAGE_TABLES)
    return L.load(wh, load_ts, sources=None).rows


def stage_quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stage rows that a full rebuild holds back from the vault, counted by table and reason."""
    t = _tables(spark, folder)
    wh = _warehouse(spark, folder, "stage_quarantine_report", STAGE_TABLES)
    L.load(wh, DEFAULT_LOAD_TS, sources=None)
    return S.stage_quarantine_report(wh.read("stage_quarantine"), t.stage_quotes, t.stage_fixings)


def refresh_warehouse(spark: SparkSession, folder: str, load_ts: datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """One collection cycle: stage the payloads, load every source, publish the mart and return it.

    A source with conflicting rates loads nothing; the result names such
    sources in its attribute ``failed``.
    """
    t = _tables(spark, folder)
    wh = _warehouse(spark, folder, "refresh_warehouse")
    ST.stage_payloads(wh, _readings(t), ST.new_work_dir(wh, "refresh_warehouse"))
    result = L.load(wh, load_ts, L.configured(t.rate_sources), skip_conflicting=True)
    mart = spark.table(M.publish_view(spark, MART_NAMESPACE, MART_VIEW, M.mart_view_sql(*(
        wh.paths(n) for n in MART_TABLES))))
    mart.failed = result.failed
    return mart


def two_batch_load(spark: SparkSession, folder: str, cutoff: datetime = DEFAULT_CUTOFF,
                   load_ts: datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Load rows up to a cut-off at the cut-off, then the whole stage later, into one vault."""
    _tables(spark, folder)
    wh = _warehouse(spark, folder, "two_batch_load", STAGE_TABLES)
    L.load(wh, cutoff, sources=None, until=cutoff)
    L.load(wh, load_ts, sources=None)
    return wh.read("vault_rate_values")


# ---- mart -----------------------------------------------------------------------------------

def rate_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The flat rate history of the vault, also published as a catalog view."""
    publish_mart_view(spark, folder)
    t = _tables(spark, folder)
    return M.rate_mart(t.vault_rate_values, t.vault_links, t.vault_pairs, t.vault_rate_types)


def latest_rates(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return M.latest_rates(M.resolve_labels(t.vault_rate_values, t.vault_links, t.vault_pairs,
                                           t.vault_rate_types))


def stage_to_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The full rate history straight from the stage; the vault is built but never written."""
    t = _tables(spark, folder)
    parts = []
    for spec, stage in zip(SPECS, (t.stage_quotes, t.stage_fixings)):
        good = stage.filter(F.size(O.rule_breaks(spec)) == 0)
        parts.append(O.to_observations(good, spec))
    candidates = V.satellite_candidates(parts[0].unionByName(parts[1]))
    checked = candidates.withColumn("rate_value", F.when(
        F.col("rate_value") < F.col("greatest_rate"),
        F.raise_error(F.concat(F.lit("two rates for one key: "), F.col("exchange_rate_hk")))
    ).otherwise(F.col("rate_value")))
    return M.newest_first(checked.select(
        "source", F.col("pair").alias("currency_pair"), "rate_type",
        F.col("rate_value").cast("decimal(20,6)").alias("rate"), "rate_date", "rate_timestamp"))


def publish_mart_view(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the mart as a catalog view over the vault's own files and read it back through the view."""
    _tables(spark, folder)
    name = M.publish_view(spark, MART_NAMESPACE, MART_VIEW, M.mart_view_sql(*(
        [table_path(folder, n)] for n in MART_TABLES)))
    return spark.table(name)


def cash_vs_reference(spark: SparkSession, folder: str) -> DataFrame:
    """Daily cash rates of each exchange beside the bank reference rates in force."""
    t = _tables(spark, folder)
    return compare_cash_rates(M.resolve_labels(t.vault_rate_values, t.vault_links, t.vault_pairs, t.vault_rate_types))


# ---- integrity ------------------------------------------------------------------------------

def _vault_inputs(t: Tables):
    return (t.stage_quotes, t.stage_fixings, t.vault_pairs, t.vault_rate_types, t.vault_links,
            t.vault_rate_values)


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return C.duplicate_keys(*_vault_inputs(_tables(spark, folder)))


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return C.orphan_keys(t.vault_pairs, t.vault_rate_types, t.vault_links, t.vault_rate_values)


def column_violations(spark: SparkSession, folder: str) -> DataFrame:
    return C.column_violations(*_vault_inputs(_tables(spark, folder)))


def vault_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    inputs = _vault_inputs(t)
    return C.vault_integrity_report(
        t.vault_pairs, t.vault_rate_types, t.vault_links, t.vault_rate_values,
        C.duplicate_keys(*inputs),
        C.orphan_keys(t.vault_pairs, t.vault_rate_types, t.vault_links, t.vault_rate_values),
        C.column_violations(*inputs))


def satellite_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return C.satellite_key_collisions(_tables(spark, folder).vault_rate_values)


def reconcile_stage_vault(spark: SparkSession, folder: str) -> DataFrame:
    """Per source, whether the vault holds what was staged."""
    t = _tables(spark, folder)
    observations = O.to_observations(t.stage_quotes, QUOTES).unionByName(O.to_observations(t.stage_fixings, FIXINGS))
    return stage_against_vault(observations, t.vault_rate_values)


def repair_vault(spark: SparkSession, folder: str) -> DataFrame:
    """Write a sound copy of the vault; returns its satellite."""
    _tables(spark, folder)
    damaged = _warehouse(spark, folder, "damaged_vault", VAULT_TABLES)
    return write_sound_vault(damaged, Warehouse(spark, session.new_run_dir(spark, "repaired_vault")))


# ---- streams --------------------------------------------------------------------------------

def _run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_stage_payloads(spark: SparkSession, folder: str, payload_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Stage the payload files landing in ``payload_dir`` as a stream, then list what was staged.

    ``folder`` supplies the source configuration (rate_sources, currency_refs),
    and the payload table if no folder is given.
    """
    from fxvault.streaming.stage_stream import stage_stream

    t = _tables(spark, folder)
    root = session.new_run_dir(spark, "stream_stage_payloads")
    wh = Warehouse(spark, root + "/warehouse")
    _run_to_end(stage_stream(spark, payload_dir or table_path(folder, "payloads"), t.rate_sources, t.currency_refs, wh,
                             root + "/checkpoints/stage",
                             max_files_per_trigger=max_files_per_trigger))
    return ST.staged_payloads(wh)


def stream_vault_load(spark: SparkSession, folder: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Load the stage into the vault as a stream; return the rows it added.

    The mart view over that vault is published first; it reads the vault's
    files, so it shows each finished micro-batch.
    """
    from fxvault.streaming.vault_stream import vault_stream

    _tables(spark, folder)
    wh = _warehouse(spark, folder, "stream_vault_load")
    M.publish_view(spark, MART_NAMESPACE, "vw_loaded_exchange_rate_value",
                   M.mart_view_sql(*(wh.paths(n) for n in MART_TABLES)))
    _run_to_end(vault_stream(spark, wh, wh.root + "/_checkpoints/vault",
                             max_files_per_trigger=max_files_per_trigger))
    return wh.appended("vault_rate_values")


def stream_end_to_end(spark: SparkSession, folder: str, payload_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Payload files stream into the stage, the stage streams into the vault, the mart follows."""
    from fxvault.streaming.stage_stream import stage_stream
    from fxvault.streaming.vault_stream import vault_stream

    t = _tables(spark, folder)
    root = session.new_run_dir(spark, "stream_end_to_end")
    wh = Warehouse(spark, root + "/warehouse").ensure()
    name = M.publish_view(spark, MART_NAMESPACE, "vw_stream_exchange_rate_value",
                          M.mart_view_sql(*(wh.paths(n) for n in MART_TABLES)))
    _run_to_end(stage_stream(spark, payload_dir or table_path(folder, "payloads"), t.rate_sources, t.currency_refs, wh,
                             root + "/checkpoints/stage",
                             max_files_per_trigger=max_files_per_trigger))
    _run_to_end(vault_stream(spark, wh, root + "/checkpoints/vault",
                             max_files_per_trigger=max_files_per_trigger))
    return spark.table(name)
