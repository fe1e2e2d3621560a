"""Incremental vault loads.

One generic loader serves quote and bank sources alike: it selects each
source's staged rows after that source's watermark, quarantines rows that break
a column rule, reduces the rest to keyed observations and appends the pair hub,
the rate-type hub, the link and the satellite, in that order.

There is no multi-table transaction, so every append is idempotent: it adds
only keys the table lacks at the moment it runs. A load that stopped partway
is finished by running it again with the same load time, and readers never see
a satellite row whose link is missing. Conflicting rates for one key are found
before anything is written.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxvault.operators import observations as O
from fxvault.operators import vault as V
from fxvault.plans import load_log
from fxvault.plans.warehouse import Warehouse
from fxvault.schemas import SPECS, VAULT_RATE, StageSpec

APPEND_STEPS = ("vault_pairs", "vault_rate_types", "vault_links", "vault_rate_values")


class BatchConflictError(RuntimeError):
    """The batch holds two different rates for one link and satellite key."""


class InterruptedLoad(RuntimeError):
    """Raised on purpose after a chosen append, to rehearse recovery."""


@dataclass
class LoadResult:
    load_ts: datetime
    rows: DataFrame
    metrics: dict[str, int] = field(default_factory=dict)
    work_dir: str = ""
    failed: DataFrame | None = None    # sources left out for conflicting rates


def _held_back(flagged: DataFrame, spec: StageSpec) -> DataFrame:
    return flagged.filter(F.size("reasons") > 0).select(
        F.lit(spec.stage_table).alias("table_name"), "rid", "timestamp", "exchange_name",
        "currency_code", "reasons")


def _quarantine(wh: Warehouse, held_back: DataFrame) -> int:
    """Append rows breaking a column rule, once: a rerun finds them already held back."""
    fresh = held_back.join(wh.read("stage_quarantine").select("table_name", "rid"),
                           ["table_name", "rid"], "left_anti")
    return wh.append("stage_quarantine", fresh, label="quarantine")


def _set_aside(wh: Warehouse, obs: DataFrame, polls: DataFrame, load_ts: datetime) -> int:
    """Append every rate of the conflicting polls to their quarantine, once; a rerun finds them there."""
    if polls.isEmpty():
        return 0
    rates = (V.rounded(obs).join(polls, V.POLL, "left_semi")
             .select(*V.OBSERVED, F.col("rate_value").cast(VAULT_RATE), "rate_date").distinct())
    fresh = rates.join(wh.read("poll_quarantine").drop("load_date"), rates.columns, "left_anti")
    return wh.append("poll_quarantine", fresh.withColumn("load_date", F.lit(load_ts)))


def _materialise(df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate once, then read it back, so later steps share it."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def batch_observations(wh: Warehouse, sources: DataFrame | None,
                       lookback: timedelta | None = timedelta(0),
                       until: datetime | None = None,
                       only_source: str | None = None,
                       stage_frames: dict[str, DataFrame] | None = None
                       ) -> tuple[DataFrame, DataFrame]:
    """Observations of the next load, and the rows it holds back. Writes nothing.

    Rows equal but for ``rid`` are not collapsed here; the key aggregate of
    :func:`fxvault.operators.vault.satellite_candidates` absorbs them.
    ``stage_frames`` replaces the stage tables by given rows (a micro-batch).
    """
    marks = None if lookback is O.ALL_ROWS else load_log.watermarks(wh)
    parts = []
    held_back = []
    for spec in SPECS:
        if stage_frames is not None:
            stage = stage_frames[spec.stage_table]
        else:
            stage = wh.read(spec.stage_table)
        if only_source is not None:
            stage = stage.filter(F.col("exchange_name") == F.lit(only_source))
        if sources is not None:
            chosen = sources.filter(F.col("kind") == spec.kind).select(
                F.col("source").alias("exchange_name"))
            if lookback is not O.ALL_ROWS:
                stage = stage.filter(O.may_be_new(sources.filter(F.col("kind") == spec.kind), marks, lookback))
            stage = stage.join(chosen, "exchange_name", "left_semi")
        new = O.select_new_rows(stage, marks, lookback, until)
        flagged = new.withColumn("reasons", O.rule_breaks(spec))
        held_back.append(_held_back(flagged, spec))
        good = flagged.filter(F.size("reasons") == 0).drop("reasons")
        parts.append(O.to_observations(good, spec))
    return parts[0].unionByName(parts[1]), held_back[0].unionByName(held_back[1])


def load(wh: Warehouse, load_ts: datetime, sources: DataFrame | None = None,
         lookback: timedelta | None = timedelta(0), until: datetime | None = None,
         only_source: str | None = None, stop_after: str | None = None,
         stage_frames: dict[str, DataFrame] | None = None, skip_conflicting: bool = False,
         set_conflicts_aside: bool = False) -> LoadResult:
    """Load the chosen sources' new staged rows into the vault at ``load_ts``.

    ``sources`` holds ``source, kind, rate_types`` rows; None loads every
    exchange_name of the stage with the kind of its table. ``stop_after`` names
    an append step after which the load raises :class:`InterruptedLoad`. The
    result's ``rows`` are the satellite rows that this call added.

    A conflict stops the load. With ``skip_conflicting`` it leaves out its
    source alone. With ``set_conflicts_aside`` it costs only its own poll, which
    goes to the poll quarantine with all its rates; there, two rate dates are a
    conflict too.
    """
    wh.ensure()
    if lookback is not O.ALL_ROWS:
        load_log.start(wh)
    work_dir = os.path.join(wh.root, "_loads", f"{load_ts:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}")
    obs, held_back = batch_observations(wh, sources, lookback, until, only_source,
                                        stage_frames=stage_frames)
    candidates = _materialise(V.satellite_candidates(obs), os.path.join(work_dir, "candidates"))
    failed = None
    if skip_conflicting:
        failed = _materialise(V.conflicting(candidates).groupBy("source").agg(F.count("*").alias("n_conflicts")),
                              os.path.join(work_dir, "failed"))
        candidates = candidates.join(failed, "source", "left_anti")
        held_back = held_back.join(failed.select(F.col("source").alias("exchange_name")), "exchange_name", "left_anti")
        if sources is not None:
            sources = sources.join(failed, "source", "left_anti")
    metrics = {}
    if set_conflicts_aside:
        polls = _materialise(V.conflicting_polls(candidates), os.path.join(work_dir, "conflicting"))
        metrics["poll_quarantine"] = _set_aside(wh, obs, polls, load_ts)
        candidates = candidates.join(polls, V.POLL, "left_anti")
    conflict = V.conflicting(candidates).limit(1).collect()
    if conflict:
        first = conflict[0]
        raise BatchConflictError(
            f"{first.source} {first.pair} {first.rate_type} at {first.rate_timestamp} carries "
            f"different rates, from {first.rate_value} to {first.greatest_rate}; nothing was written")

    if sources is not None:
        declared = V.declared_rate_types(sources)
    else:
        declared = candidates.select("source", "rate_type").distinct()

    metrics["stage_quarantine"] = _quarantine(wh, held_back)
    for step in APPEND_STEPS:
        current = wh.read(step)
        if step == "vault_pairs":
            delta = V.hub_pair_delta(candidates, current, load_ts)
        elif step == "vault_rate_types":
            delta = V.hub_rate_type_delta(declared, current, load_ts)
        elif step == "vault_links":
            delta = V.link_delta(candidates, current, load_ts)
        else:
            # Written apart first: these are the rows of this load, whatever the table has.
            rows = delta = _materialise(V.satellite_delta(candidates, current, load_ts),
                                        os.path.join(work_dir, "rows"))
        metrics[step] = wh.append(step, delta, label=f"load_{step}")
        if stop_after == step:
            raise InterruptedLoad(f"stopped after appending {step}")
    load_log.add_load(wh, load_ts)
    return LoadResult(load_ts=load_ts, rows=rows, metrics=metrics, work_dir=work_dir, failed=failed)


def configured(rate_sources: DataFrame, source: str | None = None) -> DataFrame:
    """Source rows to load: every configured source, or just one."""
    chosen = rate_sources.select("source", "kind", "rate_types")
    if source is not None:
        chosen = chosen.filter(F.col("source") == F.lit(source))
    return chosen
