"""Writing a sound copy of a damaged vault."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxvault.plans.warehouse import Warehouse

KEYS = {
    "vault_pairs": ["currency_pair_hk"],
    "vault_rate_types": ["rate_type_hk"],
    "vault_links": ["link_hk"],
    "vault_rate_values": ["link_hk", "exchange_rate_hk"],
}
# Of several rows with one key, the least by these columns stays; other columns settle what ties are left.
PREFERENCE = ["load_date", "rate_value", "rate_date", "rate_timestamp", "record_source"]


def first_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One whole row per key, nulls last; a plain aggregate, so copies of one key are reduced where they are read."""
    order = [c for c in PREFERENCE if c in rows.columns]
    order += [c for c in rows.columns if c not in order + keys]
    ranked = F.struct(*(column for c in order for column in (F.isnull(c).alias(f"no_{c}"), F.col(c))))
    return rows.groupBy(*keys).agg(F.min(ranked).alias("kept")).select(
        *(c if c in keys else F.col(f"kept.{c}").alias(c) for c in rows.columns))


def repair_vault(damaged: Warehouse, sound: Warehouse) -> DataFrame:
    """Write the rows of ``damaged`` that have unique keys and whole references to the new vault ``sound``.

    Links without a pair or rate type, and satellite rows without a kept link,
    go to the quarantine tables of ``sound``. Returns its satellite.
    """
    def split(name: str, parents: dict[str, str]) -> None:
        rows = first_per_key(damaged.read(name), KEYS[name])
        sound.append(name, reduce(
            lambda kept, ref: kept.join(sound.read(ref[1]).select(ref[0]), ref[0], "left_semi"), parents.items(), rows))
        if parents:
            # Both tables name the link first: a satellite row goes with its link.
            links = sound.read("vault_links").select("link_hk")
            sound.append(f"{name}_quarantine", damaged.read(name).join(links, "link_hk", "left_anti"))

    sound.ensure()
    split("vault_pairs", {})
    split("vault_rate_types", {})
    split("vault_links", {"currency_pair_hk": "vault_pairs", "rate_type_hk": "vault_rate_types"})
    split("vault_rate_values", {"link_hk": "vault_links"})
    return sound.read("vault_rate_values")
