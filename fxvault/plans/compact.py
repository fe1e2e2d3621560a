"""Merging the many small files that frequent loads leave in a vault."""

from __future__ import annotations

from fxvault.plans.warehouse import VAULT_TABLES, Warehouse


def compact_vault(vault: Warehouse, merged: Warehouse) -> Warehouse:
    """Write every row of ``vault`` to the new warehouse ``merged``, in few files; the old files stay as they are.

    Rows are dealt out by time, so that a file of the satellite spans a short
    one and a load skips most of them. Spark joins what is too small for a file
    of its own (spark.sql.adaptive.advisoryPartitionSizeInBytes). Nothing is
    repaired: repeated rows and dangling references stay.
    """
    for name in VAULT_TABLES:
        time = "rate_timestamp" if name == "vault_rate_values" else "load_date"
        merged.append(name, vault.read(name).repartitionByRange(time))
    return merged.ensure()
