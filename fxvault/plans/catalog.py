"""Catalog names for a warehouse: stage, vault and mart namespaces over its folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxvault.plans.warehouse import STAGE_TABLES, TABLES, VAULT_TABLES, Warehouse


def _ddl_columns(name: str) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in TABLES[name].fields)


def ensure_tables(spark: SparkSession, wh: Warehouse, prefix: str = "fx") -> dict[str, str]:
    """Create the stage and vault namespaces and their tables, if absent.

    The tables are external Parquet tables over the warehouse folders, so the
    batch jobs, the streams and SQL users all see the same files.
    """
    wh.ensure()
    names = {}
    for namespace, tables in ((f"{prefix}_stage", STAGE_TABLES), (f"{prefix}_vault", VAULT_TABLES)):
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
        for table in tables:
            full = f"`{namespace}`.`{table}`"
            spark.sql(f"CREATE TABLE IF NOT EXISTS {full} ({_ddl_columns(table)}) "
                      f"USING parquet LOCATION '{wh.path(table)}'")
            names[table] = full
    return names


def scan_table(spark: SparkSession, name: str, columns: list[str]) -> DataFrame:
    """Chosen columns of a catalog table; only those columns are read."""
    spark.catalog.refreshTable(name.replace("`", ""))
    return spark.table(name).select(*columns)
