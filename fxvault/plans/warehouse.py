"""Where stage, vault and quarantine tables live, and how they are read and appended.

Each table is a folder of Parquet files with a declared schema. Appends only
add files; nothing is rewritten. A warehouse may also point a table at an
existing read-only folder (for example a stage kept elsewhere).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fxvault import schemas
from fxvault.sources.tables import Tables

TABLES: dict[str, StructType] = {
    "stage_quotes": schemas.STAGE_QUOTES,
    "stage_fixings": schemas.STAGE_FIXINGS,
    "vault_pairs": schemas.HUB_PAIRS,
    "vault_rate_types": schemas.HUB_RATE_TYPES,
    "vault_links": schemas.LINKS,
    "vault_rate_values": schemas.SATELLITE,
    "stage_quarantine": schemas.STAGE_QUARANTINE,
    "poll_quarantine": schemas.POLL_QUARANTINE,
    "payload_quarantine": schemas.PAYLOAD_QUARANTINE,
    "payload_log": schemas.PAYLOAD_LOG,
    "vault_links_quarantine": schemas.LINKS,
    "vault_rate_values_quarantine": schemas.SATELLITE,
}
# Made from the satellite when it is first needed, so it isn't among the tables that start empty.
LOAD_LOG = "load_log"
STAGE_TABLES = ("stage_quotes", "stage_fixings")
VAULT_TABLES = ("vault_pairs", "vault_rate_types", "vault_links", "vault_rate_values")

# Sort keys of appended files, so that Parquet's statistics can skip data. Loads look for satellite rows by time.
_APPEND_ORDER = {
    "vault_rate_values": ["rate_timestamp", "link_hk"],
    "stage_quotes": ["exchange_name", "timestamp"],
    "stage_fixings": ["exchange_name", "timestamp"],
}


def schema_of(name: str) -> StructType:
    return schemas.LOAD_LOG if name == LOAD_LOG else TABLES[name]


class Warehouse:
    """The stage, vault and quarantine tables under one root folder.

    Tables in ``external`` exist already at the given paths. They are read in
    place and never written; appended rows go to the root folder, and reads
    return both.
    """

    def __init__(self, spark: SparkSession, root: str,
                 external: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.external = dict(external or {})

    def path(self, name: str) -> str:
        """Folder of the rows that were appended here."""
        return os.path.join(self.root, name)

    def paths(self, name: str) -> list[str]:
        """Every folder or file that holds rows of a table."""
        given = [self.external[name]] if name in self.external else []
        return given + ([self.path(name)] if not given or self.root and self.exists(name) else [])

    def ensure(self, names=None) -> "Warehouse":
        """Create the tables that do not exist yet, empty, with their schemas."""
        for name in names or TABLES:
            if self.exists(name):
                continue
            empty = self.spark.createDataFrame([], TABLES[name])
            empty.write.mode("append").parquet(self.path(name))
        return self

    def exists(self, name: str) -> bool:
        """Whether the table has a folder here."""
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hadoop_path)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(schema_of(name)).parquet(*self.paths(name))

    def appended(self, name: str) -> DataFrame:
        """The rows appended here, without those of a given table."""
        return self.spark.read.schema(schema_of(name)).parquet(self.path(name))

    def append(self, name: str, df: DataFrame, label: str | None = None) -> int:
        """Append rows in the table's column order; returns the count observed while writing."""
        out = df.select([F.col(f.name).cast(f.dataType) for f in schema_of(name).fields])
        order = _APPEND_ORDER.get(name)
        if order:
            out = out.sortWithinPartitions(*order)
        observation = Observation(label or f"append_{name}")
        out.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(
            self.path(name))
        return int(observation.get.get("rows", 0))

    def seed(self, tables: Tables, names) -> "Warehouse":
        """Copy existing tables (for example a vault as earlier loads left it) in, once."""
        for name in names:
            self.append(name, tables[name], label=f"seed_{name}")
        return self.ensure()
