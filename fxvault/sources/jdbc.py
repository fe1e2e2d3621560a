"""Relational databases over JDBC: exporting the mart and reading remote relations.

Connection settings are named and read from the environment, never written in
code or output: ``<PREFIX>_URL``, ``<PREFIX>_USER``, ``<PREFIX>_PASSWORD`` and
optionally ``<PREFIX>_DRIVER``, for example ``FXVAULT_DB_URL``.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Connection:
    url: str
    user: str | None
    password: str | None
    driver: str | None = None

    def options(self) -> dict[str, str]:
        opts = {"url": self.url}
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        if self.driver:
            opts["driver"] = self.driver
        return opts

    def __repr__(self) -> str:
        return f"Connection(url={self.url!r}, user={self.user!r}, password=***)"


def connection_from_env(prefix: str = "FXVAULT_DB", environ=None) -> Connection:
    env = os.environ if environ is None else environ
    url = env.get(f"{prefix}_URL")
    if not url:
        raise KeyError(f"{prefix}_URL is not set")
    return Connection(url=url, user=env.get(f"{prefix}_USER"),
                      password=env.get(f"{prefix}_PASSWORD"), driver=env.get(f"{prefix}_DRIVER"))


def export_table(df: DataFrame, table: str, conn: Connection, batch_size: int = 10_000,
                 isolation: str = "READ_COMMITTED") -> None:
    """Append rows to a remote table.

    Each task inserts its partition in one transaction, so a failed task adds
    nothing and its retry adds its rows once.
    """
    (df.write.format("jdbc").options(**conn.options())
     .option("dbtable", table).option("batchsize", batch_size)
     .option("isolationLevel", isolation)
     .mode("append").save())


def read_relation(spark: SparkSession, relation: str, conn: Connection,
                  view: str | None = None) -> DataFrame:
    """Expose a remote table or view; filters and column choices are pushed to the database."""
    df = spark.read.format("jdbc").options(**conn.options()).option("dbtable", relation).load()
    if view:
        df.createOrReplaceTempView(view)
    return df
