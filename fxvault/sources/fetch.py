"""Fetching requests into response rows on the executors.

The transport is injected: a function from a request to ``(status, body)``.
Production code passes an HTTP client; tests pass a lookup, so nothing here
needs a network. Requests are spread over ``partitions`` tasks. The responses
are written once and read back, so using them again sends nothing. Only a task
that Spark has to repeat sends its requests again. ``fetch_unanswered`` also
finishes a run that broke off.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from typing import Any

import pandas as pd
import pyarrow as pa
from pyarrow import fs, parquet
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxvault.schemas import RESPONSES

# Executors get this module's code with each task, so they need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes a named tuple with the columns of the request table.
Transport = Callable[[Any], tuple[int, str | None]]


def http_transport(timeout: float = 30.0) -> Transport:
    """A transport over the standard library's HTTP client; bodies decoded as the server says."""

    def fetch(request) -> tuple[int, str | None]:
        import urllib.error
        import urllib.request

        try:
            with urllib.request.urlopen(request.url, timeout=timeout) as response:
                charset = response.headers.get_content_charset() or "utf-8"
                return response.status, response.read().decode(charset, errors="replace")
        except urllib.error.HTTPError as err:
            body = err.read().decode("utf-8", errors="replace") if err.fp else None
            return err.code, body

    return fetch


def _sent(batch: pd.DataFrame, transport: Transport) -> pd.DataFrame:
    """The response row of every request in a batch."""
    rows = []
    for request in batch.itertuples(index=False):
        try:
            status, body = transport(request)
            answer = (True, int(status), body, None)
        except Exception as failure:  # One dead host must not cost the other requests.
            answer = (False, None, None, f"{type(failure).__name__}: {failure}")
        rows.append((request.payload_id, request.source, request.pair, request.url,
                     datetime.now(timezone.utc), *answer))
    found = pd.DataFrame(rows, columns=RESPONSES.names, dtype=object)
    found["fetched_at"] = pd.to_datetime(found["fetched_at"], utc=True)
    return found.astype({"payload_id": "Int64", "answered": "bool", "status": "Int32"})


def _spread(requests: DataFrame, partitions: int) -> DataFrame:
    return requests.withColumn("payload_id", F.col("payload_id").cast("bigint")).repartition(partitions)


def fetch_payloads(requests: DataFrame, transport: Transport, partitions: int, path: str) -> DataFrame:
    """One response row per request row (``payload_id, source, pair, url``), written to the new folder ``path``.

    A request whose host gives no answer has ``answered`` false, null status and
    body, and the failure in ``error``. Further columns of ``requests`` reach
    the transport only.
    """

    def fetch_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _sent(batch, transport)

    _spread(requests, partitions).mapInPandas(fetch_batches, RESPONSES).write.parquet(path)
    return requests.sparkSession.read.schema(RESPONSES).parquet(path)


def fetch_unanswered(requests: DataFrame, transport: Transport, partitions: int, log: str,
                     logged_together: int = 100) -> DataFrame:
    """Send the requests that have no answer in the folder ``log`` yet, and log all answers as they come.

    The tasks write their answers themselves, ``logged_together`` at a time, so
    a run that fails keeps what it has received: call it again with the same
    folder to finish it. Any status is an answer, and so is a null body.
    Requests to dead hosts are logged too, and sent again by the next run.
    ``payload_id`` is unique. All executors must reach ``log``.

    Returns a row per request: payload_id, source, pair, url, answered, status,
    body and n_sent, the number of times that all runs sent it.
    """
    files, folder = _opened(log)
    files.create_dir(folder, recursive=True)
    types = {T.LongType: pa.int64(), T.StringType: pa.string(), T.IntegerType: pa.int32(), T.BooleanType: pa.bool_(),
             T.TimestampType: pa.timestamp("us", "UTC")}
    schema = pa.schema([(field.name, types[type(field.dataType)]) for field in RESPONSES.fields])

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, folder = _opened(log)
        for batch in batches:
            for first in range(0, len(batch), logged_together):
                answers = pa.Table.from_pandas(_sent(batch[first:first + logged_together], transport), schema, preserve_index=False)
                # Spark reads no file whose name starts with an underscore, so none counts before it is whole.
                name = f"{uuid.uuid4().hex}.parquet"
                parquet.write_table(answers, f"{folder}/_{name}", filesystem=files)
                files.move(f"{folder}/_{name}", f"{folder}/{name}")
            yield batch[["payload_id"]]

    def logged() -> DataFrame:
        return requests.sparkSession.read.schema(RESPONSES).parquet(log)

    rows = requests.withColumn("payload_id", F.col("payload_id").cast("bigint"))
    left = rows.join(logged().filter("answered").select("payload_id"), "payload_id", "left_anti")
    _spread(left, partitions).mapInPandas(send, "payload_id long").write.format("noop").mode("overwrite").save()
    sent = logged().groupBy("payload_id").agg(F.count("*").cast("int").alias("n_sent"))
    # A task that Spark repeated may have logged an answer twice.
    answers = logged().filter("answered").select("payload_id", "answered", "status", "body").dropDuplicates(["payload_id"])
    return (rows.join(answers, "payload_id", "left").join(sent, "payload_id", "left")
            .select("payload_id", "source", "pair", "url", F.coalesce("answered", F.lit(False)).alias("answered"),
                    "status", "body", "n_sent"))


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the place in it."""
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)
